"""Jobs over the landed raw rows: cleaning steps, yearly rollups, quality reports.

Each job takes a session and a source folder (see ``skyledger.plans.inputs``)
and returns a lazy DataFrame.  The SQL constants are DuckDB statements over
the same input tables that state what the matching job returns; the test
suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import readings as R
from skyledger.operators import quality as QY
from skyledger.operators.clean import required_columns as _required_columns
from skyledger.operators.clean import split_accepted
from skyledger.operators.summary import yearly_summary as _yearly_summary
from skyledger.operators.tables import write_rejects
from skyledger.plans.inputs import cleaned_readings, raw_readings
from skyledger.workspace import scratch_folder


# ---------------------------------------------------------------- cleaning

def parse_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw date text beside the calendar date it names (NULL when none)."""
    raw = raw_readings(spark, source_dir)
    return raw.select(F.col("date").alias("raw"), R.compact_date("date").alias("parsed"))


def null_sentinels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw row's three measures as whole tenths, missing values as NULL."""
    raw = raw_readings(spark, source_dir)
    return raw.select(
        R.whole_tenths("max_temp_C").alias("max_tenths"),
        R.whole_tenths("min_temp_C").alias("min_tenths"),
        R.whole_tenths("precipitation_MM").alias("precip_tenths"),
    )


def scale_units(spark: SparkSession, source_dir: str, divisor: int = R.TENTHS_DIVISOR) -> DataFrame:
    """Each raw row's measures converted from tenths to units with two decimals."""
    tenths = null_sentinels(spark, source_dir)
    return tenths.select(
        R.scaled("max_tenths", divisor).alias("max_temp_in_C"),
        R.scaled("min_tenths", divisor).alias("min_temp_in_C"),
        R.scaled("precip_tenths", divisor).alias("precipitation_CM"),
    )


def station_id(spark: SparkSession, source_dir: str, extension: str = R.STATION_EXTENSION) -> DataFrame:
    """Each distinct landed file name beside the station id it gives."""
    names = raw_readings(spark, source_dir).select("filename").distinct()
    return names.select("filename", R.station_id("filename", extension).alias("region"))


def daily_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily key of every distinct (station, date) among cleaned rows."""
    pairs = cleaned_readings(spark, source_dir).select("region", "temperature_recorded_date").distinct()
    return pairs.select("region", "temperature_recorded_date",
                        R.daily_key("temperature_recorded_date", "region").alias("w_key"))


def year_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year and yearly key of every distinct (station, date) among cleaned rows."""
    pairs = cleaned_readings(spark, source_dir).select("region", "temperature_recorded_date").distinct()
    year = F.year("temperature_recorded_date")
    return pairs.select("region", "temperature_recorded_date", year.alias("year"),
                        R.yearly_key("region", year).alias("w_key"))


def clean_daily_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row cleaned into the typed daily form, repeats included."""
    return cleaned_readings(spark, source_dir)


def required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned row flagged accepted or rejected, with the reject reason; rejects also go to quarantine."""
    cleaned = cleaned_readings(spark, source_dir)
    write_rejects(split_accepted(cleaned)[1], scratch_folder(spark, "daily-rejects"))
    return _required_columns(cleaned)


# ---------------------------------------------------------------- rollups

def yearly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and year over all cleaned rows: zero-filled means and total rain."""
    return _yearly_summary(cleaned_readings(spark, source_dir))


def yearly_summary_skip_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The yearly summary with missing readings left out of the means."""
    return _yearly_summary(cleaned_readings(spark, source_dir), missing="skip")


def flagship_yearly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows in, each station's yearly mean high, mean low and total rain out.

    The yearly summary restricted to groups with a known year.
    """
    return yearly_summary(spark, source_dir).where(F.col("avg_year").isNotNull())


def avg_max_temp(spark: SparkSession, source_dir: str, missing: str = "zero") -> DataFrame:
    """Per station and year, the mean daily maximum (missing counted as zero by default)."""
    s = _yearly_summary(cleaned_readings(spark, source_dir), missing=missing)
    return s.select("region", "avg_year", "avg_max_temp")


def avg_min_temp(spark: SparkSession, source_dir: str, missing: str = "zero") -> DataFrame:
    """Per station and year, the mean daily minimum (missing counted as zero by default)."""
    s = _yearly_summary(cleaned_readings(spark, source_dir), missing=missing)
    return s.select("region", "avg_year", "avg_min_temp")


def total_precip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and year, total precipitation; missing values add nothing."""
    s = _yearly_summary(cleaned_readings(spark, source_dir))
    return s.select("region", "avg_year", "total_precip_cm")


# ---------------------------------------------------------------- quality

def bad_value_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw column and raw text, the rows that cleaning turns into NULL."""
    return QY.bad_value_census(raw_readings(spark, source_dir))


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily keys held by more than one cleaned row, with versions and files."""
    return QY.duplicate_key_report(cleaned_readings(spark, source_dir))


def revised_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each version of readings that were re-sent with different values."""
    return QY.revised_readings(cleaned_readings(spark, source_dir, keep=("landed_at",)))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station, days whose first reading landed after the station's first landing."""
    return QY.late_arrivals(cleaned_readings(spark, source_dir, keep=("landed_at",)))


def reading_quality_by_station_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and year: rows, days and missing readings of each kind."""
    return QY.reading_quality_by_station_year(cleaned_readings(spark, source_dir))


def approx_distinct_daily_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, an estimate of the distinct daily keys a load would store."""
    return QY.approx_distinct_daily_keys(cleaned_readings(spark, source_dir))


def approx_stations_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, an estimate of how many stations reported."""
    return QY.approx_stations_per_year(cleaned_readings(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Cleaned rows, one per raw row, with landed_at passed through.
CLEAN_DAILY_SQL = r"""
WITH t AS (
  SELECT regexp_replace(date, '^\s+|\s+$', '', 'g') AS d,
         regexp_replace(max_temp_C, '^\s+|\s+$', '', 'g') AS mx,
         regexp_replace(min_temp_C, '^\s+|\s+$', '', 'g') AS mn,
         regexp_replace(precipitation_MM, '^\s+|\s+$', '', 'g') AS pr,
         filename, landed_at
  FROM raw_readings),
n AS (
  SELECT CASE WHEN regexp_full_match(d, '[0-9]{8}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE) END AS day,
         CASE WHEN regexp_full_match(mx, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN nullif(TRY_CAST(regexp_extract(mx, '^[+-]?[0-9]+') AS INTEGER), -9999) END AS mx10,
         CASE WHEN regexp_full_match(mn, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN nullif(TRY_CAST(regexp_extract(mn, '^[+-]?[0-9]+') AS INTEGER), -9999) END AS mn10,
         CASE WHEN regexp_full_match(pr, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN nullif(TRY_CAST(regexp_extract(pr, '^[+-]?[0-9]+') AS INTEGER), -9999) END AS pr10,
         replace(filename, '.txt', '') AS region, filename, landed_at
  FROM t)
SELECT day AS temperature_recorded_date,
       CAST(CAST(mx10 AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,2)) AS max_temp_in_C,
       CAST(CAST(mn10 AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,2)) AS min_temp_in_C,
       CAST(CAST(pr10 AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,2)) AS precipitation_CM,
       region, filename AS file_name,
       concat_ws('-', CAST(day AS VARCHAR), region) AS w_key,
       landed_at
FROM n
"""

CLEAN_DAILY_READINGS_SQL = f"""
SELECT temperature_recorded_date, max_temp_in_C, min_temp_in_C, precipitation_CM, region, file_name, w_key
FROM ({CLEAN_DAILY_SQL})
"""

# Per station and year: hundredth sums, rounded half away from zero in integers.
_ROLLUP_SUMS = """
SELECT region, year(temperature_recorded_date) AS avg_year, count(*) AS n,
       sum(CAST(max_temp_in_C * 100 AS BIGINT)) AS hi, count(max_temp_in_C) AS n_hi,
       sum(CAST(min_temp_in_C * 100 AS BIGINT)) AS lo, count(min_temp_in_C) AS n_lo,
       coalesce(sum(CAST(precipitation_CM * 100 AS BIGINT)), 0) AS wet
FROM clean GROUP BY 1, 2
"""


def _rounded(total: str, n: str) -> str:
    return (f"CAST(CAST(sign({total}) * ((abs({total}) * 2 + {n}) // (2 * {n})) AS DECIMAL(18,0)) "
            f"* 0.01 AS DECIMAL(18,2))")


YEARLY_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_DAILY_SQL}), s AS ({_ROLLUP_SUMS})
SELECT region, concat_ws('-', region, lpad(CAST(avg_year AS VARCHAR), 4, '0')) AS w_key, avg_year,
       {_rounded('coalesce(hi, 0)', 'n')} AS avg_max_temp,
       {_rounded('coalesce(lo, 0)', 'n')} AS avg_min_temp,
       CAST(CAST(wet AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS total_precip_cm
FROM s
"""

YEARLY_SUMMARY_SKIP_MISSING_SQL = f"""
WITH clean AS ({CLEAN_DAILY_SQL}), s AS ({_ROLLUP_SUMS})
SELECT region, concat_ws('-', region, lpad(CAST(avg_year AS VARCHAR), 4, '0')) AS w_key, avg_year,
       CASE WHEN n_hi > 0 THEN {_rounded('hi', 'n_hi')} END AS avg_max_temp,
       CASE WHEN n_lo > 0 THEN {_rounded('lo', 'n_lo')} END AS avg_min_temp,
       CAST(CAST(wet AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS total_precip_cm
FROM s
"""

FLAGSHIP_YEARLY_SUMMARY_SQL = f"SELECT * FROM ({YEARLY_SUMMARY_SQL}) WHERE avg_year IS NOT NULL"
AVG_MAX_TEMP_SQL = f"SELECT region, avg_year, avg_max_temp FROM ({YEARLY_SUMMARY_SQL})"
AVG_MIN_TEMP_SQL = f"SELECT region, avg_year, avg_min_temp FROM ({YEARLY_SUMMARY_SQL})"
TOTAL_PRECIP_SQL = f"SELECT region, avg_year, total_precip_cm FROM ({YEARLY_SUMMARY_SQL})"

PARSE_DATE_SQL = r"""
SELECT date AS raw,
       CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{8}')
            THEN CAST(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y%m%d') AS DATE) END AS parsed
FROM raw_readings
"""

NULL_SENTINELS_SQL = f"""
SELECT CAST(max_temp_in_C * 10 AS INTEGER) AS max_tenths,
       CAST(min_temp_in_C * 10 AS INTEGER) AS min_tenths,
       CAST(precipitation_CM * 10 AS INTEGER) AS precip_tenths
FROM ({CLEAN_DAILY_SQL})
"""

SCALE_UNITS_SQL = f"SELECT max_temp_in_C, min_temp_in_C, precipitation_CM FROM ({CLEAN_DAILY_SQL})"

STATION_ID_SQL = "SELECT DISTINCT filename, replace(filename, '.txt', '') AS region FROM raw_readings"

DAILY_KEY_SQL = f"""
SELECT DISTINCT region, temperature_recorded_date,
       concat_ws('-', CAST(temperature_recorded_date AS VARCHAR), region) AS w_key
FROM ({CLEAN_DAILY_SQL})
"""

YEAR_KEY_SQL = f"""
SELECT DISTINCT region, temperature_recorded_date, year(temperature_recorded_date) AS year,
       concat_ws('-', region, lpad(CAST(year(temperature_recorded_date) AS VARCHAR), 4, '0')) AS w_key
FROM ({CLEAN_DAILY_SQL})
"""

REQUIRED_COLUMNS_SQL = f"""
SELECT temperature_recorded_date, max_temp_in_C, min_temp_in_C, precipitation_CM, region, file_name, w_key,
       NOT (temperature_recorded_date IS NULL OR region IS NULL OR region = '' OR w_key IS NULL) AS accepted,
       CASE WHEN temperature_recorded_date IS NULL THEN 'missing_date'
            WHEN region IS NULL OR region = '' OR w_key IS NULL THEN 'missing_station' END AS reason
FROM ({CLEAN_DAILY_SQL})
"""

def _tenths_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN nullif(TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+') AS INTEGER), -9999) END")


_DATE_SQL = ("CASE WHEN regexp_full_match(regexp_replace(date, '^\\s+|\\s+$', '', 'g'), '[0-9]{8}') "
             "THEN CAST(try_strptime(regexp_replace(date, '^\\s+|\\s+$', '', 'g'), '%Y%m%d') AS DATE) END")

BAD_VALUE_CENSUS_SQL = f"""
SELECT 'date' AS "column", date AS raw, count(*) AS rows FROM raw_readings WHERE ({_DATE_SQL}) IS NULL GROUP BY 1, 2
UNION ALL
SELECT 'max_temp_C', max_temp_C, count(*) FROM raw_readings WHERE ({_tenths_sql('max_temp_C')}) IS NULL GROUP BY 1, 2
UNION ALL
SELECT 'min_temp_C', min_temp_C, count(*) FROM raw_readings WHERE ({_tenths_sql('min_temp_C')}) IS NULL GROUP BY 1, 2
UNION ALL
SELECT 'precipitation_MM', precipitation_MM, count(*) FROM raw_readings
WHERE ({_tenths_sql('precipitation_MM')}) IS NULL GROUP BY 1, 2
"""

DUPLICATE_KEY_REPORT_SQL = f"""
SELECT w_key, region, temperature_recorded_date, count(*) AS n_rows,
       count(DISTINCT (max_temp_in_C, min_temp_in_C, precipitation_CM)) AS n_versions,
       count(DISTINCT file_name) AS n_files
FROM ({CLEAN_DAILY_SQL}) WHERE temperature_recorded_date IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

REVISED_READINGS_SQL = f"""
WITH v AS (
  SELECT w_key, max_temp_in_C, min_temp_in_C, precipitation_CM,
         min(landed_at) AS first_landed_at, count(*) AS n_rows
  FROM ({CLEAN_DAILY_SQL}) WHERE temperature_recorded_date IS NOT NULL
  GROUP BY ALL)
SELECT * FROM v WHERE w_key IN (SELECT w_key FROM v GROUP BY 1 HAVING count(*) >= 2)
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (
  SELECT region, temperature_recorded_date, min(landed_at) AS f
  FROM ({CLEAN_DAILY_SQL}) WHERE temperature_recorded_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT region, min(f) AS first_landed_at FROM d GROUP BY 1)
SELECT d.region, count(*) AS n_late_days, any_value(s.first_landed_at) AS first_landed_at,
       max(d.f) AS last_late_landed_at
FROM d JOIN s USING (region) WHERE d.f > s.first_landed_at GROUP BY 1
"""

READING_QUALITY_BY_STATION_YEAR_SQL = f"""
SELECT region, year(temperature_recorded_date) AS year, count(*) AS n_rows,
       count(DISTINCT temperature_recorded_date) AS n_days,
       count(*) FILTER (WHERE max_temp_in_C IS NULL) AS missing_max,
       count(*) FILTER (WHERE min_temp_in_C IS NULL) AS missing_min,
       count(*) FILTER (WHERE precipitation_CM IS NULL) AS missing_precip
FROM ({CLEAN_DAILY_SQL}) WHERE temperature_recorded_date IS NOT NULL GROUP BY 1, 2
"""
