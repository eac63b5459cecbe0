"""Jobs over the stored daily and yearly tables built from a source folder.

The tables come from ``skyledger.plans.stored``: cleaned raw rows loaded
into an empty daily table (one row per key, gap-free ids in station then
date order) and the yearly table recomputed from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import quality as QY
from skyledger.operators import reads as RD
from skyledger.operators import tables as TB
from skyledger.operators.clean import split_accepted
from skyledger.operators.keys import keep_lowest_reading, with_rowid
from skyledger.operators.summary import (departures_from_normal as departures_op, monthly_from_daily,
                                         normals_from_daily, records_from_daily, yearly_from_daily)
from skyledger.plans.inputs import cleaned_readings
from skyledger.plans.readings import CLEAN_DAILY_SQL, YEARLY_SUMMARY_SQL, yearly_summary
from skyledger.plans.stored import stored_daily, stored_tables, stored_yearly
from skyledger.schemas import DAILY_READ_COLUMNS, YEARLY_COLUMNS
from skyledger.workspace import scratch_folder


def load_daily_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fresh load of the stored daily table: one row per key, dated rows only, ids 1..N."""
    return TB.read_daily(spark, stored_tables(spark, source_dir, refresh=True).daily_path)


def load_yearly_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored yearly table, recomputed from the stored daily rows, ids 1..M."""
    path = scratch_folder(spark, "yearly")
    TB.load_yearly(spark, stored_tables(spark, source_dir).daily_path, path)
    return TB.read_yearly(spark, path)


def assign_rowid_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free ids for the accepted daily keys, in station then date order.

    Numbers the de-duplicated accepted rows directly (not the stored ids), so
    it exercises the numbering on its own.
    """
    accepted, _ = split_accepted(cleaned_readings(spark, source_dir), require_station=False)
    keys = keep_lowest_reading(accepted).select("w_key", "region", "temperature_recorded_date")
    return with_rowid(keys, TB.DAILY_ORDER)


def assign_rowid_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free ids for the yearly rows, in station then year order."""
    summary = yearly_from_daily(stored_daily(spark, source_dir)).select("w_key", "region", "avg_year")
    return with_rowid(summary, TB.YEARLY_ORDER)


def daily_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows the stored daily table holds."""
    return RD.daily_count(stored_daily(spark, source_dir))


def yearly_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows the stored yearly table holds."""
    return RD.yearly_count(stored_yearly(spark, source_dir))


def daily_page(spark: SparkSession, source_dir: str, lower: int = 201, upper: int = 300) -> DataFrame:
    """One page of the stored daily table: at most 100 rows with ids in the bounds."""
    return RD.daily_page(stored_daily(spark, source_dir), lower, upper)


def yearly_page(spark: SparkSession, source_dir: str, lower: int = 1, upper: int = 100) -> DataFrame:
    """One page of the stored yearly table: at most 100 rows with ids in the bounds."""
    return RD.yearly_page(stored_yearly(spark, source_dir), lower, upper)


def daily_lookup(spark: SparkSession, source_dir: str, region: str = "USC99999999",
                 day: str | dt.date = "2000-05-03") -> DataFrame:
    """The stored daily row of one station on one date, or nothing."""
    return RD.daily_lookup(stored_daily(spark, source_dir), region, day)


def yearly_lookup(spark: SparkSession, source_dir: str, year: int | str = 1995,
                  region: str = "USC99999999") -> DataFrame:
    """The stored yearly row of one station and year, or nothing."""
    return RD.yearly_lookup(stored_yearly(spark, source_dir), year, region)


def rowid_range(spark: SparkSession, source_dir: str, lower: int = 1000, upper: int = 250000) -> DataFrame:
    """Every stored daily row with an id in the bounds, no cap."""
    return RD.rowid_range(stored_daily(spark, source_dir), lower, upper).select(*DAILY_READ_COLUMNS)


def page_through_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole daily table as an API client reads it, 100 ids per page."""
    return RD.page_through(stored_daily(spark, source_dir), DAILY_READ_COLUMNS)


def station_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored station: date range, days, years and source files."""
    return QY.station_inventory(stored_daily(spark, source_dir))


def station_year_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored station and year: the share of calendar days with a row."""
    return QY.station_year_coverage(stored_daily(spark, source_dir))


def daily_with_yearly_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored day beside its station-year mean high and its distance from it."""
    return QY.daily_with_yearly_context(stored_daily(spark, source_dir), stored_yearly(spark, source_dir))


def daily_yearly_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-years where the rollup of all raw rows and the stored rollup differ."""
    return QY.daily_yearly_consistency(yearly_summary(spark, source_dir), stored_yearly(spark, source_dir))


def monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored station, year and month: days, zero-filled mean high and low, total rain."""
    return monthly_from_daily(stored_daily(spark, source_dir))


def station_normals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored station and calendar day: mean high, low and rain over all stored years."""
    return normals_from_daily(stored_daily(spark, source_dir))


def departures_from_normal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored day beside its station's calendar-day normal, to list unusual days."""
    return departures_op(stored_daily(spark, source_dir))


def station_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored station and calendar day: record high, low and rain, with the year each was set."""
    return records_from_daily(stored_daily(spark, source_dir))


def station_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of missing days inside each stored station's date range."""
    return QY.station_gap_report(stored_daily(spark, source_dir))


def json_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored yearly row as a JSON object keyed by column name, NULLs kept."""
    yearly = stored_yearly(spark, source_dir)
    return yearly.select("rowid", F.to_json(F.struct(*YEARLY_COLUMNS), {"ignoreNullFields": "false"}).alias("json"))


def incremental_landing_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily table after loading every landing in order, first landing wins.

    See ``skyledger.operators.landings.load_landings``: all pending landings
    are applied in one pass with the same result as loading them one by one.
    """
    from skyledger.operators.landings import load_landings, read_landed_daily
    from skyledger.workspace import scratch_folder

    path = scratch_folder(spark, "landings") + "/daily"
    load_landings(spark, path, cleaned_readings(spark, source_dir, keep=("landed_at",)))
    return read_landed_daily(spark, path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The stored daily table: dated rows, one per key (lowest readings, NULLs
# last), ids in station then date order.
STORED_DAILY_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_DAILY_SQL}) WHERE temperature_recorded_date IS NOT NULL),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY w_key ORDER BY max_temp_in_C ASC NULLS LAST,
           min_temp_in_C ASC NULLS LAST, precipitation_CM ASC NULLS LAST, file_name ASC NULLS LAST) AS rn
    FROM c) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY region COLLATE "C", temperature_recorded_date) AS BIGINT) AS rowid,
       w_key, region, temperature_recorded_date, max_temp_in_C, min_temp_in_C, precipitation_CM, file_name,
       CAST(year(temperature_recorded_date) AS INTEGER) AS year
FROM best
"""


def yearly_table_sql(daily_sql: str, ids: bool = True) -> str:
    """DuckDB SQL for the yearly table computed from a daily table's SQL."""
    rowid = ('CAST(row_number() OVER (ORDER BY region COLLATE "C", avg_year) AS BIGINT) AS rowid, '
             if ids else "")
    return f"""
WITH d AS ({daily_sql}),
s AS (
  SELECT region, year AS avg_year, count(*) AS n,
         coalesce(sum(CAST(max_temp_in_C * 100 AS BIGINT)), 0) AS hi,
         coalesce(sum(CAST(min_temp_in_C * 100 AS BIGINT)), 0) AS lo,
         coalesce(sum(CAST(precipitation_CM * 100 AS BIGINT)), 0) AS wet
  FROM d GROUP BY 1, 2)
SELECT {rowid}concat_ws('-', region, lpad(CAST(avg_year AS VARCHAR), 4, '0')) AS w_key, region, avg_year,
       CAST(CAST(sign(hi) * ((abs(hi) * 2 + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_max_temp,
       CAST(CAST(sign(lo) * ((abs(lo) * 2 + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_min_temp,
       CAST(CAST(wet AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS total_precip_cm
FROM s
"""


STORED_YEARLY_SQL = yearly_table_sql(STORED_DAILY_SQL)

# Landings loaded in landed_at order: a key's row comes from its earliest
# landing; ids follow (landing, station, date).
INCREMENTAL_LANDING_LOAD_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_DAILY_SQL}) WHERE temperature_recorded_date IS NOT NULL),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY w_key ORDER BY landed_at, max_temp_in_C ASC NULLS LAST,
           min_temp_in_C ASC NULLS LAST, precipitation_CM ASC NULLS LAST, file_name ASC NULLS LAST) AS rn
    FROM c) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY landed_at, region COLLATE "C", temperature_recorded_date) AS BIGINT) AS rowid,
       w_key, region, temperature_recorded_date, max_temp_in_C, min_temp_in_C, precipitation_CM, file_name,
       CAST(year(temperature_recorded_date) AS INTEGER) AS year, landed_at AS loaded_at
FROM best
"""

_DAILY_READ = ", ".join(DAILY_READ_COLUMNS)
_YEARLY_READ = ", ".join(YEARLY_COLUMNS)

LOAD_DAILY_TABLE_SQL = STORED_DAILY_SQL
LOAD_YEARLY_TABLE_SQL = STORED_YEARLY_SQL
ASSIGN_ROWID_DAILY_SQL = f"SELECT w_key, region, temperature_recorded_date, rowid FROM ({STORED_DAILY_SQL})"
ASSIGN_ROWID_YEARLY_SQL = f"SELECT w_key, region, avg_year, rowid FROM ({STORED_YEARLY_SQL})"
DAILY_COUNT_SQL = f"SELECT count(*) AS total_count_transformed_table FROM ({STORED_DAILY_SQL})"
YEARLY_COUNT_SQL = f"SELECT count(*) AS total_count_aggregate_table FROM ({STORED_YEARLY_SQL})"
DAILY_PAGE_SQL = f"SELECT {_DAILY_READ} FROM ({STORED_DAILY_SQL}) WHERE rowid BETWEEN 201 AND 300 ORDER BY rowid LIMIT 100"
YEARLY_PAGE_SQL = f"SELECT {_YEARLY_READ} FROM ({STORED_YEARLY_SQL}) WHERE rowid BETWEEN 1 AND 100 ORDER BY rowid LIMIT 100"
DAILY_LOOKUP_SQL = (f"SELECT {_DAILY_READ} FROM ({STORED_DAILY_SQL}) "
                    "WHERE region = 'USC99999999' AND temperature_recorded_date = DATE '2000-05-03'")
YEARLY_LOOKUP_SQL = f"SELECT {_YEARLY_READ} FROM ({STORED_YEARLY_SQL}) WHERE avg_year = 1995 AND region = 'USC99999999'"
ROWID_RANGE_SQL = f"SELECT {_DAILY_READ} FROM ({STORED_DAILY_SQL}) WHERE rowid BETWEEN 1000 AND 250000"
PAGE_THROUGH_DAILY_SQL = f"SELECT {_DAILY_READ}, CAST((rowid - 1) // 100 + 1 AS BIGINT) AS page FROM ({STORED_DAILY_SQL})"

STATION_INVENTORY_SQL = f"""
SELECT region, min(temperature_recorded_date) AS first_date, max(temperature_recorded_date) AS last_date,
       count(*) AS n_days, count(DISTINCT year) AS n_years,
       list_sort(list(DISTINCT file_name)) AS file_names
FROM ({STORED_DAILY_SQL}) GROUP BY 1
"""

STATION_YEAR_COVERAGE_SQL = f"""
SELECT region, year, count(*) AS days_present,
       CAST(dayofyear(make_date(year, 12, 31)) AS INTEGER) AS days_in_year,
       count(*) / dayofyear(make_date(year, 12, 31)) AS coverage
FROM ({STORED_DAILY_SQL}) GROUP BY 1, 2
"""

DAILY_WITH_YEARLY_CONTEXT_SQL = f"""
SELECT d.w_key, d.region, d.temperature_recorded_date, d.max_temp_in_C, y.avg_max_temp,
       CAST(d.max_temp_in_C - y.avg_max_temp AS DECIMAL(18,2)) AS max_deviation
FROM ({STORED_DAILY_SQL}) d JOIN ({STORED_YEARLY_SQL}) y ON d.region = y.region AND d.year = y.avg_year
"""

DAILY_YEARLY_CONSISTENCY_SQL = f"""
WITH r AS (SELECT * FROM ({YEARLY_SUMMARY_SQL}) WHERE avg_year IS NOT NULL), s AS ({STORED_YEARLY_SQL})
SELECT coalesce(r.w_key, s.w_key) AS w_key,
       r.avg_max_temp AS raw_avg_max, s.avg_max_temp AS stored_avg_max,
       r.avg_min_temp AS raw_avg_min, s.avg_min_temp AS stored_avg_min,
       r.total_precip_cm AS raw_total_precip, s.total_precip_cm AS stored_total_precip
FROM r FULL OUTER JOIN s ON r.w_key = s.w_key
WHERE r.w_key IS NULL OR s.w_key IS NULL
   OR r.avg_max_temp IS DISTINCT FROM s.avg_max_temp
   OR r.avg_min_temp IS DISTINCT FROM s.avg_min_temp
   OR r.total_precip_cm IS DISTINCT FROM s.total_precip_cm
"""

MONTHLY_SUMMARY_SQL = f"""
WITH d AS ({STORED_DAILY_SQL}),
s AS (
  SELECT region, year, CAST(month(temperature_recorded_date) AS INTEGER) AS month, count(*) AS n,
         coalesce(sum(CAST(max_temp_in_C * 100 AS BIGINT)), 0) AS hi,
         coalesce(sum(CAST(min_temp_in_C * 100 AS BIGINT)), 0) AS lo,
         coalesce(sum(CAST(precipitation_CM * 100 AS BIGINT)), 0) AS wet
  FROM d GROUP BY 1, 2, 3)
SELECT region, year, month, n AS n_days,
       CAST(CAST(sign(hi) * ((abs(hi) * 2 + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_max_temp,
       CAST(CAST(sign(lo) * ((abs(lo) * 2 + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_min_temp,
       CAST(CAST(wet AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS total_precip_cm
FROM s
"""

STATION_NORMALS_SQL = f"""
WITH d AS ({STORED_DAILY_SQL}),
s AS (
  SELECT region, CAST(month(temperature_recorded_date) AS INTEGER) AS month,
         CAST(day(temperature_recorded_date) AS INTEGER) AS day, count(*) AS n,
         sum(CAST(max_temp_in_C * 100 AS BIGINT)) AS hi, count(max_temp_in_C) AS n_hi,
         sum(CAST(min_temp_in_C * 100 AS BIGINT)) AS lo, count(min_temp_in_C) AS n_lo,
         sum(CAST(precipitation_CM * 100 AS BIGINT)) AS wet, count(precipitation_CM) AS n_wet
  FROM d GROUP BY 1, 2, 3)
SELECT region, month, day, n AS n_days,
       CASE WHEN n_hi > 0 THEN CAST(CAST(sign(hi) * ((abs(hi) * 2 + n_hi) // (2 * n_hi)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(18,2)) END AS normal_max_temp,
       CASE WHEN n_lo > 0 THEN CAST(CAST(sign(lo) * ((abs(lo) * 2 + n_lo) // (2 * n_lo)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(18,2)) END AS normal_min_temp,
       CASE WHEN n_wet > 0 THEN CAST(CAST(sign(wet) * ((abs(wet) * 2 + n_wet) // (2 * n_wet)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(18,2)) END AS normal_precip_cm
FROM s
"""

DEPARTURES_FROM_NORMAL_SQL = f"""
WITH d AS ({STORED_DAILY_SQL}),
n AS ({STATION_NORMALS_SQL})
SELECT d.rowid, d.w_key, d.region, d.temperature_recorded_date,
       d.max_temp_in_C, n.normal_max_temp, CAST(d.max_temp_in_C - n.normal_max_temp AS DECIMAL(18,2)) AS max_departure,
       d.min_temp_in_C, n.normal_min_temp, CAST(d.min_temp_in_C - n.normal_min_temp AS DECIMAL(18,2)) AS min_departure,
       d.precipitation_CM, n.normal_precip_cm,
       CAST(d.precipitation_CM - n.normal_precip_cm AS DECIMAL(18,2)) AS precip_departure
FROM d JOIN n ON d.region IS NOT DISTINCT FROM n.region
             AND month(d.temperature_recorded_date) = n.month AND day(d.temperature_recorded_date) = n.day
"""

STATION_RECORDS_SQL = f"""
WITH d AS (
  SELECT region, CAST(month(temperature_recorded_date) AS INTEGER) AS month,
         CAST(day(temperature_recorded_date) AS INTEGER) AS day, year,
         max_temp_in_C, min_temp_in_C, precipitation_CM
  FROM ({STORED_DAILY_SQL})),
w AS (
  SELECT *, max(max_temp_in_C) OVER p AS hi, min(min_temp_in_C) OVER p AS lo, max(precipitation_CM) OVER p AS wet
  FROM d WINDOW p AS (PARTITION BY region, month, day))
SELECT region, month, day,
       max(hi) AS record_high, min(CASE WHEN max_temp_in_C = hi THEN year END) AS record_high_year,
       max(lo) AS record_low, min(CASE WHEN min_temp_in_C = lo THEN year END) AS record_low_year,
       max(wet) AS record_precip_cm, min(CASE WHEN precipitation_CM = wet THEN year END) AS record_precip_year
FROM w GROUP BY region, month, day
"""

STATION_GAP_REPORT_SQL = f"""
WITH d AS (
  SELECT region, temperature_recorded_date AS day,
         lag(temperature_recorded_date) OVER (PARTITION BY region ORDER BY temperature_recorded_date) AS prev
  FROM ({STORED_DAILY_SQL}))
SELECT region, CAST(prev + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end,
       CAST(day - prev - 1 AS INTEGER) AS missing_days
FROM d WHERE day - prev > 1
"""
