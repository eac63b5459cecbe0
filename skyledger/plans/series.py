"""Jobs that turn the stored daily table into series, spells and trends per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import series as SE
from skyledger.plans.stored import stored_daily
from skyledger.plans.tables import STORED_DAILY_SQL


def dry_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every station's dry spells, to plan irrigation and to rate fire risk."""
    return SE.dry_spells(stored_daily(spark, source_dir))


def complete_daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station's days without a gap, for models that need a value every day."""
    return SE.complete_daily_series(stored_daily(spark, source_dir))


def temperature_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fast each station has warmed or cooled, in degrees a decade."""
    return SE.temperature_trends(stored_daily(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DRY_SPELLS_SQL = f"""
WITH d AS (SELECT region, temperature_recorded_date AS day, precipitation_CM AS wet FROM ({STORED_DAILY_SQL})),
dry AS (SELECT region, day, day - CAST(row_number() OVER (PARTITION BY region ORDER BY day) AS INTEGER) AS run FROM d WHERE wet = 0),
s AS (SELECT region, min(day) AS start_date, max(day) AS end_date, count(*) AS n_days FROM dry GROUP BY region, run)
SELECT s.*, b.wet IS NULL AS open_start, a.wet IS NULL AS open_end
FROM s LEFT JOIN d b ON b.region = s.region AND b.day = s.start_date - 1
LEFT JOIN d a ON a.region = s.region AND a.day = s.end_date + 1
"""


def _line_sql(measure: str) -> str:
    """A missing reading between ``a``, the last one before, and ``b``, the next one."""
    return f"""(SELECT CASE WHEN a.v IS NOT NULL AND b.v IS NOT NULL THEN
      (a.v * (b.day - g.day) + b.v * (g.day - a.day), b.day - a.day) END
      FROM (SELECT max(day) AS day, arg_max({measure} * 100, day)::HUGEINT AS v FROM d WHERE region = g.region AND day < g.day AND {measure} IS NOT NULL) a,
           (SELECT min(day) AS day, arg_min({measure} * 100, day)::HUGEINT AS v FROM d WHERE region = g.region AND day > g.day AND {measure} IS NOT NULL) b)"""


def _rounded_sql(line: str) -> str:
    return f"CAST(CAST(sign({line}[1]) * ((2 * abs({line}[1]) + {line}[2]) // (2 * {line}[2])) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))"


COMPLETE_DAILY_SERIES_SQL = f"""
WITH d AS MATERIALIZED (SELECT region, temperature_recorded_date AS day, max_temp_in_C AS hi, min_temp_in_C AS lo, precipitation_CM AS wet
           FROM ({STORED_DAILY_SQL})),
g AS (SELECT region, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d GROUP BY region),
l AS (SELECT g.region, g.day, d.hi, d.lo, d.wet, {_line_sql('hi')} AS hi_line, {_line_sql('lo')} AS lo_line
      FROM g LEFT JOIN d ON d.region = g.region AND d.day = g.day)
SELECT region, day AS temperature_recorded_date, coalesce(hi, {_rounded_sql('hi_line')}) AS max_temp_in_C,
       coalesce(lo, {_rounded_sql('lo_line')}) AS min_temp_in_C, wet AS precipitation_CM,
       hi IS NULL AND hi_line IS NOT NULL AS max_estimated, lo IS NULL AND lo_line IS NOT NULL AS min_estimated
FROM l
"""

TEMPERATURE_TRENDS_SQL = f"""
WITH d AS (SELECT region, temperature_recorded_date - DATE '1970-01-01' AS x, month(temperature_recorded_date) AS m,
                  CAST(max_temp_in_C AS DOUBLE) AS hi, CAST(min_temp_in_C AS DOUBLE) AS lo FROM ({STORED_DAILY_SQL})),
p AS (SELECT region, x, hi - avg(hi) OVER w AS hi, lo - avg(lo) OVER w AS lo FROM d WINDOW w AS (PARTITION BY region, m))
SELECT region, count(hi) AS n_high, CASE WHEN count(hi) > 1 THEN regr_slope(hi, x) * 3652.5 END AS high_trend,
       count(lo) AS n_low, CASE WHEN count(lo) > 1 THEN regr_slope(lo, x) * 3652.5 END AS low_trend
FROM p GROUP BY region
"""
