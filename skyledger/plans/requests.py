"""Jobs that answer the logged API read requests against the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import requests as RQ
from skyledger.plans.inputs import table
from skyledger.plans.stored import stored_daily, stored_yearly
from skyledger.plans.tables import STORED_DAILY_SQL, STORED_YEARLY_SQL


def api_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The request log: ``request_id, requested_at, method, path``."""
    return table(spark, source_dir, "api_requests")


def parsed_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parsed request log, pinned with a checkpoint.

    Every route and parameter derives from the decoded path pieces; once
    pinned, later filters on the route read plain columns instead of having
    the decoding copied into each predicate, and the log is parsed once even
    when several joins use it.
    """
    return RQ.parse_api_requests(api_requests(spark, source_dir)).checkpoint(eager=True)


def parse_api_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every logged request's route, validity and typed parameters."""
    return RQ.parse_api_requests(api_requests(spark, source_dir))


def answer_api_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """One outcome per logged request: route, validity and rows returned."""
    parsed = parsed_requests(spark, source_dir)
    return RQ.answer_api_requests(parsed, stored_daily(spark, source_dir), stored_yearly(spark, source_dir))


def lookup_batch_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """All logged daily lookups answered at once."""
    return RQ.lookup_batch_daily(parsed_requests(spark, source_dir), stored_daily(spark, source_dir))


def lookup_batch_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    """All logged yearly lookups answered at once."""
    return RQ.lookup_batch_yearly(parsed_requests(spark, source_dir), stored_yearly(spark, source_dir))


def page_batch_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows every logged daily page request returns."""
    return RQ.page_batch_daily(parsed_requests(spark, source_dir), stored_daily(spark, source_dir))


def explain_empty_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why logged lookups found nothing, to tell missing data from clients' mistakes."""
    parsed = parsed_requests(spark, source_dir)
    return RQ.explain_empty_lookups(parsed, stored_daily(spark, source_dir), stored_yearly(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)


PARSE_API_REQUESTS_SQL = r"""
WITH p AS (
  SELECT request_id, method,
         list_transform(string_split(path, '/'), lambda x: coalesce(try(url_decode(replace(x, '+', '%2B'))), x)) AS s
  FROM api_requests),
r AS (
  SELECT request_id, method, s,
         CASE WHEN NOT coalesce(len(s) >= 3 AND s[1] = '' AND s[2] = 'api' AND s[3] = 'weather', false) THEN NULL
              WHEN len(s) = 5 AND s[4] = 'transf' AND s[5] = 'count' THEN 'daily_count'
              WHEN len(s) = 5 AND s[4] = 'agg' AND s[5] = 'count' THEN 'yearly_count'
              WHEN len(s) = 5 AND s[4] <> '' AND s[5] <> '' THEN 'daily_page'
              WHEN len(s) = 6 AND s[4] = 'stats' AND s[5] <> '' AND s[6] <> '' THEN 'yearly_page'
              WHEN len(s) = 6 AND s[4] = 'filter' AND s[5] <> '' AND s[6] <> '' THEN 'daily_lookup'
              WHEN len(s) = 7 AND s[4] = 'stats' AND s[5] = 'filter' AND s[6] <> '' AND s[7] <> ''
                   THEN 'yearly_lookup' END AS route
  FROM p),
b AS (
  SELECT *, CASE route WHEN 'daily_page' THEN s[4] WHEN 'yearly_page' THEN s[5] END AS lo,
            CASE route WHEN 'daily_page' THEN s[5] WHEN 'yearly_page' THEN s[6] END AS hi
  FROM r)
SELECT request_id, route,
       coalesce(route IS NOT NULL AND method IN ('GET', 'HEAD')
                AND (route NOT IN ('daily_page', 'yearly_page')
                     OR (regexp_full_match(lo, '-?[0-9]+') AND regexp_full_match(hi, '-?[0-9]+'))), false) AS valid,
       CASE WHEN regexp_full_match(lo, '-?[0-9]+') THEN TRY_CAST(lo AS BIGINT) END AS lower,
       CASE WHEN regexp_full_match(hi, '-?[0-9]+') THEN TRY_CAST(hi AS BIGINT) END AS upper,
       CASE route WHEN 'daily_lookup' THEN s[5] WHEN 'yearly_lookup' THEN s[7] END AS region,
       CASE route WHEN 'daily_lookup' THEN s[6] END AS day,
       CASE route WHEN 'yearly_lookup' THEN s[6] END AS year
FROM b
"""

LOOKUP_BATCH_DAILY_SQL = f"""
SELECT q.request_id, d.rowid, d.w_key, d.region, d.temperature_recorded_date, d.max_temp_in_C, d.min_temp_in_C,
       d.precipitation_CM, d.file_name
FROM ({PARSE_API_REQUESTS_SQL}) q JOIN ({STORED_DAILY_SQL}) d
  ON q.route = 'daily_lookup' AND q.valid AND d.region = q.region
 AND CAST(d.temperature_recorded_date AS VARCHAR) = q.day
"""

LOOKUP_BATCH_YEARLY_SQL = f"""
SELECT q.request_id, y.rowid, y.w_key, y.region, y.avg_year, y.avg_max_temp, y.avg_min_temp, y.total_precip_cm
FROM ({PARSE_API_REQUESTS_SQL}) q JOIN ({STORED_YEARLY_SQL}) y
  ON q.route = 'yearly_lookup' AND q.valid AND y.region = q.region AND CAST(y.avg_year AS VARCHAR) = q.year
"""

PAGE_BATCH_DAILY_SQL = f"""
SELECT request_id, rowid FROM (
  SELECT q.request_id, d.rowid, row_number() OVER (PARTITION BY q.request_id ORDER BY d.rowid) AS k
  FROM ({PARSE_API_REQUESTS_SQL}) q JOIN ({STORED_DAILY_SQL}) d
    ON q.route = 'daily_page' AND q.valid AND d.rowid BETWEEN q.lower AND q.upper)
WHERE k <= 100
"""

ANSWER_API_REQUESTS_SQL = f"""
WITH q AS ({PARSE_API_REQUESTS_SQL}),
nd AS (SELECT count(*) AS n FROM ({STORED_DAILY_SQL})),
ny AS (SELECT count(*) AS n FROM ({STORED_YEARLY_SQL})),
ld AS (SELECT request_id FROM ({LOOKUP_BATCH_DAILY_SQL})),
ly AS (SELECT request_id FROM ({LOOKUP_BATCH_YEARLY_SQL}))
SELECT q.request_id, q.route, q.valid,
       CAST(CASE WHEN NOT q.valid THEN NULL
            WHEN q.route = 'daily_page' THEN
                 least(greatest(least(q.upper, (SELECT n FROM nd)) - greatest(q.lower, 1) + 1, 0), 100)
            WHEN q.route = 'yearly_page' THEN
                 least(greatest(least(q.upper, (SELECT n FROM ny)) - greatest(q.lower, 1) + 1, 0), 100)
            WHEN q.route IN ('daily_count', 'yearly_count') THEN 1
            WHEN q.route = 'daily_lookup' THEN (q.request_id IN (SELECT request_id FROM ld))::INT
            WHEN q.route = 'yearly_lookup' THEN (q.request_id IN (SELECT request_id FROM ly))::INT
       END AS BIGINT) AS n_rows
FROM q
"""

EXPLAIN_EMPTY_LOOKUPS_SQL = f"""
WITH s AS (SELECT region, min(temperature_recorded_date) AS first, max(temperature_recorded_date) AS last
           FROM ({STORED_DAILY_SQL}) GROUP BY region),
q AS (SELECT p.* FROM ({PARSE_API_REQUESTS_SQL}) p JOIN ({ANSWER_API_REQUESTS_SQL}) a USING (request_id)
      WHERE p.valid AND p.route IN ('daily_lookup', 'yearly_lookup') AND a.n_rows = 0),
k AS (SELECT q.*, s.region AS same, s.first, s.last,
             CASE WHEN regexp_full_match(q.day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(q.day AS DATE) END AS date,
             CASE WHEN regexp_full_match(q.year, '[0-9]{{4}}') THEN CAST(q.year AS INTEGER) END AS y,
             (SELECT min(o.region COLLATE "C") FROM s o
              WHERE lower(trim(split_part(o.region, '.', 1), ' ')) = lower(trim(split_part(q.region, '.', 1), ' '))) AS other
      FROM q LEFT JOIN s ON s.region = q.region)
SELECT request_id, route, region,
       CASE WHEN same IS NULL AND other IS NOT NULL THEN 'other_spelling' WHEN same IS NULL THEN 'unknown_station'
            WHEN date IS NULL AND y IS NULL THEN 'bad_date'
            WHEN date < first OR date > last OR y < year(first) OR y > year(last) THEN 'outside_period'
            ELSE 'no_reading' END AS reason,
       coalesce(same, other) AS stored_region
FROM k
"""
