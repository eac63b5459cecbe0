"""Answering the logged read requests as set operations.

Instead of running one tiny query per logged request, the whole log is
parsed with column expressions and answered with equi-joins against the
stored tables, so a day of traffic costs a few shuffles, not millions of
round trips.  Page answers use the fact that stored row ids are gap-free
(1..N): a page's row count is arithmetic on its bounds and N, and the rows
a page returns are generated from its bounds and equi-joined on ``rowid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import requests as Q
from skyledger.operators.reads import PAGE_SIZE
from skyledger.schemas import DAILY_READ_COLUMNS, YEARLY_COLUMNS

PARSED_COLUMNS = ["request_id", "route", "valid", "lower", "upper", "region", "day", "year"]


def parse_api_requests(requests: DataFrame) -> DataFrame:
    """One row per request: its route, validity and typed parameters.

    ``valid`` needs a route, method GET or HEAD, and integer page bounds.
    ``lower``/``upper`` are the page bounds; ``region`` the lookup's station
    piece as decoded; ``day`` the daily lookup's date piece and ``year`` the
    yearly lookup's year piece, both as text.  Unused parameters are NULL.
    """
    pieces = Q.decoded_pieces("path")
    staged = requests.select("request_id", "method", pieces.alias("_p"))
    route = Q.route_of(F.col("_p"))
    staged = staged.withColumn("route", route)
    is_page = F.col("route").isin("daily_page", "yearly_page")
    lo_text = F.when(F.col("route") == "daily_page", F.get("_p", 3)).when(F.col("route") == "yearly_page", F.get("_p", 4))
    hi_text = F.when(F.col("route") == "daily_page", F.get("_p", 4)).when(F.col("route") == "yearly_page", F.get("_p", 5))
    bounds_ok = Q.is_integer(lo_text) & Q.is_integer(hi_text)
    valid = (
        F.col("route").isNotNull()
        & F.col("method").isin(*Q.ANSWERED_METHODS)
        & (~is_page | bounds_ok)
    )
    return staged.select(
        "request_id",
        "route",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        Q.integer_bound(lo_text).alias("lower"),
        Q.integer_bound(hi_text).alias("upper"),
        F.when(F.col("route") == "daily_lookup", F.get("_p", 4))
        .when(F.col("route") == "yearly_lookup", F.get("_p", 6)).alias("region"),
        F.when(F.col("route") == "daily_lookup", F.get("_p", 5)).alias("day"),
        F.when(F.col("route") == "yearly_lookup", F.get("_p", 5)).alias("year"),
    )


def _iso_day(text: Column) -> Column:
    """The date ``text`` names when it is exactly ISO ``yyyy-MM-dd``."""
    d = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (d.cast("string") == text), d)


def _digit_year(text: Column) -> Column:
    """The year ``text`` names when the stored year written in digits equals it."""
    y = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))
    return F.when(y.cast("string") == text, y)


def lookup_batch_daily(parsed: DataFrame, daily: DataFrame) -> DataFrame:
    """Matches of every valid daily lookup: one row per request that finds a row.

    An equi-join on (year, station, date); the year lets Spark prune stored
    year folders, and adaptive execution splits a station that draws a large
    share of the lookups.
    """
    asks = (parsed.where((F.col("route") == "daily_lookup") & F.col("valid"))
            .select("request_id", "region", _iso_day(F.col("day")).alias("temperature_recorded_date"))
            .where(F.col("temperature_recorded_date").isNotNull())
            .withColumn("year", F.year("temperature_recorded_date")))
    found = asks.join(daily, ["year", "region", "temperature_recorded_date"])
    return found.select("request_id", *DAILY_READ_COLUMNS)


def lookup_batch_yearly(parsed: DataFrame, yearly: DataFrame) -> DataFrame:
    """Matches of every valid yearly lookup, one row per request that finds a row."""
    asks = (parsed.where((F.col("route") == "yearly_lookup") & F.col("valid"))
            .select("request_id", "region", _digit_year(F.col("year")).alias("avg_year"))
            .where(F.col("avg_year").isNotNull()))
    found = asks.join(yearly, ["region", "avg_year"])
    return found.select("request_id", *YEARLY_COLUMNS)


def page_batch_daily(parsed: DataFrame, daily: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """``(request_id, rowid)`` for every row each valid daily page returns.

    Each request expands to at most ``size`` candidate ids (its bounds
    clipped to ``1..``), which are equi-joined with the stored ids; no range
    join and no pair explosion beyond the page size.
    """
    asks = parsed.where((F.col("route") == "daily_page") & F.col("valid") & (F.col("upper") >= F.col("lower")))
    first = F.greatest(F.col("lower"), F.lit(1).cast("long"))
    last = F.least(F.col("upper"), F.least(first, F.lit(2**63 - 1 - size)) + (size - 1))  # no overflow
    wanted = (asks.select("request_id", first.alias("_a"), last.alias("_b"))
              .where(F.col("_b") >= F.col("_a"))
              .select("request_id", F.explode(F.sequence("_a", "_b")).alias("rowid")))
    return wanted.join(daily.select("rowid"), "rowid").select("request_id", "rowid")


def _page_rows(lower: Column, upper: Column, n: Column, size: int) -> Column:
    """Rows a page over gap-free ids 1..n returns; bounds are clipped to 0..n+1, so no difference overflows."""
    lo = F.least(F.greatest(lower, F.lit(1).cast("long")), n + 1)
    hi = F.greatest(F.least(upper, n), F.lit(0).cast("long"))
    return F.least(F.greatest(hi - lo + 1, F.lit(0)), F.lit(size)).cast("long")


def answer_api_requests(parsed: DataFrame, daily: DataFrame, yearly: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """One outcome per request: ``request_id, route, valid, n_rows``.

    ``n_rows`` is NULL for invalid requests; pages give their row count
    (at most ``size``), counts give 1, lookups 1 or 0.  Table sizes enter as
    scalar subqueries, so nothing is collected to the driver.
    """
    n_daily = daily.select(F.max("rowid")).scalar()
    n_yearly = yearly.select(F.max("rowid")).scalar()
    daily_hits = lookup_batch_daily(parsed, daily).select("request_id", F.lit(1).alias("_daily_hit"))
    yearly_hits = lookup_batch_yearly(parsed, yearly).select("request_id", F.lit(1).alias("_yearly_hit"))
    joined = parsed.join(daily_hits, "request_id", "left").join(yearly_hits, "request_id", "left")
    route = F.col("route")
    n_rows = (
        F.when(~F.col("valid"), F.lit(None).cast("long"))
        .when(route == "daily_page", _page_rows(F.col("lower"), F.col("upper"), F.coalesce(n_daily, F.lit(0)), size))
        .when(route == "yearly_page", _page_rows(F.col("lower"), F.col("upper"), F.coalesce(n_yearly, F.lit(0)), size))
        .when(route.isin("daily_count", "yearly_count"), F.lit(1).cast("long"))
        .when(route == "daily_lookup", F.coalesce(F.col("_daily_hit"), F.lit(0)).cast("long"))
        .when(route == "yearly_lookup", F.coalesce(F.col("_yearly_hit"), F.lit(0)).cast("long"))
    )
    return joined.select("request_id", "route", "valid", n_rows.alias("n_rows"))


def _plain_name(region: Column | str) -> Column:
    """A station name without its extension, surrounding spaces and the case of A to Z."""
    stem = F.trim(F.substring_index(region, ".", 1))
    return F.translate(stem, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def explain_empty_lookups(parsed: DataFrame, daily: DataFrame, yearly: DataFrame) -> DataFrame:
    """Why each valid lookup without a result found none: ``request_id, route, region, reason, stored_region``.

    The first reason that applies counts: ``other_spelling`` (only another
    spelling of the station is stored, given as ``stored_region``),
    ``unknown_station``, ``bad_date`` (no real date or four-digit year),
    ``outside_period`` (before the station's first or after its last day),
    else ``no_reading``.
    """
    found = lookup_batch_daily(parsed, daily).select("request_id").union(lookup_batch_yearly(parsed, yearly).select("request_id"))
    empty = (parsed.where(F.col("valid") & F.col("route").isin("daily_lookup", "yearly_lookup"))
             .join(found, "request_id", "left_anti").withColumn("plain", _plain_name("region")))
    stations = daily.groupBy("region").agg(
        F.min("temperature_recorded_date").alias("first"), F.max("temperature_recorded_date").alias("last"))
    spellings = stations.groupBy(_plain_name("region").alias("plain")).agg(F.min("region").alias("spelling"))
    known = empty.join(stations, "region", "left").join(spellings, "plain", "left")
    day = _iso_day(F.col("day"))
    year = F.when(F.col("year").rlike(r"^[0-9]{4}\z"), F.col("year").try_cast("int"))
    by_day = F.col("route") == "daily_lookup"
    outside = F.when(by_day, ~day.between(F.col("first"), F.col("last"))).otherwise(~year.between(F.year("first"), F.year("last")))
    stored = F.col("first").isNotNull()
    reason = (F.when(~stored & F.col("spelling").isNotNull(), "other_spelling").when(~stored, "unknown_station")
              .when(F.when(by_day, day.isNull()).otherwise(year.isNull()), "bad_date")
              .when(outside, "outside_period").otherwise("no_reading"))
    return known.select("request_id", "route", "region", reason.alias("reason"),
                        F.when(stored, F.col("region")).otherwise(F.col("spelling")).alias("stored_region"))
