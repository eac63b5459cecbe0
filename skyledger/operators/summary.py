"""Station-year rollups of daily readings.

The means follow the archive's documented convention: a missing reading
adds zero to the sum but still counts as a day, which pulls a mean toward
zero.  ``missing="skip"`` leaves missing readings out of the means instead.
Sums run over exact whole hundredths (longs), so partial aggregation on the
map side is cheap and the final rounding is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import readings as R
from skyledger.schemas import SUMMARY_COLUMNS

_MISSING_MODES = ("zero", "skip")


def _sums(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(R.hundredths("max_temp_in_C")).alias("_hi"),
        F.count("max_temp_in_C").alias("_n_hi"),
        F.sum(R.hundredths("min_temp_in_C")).alias("_lo"),
        F.count("min_temp_in_C").alias("_n_lo"),
        F.sum(R.hundredths("precipitation_CM")).alias("_wet"),
        F.count("precipitation_CM").alias("_n_wet"),
    )


def _mean(total: str, n_all: str, n_present: str, missing: str):
    t = F.col(total)
    if missing == "zero":
        q = R.half_away_quotient(F.coalesce(t, F.lit(0)), F.col(n_all))
    else:
        q = R.half_away_quotient(t, F.col(n_present))
    return R.hundredths_to_decimal(q)


def _finish(sums: DataFrame, missing: str) -> DataFrame:
    if missing not in _MISSING_MODES:
        raise ValueError(f"missing must be one of {_MISSING_MODES}, not {missing!r}")
    return sums.select(
        "region",
        R.yearly_key("region", "avg_year").alias("w_key"),
        "avg_year",
        _mean("_hi", "_n", "_n_hi", missing).alias("avg_max_temp"),
        _mean("_lo", "_n", "_n_lo", missing).alias("avg_min_temp"),
        R.hundredths_to_decimal(F.coalesce(F.col("_wet"), F.lit(0))).alias("total_precip_cm"),
    )


def yearly_summary(cleaned: DataFrame, missing: str = "zero") -> DataFrame:
    """Per station and calendar year: mean high, mean low, total precipitation.

    Every input row counts, repeats included; rows without a date form their
    station's group with a NULL ``avg_year``.  Columns:
    ``region, w_key, avg_year, avg_max_temp, avg_min_temp, total_precip_cm``.
    """
    return _finish(_sums(cleaned, F.col("region"), F.year("temperature_recorded_date").alias("avg_year")), missing)


def yearly_from_daily(daily: DataFrame, missing: str = "zero") -> DataFrame:
    """The same rollup over stored daily rows, grouped by their ``year`` column.

    Using the stored partition column lets Spark prune year folders when the
    caller filters or semi-joins on ``year``.
    """
    return _finish(_sums(daily, F.col("region"), F.col("year").alias("avg_year")), missing).select(*SUMMARY_COLUMNS)


def monthly_from_daily(daily: DataFrame, missing: str = "zero") -> DataFrame:
    """Per station, year and month of stored daily rows: days, means and total rain.

    The same conventions as the yearly rollup (missing readings count as zero
    by default, exact half-away-from-zero rounding), at month grain.
    """
    if missing not in _MISSING_MODES:
        raise ValueError(f"missing must be one of {_MISSING_MODES}, not {missing!r}")
    sums = _sums(daily, F.col("region"), F.col("year"), F.month("temperature_recorded_date").alias("month"))
    return sums.select(
        "region", "year", "month", F.col("_n").alias("n_days"),
        _mean("_hi", "_n", "_n_hi", missing).alias("avg_max_temp"),
        _mean("_lo", "_n", "_n_lo", missing).alias("avg_min_temp"),
        R.hundredths_to_decimal(F.coalesce(F.col("_wet"), F.lit(0))).alias("total_precip_cm"),
    )


def normals_from_daily(daily: DataFrame) -> DataFrame:
    """Per station and calendar day (month, day of month), over all stored years.

    A normal is the mean of the readings present on that calendar day, so a
    missing reading is left out rather than counted as zero; a day with no
    reading of a measure in any year has a NULL normal for it.  ``n_days``
    counts the stored rows (one per year) behind each normal.  Calendar days
    rather than days of the year keep 1 March apart from 29 February in leap
    years.  A station has at most 366 groups, and the sums combine on the map
    side, so even a station holding most rows shuffles only partial sums.
    """
    day = F.col("temperature_recorded_date")
    sums = _sums(daily, F.col("region"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"))
    return sums.select(
        "region", "month", "day", F.col("_n").alias("n_days"),
        _mean("_hi", "_n", "_n_hi", "skip").alias("normal_max_temp"),
        _mean("_lo", "_n", "_n_lo", "skip").alias("normal_min_temp"),
        _mean("_wet", "_n", "_n_wet", "skip").alias("normal_precip_cm"),
    )


def departures_from_normal(daily: DataFrame, normals: DataFrame | None = None) -> DataFrame:
    """Each stored day beside its station's calendar-day normal and its distance from it.

    ``normals`` defaults to ``normals_from_daily(daily)``.  The join key is
    (station, month, day), NULL stations matching each other, so every stored
    row keeps its place.  Each key holds one row per stored year on the daily
    side and one row on the normals side, so no key can gather a skewed share
    of rows; adaptive execution broadcasts the normals only when it measures
    them under the broadcast threshold.  A departure is NULL where the day's
    reading or the normal is missing.
    """
    normals = normals if normals is not None else normals_from_daily(daily)
    day = F.col("temperature_recorded_date")
    d = daily.withColumn("month", F.month(day)).withColumn("day", F.dayofmonth(day)).alias("d")
    n = normals.alias("n")
    on = ((F.col("d.region").eqNullSafe(F.col("n.region")))
          & (F.col("d.month") == F.col("n.month")) & (F.col("d.day") == F.col("n.day")))

    def departure(measure: str, normal: str):
        return (F.col(f"d.{measure}") - F.col(f"n.{normal}")).cast("decimal(18,2)")

    return d.join(n, on, "inner").select(
        "d.rowid", "d.w_key", "d.region", "d.temperature_recorded_date",
        "d.max_temp_in_C", "n.normal_max_temp", departure("max_temp_in_C", "normal_max_temp").alias("max_departure"),
        "d.min_temp_in_C", "n.normal_min_temp", departure("min_temp_in_C", "normal_min_temp").alias("min_departure"),
        "d.precipitation_CM", "n.normal_precip_cm",
        departure("precipitation_CM", "normal_precip_cm").alias("precip_departure"),
    )


def records_from_daily(daily: DataFrame) -> DataFrame:
    """Per station and calendar day: the record high, low and precipitation, and when.

    Each record comes with the earliest year it was reached, so a tie keeps
    the year the record was first set.  Missing readings are ignored; a
    calendar day with no reading of a measure has a NULL record and year.
    Each record is one ``max``/``min`` over a (value, year) struct, which
    Spark combines on the map side like the normals.
    """
    day = F.col("temperature_recorded_date")
    year = F.year(day)

    def best(measure: str, highest: bool):
        # ordering on (value, -year) for a maximum, (value, year) for a minimum,
        # breaks ties towards the earliest year
        pick = F.max if highest else F.min
        when = F.col(measure).isNotNull()
        return pick(F.when(when, F.struct(F.col(measure).alias("v"), (-year if highest else year).alias("y"))))

    picked = daily.groupBy(F.col("region"), F.month(day).alias("month"), F.dayofmonth(day).alias("day")).agg(
        best("max_temp_in_C", True).alias("_hi"),
        best("min_temp_in_C", False).alias("_lo"),
        best("precipitation_CM", True).alias("_wet"),
    )
    return picked.select(
        "region", "month", "day",
        F.col("_hi.v").alias("record_high"), (-F.col("_hi.y")).alias("record_high_year"),
        F.col("_lo.v").alias("record_low"), F.col("_lo.y").alias("record_low_year"),
        F.col("_wet.v").alias("record_precip_cm"), (-F.col("_wet.y")).alias("record_precip_year"),
    )

