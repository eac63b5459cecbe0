"""Cleaning raw station rows into typed daily readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import readings as R
from skyledger.schemas import CLEAN_COLUMNS


def clean_daily_readings(
    raw: DataFrame,
    *,
    sentinel: int = R.MISSING_SENTINEL,
    divisor: int = R.TENTHS_DIVISOR,
    extension: str = R.STATION_EXTENSION,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One typed daily row per raw row, by narrow projections.

    * ``temperature_recorded_date``: the ``yyyyMMdd`` date, NULL when not a
      real date;
    * the three measures: whole tenths with the sentinel as NULL, divided by
      ``divisor`` into ``decimal(18,2)``;
    * ``region``: the file name without ``extension``; ``file_name`` the name;
    * ``w_key``: ISO date, hyphen, station (the bare station without a date).

    ``keep`` passes extra raw columns (such as ``landed_at``) through after
    the cleaned ones.  Repeated rows stay repeated.
    """
    # the key needs the date too: a column of its own is read from the text once
    day, region = F.col("_day"), R.station_id("filename", extension)
    return raw.withColumn("_day", R.compact_date("date")).select(
        day.alias("temperature_recorded_date"),
        R.scaled(R.whole_tenths("max_temp_C", sentinel), divisor).alias("max_temp_in_C"),
        R.scaled(R.whole_tenths("min_temp_C", sentinel), divisor).alias("min_temp_in_C"),
        R.scaled(R.whole_tenths("precipitation_MM", sentinel), divisor).alias("precipitation_CM"),
        region.alias("region"),
        F.col("filename").alias("file_name"),
        R.daily_key(day, region).alias("w_key"),
        *[F.col(c) for c in keep],
    )


def reject_reason(require_station: bool = True) -> Column:
    """Why a cleaned row is rejected, or NULL when it is accepted.

    Measures may be NULL.  The date is always required; with
    ``require_station`` the station (non-empty) and key are required too.
    """
    reason = F.when(F.col("temperature_recorded_date").isNull(), F.lit("missing_date"))
    if require_station:
        reason = reason.when(F.col("region").isNull() | (F.col("region") == "") | F.col("w_key").isNull(),
                             F.lit("missing_station"))
    return reason


def required_columns(cleaned: DataFrame) -> DataFrame:
    """Every cleaned row once, flagged ``accepted`` with a ``reason`` for rejects."""
    reason = reject_reason()
    return cleaned.select(*CLEAN_COLUMNS, reason.isNull().alias("accepted"), reason.alias("reason"))


def split_accepted(cleaned: DataFrame, require_station: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: rejected rows carry a ``reason`` column."""
    flagged = cleaned.withColumn("reason", reject_reason(require_station))
    accepted = flagged.where(F.col("reason").isNull()).drop("reason")
    rejected = flagged.where(F.col("reason").isNotNull())
    return accepted, rejected
