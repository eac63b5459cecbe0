"""Building the stored daily and yearly tables from a source folder.

``stored_tables`` runs the load once per session and state of the source folder: the
cleaned raw rows go into an empty daily table (rejects quarantined), and the
yearly table is computed from the stored daily rows.  Later queries in the
same session read the stored Parquet tables, as the read routes would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import tables as TB
from skyledger.plans.inputs import cleaned_readings
from skyledger.workspace import content_state, scratch_folder


@dataclass(frozen=True)
class StoredTables:
    """Locations of one load's tables, and what the daily load reported."""

    daily_path: str
    yearly_path: str
    rejects_path: str
    daily_report: TB.LoadReport


_BUILT: dict[tuple, StoredTables] = {}


def build_stored_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> StoredTables:
    """Load ``raw_readings`` of ``source_dir`` into fresh daily and yearly tables."""
    root = root or scratch_folder(spark, "stored")
    daily_path, yearly_path, rejects_path = f"{root}/daily", f"{root}/yearly", f"{root}/daily_rejects"
    report = TB.load_daily(spark, daily_path, cleaned_readings(spark, source_dir), rejects_path=rejects_path)
    TB.load_yearly(spark, daily_path, yearly_path)
    return StoredTables(daily_path, yearly_path, rejects_path, report)


def stored_tables(spark: SparkSession, source_dir: str, refresh: bool = False) -> StoredTables:
    """The session's stored tables for ``source_dir``, built on first use and again once the source has changed."""
    source = source_dir.rstrip("/")
    key = (spark.sparkContext.applicationId, source, content_state(spark, f"{source}/raw_readings.parquet"))
    if refresh or key not in _BUILT:
        _BUILT[key] = build_stored_tables(spark, source_dir)
    return _BUILT[key]


def stored_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored daily table built from ``source_dir``."""
    return TB.read_daily(spark, stored_tables(spark, source_dir).daily_path)


def stored_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored yearly table built from ``source_dir``."""
    return TB.read_yearly(spark, stored_tables(spark, source_dir).yearly_path)
