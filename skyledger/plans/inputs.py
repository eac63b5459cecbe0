"""Reading the archive's input tables from a source folder.

A source folder holds one Parquet dataset per table, named
``<table>.parquet``: ``raw_readings`` (landed station rows), ``index_pages``
(fetched HTML index pages), ``fetched_files`` (download attempts) and
``api_requests`` (the read-request log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.clean import clean_daily_readings


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table of ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def raw_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed raw rows: the four station fields as text, ``filename``, ``landed_at``."""
    return table(spark, source_dir, "raw_readings")


def cleaned_readings(spark: SparkSession, source_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``raw_readings`` cleaned into typed daily rows (one per raw row)."""
    return clean_daily_readings(raw_readings(spark, source_dir), keep=keep)
