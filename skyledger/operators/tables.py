"""The stored daily and yearly tables: create, append by key, replace, upsert.

Tables are Parquet folders.  The daily table is partitioned by ``year`` and,
inside each year, written range-sorted by station and date, so a lookup by
station and date reads one year folder and, thanks to Parquet min/max
statistics, few row groups.  Keys are kept unique by the loaders themselves
(Parquet has no constraints): a batch is reduced to one row per key and
anti-joined with the stored keys before it is appended.  This is correct for
one writer at a time.

Row ids are gap-free and stored with the rows; appends continue from the
stored maximum, so existing ids never move.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.clean import reject_reason
from skyledger.operators.keys import id_partitions, load_partitions, nulls_last, number_in_place, with_places, with_rowid
from skyledger.operators.summary import yearly_from_daily
from skyledger.schemas import (
    CLEAN_COLUMNS, DAILY_COLUMNS, DAILY_SCHEMA, MEASURES, REJECT_COLUMNS, YEARLY_COLUMNS, YEARLY_SCHEMA,
)
from skyledger.workspace import forget, one_file_a_task, path_exists

DAILY_ORDER = ("region", "temperature_recorded_date")
YEARLY_ORDER = ("region", "avg_year")
# So many whole rows a task may hash; a hash table takes over three times the memory that sorting them does.
MOST_HASHED = 250_000


class KeyConflictError(RuntimeError):
    """Raised by ``on_conflict="error"`` when a batch holds stored keys."""


@dataclass(frozen=True)
class LoadReport:
    """What one load did: rows added, batch keys already stored, rows rejected."""

    added: int
    skipped: int
    rejected: int = 0


def create_daily_table(spark: SparkSession, path: str, schema: StructType = DAILY_SCHEMA) -> None:
    """Create an empty daily table at ``path`` unless one exists there."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.partitionBy("year").parquet(path)


def create_yearly_table(spark: SparkSession, path: str) -> None:
    """Create an empty yearly table at ``path`` unless one exists there."""
    if not path_exists(spark, path):
        spark.createDataFrame([], YEARLY_SCHEMA).write.partitionBy("avg_year").parquet(path)


def register_tables(spark: SparkSession, daily_path: str, yearly_path: str,
                    daily_name: str = "weather_transformed", yearly_name: str = "weather_aggregate") -> None:
    """Register the stored tables in the session catalog for SQL users.

    Both become external Parquet tables over their folders; their year
    partitions are discovered so a filter on the year prunes folders.
    """
    def ddl(schema: StructType) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)

    def location(path: str) -> str:
        return path.replace("\\", "\\\\").replace("'", "\\'")

    spark.sql(f"CREATE TABLE IF NOT EXISTS `{daily_name}` ({ddl(DAILY_SCHEMA)}) USING parquet "
              f"PARTITIONED BY (year) LOCATION '{location(daily_path)}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{yearly_name}` ({ddl(YEARLY_SCHEMA)}) USING parquet "
              f"PARTITIONED BY (avg_year) LOCATION '{location(yearly_path)}'")
    spark.catalog.recoverPartitions(daily_name)
    spark.catalog.recoverPartitions(yearly_name)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily table, columns as stored (``year`` last)."""
    return spark.read.schema(DAILY_SCHEMA).parquet(path).select(*DAILY_COLUMNS)


def read_yearly(spark: SparkSession, path: str) -> DataFrame:
    """The stored yearly table."""
    return spark.read.schema(YEARLY_SCHEMA).parquet(path).select(*YEARLY_COLUMNS)


def highest_rowid(table: DataFrame) -> int:
    """The highest id of a stored table: ids have no gaps, so it is the number of rows, which Parquet's footers tell."""
    return table.count()


def stored_keys(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Year, key, station and date of stored rows in the years of ``batch``, with the mark ``_stored``.

    Calendar years are few; naming them spares the scan all other year folders.
    """
    years = [row["year"] for row in batch.where(F.col("year").isNotNull()).select("year").distinct().collect()]
    return stored.where(F.col("year").isin(years)).select("year", "w_key", *DAILY_ORDER, F.lit(True).alias("_stored"))


def _write_daily(rows: DataFrame, path: str, columns: list[str], mode: str = "append") -> None:
    """Write numbered rows partitioned by year, straight from their partitions.

    The rows arrive range-partitioned by station and date (from the id
    assignment), so each task's file in a year folder covers a contiguous
    range of stations and Parquet min/max statistics prune lookups well,
    with no further shuffle.
    """
    with one_file_a_task(rows.sparkSession):
        (rows.select(*columns)
         .sortWithinPartitions("year", *DAILY_ORDER)
         .write.mode(mode).partitionBy("year").parquet(path))


def write_rejects(rejected: DataFrame, path: str) -> int:
    """Quarantine rejected rows, each with its ``reason``; returns how many rows.

    A ``copies`` column (default 1) says how many identical rows one stored
    row stands for.  Each call writes its own ``load=<id>`` folder under
    ``path``, so the count reads back only this load's (few) rows.
    """
    spark = rejected.sparkSession
    copies = F.col("copies") if "copies" in rejected.columns else F.lit(1).cast("long")
    folder = f"{path}/load={uuid.uuid4().hex}"
    rejected.select(*REJECT_COLUMNS, copies.alias("copies")).write.mode("errorifexists").parquet(folder)
    return int(spark.read.parquet(folder).agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0])


def append_daily(
    spark: SparkSession,
    path: str,
    cleaned: DataFrame,
    *,
    on_conflict: str = "skip",
    rejects_path: str | None = None,
    first: tuple = (),
    extra: tuple[str, ...] = (),
    schema: StructType = DAILY_SCHEMA,
    order: tuple[str, ...] = DAILY_ORDER,
    carry: tuple[str, ...] = (),
) -> LoadReport:
    """Append cleaned rows to the daily table, never storing a key twice.

    Rows without a date are rejected and, when ``rejects_path`` is given,
    quarantined there with a reason.  Of the rest one row per ``w_key`` is
    kept: the lowest (max, min, precipitation, file name), NULLs last, after
    any ``first`` order fields.  Keys already stored are skipped and stored
    rows never change.  New rows get ids from the stored maximum plus one,
    in station then date order.  With ``on_conflict="error"`` a batch
    holding any stored key fails before anything is written.

    The rows move once: they are range-partitioned by station and date, where
    repeats and stored keys meet, and are numbered and written from there.

    ``extra`` names additional columns of ``cleaned`` stored after the
    standard ones and before ``year``; ``schema`` is then the table's schema.
    ``order`` sets the order new ids follow (station then date by default).
    ``carry`` keeps columns (such as ``landed_at``) available to ``first``
    without storing them.
    """
    if on_conflict not in ("skip", "error"):
        raise ValueError("on_conflict must be 'skip' or 'error'")
    # a stored row needs a date; its key is then always defined
    staged = cleaned.withColumn("reason", reject_reason(require_station=False))
    batch = staged.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS, *extra, *carry)
    stored = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None
    kept = with_places(_one_row_per_key(batch, cleaned.count(), stored, first))
    new, skipped = kept, 0
    if stored is not None:
        new = kept.where(~F.col("_stored"))
        skipped = kept.where("_stored").count()
    if skipped and on_conflict == "error":
        raise KeyConflictError(f"{skipped} batch keys are already stored in {path}")
    n_rejected = 0
    if rejects_path is not None:
        rejected = staged.where(F.col("reason").isNotNull()).groupBy(*REJECT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        n_rejected = write_rejects(rejected, rejects_path)
    added = new.count()
    if added:
        start = highest_rowid(stored) + 1 if stored is not None else 1
        if order == DAILY_ORDER:
            numbered = number_in_place(new, start)
        else:
            numbered = with_rowid(new.drop("_part", "_pos"), order, start=start, num_partitions=id_partitions(spark, added))
        _write_daily(numbered, path, [*DAILY_COLUMNS[:-1], *extra, "year"])
    else:
        create_daily_table(spark, path, schema)
    forget(kept)
    return LoadReport(added=added, skipped=skipped, rejected=n_rejected)


def _one_row_per_key(batch: DataFrame, rows: int, stored: DataFrame | None, first: tuple) -> DataFrame:
    """The lowest row of each key of ``batch``, partitioned and sorted by station and date.

    With a table ``stored``, ``_stored`` marks the keys that it holds; they come last in each partition.
    ``rows`` is about how many rows the batch has.  A key tells its station and date.
    """
    columns = [c for c in batch.columns if c not in ("w_key", *DAILY_ORDER)]
    marks, order = [], DAILY_ORDER
    if stored is not None:
        keys = stored_keys(stored, batch.select(F.year("temperature_recorded_date").alias("year")))
        batch = batch.withColumn("_stored", F.lit(False)).unionByName(keys.drop("year"), allowMissingColumns=True)
        marks, order = [F.bool_or("_stored").alias("_stored"), F.bool_and("_stored").alias("_absent")], ("_stored", *DAILY_ORDER)
    parts = load_partitions(batch.sparkSession, rows)
    distinct = batch.repartitionByRange(parts, *DAILY_ORDER)
    if rows <= parts * MOST_HASHED:
        # exact repeats first: a hash aggregation, so that only what is left has to be sorted by key;
        # without the number of copies Spark would leave this step out
        distinct = distinct.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("copies"))
    else:
        distinct = distinct.withColumn("copies", F.lit(1).cast("long"))
    rank = F.struct(F.struct(*first, *nulls_last(*MEASURES, "file_name")).alias("o"), F.struct(*columns).alias("p"))
    best = distinct.groupBy(*DAILY_ORDER, "w_key").agg(F.min(rank).alias("_b"), F.sum("copies").alias("copies"), *marks)
    if stored is not None:
        best = best.where(~F.col("_absent"))
    return (best.select("w_key", *DAILY_ORDER, *[F.col(f"_b.p.{c}").alias(c) for c in columns], "copies", *["_stored"][: len(marks)])
            .withColumn("year", F.year("temperature_recorded_date")).sortWithinPartitions(*order))


def load_daily(spark: SparkSession, path: str, cleaned: DataFrame, *, rejects_path: str | None = None) -> LoadReport:
    """Load cleaned rows into the daily table (empty or not), keys unique."""
    return append_daily(spark, path, cleaned, rejects_path=rejects_path)


def replace_yearly(spark: SparkSession, path: str, yearly: DataFrame, reads_target: bool = True) -> None:
    """Overwrite the yearly table at ``path`` with ``yearly`` (ids included).

    When ``yearly`` was computed from the table being replaced
    (``reads_target``), the rows are checkpointed first so the overwrite
    never deletes files its own input still needs.
    """
    rows = yearly.select(*YEARLY_COLUMNS)
    if reads_target:
        rows = rows.checkpoint(eager=True)
    _write_yearly(rows, path, "overwrite")


def _write_yearly(rows: DataFrame, path: str, mode: str, only_present_years: bool = False) -> None:
    """Write yearly rows partitioned by ``avg_year``.

    ``only_present_years`` replaces just the year folders the rows hold
    (dynamic partition overwrite) and leaves every other year untouched.
    """
    # one station-year per row makes a year's rows few (one per station), so
    # gathering each year into one task gives one file per year folder
    writer = (rows.select(*YEARLY_COLUMNS).repartition("avg_year").sortWithinPartitions("avg_year", "region")
              .write.mode(mode).partitionBy("avg_year"))
    if only_present_years:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def load_yearly(spark: SparkSession, daily_path: str, yearly_path: str) -> int:
    """Recompute the yearly table from the stored daily table and replace it.

    Each stored day counts once.  Ids run 1..M in station then year order.
    Returns M.
    """
    create_yearly_table(spark, yearly_path)
    summary = yearly_from_daily(read_daily(spark, daily_path)).checkpoint(eager=True)
    numbered = with_rowid(summary, YEARLY_ORDER, start=1, num_partitions=id_partitions(spark, summary.count()))
    replace_yearly(spark, yearly_path, numbered, reads_target=False)
    return read_yearly(spark, yearly_path).count()


def append_yearly(spark: SparkSession, path: str, summary: DataFrame) -> LoadReport:
    """Append summary rows whose ``w_key`` is not stored yet.

    Stored station-years never change, so a partly loaded year stays as it
    was first stored.  Rows with a NULL year are not storable and are
    counted as rejected.  New ids continue from the stored maximum in
    station then year order.
    """
    create_yearly_table(spark, path)
    stored = read_yearly(spark, path)
    valid = summary.where(F.col("avg_year").isNotNull())
    rejected = summary.where(F.col("avg_year").isNull()).count()
    flagged = valid.join(stored.select("w_key").withColumn("_stored", F.lit(True)), "w_key", "left")
    flagged = flagged.checkpoint(eager=True)
    skipped = flagged.where(F.col("_stored")).count()
    new = flagged.where(F.col("_stored").isNull()).drop("_stored")
    added = new.count()
    numbered = with_rowid(new, YEARLY_ORDER, start=highest_rowid(stored) + 1, num_partitions=id_partitions(spark, added))
    if added:
        _write_yearly(numbered, path, "append")
    return LoadReport(added=added, skipped=skipped, rejected=rejected)


def upsert_yearly(spark: SparkSession, daily_path: str, yearly_path: str, touched: DataFrame) -> LoadReport:
    """Recompute the station-years in ``touched`` and merge them by key.

    ``touched`` holds ``region`` and ``year`` of daily rows that changed.
    Only those station-years are recomputed, from the whole stored daily
    table (a semi-join on the partition column prunes the other years).
    Existing keys are updated in place and keep their ids; new keys get ids
    from the stored maximum plus one, in station then year order; all other
    rows stay as they were.  Only the year folders of touched station-years
    are rewritten (dynamic partition overwrite), so a batch that touches a
    few years costs those years, not the whole table.  Reports new keys as
    ``added`` and updated keys as ``skipped``.
    """
    create_yearly_table(spark, yearly_path)
    stored = read_yearly(spark, yearly_path)
    touched = touched.select("region", "year").distinct()
    daily = read_daily(spark, daily_path).join(touched, ["region", "year"], "left_semi")
    fresh = yearly_from_daily(daily)
    ids = stored.select("w_key", "rowid")
    matched = fresh.join(ids, "w_key", "left").checkpoint(eager=True)
    updated = matched.where(F.col("rowid").isNotNull())
    new = matched.where(F.col("rowid").isNull()).drop("rowid")
    numbered = with_rowid(new, YEARLY_ORDER, start=highest_rowid(stored) + 1, num_partitions=id_partitions(spark, new.count()))
    years = touched.select(F.col("year").alias("avg_year")).distinct()
    same_years = stored.join(years, "avg_year", "left_semi")
    untouched = same_years.join(matched.select("w_key"), "w_key", "left_anti")
    merged = (untouched.select(*YEARLY_COLUMNS)
              .unionByName(updated.select(*YEARLY_COLUMNS))
              .unionByName(numbered.select(*YEARLY_COLUMNS)))
    added = numbered.count()
    n_updated = updated.count()
    # the merged rows read the year folders they replace, so pin them first
    _write_yearly(merged.checkpoint(eager=True), yearly_path, "overwrite", only_present_years=True)
    return LoadReport(added=added, skipped=n_updated)
