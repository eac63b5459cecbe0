"""Choosing one row per key and numbering rows without gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schemas import MEASURES
from skyledger.workspace import keep


def nulls_last(*cols: str) -> list[Column]:
    """Sort fields that order each value before NULL, for use inside a struct."""
    out: list[Column] = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


def keep_lowest(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` fields are smallest.

    Written as ``min(struct(order, row))`` so Spark combines rows on the map
    side before the shuffle; a key repeated millions of times shrinks to one
    row per map task instead of travelling whole to one reducer.  Ties on
    ``order`` fall back to the row's own columns, so the choice is
    deterministic.
    """
    payload = [c for c in df.columns if c not in key]
    ordered = F.struct(F.struct(*order).alias("o"), F.struct(*payload).alias("p"))
    best = df.groupBy(*key).agg(F.min(ordered).alias("_best"))
    return best.select(*key, *[F.col(f"_best.p.{c}").alias(c) for c in payload]).select(*df.columns)


def keep_lowest_reading(df: DataFrame, key: Sequence[str] = ("w_key",), first: Sequence[Column] = ()) -> DataFrame:
    """One cleaned reading per key: lowest (max, min, precipitation, file name), NULLs last.

    ``first`` puts extra order fields ahead of the readings, such as the
    landing time for first-arrival-wins loads.
    """
    return keep_lowest(df, list(key), [*first, *nulls_last(*MEASURES, "file_name")])


ROWS_PER_ID_PARTITION = 2_000_000  # most rows one numbering task sorts and pins
MIN_ROWS_PER_CORE = 50_000         # below this, spreading over every core does not pay


def id_partitions(spark, rows: int, per_partition: int = ROWS_PER_ID_PARTITION) -> int:
    """Partitions for numbering ``rows`` rows.

    About ``per_partition`` rows each, but every core gets a share once
    there are enough rows, and a small batch stays in one task instead of
    hundreds of near-empty ones.
    """
    cores = spark.sparkContext.defaultParallelism
    by_size = -(-rows // per_partition)
    by_cores = min(cores, -(-rows // MIN_ROWS_PER_CORE))
    return max(1, by_size, by_cores)


MOST_WRITTEN_AT_ONCE = 200         # for up to so many partitions a task writes its rows straight away, without sorting them first


def load_partitions(spark, rows: int) -> int:
    """Partitions for a batch of ``rows`` rows whose repeats are still to be found."""
    return max(min(id_partitions(spark, rows, ROWS_PER_ID_PARTITION // 2), MOST_WRITTEN_AT_ONCE), id_partitions(spark, rows, 2 * ROWS_PER_ID_PARTITION))


def by_station(daily: DataFrame) -> DataFrame:
    """The daily rows with all days of a station in one partition, each of a bounded number of rows.

    Daily rows compress so well that partitions sized by their bytes hold more rows than a task can sort
    or group in memory.
    """
    return daily.repartition(id_partitions(daily.sparkSession, daily.count(), ROWS_PER_ID_PARTITION // 4), "region")


def with_rowid(
    df: DataFrame,
    order_by: Sequence[str],
    start: int | Column = 1,
    column: str = "rowid",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ids ``start, start+1, ...`` in ``order_by`` order, with no gaps.

    A global ``row_number`` would pull every row into one task.  Instead the
    rows are range-partitioned and sorted on ``order_by`` and numbered where
    they lie; see ``number_in_place``.  ``order_by`` must be unique per row.
    ``num_partitions`` defaults to the session's shuffle partitions; callers
    that know the row count pass ``id_partitions(spark, rows)``.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return number_in_place(with_places(df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)), start, column)


def with_places(df: DataFrame) -> DataFrame:
    """The rows kept in compressed files, each with its partition and its place there."""
    return keep(df.withColumns({"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}), "numbered")


def number_in_place(placed: DataFrame, start: int | Column = 1, column: str = "rowid") -> DataFrame:
    """Number rows of ``with_places`` from partition to partition, without moving them.

    Each partition's row count (one small row per partition) gives its
    starting offset, and a row's id is that offset plus its position inside
    the partition.  The rows of a partition must follow each other there.
    """
    # One count per partition, so the window and the broadcast below are
    # bounded by the partition count, not by the data; pinned, so that reading
    # the ids again doesn't count again.
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")).checkpoint(eager=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(column, (start_col + F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long"))
        .drop("_part", "_pos", "_first", "_offset")
    )
