"""A SparkSession configured the way skyledger's jobs expect.

* UTC session time zone, so day boundaries of timestamps do not move;
* adaptive execution: runtime coalescing of small shuffle partitions,
  broadcast joins chosen only after a side is measured small, and
  splitting of skewed join partitions;
* shuffle partitions sized from the expected shuffle volume, so each
  reducer handles roughly ``target_partition_mb`` and spills rarely;
* checkpoint files removed once the DataFrames pinned by them are gone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def shuffle_partitions_for(shuffle_bytes: int, target_partition_mb: int = 256, minimum: int = 8) -> int:
    """Partitions that give each reducer about ``target_partition_mb`` of shuffle data."""
    return max(minimum, -(-shuffle_bytes // (target_partition_mb * 1024 * 1024)))


def build_session(app_name: str = "skyledger", master: str | None = None,
                  shuffle_bytes: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``shuffle_bytes`` is the expected size of the largest shuffle (about the
    cleaned batch size); ``checkpoint_dir`` must be shared storage on a
    cluster and is only applied when the session does not name one already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.files.maxPartitionBytes", str(256 * 1024 * 1024))
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if shuffle_bytes:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions_for(shuffle_bytes)))
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir() \
            and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
