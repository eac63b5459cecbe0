"""Where jobs keep intermediate tables and checkpoints.

Everything lives under the folder the session names in
``spark.checkpoint.dir``, which on a cluster must be shared storage every
executor reaches.  Only a local-mode session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
KEPT: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on first use.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode a temporary folder is used; on a cluster an unset value is an
    error, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "that every executor can reach")
        configured = tempfile.mkdtemp(prefix="skyledger-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root.

    The folder itself is created by whichever writer uses it first.
    """
    return f"{checkpoint_root(spark)}/skyledger/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run a block with one of the session's settings changed."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def one_file_a_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task of a write read a single file, so that it sorts no more rows than the task that wrote the file."""
    return setting(spark, "spark.sql.files.openCostInBytes", spark.conf.get("spark.sql.files.maxPartitionBytes"))


def keep(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the session's shared folder and read back, so that no work is repeated.

    Once they are written, nobody needs the shuffle files behind them any more, so Spark removes
    those at once.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    with setting(spark, CLEAN_UP, "true"):
        df.write.parquet(path)
    kept = spark.read.parquet(path)
    KEPT[kept] = path
    return kept


def forget(kept: DataFrame) -> None:
    """Delete the folder that ``keep`` wrote for exactly this DataFrame, after its last use."""
    path = kept.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(KEPT.pop(kept))
    path.getFileSystem(kept.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def content_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, files and last change of a table's path; differs once the table has grown or was replaced."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(hadoop_path).getModificationTime()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists.

    Asks the path's Hadoop file system directly (one metadata call, however
    many files a table holds).  Sessions without a JVM gateway fall back to
    letting a reader resolve the path.
    """
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is not None:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise
