"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "stumpline",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    AQE is on so joins switch to broadcast at run time when one side turns out
    small, skewed shuffle partitions are split, and small partitions coalesce.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and work tables, which all executors must share.

    It comes from ``spark.checkpoint.dir``. Only a session that runs in one
    process may do without the setting; it gets a new temporary folder.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="stumpline-")
    context.setCheckpointDir(configured)
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder for job outputs under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "/" + name


def work_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared work folder and read back.

    This cuts the lineage: a lost executor costs a reread, never a rerun. Later
    plans also know the table's real size and read only the columns they use.
    """
    return passing_table(df, name)[0]


def passing_table(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """A work table, and a function that removes its files once no plan reads them any more."""
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)

    def remove() -> None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), remove


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def arrow_batch_rows(spark: SparkSession, rows: int):
    """Jobs that run inside send Python workers at most this many rows at a time."""
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def arrow_batch_bytes(spark: SparkSession, size: int):
    """Jobs that run inside send Python workers about this many bytes at a time."""
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def freed_shuffles(spark: SparkSession):
    """Jobs planned inside give back the disk of their shuffles as soon as they end.

    For steps that end in a work table. A DataFrame that callers may run twice is
    better planned outside.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
