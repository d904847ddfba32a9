"""Versioned table sets: write a full new version, then switch to it at once.

Readers always resolve the latest committed version, so they never see a mix
of old and new tables, and a job that fails midway leaves the previous
version current. Nothing is deleted: a commit is the creation of one small
marker file, done through the Hadoop file system API so the same code works
on local disks and on cluster storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"
VERSIONS = "versions"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(hadoop_conf)

    def new_version(self) -> str:
        """A fresh, unused folder name for the next version."""
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{stamp}-{uuid.uuid4().hex[:12]}"

    def version_path(self, version: str) -> str:
        return f"{self.root}/{VERSIONS}/{version}"

    def table_path(self, version: str, dataset: str) -> str:
        return f"{self.version_path(version)}/{dataset}.parquet"

    def commit(self, version: str) -> None:
        """Make ``version`` current by creating its commit marker."""
        seq = f"{time.time_ns():020d}"
        marker = self._Path(f"{self.root}/{COMMITS}/{seq}_{version}")
        self._fs.create(marker, False).close()

    def current(self) -> str | None:
        commits = self._Path(f"{self.root}/{COMMITS}")
        if not self._fs.exists(commits):
            return None
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(commits))
        names = [n for n in names if "_" in n and not n.startswith(".")]
        return names[-1].split("_", 1)[1] if names else None

    def read(self, dataset: str, schema: str | None = None) -> DataFrame:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(self.table_path(version, dataset))

    def current_base(self) -> str | None:
        """Folder of the current version, laid out like a warehouse folder."""
        version = self.current()
        return self.version_path(version) if version else None


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class BatchLog:
    """Exactly-once output of micro-batches without deleting anything.

    Each attempt at a batch writes into a fresh folder; a marker file named
    after the batch id, the attempt and its row counts commits it. A batch
    that is replayed after its marker exists is skipped, and an attempt that
    died before its marker is never read.
    """

    MARKERS = "_batches"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(hadoop_conf)

    def _markers(self) -> list[tuple[int, str, list[int]]]:
        folder = self._Path(f"{self.root}/{self.MARKERS}")
        if not self._fs.exists(folder):
            return []
        out = []
        for status in self._fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith(".") or name.startswith("_"):
                continue
            batch, attempt, *counts = name.split("_")
            out.append((int(batch), attempt, [int(c) for c in counts]))
        return sorted(out)

    def next_batch(self) -> int:
        """The id after the last committed batch (0 for an empty log)."""
        markers = self._markers()
        return markers[-1][0] + 1 if markers else 0

    def committed(self, batch_id: int) -> bool:
        return any(b == batch_id for b, _, _ in self._markers())

    def totals_before(self, batch_id: int, width: int) -> list[int]:
        """Sums of the recorded counts of all committed batches before ``batch_id``."""
        sums = [0] * width
        for b, _, counts in self._markers():
            if b < batch_id:
                sums = [s + c for s, c in zip(sums, counts + [0] * width)]
        return sums

    def new_attempt(self) -> str:
        return uuid.uuid4().hex[:12]

    def attempt_path(self, batch_id: int, attempt: str, dataset: str) -> str:
        return f"{self.root}/{dataset}/batch={batch_id}/attempt={attempt}"

    def commit(self, batch_id: int, attempt: str, counts: list[int] | None = None) -> None:
        name = "_".join([f"{batch_id:020d}", attempt, *[str(int(c)) for c in (counts or [])]])
        self._fs.create(self._Path(f"{self.root}/{self.MARKERS}/{name}"), False).close()

    def committed_paths(self, dataset: str) -> list[str]:
        return [self.attempt_path(b, a, dataset) for b, a, _ in self._markers()]

    def read(self, dataset: str, schema: str) -> DataFrame:
        """Rows of ``dataset`` from every committed batch, with its ``batch`` id.

        All committed attempt folders are read in one scan; the batch id comes
        from the folder name.
        """
        paths = [p for p in self.committed_paths(dataset) if self._fs.exists(self._Path(p))]
        full = f"{schema}, batch BIGINT, attempt STRING"
        if not paths:
            return self.spark.createDataFrame([], full).drop("attempt")
        return (self.spark.read.option("basePath", f"{self.root}/{dataset}").schema(full)
                .parquet(*paths).drop("attempt"))


def read_stream_parquet(spark: SparkSession, path: str, schema, files_per_batch: int = 1
                        ) -> DataFrame:
    """A Parquet dataset read as a stream of files.

    A dataset folder streams as is; a single-file dataset streams from its
    folder, filtered to that one file name.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
