"""ZIP archives and loose files to member rows: archive, member_pos, member, modified, body.

Spark reads each archive as one binary row (``binaryFile``); a task opens it
with ``zipfile`` and yields its entries in archive order, in small Arrow
batches. What cannot be read is passed on with a reason and stops nothing:
archives that are not complete, and entries that are damaged or not UTF-8.
Text is never repaired. An archive is one in-memory value, so very large
archives should be split upstream; scale comes from many archives.
"""

from __future__ import annotations

import datetime as dt
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import default_partitions
from .store import BatchLog

# Ship this module's functions by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_ROWS = 256

ENTRY_DDL = ("archive STRING, member_pos BIGINT, member STRING, modified TIMESTAMP, body STRING, "
             "reason STRING")
_ARROW_SCHEMA = pa.schema([
    ("archive", pa.string()), ("member_pos", pa.int64()), ("member", pa.string()),
    ("modified", pa.timestamp("us", tz="UTC")), ("body", pa.string()), ("reason", pa.string()),
])


def _entry_time(info: zipfile.ZipInfo, archive_time: dt.datetime) -> dt.datetime:
    """When an entry was written; one without a valid date is as old as its archive."""
    try:
        return dt.datetime(*info.date_time, tzinfo=dt.timezone.utc)
    except ValueError:
        return archive_time


def _entries(path: str, archive_time: dt.datetime, content: bytes) -> Iterator[tuple]:
    """Rows of one archive; an archive that cannot be opened gives one row without position."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, ValueError, struct.error):
        yield path, None, None, archive_time, None, "archive is not a complete ZIP file"
        return
    for pos, info in enumerate(archive.infolist()):
        body, reason = None, None
        try:
            body = archive.read(info).decode("utf-8")
        except UnicodeDecodeError:
            reason = "entry is not UTF-8 text"
        except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, struct.error, ValueError,
                OSError, NotImplementedError, RuntimeError):
            reason = "entry is damaged"
        yield path, pos, info.filename, _entry_time(info, archive_time), body, reason


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            entries = _entries(*(column[row].as_py() for column in batch.columns))
            while part := list(islice(entries, BATCH_ROWS)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(zip(*part), _ARROW_SCHEMA)],
                    schema=_ARROW_SCHEMA)


def archive_entries(files: DataFrame) -> DataFrame:
    """Every entry of the archives in ``files`` (path, modificationTime, content).

    ``reason`` tells why an entry has no body. An unreadable archive is one
    row without ``member_pos``.
    """
    return files.select("path", "modificationTime", "content").mapInArrow(_read_batches, ENTRY_DDL)


def readable_members(entries: DataFrame) -> DataFrame:
    """The entries that were read, as member rows for the load."""
    return entries.where("reason IS NULL").select("archive", "member_pos", "member", "modified", "body")


def archive_files(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """The archives under ``path`` as binary rows."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path))


def read_archives(spark: SparkSession, path: str, glob: str = "*.zip",
                  partitions: int | None = None) -> DataFrame:
    """Members of every ZIP archive under ``path``, spread over ``partitions``."""
    members = readable_members(archive_entries(archive_files(spark, path, glob)))
    return members.repartition(partitions or default_partitions(spark), "archive", "member_pos")


def stage_archives(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Stage the archives in ``files`` under ``root`` and return all entries staged there.

    Later drops are added to earlier ones. An archive is known by its path and
    staged once; a run that fails leaves nothing behind that a reader sees.
    """
    log = BatchLog(spark, root)
    staged = log.read("archives", "path STRING").select("path")
    new = files.join(staged, "path", "left_anti")
    batch, attempt = log.next_batch(), log.new_attempt()
    archive_entries(new).write.parquet(log.attempt_path(batch, attempt, "entries"))
    new.select("path").write.parquet(log.attempt_path(batch, attempt, "archives"))
    log.commit(batch, attempt)
    return log.read("entries", ENTRY_DDL).drop("batch")


def read_loose_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Member rows for loose document files under ``path``, one per file.

    Each file is its own archive entry: ``archive`` is the file's full path
    and ``member_pos`` is 0, so load order is file path order. ``member`` is
    the file name, and files whose name does not end in ``.json`` go to the
    quarantine like any other member. Files are read whole, in parallel, by
    Spark's text source.
    """
    files = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).text(path)
             .select(F.col("_metadata.file_path").alias("archive"),
                     F.col("_metadata.file_name").alias("member"),
                     F.col("_metadata.file_modification_time").alias("modified"),
                     F.col("value").alias("body")))
    return files.select("archive", F.lit(0).cast("bigint").alias("member_pos"), "member",
                        "modified", "body")
