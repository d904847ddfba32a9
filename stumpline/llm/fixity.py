"""Fixity audit of web archives (WARC) by Merkle trees.

Two replicas of an archive should hold the same bytes at the same offsets.
Each replica gets a tree per file: records are hashed, the hashes of the
records that begin in one range of offsets are hashed together, and ranges are
joined ``FANOUT`` at a time until one root is left. Files with equal roots are
equal. Elsewhere the audit goes down only into ranges whose hashes differ, and
ends at the single records that are changed, missing or extra.

Defined results: a page without id, address or content still gets a record,
with an empty field. Repeated pages are repeated records. A file that only
one replica holds is reported record by record. Empty replicas have no
differences. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_table

RECORDS_PER_FILE = 100
RANGE_BYTES = 32 * 1024
FANOUT = 8


def archive_pages(pages: DataFrame, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Pages as WARC records: file, offset, length, page_id and the record's bytes.

    A file holds the pages of one range of ids, in their order.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    number = F.coalesce(F.floor(F.col("page_id") / records_per_file), F.lit(-1))
    records = pages.select(
        "page_id", F.concat(F.lit("pages-"), number.cast("string"), F.lit(".warc")).alias("file"),
        F.concat(head, body, F.lit("\r\n\r\n")).cast("binary").alias("record"))
    order = (Window.partitionBy("file").orderBy("page_id", "record")
             .rowsBetween(Window.unboundedPreceding, -1))
    length = F.octet_length("record").cast("bigint")
    return (records.withColumn("length", length)
            .withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)))
            .select("file", "offset", "length", "page_id", "record"))


def hash_records(records: DataFrame) -> DataFrame:
    """The leaves: place, length and SHA-256 of every record."""
    return records.select("file", "offset", "length", "page_id", F.sha2("record", 256).alias("hash"))


def merkle_tree(leaves: DataFrame, range_bytes: int = RANGE_BYTES,
                fanout: int = FANOUT) -> list[DataFrame]:
    """Nodes (file, node, hash) by level, from ranges of offsets up to one root per file.

    A node's hash covers the places and hashes of its children in order, so a
    record that has moved shows as well as one that has changed.
    """
    entry = F.struct("offset", F.concat_ws(":", F.col("offset").cast("string"),
                                           F.col("length").cast("string"), "hash").alias("text"))
    size = leaves.agg(F.max("offset")).first()[0] or 0
    levels = [work_table(_joined(
        leaves.withColumn("node", F.floor(F.col("offset") / range_bytes)), entry), "ranges")]
    span = range_bytes
    while span <= size:
        span *= fanout
        child = F.struct("node", F.concat_ws(":", F.col("node").cast("string"), "hash").alias("text"))
        parents = levels[-1].withColumn("entry", child).withColumn(
            "node", F.floor(F.col("node") / fanout))
        levels.append(work_table(_joined(parents, F.col("entry")), "ranges"))
    return levels


def _joined(children: DataFrame, entry) -> DataFrame:
    """One node for each file and node number; a node has a bounded number of children."""
    texts = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["text"])
    return children.groupBy("file", "node").agg(F.sha2(F.array_join(texts, ","), 256).alias("hash"))


def _different(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose hash is not the same on both sides, missing ones included."""
    right = right.withColumnRenamed("hash", "other_hash")
    return left.join(right, key, "full").where(~F.col("hash").eqNullSafe(F.col("other_hash")))


def audit(left: DataFrame, right: DataFrame, range_bytes: int = RANGE_BYTES,
          fanout: int = FANOUT) -> DataFrame:
    """Records that differ between two replicas: file, offset, page_id and what is wrong.

    ``left`` is the copy of reference: a record is ``missing`` if only it has
    one at that offset, ``extra`` if only ``right`` does, otherwise ``changed``.
    """
    leaves = [work_table(hash_records(side), "leaves") for side in (left, right)]
    trees = [merkle_tree(side, range_bytes, fanout) for side in leaves]
    depth = max(map(len, trees))
    # A replica with shorter files has fewer levels; its root stands in above.
    trees = [tree + [tree[-1]] * (depth - len(tree)) for tree in trees]
    suspects = _different(trees[0][-1], trees[1][-1], ["file", "node"]).select("file", "node")
    for a, b in zip(trees[0][-2::-1], trees[1][-2::-1]):
        parent = suspects.withColumnRenamed("node", "parent")
        below = [side.withColumn("parent", F.floor(F.col("node") / fanout))
                 .join(parent, ["file", "parent"], "left_semi").drop("parent") for side in (a, b)]
        suspects = work_table(_different(*below, ["file", "node"]).select("file", "node"), "suspects")
    inside = [side.withColumn("node", F.floor(F.col("offset") / range_bytes))
              .join(suspects, ["file", "node"], "left_semi") for side in leaves]
    found = _different(inside[0].select("file", "offset", "page_id", "length", "hash"),
                       inside[1].select("file", "offset", F.col("page_id").alias("other_id"),
                                        F.col("length").alias("other_length"), "hash"),
                       ["file", "offset"])
    status = (F.when(F.col("other_hash").isNull(), "missing").when(F.col("hash").isNull(), "extra")
              .otherwise("changed"))
    return found.select("file", "offset", F.coalesce("page_id", "other_id").alias("page_id"),
                        status.alias("status"), "length", "other_length", "hash", "other_hash")
