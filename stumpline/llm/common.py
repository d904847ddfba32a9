"""Helpers shared by the text operators: table access, key filters and word splitting.

Texts reach Python workers as Arrow batches and are handled as UTF-8 bytes:
``bytes.split`` and ``bytes.lower`` touch ASCII only, which is exactly the
word rule the operators state.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTER_BITS = 1 << 24

# Bytes of words: digits, lower-case letters and everything beyond ASCII.
# Capital letters become lower-case, all other bytes a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
                   else 32 for b in range(256))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8 bytes, NULL as empty."""
    values = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
    return [v or b"" for v in values.to_pylist()]


def filter_place(key: Column) -> Column:
    """A key's bit in the filters of :func:`key_filter`."""
    return F.pmod(key, F.lit(FILTER_BITS))


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit set for the place of each key in the one column of ``keys``.

    The filter takes two megabytes whatever the number of keys, so it can go to
    every worker. A clear bit proves that a key is not among them; a set bit
    must be followed by an exact join.
    """
    # Spark's bitmaps count from one, 32768 to a part.
    rows = (keys.select((filter_place(F.col(keys.columns[0])) + 1).alias("place"))
            .groupBy(F.bitmap_bucket_number("place").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
            .where("part IS NOT NULL").collect())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:
        bits[(row["part"] - 1) * 4096:][:4096] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return bits


def rows_by_filter(rows: DataFrame, key: str, keys: DataFrame, among: bool) -> DataFrame:
    """Rows whose key may be in the one column of ``keys`` (``among``), or surely is not.

    A NULL key never is. The places of ``keys`` form at most 2^18 masks of 64 bits,
    whatever their number, so the masks can always be broadcast and no row leaves
    the JVM. Rows that may be among the keys must still meet an exact join.
    """
    masks = (keys.select(filter_place(F.col(keys.columns[0])).alias("place"))
             .where("place IS NOT NULL").groupBy(F.shiftright("place", 6).alias("part"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("mask")))
    place = filter_place(rows[key])
    found = F.coalesce(F.getbit(masks["mask"], place.bitwiseAND(F.lit(63)).cast("int")) == 1,
                       F.lit(False))
    return (rows.join(F.broadcast(masks), F.shiftright(place, 6) == masks["part"], "left")
            .where(found == F.lit(among)).drop(masks["part"], masks["mask"]))


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
