"""Token ids of a corpus as directly addressable codes.

A token store is a folder with two Parquet datasets. ``segments`` holds runs
of whole documents, in ascending ``doc_id`` order unless told otherwise, each with its ids packed in
one binary value; ``shards`` holds the number of ids before each write task's
output, so every id has a position in the whole corpus.

Packing: an id is split into chunks of eight bits. The first level stores the
lowest chunk of every id and one bit per id that says whether it goes on; the
next level stores the second chunk of those that do, and so on. A directory
with the count of set bits before each block of 512 gives the place of an
id's next chunk in one step, so any single id is read without unpacking others.

Defined results: a NULL or empty text has only the end id. Documents without
``doc_id`` come first; repeated rows are stored once per row. Other columns
are ignored.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .common import read_table

END_ID = 1
SEGMENT_TOKENS = 1 << 16
BLOCK_BITS = 512
# Words a worker remembers with their ids before it starts afresh.
MEMORY_WORDS = 2_000_000

SEGMENTS_DDL = ("shard int, shard_start bigint, n_tokens bigint, doc_ids array<bigint>, "
                "doc_ends array<bigint>, codes binary")


# ---- packing -------------------------------------------------------------

def pack_ids(ids: np.ndarray) -> bytes:
    """Ids as chunk levels, each with its continuation bitmap and rank directory."""
    levels = []
    rest = np.asarray(ids, np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        padded = np.zeros(-(-len(rest) // BLOCK_BITS) * BLOCK_BITS, np.uint32)
        padded[:len(rest)] = more
        counts = padded.reshape(-1, BLOCK_BITS).sum(axis=1, dtype=np.uint32)
        ranks = (np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4")
        levels.append(struct.pack("<I", len(rest)) + ranks.tobytes() + bits.tobytes()
                      + (rest & 0xFF).astype(np.uint8).tobytes())
        rest = rest[more] >> 8
        if not len(rest):
            return struct.pack("<I", len(levels)) + b"".join(levels)


class PackedIds:
    """Read access to packed ids: one by position, or all."""

    def __init__(self, data: bytes):
        self.levels = []
        at = 4
        for _ in range(struct.unpack_from("<I", data)[0]):
            n = struct.unpack_from("<I", data, at)[0]
            at += 4
            blocks, n_bits = -(-n // BLOCK_BITS), -(-n // 8)
            ranks = np.frombuffer(data, "<u4", blocks, at)
            bits = np.frombuffer(data, np.uint8, n_bits, at + 4 * blocks)
            chunks = np.frombuffer(data, np.uint8, n, at + 4 * blocks + n_bits)
            self.levels.append((ranks, bits, chunks))
            at += 4 * blocks + n_bits + n

    def __len__(self) -> int:
        return len(self.levels[0][2])

    def __getitem__(self, position: int) -> int:
        value = 0
        for level, (ranks, bits, chunks) in enumerate(self.levels):
            value |= int(chunks[position]) << (8 * level)
            byte, bit = divmod(position, 8)
            if not bits[byte] >> bit & 1:
                break
            block = position // BLOCK_BITS
            before = bits[block * BLOCK_BITS // 8:byte].tobytes()
            position = (int(ranks[block]) + int.from_bytes(before, "little").bit_count()
                        + (int(bits[byte]) & ((1 << bit) - 1)).bit_count())
        return value

    def all(self) -> np.ndarray:
        values: np.ndarray | None = None
        for _, bits, chunks in reversed(self.levels):
            level = chunks.astype(np.uint32)
            if values is not None:
                more = np.unpackbits(bits, count=len(chunks), bitorder="little").view(bool)
                level[more] |= values << 8
            values = level
        return values


# ---- encoding ------------------------------------------------------------

def _byte_symbols() -> dict[int, str]:
    """The characters that byte-level tokenizers write for bytes, for ``str.translate``.

    Visible Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Encodes texts word by word and remembers the ids of every word met.

    The tokenizer treats white space as a separator only, so the ids of a text
    are those of its words in turn. Words repeat far more often than texts do.
    As a dictionary it holds a number for each word, given out on first sight.
    """

    # Lower-case Latin letters, then ASCII marks: two pieces that need no normalising. An
    # apostrophe may begin a piece of its own, and "<" a special token.
    _PLAIN = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])*)([!-&(-/:;=-@\[-`{-~]*)")
    _SYMBOLS = _byte_symbols()

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.marks: dict[bytes, list[int]] = {}
        self.new: list[list[int]] = []
        self.flat = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def piece_ids(self, piece: bytes) -> list[int]:
        symbols = piece.decode("latin-1")
        if not piece.isascii():
            symbols = symbols.translate(self._SYMBOLS)
        return [token.id for token in self.tokenizer.model.tokenize(symbols)]

    def word_ids(self, word: bytes) -> list[int]:
        plain = self._PLAIN.fullmatch(word)
        if not plain:
            return self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        letters, marks = plain.groups()
        ids = self.piece_ids(letters) if letters else []
        if marks:
            if marks not in self.marks:
                self.marks[marks] = self.piece_ids(marks)
            ids = ids + self.marks[marks]
        return ids

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(self.word_ids(word))
        return number

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has.

        Words are told apart before they are looked up, each different one once.
        """
        if len(self) > MEMORY_WORDS:
            self.forget()
        # A special token's name is case-sensitive, so texts with one stay as they are.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        found = words.flatten().dictionary_encode()
        different = found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.__getitem__, different), np.int64, len(different))
        if self.new:
            lengths = np.fromiter(map(len, self.new), np.int64, len(self.new))
            ends = len(self.flat) + np.cumsum(lengths)
            self.flat = np.concatenate([self.flat, np.fromiter(
                chain.from_iterable(self.new), np.uint32, int(lengths.sum()))])
            self.starts = np.concatenate([self.starts, ends - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.new = []
        places = found.indices.to_numpy()
        lengths = self.lengths[numbers][places]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.flat[np.repeat(self.starts[numbers][places] - (ends - lengths), lengths)
                        + np.arange(total)]
        return ids, np.diff(np.concatenate([[0], ends])[words.offsets.to_numpy()])


def _groups(texts: pa.Array, limit: int = 1 << 22) -> Iterator[slice]:
    """Places of consecutive texts in groups of about ``limit`` bytes."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        end = max(int(np.searchsorted(sizes, before + limit)), start) + 1
        yield slice(start, min(end, len(sizes)))
        start = end


def write_token_store(documents: DataFrame, path: str, tokenizer_json: str,
                      end_id: int = END_ID, order: Column | None = None) -> None:
    """Encode every text and write a token store under ``path``, by id or in the given order."""
    sent = documents.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer_json})

    def encode_batches(batches: Iterator[pa.RecordBatch]):
        # A worker keeps its copy of a broadcast value, so the words that one task
        # has met are known to the next.
        shared = sent.value
        if "encoder" not in shared:
            shared["encoder"] = WordEncoder(shared["tokenizer"])
        encoder = shared["encoder"]
        shard, position = TaskContext.get().partitionId(), 0
        pending: list[np.ndarray] = []
        ids_of: list[int | None] = []
        ends: list[int] = []

        def segment() -> pa.RecordBatch:
            nonlocal position, pending, ids_of, ends
            ids = np.concatenate(pending)
            row = {"shard": [shard], "shard_start": [position], "n_tokens": [len(ids)],
                   "doc_ids": [ids_of], "doc_ends": [np.cumsum(ends)], "codes": [pack_ids(ids)]}
            position += len(ids)
            pending, ids_of, ends = [], [], []
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row.values(), types)], names=list(row))

        for batch in batches:
            texts, doc_ids = batch.column("text"), batch.column("doc_id").to_pylist()
            for group in _groups(texts):
                ids, lengths = encoder.encode(texts[group])
                text_ends = np.cumsum(lengths)
                pending.append(np.insert(ids, text_ends, end_id))
                ids_of += doc_ids[group]
                ends += (lengths + 1).tolist()
                if sum(map(len, pending)) >= SEGMENT_TOKENS:
                    yield segment()
        if pending:
            yield segment()

    spark = documents.sparkSession
    place = F.col("doc_id") if order is None else order
    ordered = (documents.select("doc_id", "text", place.alias("place"))
               .repartitionByRange("place").sortWithinPartitions("place", "text")
               .select("doc_id", "text"))
    segments = ordered.mapInArrow(encode_batches, SEGMENTS_DDL)
    segments.write.option("compression", "zstd").parquet(f"{path}/segments")
    # One row per write task, in the order of the documents.
    totals = (spark.read.schema(SEGMENTS_DDL).parquet(f"{path}/segments")
              .groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens")))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (totals.select("shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))
     .write.parquet(f"{path}/shards"))


# ---- reading -------------------------------------------------------------

def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Segments with ``start``, the number of ids before them in the whole store."""
    segments = spark.read.schema(SEGMENTS_DDL).parquet(f"{path}/segments")
    shards = spark.read.schema("shard int, start bigint").parquet(f"{path}/shards")
    return segments.join(shards, "shard").withColumn(
        "start", F.col("start") + F.col("shard_start"))


def document_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per stored document: its place, length, checksum and, if asked for, its ids."""
    ddl = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>"

    def unpack(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(batch.schema.get_field_index(name))[row]
                ids = PackedIds(get("codes").as_py()).all().astype("<u4")
                ends = np.array(get("doc_ends").as_py(), np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                parts = [ids[a:b] for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(get("doc_ids").as_py(), pa.int64()),
                     pa.array(starts + get("start").as_py()), pa.array(ends - starts),
                     pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                     pa.array([p.astype(np.int32) if with_ids else None for p in parts],
                              pa.list_(pa.int32()))],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    out = read_segments(spark, path).select("start", "doc_ids", "doc_ends", "codes").mapInArrow(
        unpack, ddl)
    return out if with_ids else out.drop("ids")


def tokens_at(spark: SparkSession, path: str, positions: list[int]) -> dict[int, int]:
    """The ids at some positions of the store, each read without unpacking its segment."""
    wanted = F.filter(F.lit(sorted(set(positions))).cast("array<bigint>"),
                      lambda p: (p >= F.col("start")) & (p < F.col("start") + F.col("n_tokens")))
    hits = (read_segments(spark, path).withColumn("wanted", wanted).where(F.size("wanted") > 0)
            .select("start", "wanted", "codes"))

    def pick(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                codes = PackedIds(row["codes"])
                found += [(p, codes[p - row["start"]]) for p in row["wanted"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)],
                names=["position", "id"])

    return {r["position"]: r["id"]
            for r in hits.mapInArrow(pick, "position bigint, id bigint").collect()}


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer's JSON text, read where the job starts and sent to the workers."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        return f.read()


def stored_order(documents: DataFrame) -> Column:
    """The order in which the rows of ``documents`` were written, for a table as it was read.

    Spark reads large files first, so the order of rows in a plan is not that of the
    files. Rows that come from no file keep the order of the plan.
    """
    if not documents.inputFiles():
        return F.monotonically_increasing_id()
    name = F.col("_metadata.file_name")
    # Part numbers are padded to five digits; longer names come after them.
    return F.struct(F.length(name), name, F.col("_metadata.row_index"))


def store_tokens(documents: DataFrame, tokenizer_path: str | None = None,
                 order: Column | None = None) -> DataFrame:
    """Write a new token store in the shared work folder and list its documents from it."""
    spark = documents.sparkSession
    path = scratch_path(spark, f"tokens-{uuid.uuid4().hex[:12]}")
    write_token_store(documents, path, tokenizer_file(tokenizer_path), order=order)
    return document_tokens(spark, path)


def run_token_store(spark: SparkSession, base: str) -> DataFrame:
    return store_tokens(read_table(spark, base, "documents"))
