"""Benchmark decontamination: find test passages inside training documents.

Questions and answers are cut into windows of consecutive words, and one
Aho-Corasick automaton holds all windows. Each document is normalised and
scanned once, whatever the number of windows; hits are kept as word ranges
and mapped back to character offsets of the original text.

The automaton is sent to the workers as item texts of at most ``block_bytes``
per block. A larger benchmark is scanned in several blocks, one after the
other, so no worker ever holds more than one block's automaton.

Defined results: a NULL text, in a document or an item, has no words and no
hits. Repeated items count once per ``item_id``; an item without id marks
words but is not listed. Repeated documents each get their own row. Other
columns of the input are ignored by :func:`find_passages` and kept as they
are by :func:`drop_contaminated`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD_BYTES, read_table, text_bytes

WINDOW_WORDS = 10
BLOCK_BYTES = 512 * 1024

_RANGES = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
_RANGES_DDL = "array<struct<first:bigint,last:bigint>>"
# A word in the original text, code points instead of bytes.
_ORIGINAL_WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")


def item_windows(text: bytes, window: int) -> Iterator[list[bytes]]:
    """Each run of ``window`` words; a shorter item with words is one window."""
    words = text.translate(WORD_BYTES).split()
    if words:
        for i in range(max(1, len(words) - window + 1)):
            yield words[i:i + window]


def build_automaton(items: list[tuple[int | None, bytes]], window: int) -> ahocorasick.Automaton:
    """The automaton over all windows; each carries its length and the items that have it.

    Windows start and end in a space, so they match whole words only.
    """
    owners: dict[str, tuple[int, set]] = {}
    for item_id, text in items:
        for words in item_windows(text, window):
            key = b" ".join([b"", *words, b""]).decode("latin-1")
            owners.setdefault(key, (len(words), set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for key, value in owners.items():
        automaton.add_word(key, value)
    if owners:
        automaton.make_automaton()
    return automaton


def scan(automaton: ahocorasick.Automaton, text: bytes) -> tuple[int, list[tuple[int, int]], set]:
    """Number of words, merged word ranges inside a window (both ends included), items found."""
    words = text.translate(WORD_BYTES).split()
    if not words or not len(automaton):
        return len(words), [], set()
    line = b" ".join([b"", *words, b""])
    found = list(automaton.iter(line.decode("latin-1")))
    if not found:
        return len(words), [], set()
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    last = np.searchsorted(spaces, [end for end, _ in found]) - 1
    ranges = [(int(end) - length + 1, int(end)) for end, (_, (length, _)) in zip(last, found)]
    return len(words), merge_ranges(ranges), set().union(*(ids for _, (_, ids) in found))


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or adjoining ranges joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def original_offsets(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets (end exclusive) of word ranges in the text as it was written."""
    if not ranges:
        return []
    words = [m.span() for m in _ORIGINAL_WORD.finditer(text)]
    return [(words[first][0], words[last][1]) for first, last in ranges]


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> list[list[tuple]]:
    """The items in blocks of about ``block_bytes`` of text; usually there is one."""
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where(
        F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    if blocks == 1:
        return [[tuple(r) for r in items.collect()]]
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    return [[tuple(r) for r in items.where(block == b).collect()] for b in range(blocks)]


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: ``n_words``, ``n_hit``, the ``item_ids`` found and the hit ``passages``.

    ``passages`` are character offsets in the original text, end exclusive.
    """
    blocks = benchmark_blocks(benchmark, block_bytes)
    out = documents.select("doc_id", "text").withColumns({
        "n_words": F.lit(0).cast("bigint"), "hits": F.array().cast(_RANGES_DDL),
        "item_ids": F.array().cast("array<bigint>"), "passages": F.array().cast(_RANGES_DDL)})
    schema = out.schema
    for number, items in enumerate(blocks):
        is_last = number == len(blocks) - 1

        def scan_batches(batches: Iterator[pa.RecordBatch], items=items, is_last=is_last):
            automaton = build_automaton(items, window)
            for batch in batches:
                rows = []
                earlier = zip(batch.column("hits").to_pylist(), batch.column("item_ids").to_pylist())
                for text, (hits, ids) in zip(text_bytes(batch), earlier):
                    n, ranges, found = scan(automaton, text)
                    ranges = merge_ranges(ranges + [(h["first"], h["last"]) for h in hits])
                    offsets = original_offsets(text.decode(), ranges) if is_last else []
                    rows.append((n, ranges, sorted({*ids, *found} - {None}), offsets))
                as_ranges = lambda k: pa.array([[{"first": a, "last": b} for a, b in r[k]]
                                                for r in rows], _RANGES)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"),
                     pa.nulls(len(rows), pa.string()) if is_last else batch.column("text"),
                     pa.array([r[0] for r in rows], pa.int64()), as_ranges(1),
                     pa.array([r[2] for r in rows], pa.list_(pa.int64())), as_ranges(3)],
                    names=schema.names)

        out = out.mapInArrow(scan_batches, schema)
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"),
                        lambda total, r: total + r["last"] - r["first"] + 1)
    return out.select("doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "passages")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents without any benchmark passage, all columns kept, in one scan per block."""
    for items in benchmark_blocks(benchmark, block_bytes):

        def keep_clean(batches: Iterator[pa.RecordBatch], items=items):
            automaton = build_automaton(items, window)
            for batch in batches:
                clean = [not scan(automaton, text)[1] for text in text_bytes(batch)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        documents = documents.mapInArrow(keep_clean, documents.schema)
    return documents


def run_benchmark_hits(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    found = find_passages(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "passages")
