"""Alignment of two tokenizers on the same texts, by merge-path partitioning.

Both tokenizers cut a text into runs of bytes. Where both end a token at the
same byte, a group ends; tokens in one group are linked. Two sorted lists of
token ends are merged for that. Binary searches on the diagonals of the merge
divide it into pieces of equal work that need nothing from each other. Each
piece gives the ends it sees in both lists, and the running number of such ends
joins the groups that cross from one piece into the next.

How well two ids belong together shows in the number of documents that link
them. Each text keeps its linked id pairs once each, with how often they occur,
so hot pairs are reduced before anything is shuffled. The documents' pairs meet
the counts in two joins: the most frequent pairs, at most ``HOT_PAIRS`` of
them, are broadcast, and only rarer ones are shuffled.

Defined results: a NULL or empty text has no tokens, and neither has a text
that one of the tokenizers does not give back byte by byte. Rows with the same
or no ``doc_id`` are documents of their own. Other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_table
from .common import read_table
from .piece_coding import PieceCoder, piece_model
from .pieces import MEMORY_BYTES, ChunkIds, PieceBytes, spread, text_groups

PIECE_ENDS = 1 << 15
HOT_PAIRS = 1_000_000
# Bits of a token id in a pair, and separators in the written form of a group.
ID_BITS = 20
COMMA, BAR, SEMICOLON = range(3)

# One word with the space before it, which the tokenizer never splits before merging.
_WORD = re.compile(" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+")

# A space and characters that the piece tokenizer takes as they are. It puts that space
# before a text by itself, so the rest can be encoded as a text of its own.
_SPACED = re.compile(" [!-~\xc0-\xd6\xd8-\xf6\xf8-\xff]+")

ALIGNED_DDL = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
               "groups string, pairs array<bigint>, times array<bigint>")


def byte_model(path: str | None = None) -> str:
    """The byte-level tokenizer's JSON text, read where the job starts."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        return f.read()


class ByteCoder:
    """A byte-level tokenizer that treats special tokens' names as plain text."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        # Visible Latin-1 characters stand for their bytes, the characters from 256 on for the rest.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in visible]
        value = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.symbols = {b: c for c, b in value.items()}
        pieces = [b""] * tokenizer.get_vocab_size()
        for piece, i in tokenizer.get_vocab().items():
            pieces[i] = bytes(value[c] for c in piece)
        self.bytes = PieceBytes(pieces)

    def chunk_ids(self, chunk: str) -> list[int]:
        if _WORD.fullmatch(chunk):
            symbols = chunk.encode().decode("latin-1").translate(self.symbols)
            return [token.id for token in self.model.tokenize(symbols)]
        return self.tokenizer.encode(chunk, add_special_tokens=False).ids


# ---- merging -------------------------------------------------------------

def merge_cuts(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in both sorted arrays that cut their merge into pieces of about ``size``.

    All diagonals are searched at once. Equal ends never part: the one in
    ``b`` goes to the piece of the one in ``a``.
    """
    total = len(a) + len(b)
    diagonals = np.append(np.arange(0, total, size), total)
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        later = np.zeros(len(low), bool)
        later[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low = np.where(later, middle + 1, low)
        high = np.where(open_ & ~later, middle, high)
    in_b = diagonals - low
    inner = np.flatnonzero((low > 0) & (in_b < len(b)))
    in_b[inner] += a[low[inner] - 1] == b[in_b[inner]]
    return low, in_b


def group_tokens(a: np.ndarray, b: np.ndarray,
                 size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group that each token belongs to, from the tokens' ascending ends."""
    cut_a, cut_b = merge_cuts(a, b, size)
    in_a, in_b, groups = [], [], 0
    for a0, a1, b0, b1 in zip(cut_a, cut_a[1:], cut_b, cut_b[1:]):
        ends_a, ends_b = a[a0:a1], b[b0:b1]
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        in_a.append(groups + np.searchsorted(shared, ends_a))
        in_b.append(groups + np.searchsorted(shared, ends_b))
        groups += len(shared)
    none = [np.zeros(0, np.int64)]
    return np.concatenate(in_a or none), np.concatenate(in_b or none)


def _distinct(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ascending, and how often each occurs."""
    if times is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
    starts = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1])[:len(keys)])
    if times is None:
        return keys[starts], np.diff(np.append(starts, len(keys)))
    return keys[starts], np.add.reduceat(times, starts) if len(starts) else times


def linked_pairs(ids_a: np.ndarray, group_a: np.ndarray, size_a: np.ndarray, ids_b: np.ndarray,
                 group_b: np.ndarray, size_b: np.ndarray,
                 group_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys ``doc << 40 | a << 20 | b`` of the ids linked in each document, and their links.

    Repeats of an id within a group are counted before ids are paired, so a
    long group gives no more rows than it has distinct pairs.
    """
    single = (size_a == 1) & (size_b == 1)
    one_a, one_b = single[group_a], single[group_b]
    doc = group_doc << 2 * ID_BITS
    simple = _distinct(doc[single] | ids_a[one_a].astype(np.int64) << ID_BITS | ids_b[one_b])
    a, n_a = _distinct(group_a[~one_a] << ID_BITS | ids_a[~one_a])
    b, n_b = _distinct(group_b[~one_b] << ID_BITS | ids_b[~one_b])
    group, mask = a >> ID_BITS, (1 << ID_BITS) - 1
    first = np.searchsorted(b >> ID_BITS, group)
    width = np.searchsorted(b >> ID_BITS, group, "right") - first
    other = spread(first, width)
    mixed = _distinct(np.repeat(doc[group] | (a & mask) << ID_BITS, width) | b[other] & mask,
                      np.repeat(n_a, width) * n_b[other])
    return _distinct(*map(np.concatenate, zip(simple, mixed)))


class Aligner:
    """Aligns the tokens of both tokenizers on batches of texts."""

    def __init__(self, models: dict):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = ByteCoder(models["byte"]), PieceCoder(models["piece"])
        self.pieces = SentencePieceProcessor(model_proto=models["piece"])
        self.chunks = ChunkIds(self.a.chunk_ids, self.piece_ids, memory=2 * MEMORY_BYTES)
        n = max(len(self.a.bytes.lengths), len(self.b.bytes.lengths))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(n)]
        self.n_ids = n

    def piece_ids(self, chunk: str) -> list[int]:
        if _SPACED.fullmatch(chunk):
            return self.pieces.encode(chunk[1:])
        return self.b.chunk_ids(chunk)

    def align(self, texts: list[str]) -> pa.RecordBatch:
        spaced = [" " + t if t else "" for t in texts]
        data = "".join(spaced).encode()
        sizes = np.fromiter((len(t.encode()) for t in spaced), np.int64, len(texts))
        tokens = []
        whole = sizes > 0
        for coder, (ids, counts) in zip((self.a, self.b), self.chunks.encode(spaced)):
            lengths = coder.bytes.lengths[ids]
            before = np.concatenate([[0], np.cumsum(lengths)])
            ends = np.cumsum(counts)
            same = before[ends] - before[ends - counts] == sizes
            joined = coder.bytes.join(ids)
            if not (same.all() and joined.tobytes() == data):
                at = np.cumsum(sizes) - sizes
                for i in np.flatnonzero(same):
                    start = before[ends[i] - counts[i]]
                    same[i] = (joined[start:start + sizes[i]].tobytes()
                               == data[at[i]:at[i] + sizes[i]])
            whole &= same
            tokens.append((ids, counts, lengths))
        (ids_a, n_a, ends_a), (ids_b, n_b, ends_b) = [
            (ids[np.repeat(whole, counts)], np.where(whole, counts, 0),
             np.cumsum(lengths[np.repeat(whole, counts)])) for ids, counts, lengths in tokens]

        group_a, group_b = group_tokens(ends_a, ends_b)
        n_groups = int(group_a[-1]) + 1 if len(group_a) else 0
        size_a = np.bincount(group_a, minlength=n_groups)
        size_b = np.bincount(group_b, minlength=n_groups)
        group_doc = np.zeros(n_groups, np.int64)
        group_doc[group_a] = np.repeat(np.arange(len(texts)), n_a)
        per_doc = np.bincount(group_doc, minlength=len(texts))
        links = np.concatenate([[0], np.cumsum(size_a * size_b)])
        group_ends = np.cumsum(per_doc)
        keys, times = linked_pairs(ids_a, group_a, size_a, ids_b, group_b, size_b, group_doc)
        offsets = np.searchsorted(keys >> 2 * ID_BITS, np.arange(len(texts) + 1)).astype(np.int32)
        pair = keys & ((1 << 2 * ID_BITS) - 1)
        return pa.RecordBatch.from_arrays(
            [pa.array(n_a), pa.array(n_b), pa.array(per_doc),
             pa.array(links[group_ends] - links[group_ends - per_doc]),
             pa.array(self.write(ids_a, group_a, size_a, ids_b, group_b, size_b, n_a + n_b)),
             pa.ListArray.from_arrays(offsets, pa.array(pair, pa.int64())),
             pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))],
            names=["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    def write(self, ids_a, group_a, size_a, ids_b, group_b, size_b, counts) -> list[str]:
        """Groups in order, each as its ids in the one and in the other tokenizer."""
        mixed = np.zeros(len(ids_a) + len(ids_b), np.int64)
        last_a, last_b = np.cumsum(size_a), np.cumsum(size_b)
        marks = np.full(len(ids_a), COMMA)
        marks[last_a - 1] = BAR
        mixed[np.arange(len(ids_a)) + (last_b - size_b)[group_a]] = ids_a + marks * self.n_ids
        marks = np.full(len(ids_b), COMMA)
        marks[last_b - 1] = SEMICOLON
        mixed[np.arange(len(ids_b)) + last_a[group_b]] = ids_b + marks * self.n_ids
        parts = list(map(self.written.__getitem__, mixed.tolist()))
        ends = np.cumsum(counts).tolist()
        return ["".join(parts[a:b])[:-1] for a, b in zip([0, *ends], ends)]


def align_tokens(documents: DataFrame, byte_json: str, piece_bytes: bytes) -> DataFrame:
    """Tokens, groups and linked id pairs of each document.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each linked pair of
    ids once, as ``a << 20 | b``, and ``times`` how many links it has.
    """
    sent = documents.sparkSession.sparkContext.broadcast({"byte": byte_json, "piece": piece_bytes})

    def align(batches: Iterator[pa.RecordBatch]):
        shared = sent.value
        if "aligner" not in shared:
            shared["aligner"] = Aligner(shared)
        for batch in batches:
            for group in text_groups(batch):
                found = shared["aligner"].align(pc.fill_null(group.column("text"), "").to_pylist())
                yield pa.RecordBatch.from_arrays([group.column("doc_id"), *found.columns],
                                                 names=["doc_id", *found.schema.names])

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(align, ALIGNED_DDL)


# ---- how often ids are linked ----------------------------------------------

def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair``, the number ``n`` of documents that link it, and whether it is the ``best`` of its a."""
    counts = work_table(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair")
                        .agg(F.count("*").alias("n")), "linked-pairs")
    own = F.shiftright("pair", ID_BITS)
    highest = counts.groupBy(own.alias("a")).agg(F.max("n").alias("highest"))
    return (counts.withColumn("a", own).join(highest, "a")
            .select("pair", "n", (F.col("n") == F.col("highest")).alias("best")))


def hot_limit(counts: DataFrame, most: int = HOT_PAIRS) -> int:
    """The least power of two that at most ``most`` pairs reach with their count."""
    by_power = {r["power"]: r["pairs"] for r in counts.groupBy(
        F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("pairs")).collect()}
    power = max(by_power, default=0) + 1
    total = 0
    while power > 0 and total + by_power.get(power - 1, 0) <= most:
        power -= 1
        total += by_power.get(power, 0)
    return 1 << power


def score_links(aligned: DataFrame, hot_pairs: int = HOT_PAIRS) -> DataFrame:
    """Adds ``n_best``, links whose count is the highest of their a, and ``count_sum`` over links."""
    counts = work_table(count_pairs(aligned), "pair-counts")
    limit = hot_limit(counts, hot_pairs)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    hot = F.broadcast(counts.where(F.col("n") >= limit))
    found = links.join(hot, "pair", "left")
    rare = (found.where("n IS NULL").select("row", "pair", "times")
            .join(counts.where(F.col("n") < limit), "pair"))
    sums = (found.where("n IS NOT NULL").unionByName(rare).groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("n") * F.col("times")).alias("count_sum")))
    return aligned.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])


def run_token_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Token groups of every document, and how well their links agree with the whole corpus."""
    aligned = align_tokens(read_table(spark, base, "documents"), byte_model(), piece_model())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    kept = work_table(aligned.withColumn("groups_sha256", digest).drop("groups")
                      .withColumn("row", F.monotonically_increasing_id()), "aligned")
    return score_links(kept).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best",
                                    "count_sum", "groups_sha256")
