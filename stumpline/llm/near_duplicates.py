"""Near-duplicate documents by HyperMinHash.

A document is the set of its five-word shingles. Its sketch has 128 buckets;
each keeps the smallest hash that falls into it, as a count of leading zeros
and ten mantissa bits, sixteen bits in all. Sketches find candidates, full
sets decide:

1. Documents with equal sets form a class, and only one member goes on.
2. The registers are cut into bands; classes that agree in a whole band share
   a bucket. An empty register borrows that of another bucket, chosen by a
   fixed order, so short texts band as reliably as long ones.
3. In a bucket of up to ``SMALL_BUCKET`` classes all are compared. In a larger
   one every class is compared with a few hubs, the classes that share the
   most buckets with others: near copies of one text all resemble the least
   altered copy more than each other. The number of comparisons grows with the
   size of a group, not with its square.
4. A Jaccard estimate, corrected for registers that agree by chance, drops
   pairs far below the threshold; the rest are confirmed on their full sets.
5. Two classes in a large bucket may resemble each other and none of its hubs.
   Where the links so far leave a large bucket in several components, its
   classes are compared by their rarest shingles: sets this similar must share
   one of those. Only pairs from different components are looked at.
6. Linked documents form components; the smallest id of each is kept.

Defined results: words are split at ASCII white space and lower-cased in ASCII.
A text of fewer than five words is one shingle; a NULL or empty text has an
empty set and is linked with nothing. Rows that share a ``doc_id`` are one
document with the sets of each. A document without id is its own component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import work_table
from .common import free_name, read_table, rows_by_filter, text_bytes

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 85
REGISTERS = 128
MANTISSA_BITS = 10
BAND_ROWS = 5
BANDS = REGISTERS // BAND_ROWS
SMALL_BUCKET = 12
HUBS = 4
# Standard errors that an estimate may lie below the threshold and still be checked.
MARGIN = 6.0
# Places in which shingles are counted to tell the rare ones.
COUNT_BITS = 22

_VALUE_BITS = 57                       # of a 64-bit hash, seven choose the bucket
_EMPTY = 0xFFFF
_rng = np.random.default_rng(85)
_WORD_FACTORS = _rng.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BUCKET_EDGES = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(_VALUE_BITS)
# For each register, the order in which it looks for a full one, itself first.
_LENDERS = np.array([[r, *_rng.permutation(np.delete(np.arange(REGISTERS), r))]
                     for r in range(REGISTERS)])
_BAND_REGISTERS = _rng.permutation(REGISTERS)[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
_BAND_FACTORS = _rng.integers(1, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def _spread(h: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values (the finaliser of MurmurHash3)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), len(words))], np.uint64)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w) for w in words], np.uint64)
    n = len(words) - SHINGLE_WORDS + 1
    return np.unique(_spread(sum(hashes[i:n + i] * f for i, f in enumerate(_WORD_FACTORS))))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty sorted set: leading zeros and mantissa of each bucket's minimum."""
    first = np.searchsorted(shingles, _BUCKET_EDGES)
    full = np.append(first[1:], len(shingles)) > first
    smallest = shingles[np.minimum(first, len(shingles) - 1)] & np.uint64((1 << _VALUE_BITS) - 1)
    mantissa, exponent = np.frexp(smallest.astype(float))
    zeros = np.minimum(_VALUE_BITS - exponent, 62).astype(np.uint16)
    packed = (zeros << MANTISSA_BITS) | ((np.maximum(mantissa, 0.5) - 0.5)
                                         * (2 << MANTISSA_BITS)).astype(np.uint16)
    return np.where(full, packed, _EMPTY).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, from registers with empty ones filled in."""
    full = sketch != _EMPTY
    filled = sketch[_LENDERS[np.arange(REGISTERS), full[_LENDERS].argmax(axis=1)]]
    mixed = (_spread(filled[_BAND_REGISTERS].astype(np.uint64) + np.uint64(1))
             * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return _spread(mixed + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def estimate_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Upper bounds of the Jaccard similarity for rows of sketches.

    Registers with one of 2^10 mantissas and equal leading zeros (chance one in
    three) agree by accident about once in 3 * 2^10; that share is taken off.
    """
    used = (left != _EMPTY) | (right != _EMPTY)
    n = np.maximum(used.sum(axis=1), 1)
    chance = 1 / (3 << MANTISSA_BITS)
    agree = ((left == right) & used).sum(axis=1) / n
    estimate = (agree - chance) / (1 - chance)
    wanted = THRESHOLD_PERCENT / 100
    return estimate + MARGIN * np.sqrt(wanted * (1 - wanted) / n)


def sketch_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the set, and the sketch with its band keys."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            sets = [shingle_set(t) for t in text_bytes(batch)]
            sketches = [registers(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                          pa.binary()),
                 pa.array([None if r is None else r.tobytes() for r in sketches], pa.binary())],
                names=["doc_id", "n_shingles", "fingerprint", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, fingerprint binary, sketch binary")


def _banded(classes: DataFrame) -> DataFrame:
    """One row per class and band."""

    def band_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            keys = [band_keys(np.frombuffer(s, np.uint16)) for s in batch.column("sketch").to_pylist()]
            ids = np.repeat(batch.column("id").to_numpy(zero_copy_only=False), BANDS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()),
                 pa.array(np.concatenate(keys) if keys else [], pa.int64())], names=["id", "bucket"])

    return classes.select("id", "sketch").mapInArrow(band_batches, "id bigint, bucket bigint")


def shared_buckets(classes: DataFrame) -> DataFrame:
    """The buckets with several classes: a row per class, with the number of members."""
    banded = _banded(classes)
    sizes = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return work_table(banded.join(sizes, "bucket"), "buckets")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs of classes to compare: everyone with the hubs of each bucket they share."""
    rank = shared.groupBy("id").agg(F.sum(F.log("members")).alias("rank"))
    ranked = shared.where(F.col("members") > SMALL_BUCKET).join(rank, "id")
    # The most connected class of each of a few lots; a maximum combines before the shuffle.
    hubs = (ranked.groupBy("bucket", F.pmod(F.xxhash64("id"), F.lit(HUBS)).alias("lot"))
            .agg(F.max(F.struct("rank", -F.col("id"))).alias("best"))
            .select("bucket", (-F.col("best.col2")).alias("hub")))
    everyone = shared.where(F.col("members") <= SMALL_BUCKET).select(
        "bucket", F.col("id").alias("hub"))
    pairs = shared.join(hubs.unionByName(everyone), "bucket").where("id != hub")
    return pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _attach(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``pairs`` with the value of both sides, as ``left`` and ``right``."""
    a = values.select(F.col("id").alias("a"), F.col(column).alias("left"))
    b = values.select(F.col("id").alias("b"), F.col(column).alias("right"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "left", "right")


def _filter_pairs(pairs: DataFrame, keep) -> DataFrame:
    """The (a, b) of ``pairs`` for which ``keep(left, right)``, lists of bytes, is true."""

    def filter_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                mask = keep(part.column("left").to_pylist(), part.column("right").to_pylist())
                yield part.select(["a", "b"]).filter(pa.array(mask, pa.bool_()))

    return pairs.mapInArrow(filter_batches, "a bigint, b bigint")


def _similar_sketches(left: list[bytes], right: list[bytes]) -> np.ndarray:
    rows = [np.frombuffer(b"".join(side), np.uint16).reshape(-1, REGISTERS) for side in (left, right)]
    return estimate_bound(*rows) >= THRESHOLD_PERCENT / 100


def _similar_sets(left: list[bytes], right: list[bytes]) -> list[bool]:
    out = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        both = np.concatenate([a, b])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        out.append(100 * shared >= THRESHOLD_PERCENT * (len(both) - shared))
    return out


def full_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle sets of the documents in ``ids``."""

    def set_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            texts = text_bytes(batch)
            for start in range(0, len(texts), 500):
                sets = [shingle_set(t).tobytes() for t in texts[start:start + 500]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, 500), pa.array(sets, pa.binary())],
                    names=["id", "shingles"])

    texts = documents.select(F.col("doc_id").alias("id"), "text")
    # The filter drops most texts where they are read, so few sets reach the join.
    likely = rows_by_filter(texts, "id", ids, among=True)
    return likely.mapInArrow(set_batches, "id bigint, shingles binary").join(ids, "id", "left_semi")


def split_members(shared: DataFrame, components: DataFrame) -> DataFrame:
    """Classes (id, component) of the large buckets that lie in several components."""
    members = (shared.where(F.col("members") > SMALL_BUCKET).join(components, "id", "left")
               .select("bucket", "id", F.coalesce("label", "id").alias("component")))
    split = (members.groupBy("bucket").agg(F.min("component").alias("low"),
                                           F.max("component").alias("high"))
             .where("low != high"))
    return members.join(split, "bucket", "left_semi").select("id", "component").distinct()


def shingle_levels(sets: DataFrame) -> np.ndarray:
    """About how common shingles are: the binary logarithm of the count in each place."""

    def count_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)
            places, times = np.unique(held >> np.uint64(64 - COUNT_BITS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), pa.array(times)],
                                             names=["place", "times"])

    counted = (sets.select("shingles").mapInArrow(count_batches, "place int, times bigint")
               .groupBy("place").agg(F.floor(F.log2(F.sum("times"))).cast("tinyint").alias("level"))
               .where("level > 0").toArrow())
    levels = np.zeros(1 << COUNT_BITS, np.uint8)
    levels[counted["place"].to_numpy()] = counted["level"].to_numpy()
    return levels


def rare_shingles(sets: DataFrame) -> DataFrame:
    """The rarest shingles of each set, so many that similar sets have one in common.

    All sets use one order, rare shingles first. ``size`` is that of the set and
    ``after`` the number of its shingles from this one on.
    """
    sent = sets.sparkSession.sparkContext.broadcast(shingle_levels(sets))

    def rare_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for key, component, held in zip(*(batch.column(c).to_pylist()
                                              for c in ("id", "component", "shingles"))):
                held = np.frombuffer(held, np.uint64)
                # A similar set has at least the threshold's share of this one.
                n = len(held) * (100 - THRESHOLD_PERCENT) // 100 + 1
                order = np.argsort(sent.value[held >> np.uint64(64 - COUNT_BITS)], kind="stable")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held[order[:n]].view(np.int64)), pa.array(np.full(n, key)),
                     pa.array(np.full(n, component)), pa.array(np.full(n, len(held))),
                     pa.array(len(held) - np.arange(n))],
                    names=["shingle", "id", "component", "size", "after"])

    return sets.select("id", "component", "shingles").mapInArrow(
        rare_batches, "shingle bigint, id bigint, component bigint, size bigint, after bigint")


def pairs_across(sets: DataFrame) -> DataFrame:
    """All pairs of ``sets`` from different components that can reach the threshold."""
    rare = work_table(rare_shingles(sets), "rare")
    # One side leaves out the shingle's most frequent component, so a large component is
    # never paired with itself.
    main = (rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("most"),
                                    F.count(F.lit(1)).alias("components"))
            .where("components > 1").select("shingle", F.col("most.component").alias("main")))
    others = rare.join(main, "shingle").where("component != main").drop("main")
    left, right = others.alias("l"), rare.alias("r")
    # The first shingle two sets share leaves them no more in common than follows it.
    reach = (F.least("l.after", "r.after") * (100 + THRESHOLD_PERCENT)
             >= (F.col("l.size") + F.col("r.size")) * THRESHOLD_PERCENT)

    def meeting(small: str, large: str) -> DataFrame:
        # No larger set can be similar to one whose shared shingles start later than this.
        # It keeps the text that many pages have in common, but not enough of, out of the join.
        early = (F.col(f"{small}.after") * (100 + THRESHOLD_PERCENT)
                 >= F.col(f"{small}.size") * (2 * THRESHOLD_PERCENT))
        return left.join(right, (F.col("l.shingle") == F.col("r.shingle"))
                         & (F.col("l.component") != F.col("r.component")) & reach & early
                         & (F.col(f"{small}.size") <= F.col(f"{large}.size")))

    pairs = meeting("l", "r").union(meeting("r", "l"))
    return pairs.select(F.least("l.id", "r.id").alias("a"),
                        F.greatest("l.id", "r.id").alias("b")).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per document: its number of shingles, its component's smallest id, and whether it is kept."""
    sketches = work_table(sketch_documents(documents), "sketches")
    known = sketches.where("sketch IS NOT NULL AND doc_id IS NOT NULL")
    # The first document of each class of equal sets stands for it.
    classes = work_table(known.groupBy("fingerprint", "sketch").agg(F.min("doc_id").alias("id")),
                         "classes")
    shared = shared_buckets(classes)
    likely = work_table(_filter_pairs(_attach(candidate_pairs(shared), classes, "sketch"),
                                      _similar_sketches), "likely")
    involved = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = work_table(full_sets(documents, involved), "sets")
    links = work_table(_filter_pairs(_attach(likely, sets, "shingles"), _similar_sets), "links")
    components = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    split = work_table(split_members(shared, components), "split")
    sets = work_table(full_sets(documents, split.select("id")).join(split, "id"), "sets")
    likely = _filter_pairs(_attach(pairs_across(sets), classes, "sketch"), _similar_sketches)
    missed = _filter_pairs(_attach(likely, sets, "shingles"), _similar_sets)
    components = connected_components(
        components.select(F.col("id").alias("src"), F.col("label").alias("dst")).union(missed))
    found = (classes.join(components, "id", "left")
             .select("fingerprint", F.coalesce("label", "id").alias("component")))
    return (sketches.join(found, "fingerprint", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest id; all columns are kept.

    A document without id is known by its text and gives way to copies with id. Of
    rows with the same id and text any one stays; different texts under one id all do.
    """
    key = free_name(documents, "_key")
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    keyed = documents.withColumn(key, F.coalesce(
        F.col("doc_id"), F.when(F.length("text") > 0, by_text)))
    found = work_table(near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text")), "found")
    repeats = found.where("doc_id != component_id").select(F.col("doc_id").alias("repeat"))
    shared = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    listed = work_table(repeats.union(shared.select("doc_id")).distinct(), "listed")
    doubtful = rows_by_filter(keyed, key, listed, among=True)
    single = (doubtful.join(repeats, doubtful[key] == repeats["repeat"], "left_anti")
              .dropDuplicates([key, "text"]))
    return rows_by_filter(keyed, key, listed, among=False).union(single).drop(key)


def run_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return near_duplicates(read_table(spark, base, "documents")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
