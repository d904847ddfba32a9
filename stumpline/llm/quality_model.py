"""Quality classifier: a Kneser-Ney language model of trusted text scores every document.

The model is an interpolated word n-gram model with modified Kneser-Ney
discounts (one each for n-grams seen once, twice, and more often). Its counts
grow with the trusted text, so the model is a distributed table that no worker
ever holds whole.

A document's log probability is a plain sum over its n-grams. An n-gram that
the model knows adds what it changes against the next shorter one, and once
more, as a context, what it leaves to words not seen after it; an unknown
n-gram adds nothing. So scoring is a join of n-grams with weights and a sum by
document. To keep that join small, n-grams travel packed: each batch of
documents sends one row to each shard of the model, four bytes an n-gram.
Within a shard the model comes first and the batches stream past it. A
document sends each of its n-grams once, with a count, so not even a word that
is everywhere makes one shard much larger than the others.

Counting, weighing and scoring each take the n-grams in a few parts, one after
the other, and give back the disk of a part's shuffle before the next begins.
The counts of a part go as soon as its weights are stored. Workers get packed
n-grams a few megabytes at a time.

A document's perplexity is judged against its own language: the limit is a
quantile of the perplexities of trusted documents in that language, with some
slack. A model knows its own text too well, so a fifth of the trusted documents
is left out of the counts and sets the limits, at least one in each language.
Only languages without trusted text use the limit over all.

Words are split at ASCII white space and lower-cased in ASCII. N-grams are
known by hashes: an unknown one is mistaken for a known one about once in 8,000.

Defined results: a text without words, NULL included, has no perplexity and is
not kept. Without trusted text to count or to set a limit nothing can be judged
and every other document is kept. Documents without language form a group of their own.
Repeated rows each get their own result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import arrow_batch_bytes, freed_shuffles, passing_table, work_table
from .common import read_table, rows_by_filter, text_bytes

ORDER = 2
QUANTILE = 0.95
SLACK = 1.5
MIN_SHARDS = 18
SHARD_NGRAMS = 1 << 19
BATCH_BYTES = 1 << 23
# What a worker receives at a time, of texts or packed n-grams.
RECEIVED_BYTES = 1 << 21
# Texts whose words are hashed together; more take more of a worker's memory.
GROUP_TEXTS = 1000
# N-grams are handled in so many parts, to hold only one part's shuffle on disk at a time.
PARTS = 3

_START, _END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_FACTOR = np.uint64(0xFF51AFD7ED558CCD)
_REQUESTS_DDL = "shard int, part int, docs binary, codes binary, amounts binary"


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """The hashes of each text's words in turn; each different word is hashed once."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = pc.ascii_split_whitespace(texts)
    found = words.flatten().dictionary_encode()
    different = found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, different), np.uint64, len(different))
    hashes = hashes[found.indices.to_numpy()]
    places = words.offsets.to_numpy().tolist()
    # Splitting an empty text gives one empty word.
    return [hashes[a:b] if size else hashes[:0] for a, b, size in zip(
        places, places[1:], pc.binary_length(texts).to_pylist())]


def ngram_hashes(known: np.ndarray, order: int = ORDER) -> list[np.ndarray]:
    """For each length up to ``order``, the hash of the n-gram that ends at each word.

    ``known`` has the hashes of a text's words. Start marks stand before them (the last
    of them is the first place) and an end mark after them. Without words there are no places.
    """
    if not len(known):
        return [np.zeros(0, np.uint64)] * order
    padded = np.concatenate([np.full(order, _START), known, [_END]])
    size = len(known) + 2
    hashes = [padded[order - 1:]]
    for n in range(2, order + 1):
        hashes.append(_longer(hashes[-1], padded[order - n:][:size], n))
    return hashes


def _longer(hashes: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
    """The hashes of n-grams of length ``n`` from those without their first words."""
    return (hashes ^ (hashes >> np.uint64(29))) * _FACTOR + words * np.uint64(2 * n + 1)


def _by_hash(rows: DataFrame, words: list[str], weight: Column) -> DataFrame:
    """(ngram, weight) of rows with the hashes of an n-gram's words, the last word first."""
    rows = rows.select(*words, weight.alias("weight"))
    if len(words) == 1:
        return rows.toDF("ngram", "weight")

    def hash_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            hashes, *earlier = [c.to_numpy().view(np.uint64) for c in batch.columns[:-1]]
            for n, column in enumerate(earlier, 2):
                hashes = _longer(hashes, column, n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.columns[-1]], names=["ngram", "weight"])

    return rows.mapInArrow(hash_batches, "ngram bigint, weight double")


def _words(order: int) -> list[str]:
    return [f"w{n}" for n in range(order)]


# ---- training ------------------------------------------------------------

def count_ngrams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """How often each n-gram of the full order occurs in all of ``texts``.

    ``w0`` is the hash of its last word, ``w1`` that of the word before, and so on.
    """
    names = _words(order)

    def count_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP_TEXTS):
                texts = batch.column("text")[start:start + GROUP_TEXTS]
                ngrams, words = [], []
                for known in word_hashes(texts):
                    hashes = ngram_hashes(known, order)
                    ngrams.append(hashes[-1][1:])
                    # Each text's first n-gram reaches back to its start marks.
                    words.append(np.concatenate([np.full(order - 1, _START), hashes[0][1:]]))
                _, first, times = np.unique(np.concatenate(ngrams), return_index=True,
                                            return_counts=True)
                # Every text before an n-gram's own, and its own, has added start marks.
                text = np.repeat(np.arange(len(ngrams)), [len(n) for n in ngrams])[first]
                last = first + (text + 1) * (order - 1)
                words = np.concatenate(words).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(words[last - n]) for n in range(order)], pa.array(times)],
                    names=[*names, "times"])

    ddl = ", ".join(f"{name} bigint" for name in [*names, "times"])
    return (texts.select("text").mapInArrow(count_batches, ddl)
            .groupBy(*names).agg(F.sum("times").alias("times")))


def _discounts(counts: DataFrame) -> list[float]:
    """The discounts of n-grams seen once, twice and more often, from the counts of counts."""
    row = counts.agg(*[F.count_if(F.col("times") == k) for k in (1, 2, 3, 4)]).first()
    n = [max(v, 1) for v in row]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.05) for k in (1, 2, 3)]


def kneser_ney(counts: DataFrame, order: int = ORDER) -> tuple[DataFrame, float] | None:
    """The weight of every known n-gram as (ngram, weight), and the log probability of an
    unknown word; None without any counts.

    Orders below the highest count in how many different contexts an n-gram was
    seen instead of how often.
    """
    words = _words(order)
    # A part has all n-grams of its contexts.
    part = F.pmod(F.xxhash64(*(words[1:] or words)), F.lit(PARTS))
    counted, removals = zip(*[passing_table(counts.where(part == k), "ngrams") for k in range(PARTS)])
    parts = {order: list(counted)}
    for n in range(order - 1, 0, -1):
        shorter = reduce(DataFrame.union, parts[n + 1]).groupBy(*words[:n])
        parts[n] = [work_table(shorter.agg(F.count(F.lit(1)).alias("times")), "ngrams")]

    def taken(discounts: list[float]) -> Column:
        return F.get(F.array(*map(F.lit, discounts)), F.least("times", F.lit(3)).cast("int") - 1)

    shares = taken(_discounts(parts[1][0]))
    n_words, total, rest = parts[1][0].agg(
        F.count(F.lit(1)), F.sum("times"), F.sum(shares)).first()
    if not n_words:
        return None
    unknown = rest / total / (n_words + 1)
    shorter = parts[1][0].select("w0", ((F.col("times") - shares) / total + unknown).alias("p"))
    weights = [shorter.select(F.col("w0").alias("ngram"), F.log(F.col("p") / unknown).alias("weight"))]
    known: list[DataFrame] = []
    for n in range(2, order + 1):
        shares = taken(_discounts(reduce(DataFrame.union, parts[n])))
        p = (F.col("times") - shares) / F.col("total") + F.col("rest") * F.col("p")
        levels = []
        for table in parts[n]:
            contexts = table.groupBy(*words[1:n]).agg(
                F.sum("times").alias("total"), (F.sum(shares) / F.sum("times")).alias("rest"))
            levels.append(table.join(contexts, words[1:n]).join(shorter, words[:n - 1]).select(
                *words[:n], p.alias("p"), (F.col("rest") * F.col("p")).alias("backed_off")))
            weights.append(_by_hash(contexts, words[1:n], F.log("rest")))
        known = [_by_hash(level, words[:n], F.log(F.col("p") / F.col("backed_off")))
                 for level in levels]
        if n < order:
            weights += known
            shorter = reduce(DataFrame.union, levels).select(*words[:n], "p")
    # Shorter n-grams are contexts too and have two weights, those of the full order have one.
    both = reduce(DataFrame.union, weights).groupBy("ngram").agg(F.sum("weight").alias("weight"))
    narrow = F.col("weight").cast("float").alias("weight")
    model = [work_table(both.select("ngram", narrow), "model")]
    for level, remove in zip(known, removals):
        model.append(work_table(level.select("ngram", narrow), "model"))
        remove()
    return reduce(DataFrame.union, model), float(np.log(unknown))


def train(documents: DataFrame, trusted: DataFrame) -> tuple[DataFrame, float] | None:
    """The model of the documents whose ids are in ``trusted``; None if they have no text."""
    likely = rows_by_filter(documents.select("doc_id", "text"), "doc_id", trusted, among=True)
    return kneser_ney(count_ngrams(likely.join(trusted, "doc_id", "left_semi")))


# ---- scoring -------------------------------------------------------------

def _packed(keys: np.ndarray, hashes: np.ndarray, amounts: np.ndarray, part: int,
            shards: int) -> pa.RecordBatch:
    """One row per shard that has any; ``hashes`` must be grouped by key. Places in a shard are 32 bits."""
    shard = (hashes % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    present, cuts = np.unique(shard[order], return_index=True)
    cuts = [*cuts, len(order)]
    columns = [keys[order], (hashes[order] >> np.uint64(32)).astype(np.uint32), amounts[order]]
    rows = [[c[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for c in columns]
    return pa.RecordBatch.from_arrays(
        [pa.array(present), pa.array(np.full(len(present), part, np.int32)),
         *[pa.array(r, pa.binary()) for r in rows]],
        names=["shard", "part", "docs", "codes", "amounts"])


def _requests(texts: DataFrame, shards: int, order: int, turn: int) -> DataFrame:
    """The n-grams of all documents that belong to one part, packed by shard."""

    def pack(keys: list[int], texts: list[bytes]) -> pa.RecordBatch:
        docs, hashes, times = [], [], []
        groups = (word_hashes(pa.array(texts[i:i + GROUP_TEXTS], pa.binary()).view(pa.string()))
                  for i in range(0, len(texts), GROUP_TEXTS))
        for key, known in zip(keys, chain.from_iterable(groups)):
            found = np.concatenate(ngram_hashes(known, order))
            found, n = np.unique(found[found % np.uint64(PARTS) == turn], return_counts=True)
            docs.append(np.full(len(found), key, np.int64))
            hashes.append(found)
            times.append(n.astype(np.uint32))
        return _packed(*map(np.concatenate, (docs, hashes, times)), 1, shards)

    def pack_batches(batches: Iterator[pa.RecordBatch]):
        keys, held, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), text_bytes(batch)):
                keys.append(key)
                held.append(text)
                size += len(text)
                if size >= BATCH_BYTES:
                    yield pack(keys, held)
                    keys, held, size = [], [], 0
        if keys:
            yield pack(keys, held)

    return texts.mapInArrow(pack_batches, _REQUESTS_DDL)


def _model_rows(model: DataFrame, shards: int, turn: int) -> DataFrame:
    """One part of the model in the form of requests: codes and weights, to be read before them."""

    def pack_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            hashes = batch.column("ngram").to_numpy().view(np.uint64)
            mine = hashes % np.uint64(PARTS) == turn
            hashes, weights = hashes[mine], batch.column("weight").to_numpy()[mine]
            yield _packed(np.zeros(len(hashes), np.uint8), hashes, weights, 0, shards)

    return model.mapInArrow(pack_batches, _REQUESTS_DDL)


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the weights of each document's n-grams, shard by shard."""
    current, parts, codes, weights = None, [], None, None
    for batch in batches:
        for row in range(batch.num_rows):
            shard, part, docs, wanted, amounts = (c[row].as_py() for c in batch.columns)
            if shard != current:
                current, parts, codes = shard, [], None
            wanted = np.frombuffer(wanted, np.uint32)
            if part == 0:
                parts.append((wanted, np.frombuffer(amounts, np.float32)))
                continue
            if codes is None:
                codes, weights = (np.concatenate([p[i] for p in parts] or [[]]) for i in (0, 1))
                order = np.argsort(codes)
                codes, weights = codes[order].astype(np.uint32), weights[order].astype(float)
                parts = []
            if not len(codes) or not len(wanted):
                continue
            place = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
            times = np.frombuffer(amounts, np.uint32)
            values = np.where(codes[place] == wanted, weights[place], 0.0) * times
            docs = np.frombuffer(docs, np.int64)
            starts = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[starts]), pa.array(np.add.reduceat(values, starts))],
                names=["key", "weight"])


def perplexities(documents: DataFrame, model: DataFrame, unknown: float,
                 order: int = ORDER) -> DataFrame:
    """Perplexity per word of every document."""
    # A multiple of the parts, so that each shard lies in one of them.
    shards = max(MIN_SHARDS, (model.count() // SHARD_NGRAMS // PARTS + 1) * PARTS)
    # Equal texts have equal perplexities, so one of them is scored for all.
    key = F.xxhash64("text")
    texts, weight = documents.select(key.alias("key"), "text"), F.sum("weight").alias("weight")
    sums = [work_table(
        _requests(texts, shards, order, turn).union(_model_rows(model, shards, turn))
        .repartition("shard").sortWithinPartitions("shard", "part")
        .mapInArrow(_weigh, "key bigint, weight double").groupBy("key").agg(weight), "weights")
        for turn in range(PARTS)]
    sums = reduce(DataFrame.union, sums).groupBy("key").agg(weight)
    n_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    listed = documents.select("doc_id", "lang", key.alias("key"), n_words.alias("n_words"))
    copies = F.count(F.lit(1)).alias("copies")
    shared = listed.groupBy("key").agg(copies).join(sums, "key", "left")
    per_word = F.col("weight") / F.col("copies") / (F.col("n_words") + 1) + unknown
    return (listed.join(shared, "key", "left")
            .select("doc_id", "lang", F.when(F.col("n_words") > 0, F.exp(
                -F.coalesce(per_word, F.lit(unknown)))).alias("perplexity")))


def split_trusted(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """The trusted documents, and whether each sets limits (``sets_limit``) or is counted."""
    # A text without words has no perplexity to set a limit with.
    known = (documents.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
             .select("doc_id", "lang").join(trusted, "doc_id", "left_semi")
             .withColumn("place", F.xxhash64("doc_id")))
    first = known.groupBy(F.col("lang").alias("_lang")).agg(F.min("place").alias("first"))
    sets_limit = (F.pmod("place", F.lit(5)) == 0) | (F.col("place") == F.col("first"))
    return work_table(
        known.join(F.broadcast(first), F.col("lang").eqNullSafe(F.col("_lang")))
        .groupBy("doc_id").agg(F.max(sets_limit).alias("sets_limit")), "trusted")


def judge_quality(documents: DataFrame, trusted: DataFrame, quantile: float = QUANTILE,
                  slack: float = SLACK) -> DataFrame:
    """Perplexity of every document, the limit of its language, and whether it is kept."""
    limit = (F.percentile_approx("perplexity", quantile, 10_000) * slack).alias("limit")

    def setting_limits() -> DataFrame:
        return (scored.join(trusted.where("sets_limit"), "doc_id", "left_semi")
                .where("perplexity IS NOT NULL"))

    spark = documents.sparkSession
    with freed_shuffles(spark), arrow_batch_bytes(spark, RECEIVED_BYTES):
        trusted = split_trusted(documents, trusted)
        trained = train(documents, trusted.where("NOT sets_limit").select("doc_id"))
        if trained:
            scored = work_table(perplexities(documents, *trained), "perplexities")
            overall = setting_limits().agg(limit).first()[0]
    if trained is None:
        return documents.select(
            "doc_id", "lang", F.lit(None).cast("double").alias("perplexity"),
            F.lit(None).cast("double").alias("limit"),
            F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("kept"))
    known = setting_limits()
    limits = known.groupBy(F.col("lang").alias("_lang")).agg(limit)
    return (scored.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .select("doc_id", "lang", "perplexity",
                    F.coalesce("limit", F.lit(overall).cast("double")).alias("limit"))
            .withColumn("kept", F.col("perplexity").isNotNull()
                        & F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True))))


def run_quality_model(spark: SparkSession, base: str) -> DataFrame:
    trusted = read_table(spark, base, "labels").where("quality = 1").select("doc_id")
    return judge_quality(read_table(spark, base, "documents"), trusted)
