"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A sentence's score is a logistic model over its words. A document is toxic
when any of its sentences is, so the sentence scores are combined by a
noisy-or: 1 minus the product of (1 - score). Only documents carry labels;
the gradient of the noisy-or passes their blame to the sentences that earn it,
and afterwards those sentences can be pointed out. A sentence without any
evidence counts as fully clean, so a long text does not add up to a toxic one.

Training uses a bounded sample of labelled documents (``SAMPLE_PER_CLASS``
toxic ones and as many others, each of up to ``SAMPLE_CHARS`` characters).
Scoring covers every document and its whole text.

Defined results: a text without words, NULL included, scores 0. Labels that
are NULL are not used. With no toxic labels at all every score is 0.
Repeated rows each get their own result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD_BYTES, read_table, text_bytes

SAMPLE_PER_CLASS = 3000
SAMPLE_CHARS = 50_000
HASH_BUCKETS = 1 << 18
MIN_DOCUMENTS = 5          # a word's hash bucket must occur in so many sampled documents
STEPS = 200
PENALTY = 0.1
BASE_LOGIT = -4.0          # logit of a sentence without any evidence, which counts as clean
WRONG_LABELS = 0.05        # share of toxic labels put down to mislabelled clean documents

_BASE = math.log1p(math.exp(BASE_LOGIT))

# As words, but the marks that end a sentence become line ends.
_SENTENCE_BYTES = bytes(10 if b in b".!?\n" else w for b, w in enumerate(WORD_BYTES))


def sentences(text: bytes) -> list[list[bytes]]:
    """Words of each sentence that has any."""
    return [words for s in text.translate(_SENTENCE_BYTES).split(b"\n") if (words := s.split())]


def bucket(word: bytes) -> int:
    return xxhash.xxh32_intdigest(word) % HASH_BUCKETS


@dataclass
class ToxicityModel:
    """Weights of the words that speak for toxicity, by hash bucket."""

    weights: dict[int, float]

    def scorer(self):
        """A function from a text to its score and the evidence in each sentence, as a logit."""
        weights = self.weights

        class Known(dict):
            def __missing__(self, word):
                value = self[word] = weights.get(bucket(word), 0.0)
                return value

        known = Known()

        def score(text: bytes) -> tuple[float, list[float]]:
            if len(known) > 1_000_000:
                known.clear()
            logits = [BASE_LOGIT + sum(map(known.__getitem__, set(words)))
                      for words in sentences(text)]
            clean = sum(_BASE - math.log1p(math.exp(min(z, 30.0)))
                        for z in logits if z > BASE_LOGIT)
            return max(0.0, -math.expm1(clean)), logits

        return score


def fit(bags: list[tuple[list[list[int]], int]]) -> ToxicityModel:
    """Fit the sentence model to labelled bags: bucket numbers by sentence, and the label.

    Gradient steps on the log loss of the noisy-or, each word's step scaled by
    its past gradients. Weights stay at or above zero, and a small constant
    pull towards zero leaves only words with steady evidence.
    """
    bags = [(s, y) for s, y in bags if s]
    seen = np.zeros(HASH_BUCKETS, np.int32)
    for sents, _ in bags:
        seen[list({b for s in sents for b in s})] += 1
    used = np.flatnonzero(seen >= MIN_DOCUMENTS)
    labels = np.array([y for _, y in bags], float)
    if not len(used) or not labels.any():
        return ToxicityModel({})
    column = np.full(HASH_BUCKETS, -1, np.int64)
    column[used] = np.arange(len(used))
    doc_of = np.repeat(np.arange(len(bags)), [len(s) for s, _ in bags])
    lengths = [len(s) for sents, _ in bags for s in sents]
    features = column[np.fromiter((b for sents, _ in bags for s in sents for b in s), np.int64,
                                  sum(lengths))]
    sent_of = np.repeat(np.arange(len(doc_of)), lengths)[features >= 0]
    features = features[features >= 0]
    weights, past = np.zeros(len(used)), np.zeros(len(used))
    for _ in range(STEPS):
        logits = np.minimum(BASE_LOGIT + np.bincount(sent_of, weights[features], len(doc_of)), 30)
        p = 1 / (1 + np.exp(-logits))
        toxic = -np.expm1(math.log1p(-WRONG_LABELS)
                          + np.bincount(doc_of, _BASE - np.logaddexp(0, logits), len(bags)))
        # What each sentence's logit adds to the loss: p in a clean document,
        # and -p (1 - P) / P in a toxic one whose noisy-or is P.
        blame = np.where(labels == 1, -(1 - toxic) / toxic, 1.0)[doc_of] * p
        gradient = np.bincount(features, blame[sent_of], len(used))
        past += gradient ** 2
        weights = np.maximum(weights - (gradient + PENALTY) / np.sqrt(past + 0.1), 0)
    return ToxicityModel({int(b): float(w) for b, w in zip(used, weights) if w > 0})


def held_out(doc_id: Column) -> Column:
    """Documents never used for training: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS,
          max_chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents that are not held out."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()
                          & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    sample = (usable.where("toxic = 1").orderBy(order, "doc_id").limit(per_class)
              .unionByName(usable.where("toxic = 0").orderBy(order, "doc_id").limit(per_class)))

    def to_buckets(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            bags = [[list({bucket(w) for w in s}) for s in sentences(t)] for t in text_bytes(batch)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bags, pa.list_(pa.list_(pa.int32()))), batch.column("toxic")],
                names=["bag", "toxic"])

    # The sample has at most 2 * per_class rows, so it can be broadcast.
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .where(F.length("text") <= max_chars)
            .select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(to_buckets, "bag array<array<int>>, toxic int"))
    return fit([(r["bag"], r["toxic"]) for r in rows.toLocalIterator()])


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score of every document and the sentences (by position) that are toxic by themselves."""

    def score_batches(batches: Iterator[pa.RecordBatch]):
        score = model.scorer()
        for batch in batches:
            scored = [score(t) for t in text_bytes(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s for s, _ in scored], pa.float64()),
                 pa.array([[i for i, z in enumerate(zs) if z >= 0] for _, zs in scored],
                          pa.list_(pa.int32()))],
                names=["doc_id", "score", "toxic_sentences"])

    return documents.select("doc_id", "text").mapInArrow(
        score_batches, "doc_id bigint, score double, toxic_sentences array<int>")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""

    def keep_clean(batches: Iterator[pa.RecordBatch]):
        score = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([score(t)[0] < threshold for t in text_bytes(batch)],
                                        pa.bool_()))

    return documents.mapInArrow(keep_clean, documents.schema)


def run_toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    documents = read_table(spark, base, "documents")
    model = train(documents, read_table(spark, base, "labels"))
    return score_documents(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")
