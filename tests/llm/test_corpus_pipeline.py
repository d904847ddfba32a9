"""The corpus pipeline's stages on small tables; all texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from stumpline.session import work_table

DDL = "doc_id bigint, text string, source string, _key string, _own string, key string"
WORDS = ["harbour", "lamp", "river", "stone", "garden", "winter", "letter", "bridge", "market"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def test_the_token_store_keeps_the_order_of_the_mix(spark):
    rows = [(i, prose(i, 20 + i % 50), "abc"[i % 7 % 3], "x", "y", "z") for i in range(400)]
    docs = spark.createDataFrame(rows, DDL)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    order = [r["doc_id"] for r in mixed.select("doc_id").collect()]
    assert order != sorted(order)
    stored = corpus_pipeline.store_tokens(spark, work_table(mixed, "mixed"), "")
    assert [r["doc_id"] for r in stored.orderBy("start").collect()] == order
    # Rows that no file holds keep their order, too.
    stored = corpus_pipeline.store_tokens(spark, docs, "")
    assert [r["doc_id"] for r in stored.orderBy("start").collect()] == list(range(400))


def test_one_of_each_set_of_copies_reaches_the_next_stage(spark):
    rows = [(doc_id, prose(1, 80), "a", "x", "y", "z") for doc_id in (5, 5, 6, None)]
    docs = spark.createDataFrame(rows, DDL)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert [r["doc_id"] for r in kept] == [5]
