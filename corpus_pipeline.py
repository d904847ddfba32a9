"""Corpus pipeline: from raw documents to the token store of a training mix.

Each stage takes the documents that the stage before it kept and decides for
itself. Its output is written to the shared work folder and read back, so a
lost executor never costs more than the stage that is running. All stages but
the last return documents with the columns they came with.

Documents without text have nothing to reject; they stay until the mix, which
has them once, and are stored as an end mark. Documents without id are kept like
others. An empty table gives an empty store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stumpline.llm import decontamination, mixing, near_duplicates, token_codes, toxicity
from stumpline.llm.common import read_table
from stumpline.session import work_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxic sentence go."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays, of equal rows one."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a passage of the benchmark go."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources are mixed to their target weights; documents of short sources repeat."""
    return mixing.mix(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix is written as token ids in its own order; the result lists the stored documents."""
    return token_codes.store_tokens(docs, order=token_codes.stored_order(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_store", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work_table(stage(spark, docs, sf_dir), name)
    return docs
