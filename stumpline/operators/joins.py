"""Lookup tables for joins, and rows dealt out for windows.

Joins carry no hints: Spark broadcasts a side by its size in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def names_by_id(players: DataFrame) -> DataFrame:
    """One name per registry id (the smallest, should two names share an id)."""
    return (players.where(F.col("registry").isNotNull())
            .groupBy("registry").agg(F.min("name").alias("name")))


# Rows that a task sorts for a window, on average.
TASK_ROWS = 500_000


def deal_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Rows of a key together, in as many partitions as keep each near ``TASK_ROWS`` rows.

    Spark sizes partitions by their compressed bytes, which tell little about
    the memory that sorting narrow rows takes.
    """
    return rows.repartition(max(2, -(-rows.count() // TASK_ROWS)), key)
