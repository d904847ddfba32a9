"""Iterative graph algorithms on vertex and edge DataFrames.

Each step is a join of the edges with the current vertex values and an
aggregation per vertex, map-side combined. Steps are chained lazily in
batches; every batch ends in a reliable checkpoint in the session's
checkpoint folder, which cuts the lineage, so a lost executor recomputes at
most one batch, and the convergence test runs once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

STEPS_PER_BATCH = 10


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-10,
             steps_per_batch: int = STEPS_PER_BATCH) -> DataFrame:
    """Weighted PageRank, dangling rank spread evenly over all vertices.

    ``vertices`` has ``id``; ``edges`` has ``src``, ``dst``, ``weight``. With
    uniform teleport and uniform dangling redistribution, the ranks are the
    solution x of x = (1-d)/N + d * P^T x (P without rows for dangling
    vertices), scaled to sum to one. That form uses each iterate once, so
    steps chain without a global scalar per step. Iterates until the L1
    change over a batch falls below ``tol``; each step shrinks it by the damping
    factor, so that always happens.

    What is missing soon shrinks by the same ratio in every batch. After two
    batches all batches to come are therefore added up at once, as a geometric
    series, and the steps go on from there. Only a batch of plain steps ends the work.
    """
    checkpoint_dir(vertices.sparkSession)
    ids = vertices.select("id").distinct().checkpoint(eager=True)
    n = ids.count()
    if n == 0:
        return ids.select("id", F.lit(None).cast("double").alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    share = (edges.join(out_weight, "src")
             .select("src", "dst", (F.col("weight") / F.col("_out")).alias("share"))
             .checkpoint(eager=True))
    teleport = (1.0 - damping) / n
    start = ids.select("id", F.lit(1.0 / n).alias("x"), F.lit(0.0).alias("change")).checkpoint(eager=True)
    while True:
        x = start.select("id", "x")
        for _ in range(steps_per_batch):
            incoming = (share.join(x.withColumnRenamed("id", "src"), "src")
                        .groupBy("dst").agg(F.sum(F.col("x") * F.col("share")).alias("_in")))
            x = ids.join(incoming.withColumnRenamed("dst", "id"), "id", "left").select(
                "id", (F.lit(teleport) + F.lit(damping) * F.coalesce("_in", F.lit(0.0)))
                .alias("x"))
        x = x.checkpoint(eager=True)
        moved = (x.join(start.select("id", F.col("x").alias("_start"), F.col("change").alias("before")),
                        "id")
                 .select("id", "x", (F.col("x") - F.col("_start")).alias("change"), "before"))
        delta, both, squares, total = moved.agg(
            F.sum(F.abs("change")), F.sum(F.col("change") * F.col("before")),
            F.sum(F.col("before") * F.col("before")), F.sum("x")).first()
        if delta < tol:
            return x.select("id", (F.col("x") / F.lit(total)).alias("rank"))
        ratio = both / squares if squares else 0.0
        if 0 < ratio < damping ** steps_per_batch * 1.01:
            moved = moved.select("id", (F.col("x") + F.col("change") * F.lit(ratio / (1 - ratio)))
                                 .alias("x"), F.lit(0.0).alias("change"))
        start = moved.select("id", "x", "change").checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex id of each linked vertex's component, as (id, label).

    ``edges`` has ``src`` and ``dst`` and is taken as undirected; a vertex
    without edges to others is not listed. Each round links every vertex's
    larger neighbours, then its smaller ones, to the smallest vertex around it
    (alternating large and small stars). Distances shrink by half or more, so
    long chains settle in a logarithmic number of rounds, and no vertex ever
    gathers its neighbours in one place.
    """
    checkpoint_dir(edges.sparkSession)
    links = (edges.where("src != dst")
             .select(F.greatest("src", "dst").alias("id"), F.least("src", "dst").alias("label"))
             .distinct().checkpoint())
    before = None
    while (state := _edge_state(links)) != before:
        before = state
        both = links.union(links.select("label", "id"))
        smallest = both.groupBy("id").agg(F.min(F.least("id", "label")).alias("root"))
        large = (both.where("label > id").join(smallest, "id")
                 .select(F.col("label").alias("id"), F.col("root").alias("label")).distinct())
        smallest = large.groupBy("id").agg(F.min("label").alias("root"))
        small = large.join(smallest, "id")
        links = (small.where("label != root").select(F.col("label").alias("id"), "root")
                 .union(smallest.select("id", "root")).distinct()
                 .withColumnRenamed("root", "label").checkpoint())
    return links


def _edge_state(links: DataFrame) -> tuple:
    """A count and an order-free checksum, equal only when no link has changed."""
    hashed = F.xxhash64("id", "label")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.shiftright(hashed, 24)),
                           F.bit_xor(hashed)).first())
