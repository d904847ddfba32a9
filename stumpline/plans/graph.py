"""The batter-bowler matchup graph: vertices, weighted edges and graph measures.

Vertices are player ids that batted or bowled; edges run from batter id to
bowler id, weighted by the balls between them. Rows with an unknown id on
either side stay out of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components, pagerank
from ..sources.tables import Warehouse


def pair_ball_counts(deliveries: DataFrame) -> DataFrame:
    """Balls per (batter_id, bowler_id), NULL ids forming groups of their own."""
    return (deliveries.groupBy("batter_id", "bowler_id")
            .agg(F.count(F.lit(1)).alias("balls")))


def matchup_edges(deliveries: DataFrame) -> DataFrame:
    """Directed edges batter -> bowler weighted by balls, wides and no-balls included."""
    known = deliveries.where(F.col("batter_id").isNotNull() & F.col("bowler_id").isNotNull())
    return (known.groupBy(F.col("batter_id").alias("src"), F.col("bowler_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def matchup_vertices(deliveries: DataFrame) -> DataFrame:
    """Ids that batted or bowled; anyone who ever bowled is typed 'bowler'."""
    roles = deliveries.select(F.explode(F.array(
        F.struct(F.col("batter_id").alias("id"), F.lit(False).alias("bowls")),
        F.struct(F.col("bowler_id").alias("id"), F.lit(True).alias("bowls")))).alias("r"))
    typed = (roles.where(F.col("r.id").isNotNull())
             .groupBy(F.col("r.id").alias("id")).agg(F.max("r.bowls").alias("bowls")))
    return typed.select("id", F.when(F.col("bowls"), "bowler").otherwise("batsman")
                        .alias("node_type"))


def matchup_pagerank(deliveries: DataFrame, tol: float = 1e-10) -> DataFrame:
    """PageRank of the matchup graph (damping 0.85, ball counts as weights)."""
    edges = matchup_edges(deliveries)
    vertices = matchup_vertices(deliveries).select("id")
    return pagerank(vertices, edges, damping=0.85, tol=tol)


def player_components(deliveries: DataFrame) -> DataFrame:
    """Connected groups of players who faced each other, with each group's size."""
    edges = matchup_edges(deliveries)
    vertices = matchup_vertices(deliveries).select("id")
    labels = (vertices.join(connected_components(edges), "id", "left")
              .withColumn("label", F.coalesce("label", "id")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "id", F.col("label").alias("component"), "component_size")


def run_pair_ball_counts(spark: SparkSession, base: str) -> DataFrame:
    return pair_ball_counts(Warehouse(spark, base).deliveries)


def run_matchup_edges(spark: SparkSession, base: str) -> DataFrame:
    return matchup_edges(Warehouse(spark, base).deliveries)


def run_matchup_vertices(spark: SparkSession, base: str) -> DataFrame:
    return matchup_vertices(Warehouse(spark, base).deliveries)


def run_matchup_pagerank(spark: SparkSession, base: str) -> DataFrame:
    return matchup_pagerank(Warehouse(spark, base).deliveries)


def run_player_components(spark: SparkSession, base: str) -> DataFrame:
    return player_components(Warehouse(spark, base).deliveries)


# Reference SQL (DuckDB dialect) over the stored tables, used to test the plans above.

PAIR_BALL_COUNTS_SQL = """
SELECT batter_id, bowler_id, count(*) AS balls FROM delivery_rows GROUP BY 1, 2
"""

MATCHUP_EDGES_SQL = """
SELECT batter_id AS src, bowler_id AS dst, count(*) AS weight FROM delivery_rows
WHERE batter_id IS NOT NULL AND bowler_id IS NOT NULL GROUP BY 1, 2
"""

MATCHUP_VERTICES_SQL = """
SELECT id, CASE WHEN bool_or(bowls) THEN 'bowler' ELSE 'batsman' END AS node_type FROM (
  SELECT batter_id AS id, false AS bowls FROM delivery_rows
  UNION ALL SELECT bowler_id, true FROM delivery_rows) WHERE id IS NOT NULL GROUP BY id
"""
