"""Batters of each season as stored theta sketches, to compare seasons without their balls."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import Warehouse

# Two to this power hash values are kept: a standard error below one percent of both seasons.
SKETCH_BITS = 14


def store_season_batters(deliveries: DataFrame, matches: DataFrame, path: str) -> None:
    """Add the batters in ``deliveries`` to the summaries under ``path``.

    Only the balls given are read. Those of a season that is there already add
    to it, and balls given twice change nothing.
    """
    seasons = matches.where("season IS NOT NULL").select(F.col("id").alias("match_id"), "season")
    (deliveries.where("batter_id IS NOT NULL").select("match_id", "batter_id").distinct()
     .join(seasons, "match_id").groupBy("season")
     .agg(F.theta_sketch_agg("batter_id", SKETCH_BITS).alias("batters"))
     .write.mode("append").parquet(path))


def players_in_both_seasons(spark: SparkSession, path: str) -> DataFrame:
    """Estimated number of batters that each pair of stored seasons shares."""
    seasons = (spark.read.schema("season string, batters binary").parquet(path).groupBy("season")
               .agg(F.theta_union_agg("batters", SKETCH_BITS).alias("batters")))
    # One row per season: each gets the names of the later ones.
    later = Window.orderBy("season").rowsBetween(1, Window.unboundedFollowing)
    pairs = (seasons.withColumn("later", F.collect_list("season").over(later))
             .select(F.col("season").alias("season_a"), F.col("batters").alias("a"),
                     F.explode("later").alias("season_b")))
    return (pairs.join(seasons.select(F.col("season").alias("season_b"), F.col("batters").alias("b")),
                       "season_b")
            .select("season_a", "season_b", F.theta_sketch_estimate(
                F.theta_intersection("a", "b")).cast("double").alias("shared")))


def run_players_in_both_seasons(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, base)
    path = scratch_path(spark, f"season-batters-{uuid.uuid4().hex[:12]}")
    store_season_batters(wh.deliveries, wh.matches, path)
    return players_in_both_seasons(spark, path)
