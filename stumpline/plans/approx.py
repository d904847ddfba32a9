"""Approximate reports for dashboards over very large ball tables.

They rely on mergeable sketches, so partial results combine across
partitions (and across stored per-match sketches) without a full regroup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import runs_conceded
from ..session import checkpoint_dir
from ..sources.tables import Warehouse

# HLL register count 2^14: relative standard error about 0.8%.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: error at most 1/10000 of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_batters(matches: DataFrame, deliveries: DataFrame,
                            lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct batters and exact balls per season and gender.

    A HyperLogLog sketch is built per match on the ball table, so only one
    small sketch per match crosses the join; sketches are then unioned per
    season and gender.
    """
    per_match = (deliveries.groupBy("match_id")
                 .agg(F.hll_sketch_agg("batter_id", lg_k).alias("sketch"),
                      F.count(F.lit(1)).alias("balls")))
    joined = per_match.join(matches.select(F.col("id").alias("match_id"), "season", "gender"),
                            "match_id")
    merged = (joined.groupBy("season", "gender")
              .agg(F.hll_union_agg("sketch", True).alias("sketch"),
                   F.sum("balls").cast("bigint").alias("balls")))
    return merged.select("season", "gender",
                         F.hll_sketch_estimate("sketch").cast("double").alias("batters"),
                         "balls")


def approx_over_runs_quantiles(deliveries: DataFrame,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of runs conceded per bowler over."""
    overs = (deliveries.where(F.col("bowler_id").isNotNull())
             .groupBy("inning_id", "over", "bowler_id")
             .agg(F.sum(runs_conceded()).alias("runs")))
    quantiles = (overs.groupBy("bowler_id")
                 .agg(F.count(F.lit(1)).alias("overs"),
                      F.percentile_approx("runs", [0.5, 0.9], accuracy).alias("q")))
    return quantiles.select("bowler_id", "overs",
                            F.get("q", 0).cast("double").alias("p50"),
                            F.get("q", 1).cast("double").alias("p90"))


def approx_heavy_matchups(deliveries: DataFrame, share: float = 0.001) -> DataFrame:
    """Batter-bowler pairs holding at least ``share`` of all balls between known ids.

    One scan with map-side combined counts per pair; the total is summed from
    the (much smaller) pair table, then pairs at or above the share are kept.
    The weights are exact, so they are within any error bound on estimates.
    """
    checkpoint_dir(deliveries.sparkSession)
    known = deliveries.where(F.col("batter_id").isNotNull() & F.col("bowler_id").isNotNull())
    pairs = (known.groupBy(F.col("batter_id").alias("src"), F.col("bowler_id").alias("dst"))
             .agg(F.count(F.lit(1)).alias("weight"))
             .checkpoint(eager=True))
    total = pairs.agg(F.sum("weight")).first()[0] or 0
    return (pairs.where(F.col("weight") >= F.lit(share * total))
            .select("src", "dst", F.col("weight").cast("double").alias("est_weight")))


def run_approx_distinct_batters(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return approx_distinct_batters(w.matches, w.deliveries)


def run_approx_over_runs_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx_over_runs_quantiles(Warehouse(spark, base).deliveries)


def run_approx_heavy_matchups(spark: SparkSession, base: str) -> DataFrame:
    return approx_heavy_matchups(Warehouse(spark, base).deliveries)
