"""Points tables of events, with net run rate and position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import count_if
from ..sources.tables import Warehouse
from .quality import duplicate_matches

TABLE = ["event_name", "season", "gender", "match_type"]


def match_sides(innings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Two rows per match between two teams: each side's first innings beside the other's."""
    scores = (deliveries.groupBy("inning_id")
              .agg(F.sum(F.coalesce("runs_total", F.lit(0))).alias("runs"),
                   count_if((F.col("wides") == 0) & (F.col("no_balls") == 0)).alias("legal"),
                   count_if(F.col("wicket")).alias("wickets")))
    firsts = (innings.where("team <> ''").groupBy("match_id", "team")
              .agg(F.min("id").alias("inning_id")).join(scores, "inning_id", "left")
              .fillna(0, ["runs", "legal", "wickets"]))
    side = F.struct("team", "runs", "legal", "wickets")
    # A match has a handful of innings, so the list is short.
    pairs = (firsts.groupBy("match_id").agg(F.collect_list(side).alias("s")).where(F.size("s") == 2))
    turned = lambda one, two: F.struct(F.get("s", F.lit(one)).alias("own"), F.get("s", F.lit(two)).alias("other"))
    return pairs.select("match_id", F.inline(F.array(turned(0, 1), turned(1, 0))))


def event_standings(matches: DataFrame, innings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Played, won and lost matches, points, net run rate and position of each team of an event.

    Of matches loaded twice only the first counts. A side bowled out is taken
    to have used all its overs. The rate leaves out matches without a winner.
    """
    copies = (duplicate_matches(matches, deliveries)
              .select("first_id", F.explode("ids").alias("id")).where("id <> first_id"))
    counted = (matches.where("event_name <> ''").join(copies, "id", "left_anti")
               .select(F.col("id").alias("match_id"), *TABLE, "winner", "overs"))
    played = match_sides(innings, deliveries).join(counted, "match_id")
    won = F.coalesce(F.col("winner") == F.col("own.team"), F.lit(False))
    lost = F.coalesce(F.col("winner") == F.col("other.team"), F.lit(False))
    balls = lambda side: F.when(F.col(f"{side}.wickets") >= 10,
                                F.greatest(F.col(f"{side}.legal"), F.col("overs") * 6)
                                ).otherwise(F.col(f"{side}.legal"))
    decided = lambda value: F.sum(F.when(won | lost, value).otherwise(0))
    totals = (played.groupBy(*TABLE, F.col("own.team").alias("team"))
              .agg(F.count(F.lit(1)).alias("played"), count_if(won).alias("won"),
                   count_if(lost).alias("lost"),
                   decided(F.col("own.runs")).alias("runs"), decided(balls("own")).alias("balls"),
                   decided(F.col("other.runs")).alias("other_runs"),
                   decided(balls("other")).alias("other_balls")))
    rate = lambda runs, faced: F.col(runs) / (F.col(faced) / F.lit(6.0))
    order = Window.partitionBy(*TABLE).orderBy(F.desc("points"), F.desc_nulls_last("net_run_rate"), "team")
    return (totals.withColumn("no_winner", F.col("played") - F.col("won") - F.col("lost"))
            .withColumn("points", F.col("won") * 2 + F.col("no_winner"))
            .withColumn("net_run_rate", F.when((F.col("balls") > 0) & (F.col("other_balls") > 0),
                                               rate("runs", "balls") - rate("other_runs", "other_balls")))
            .withColumn("position", F.row_number().over(order).cast("bigint"))
            .select(*TABLE, "team", "played", "won", "lost", "no_winner", "points", "net_run_rate",
                    "position"))


def run_event_standings(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, base)
    return event_standings(wh.matches, wh.innings, wh.deliveries)
