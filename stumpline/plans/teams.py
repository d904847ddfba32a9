"""Reports that tell which team a player was on, which the tables only imply.

The batting side of a ball is the team of its innings. The fielding side is the
match's other team, known only if its innings name exactly two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Warehouse


def innings_sides(innings: DataFrame) -> DataFrame:
    """Batting and bowling team of each innings with a team; ``bowling`` is NULL if not known."""
    named = innings.where("team <> ''")
    pairs = (named.groupBy("match_id").agg(F.min("team").alias("one"), F.max("team").alias("other"),
                                           F.count_distinct("team").alias("teams"))
             .where("teams = 2"))
    opponent = F.when(F.col("team") == F.col("one"), F.col("other")).otherwise(F.col("one"))
    return named.join(pairs, "match_id", "left").select(
        F.col("id").alias("inning_id"), "match_id", F.col("team").alias("batting"),
        F.when(F.col("teams").isNotNull(), opponent).alias("bowling"))


def player_teams(players: DataFrame, matches: DataFrame, innings: DataFrame,
                 deliveries: DataFrame) -> DataFrame:
    """The teams each player has played for, with matches and first and last date.

    Balls are reduced to the players of each innings before any join.
    """
    roles = [("batter_id", True), ("non_striker_id", True), ("bowler_id", False), ("fielder", False)]
    seen = deliveries.select("inning_id", F.explode(F.array(*[
        F.struct(F.col(c).alias("registry"), F.lit(bats).alias("bats")) for c, bats in roles])).alias("p"))
    seen = seen.select("inning_id", "p.*").where("registry IS NOT NULL").distinct()
    dated = matches.select(F.col("id").alias("match_id"), "gender",
                           F.when(F.col("date") != "", F.col("date")).alias("date"))
    names = (players.where("registry IS NOT NULL").groupBy("registry")
             .agg(F.min("name").alias("name")))
    return (seen.join(innings_sides(innings), "inning_id")
            .select("registry", "match_id",
                    F.when(F.col("bats"), F.col("batting")).otherwise(F.col("bowling")).alias("team"))
            .where("team IS NOT NULL").distinct()
            .join(dated, "match_id")
            .groupBy("registry", "gender", "team")
            .agg(F.count(F.lit(1)).alias("matches"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"))
            .join(names, "registry", "left")
            .select("registry", "gender", "team", "name", "matches", "first_date", "last_date"))


def bowler_phase_usage(matches: DataFrame, innings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Overs and economy of each team's bowlers in each phase of the innings."""
    phase = (F.when(F.col("over") < 6, "powerplay").when(F.col("over") < 15, "middle")
             .otherwise("death"))
    conceded = sum((F.coalesce(c, F.lit(0)) for c in ("wides", "no_balls")),
                   F.coalesce("runs_batter", F.lit(0)))
    spells = (deliveries.where("over IS NOT NULL AND bowler_id IS NOT NULL")
              .groupBy("match_id", "inning_id", "bowler_id", phase.alias("phase"))
              .agg(F.count_if((F.col("wides") == 0) & (F.col("no_balls") == 0)).alias("legal"),
                   F.sum(conceded).alias("runs")))
    sides = innings_sides(innings).where("bowling IS NOT NULL").select(
        "inning_id", "match_id", F.col("bowling").alias("team"))
    kinds = matches.select(F.col("id").alias("match_id"), "gender", "match_type")
    return (spells.join(sides, ["inning_id", "match_id"]).join(kinds, "match_id")
            .groupBy("gender", "match_type", "team", "phase", "bowler_id")
            .agg(F.sum("legal").alias("legal_balls"), F.sum("runs").alias("runs_conceded"))
            .select("gender", "match_type", "team", "phase", "bowler_id", "legal_balls",
                    (F.col("legal_balls") / F.lit(6.0)).alias("overs"), "runs_conceded",
                    F.when(F.col("legal_balls") > 0,
                           F.col("runs_conceded") * F.lit(6.0) / F.col("legal_balls")).alias("economy")))


def run_player_teams(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, base)
    return player_teams(wh.players, wh.matches, wh.innings, wh.deliveries)


def run_bowler_phase_usage(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, base)
    return bowler_phase_usage(wh.matches, wh.innings, wh.deliveries)
