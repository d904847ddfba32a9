"""Innings reports: totals, over-by-over progression and powerplay scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import count_if, is_legal_ball, percent_rounded
from ..sources.tables import Warehouse


def innings_totals(innings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Runs, wickets and legal balls of every innings, and whether its target was reached."""
    per_innings = (deliveries.groupBy("inning_id")
                   .agg(F.sum("runs_total").alias("runs"),
                        count_if(F.col("wicket")).alias("wickets"),
                        count_if(is_legal_ball()).alias("legal_balls")))
    joined = innings.select(F.col("id").alias("inning_id"), "match_id", "team",
                            "target_runs").join(per_innings, "inning_id", "left")
    runs = F.coalesce("runs", F.lit(0)).cast("bigint")
    return joined.select(
        F.col("inning_id").alias("innings_id"), "match_id", "team", runs.alias("runs"),
        F.coalesce("wickets", F.lit(0)).cast("bigint").alias("wickets"),
        F.coalesce("legal_balls", F.lit(0)).cast("bigint").alias("legal_balls"),
        "target_runs",
        F.when(F.col("target_runs") > 0, runs >= F.col("target_runs")).alias("reached_target"))


def over_progression(deliveries: DataFrame) -> DataFrame:
    """Runs and wickets of each over, with running totals through the innings.

    The running totals are a window over per-over rows, so each window
    partition is one innings of at most a few dozen overs. An over number of
    NULL is its own row, without running totals.
    """
    overs = (deliveries.groupBy("inning_id", "over")
             .agg(F.sum("runs_total").alias("runs"),
                  count_if(F.col("wicket")).alias("wickets")))
    upto = (Window.partitionBy("inning_id").orderBy("over")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = F.col("over").isNotNull()
    return overs.select(
        "inning_id", "over", "runs", "wickets",
        F.when(numbered, F.sum(F.when(numbered, F.col("runs"))).over(upto)).cast("bigint")
        .alias("cumulative_runs"),
        F.when(numbered, F.sum(F.when(numbered, F.col("wickets"))).over(upto)).cast("bigint")
        .alias("cumulative_wickets"))


def chase_win_chances(deliveries: DataFrame, innings: DataFrame, matches: DataFrame) -> DataFrame:
    """Share of chases won from each state of play: overs left, wickets lost, runs needed.

    The state after each over of a chase counts while overs are left and runs
    needed; runs are taken in bands of ten.
    """
    decided = matches.where("winner <> ''").select(F.col("id").alias("match_id"), "gender", "winner")
    chases = (innings.where("target_runs > 0").join(decided, "match_id")
              .select(F.col("id").alias("inning_id"), "gender", "target_overs", "target_runs",
                      (F.col("winner") == F.coalesce("team", F.lit(""))).alias("won")))
    states = over_progression(deliveries).where("over IS NOT NULL").join(chases, "inning_id").select(
        "gender", (F.ceil("target_overs") - F.col("over") - 1).cast("double").alias("overs_left"),
        F.col("cumulative_wickets").alias("wickets_lost"),
        (F.col("target_runs") - F.col("cumulative_runs")).alias("needed"), "won")
    band = (F.floor(F.col("needed") / 10) * 10).cast("bigint")
    return (states.where("overs_left > 0 AND needed > 0")
            .groupBy("gender", "overs_left", "wickets_lost", band.alias("needed_band"))
            .agg(F.count(F.lit(1)).alias("chases"), count_if(F.col("won")).alias("won"))
            .withColumn("win_share", percent_rounded(F.col("won"), F.col("chases"))))


def powerplay_scores(deliveries: DataFrame, innings: DataFrame, last_over: int = 6) -> DataFrame:
    """Runs, wickets and legal balls in the first six overs of each innings."""
    early = (deliveries.where(F.col("over") < last_over)
             .groupBy("inning_id")
             .agg(F.min("match_id").alias("match_id"),
                  F.sum("runs_total").alias("runs"),
                  count_if(F.col("wicket")).alias("wickets"),
                  count_if(is_legal_ball()).alias("legal_balls")))
    teams = innings.select(F.col("id").alias("inning_id"), "team")
    return early.join(teams, "inning_id", "left").select(
        "inning_id", "match_id", "team", "runs", "wickets", "legal_balls")


def run_innings_totals(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return innings_totals(w.innings, w.deliveries)


def run_chase_win_chances(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return chase_win_chances(w.deliveries, w.innings, w.matches)


def run_over_progression(spark: SparkSession, base: str) -> DataFrame:
    return over_progression(Warehouse(spark, base).deliveries)


def run_powerplay_scores(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return powerplay_scores(w.deliveries, w.innings)


# Reference SQL (DuckDB dialect) over the stored tables, used to test the plans above.

INNINGS_TOTALS_SQL = """
WITH b AS (SELECT inning_id, sum(runs_total) AS runs, count(*) FILTER (WHERE wicket) AS wickets,
                  count(*) FILTER (WHERE wides = 0 AND no_balls = 0) AS legal_balls
           FROM delivery_rows GROUP BY inning_id)
SELECT i.id AS innings_id, i.match_id, i.team, CAST(coalesce(b.runs, 0) AS BIGINT) AS runs,
       coalesce(b.wickets, 0) AS wickets, coalesce(b.legal_balls, 0) AS legal_balls,
       i.target_runs,
       CASE WHEN i.target_runs > 0 THEN coalesce(b.runs, 0) >= i.target_runs END
         AS reached_target
FROM innings_rows i LEFT JOIN b ON b.inning_id = i.id
"""

OVER_PROGRESSION_SQL = """
WITH o AS (SELECT inning_id, over, CAST(sum(runs_total) AS BIGINT) AS runs,
                  count(*) FILTER (WHERE wicket) AS wickets
           FROM delivery_rows GROUP BY inning_id, over)
SELECT a.inning_id, a.over, a.runs, a.wickets,
       (SELECT CAST(sum(b.runs) AS BIGINT) FROM o b
        WHERE b.inning_id = a.inning_id AND b.over <= a.over) AS cumulative_runs,
       (SELECT CAST(sum(b.wickets) AS BIGINT) FROM o b
        WHERE b.inning_id = a.inning_id AND b.over <= a.over) AS cumulative_wickets
FROM o a
"""

POWERPLAY_SCORES_SQL = """
SELECT d.inning_id, min(d.match_id) AS match_id, i.team, CAST(sum(d.runs_total) AS BIGINT) AS runs,
       count(*) FILTER (WHERE d.wicket) AS wickets,
       count(*) FILTER (WHERE d.wides = 0 AND d.no_balls = 0) AS legal_balls
FROM delivery_rows d LEFT JOIN innings_rows i ON i.id = d.inning_id
WHERE d.over < 6 GROUP BY d.inning_id, i.team
"""


def team_batting_by_phase(deliveries: DataFrame, innings: DataFrame,
                          matches: DataFrame) -> DataFrame:
    """Runs, wickets and run rate of each batting team per season and innings phase.

    Phases of a twenty-over innings: powerplay (overs 0-5), middle (6-14) and
    death (15 and later). Balls are summed per (innings, phase) before they
    meet the innings and matches tables. run_rate is runs per six legal balls.
    """
    phase = (F.when(F.col("over") < 6, F.lit("powerplay"))
             .when(F.col("over") < 15, F.lit("middle"))
             .when(F.col("over") >= 15, F.lit("death")))
    per_innings = (deliveries.where(F.col("over").isNotNull())
                   .groupBy("inning_id", phase.alias("phase"))
                   .agg(F.sum("runs_total").alias("runs"),
                        count_if(F.col("wicket")).alias("wickets"),
                        count_if(is_legal_ball()).alias("legal_balls")))
    teams = innings.select(F.col("id").alias("inning_id"), "team",
                           F.col("match_id").alias("_m")).join(
        matches.select(F.col("id").alias("_m"), "season"), "_m")
    totals = (per_innings.join(teams, "inning_id")
              .groupBy("season", "team", "phase")
              .agg(F.count(F.lit(1)).alias("innings"),
                   F.sum("runs").cast("bigint").alias("runs"),
                   F.sum("wickets").cast("bigint").alias("wickets"),
                   F.sum("legal_balls").cast("bigint").alias("legal_balls")))
    return totals.withColumn(
        "run_rate", F.when(F.col("legal_balls") > 0,
                           F.col("runs") * F.lit(6.0) / F.col("legal_balls")))


def run_team_batting_by_phase(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return team_batting_by_phase(w.deliveries, w.innings, w.matches)


TEAM_BATTING_BY_PHASE_SQL = """
WITH p AS (SELECT inning_id,
                  CASE WHEN over < 6 THEN 'powerplay' WHEN over < 15 THEN 'middle'
                       ELSE 'death' END AS phase,
                  sum(runs_total) AS runs, count(*) FILTER (WHERE wicket) AS wickets,
                  count(*) FILTER (WHERE wides = 0 AND no_balls = 0) AS legal_balls
           FROM delivery_rows WHERE over IS NOT NULL GROUP BY 1, 2)
SELECT m.season, i.team, p.phase, count(*) AS innings, CAST(sum(p.runs) AS BIGINT) AS runs,
       CAST(sum(p.wickets) AS BIGINT) AS wickets, CAST(sum(p.legal_balls) AS BIGINT) AS legal_balls,
       CASE WHEN sum(p.legal_balls) > 0 THEN sum(p.runs) * 6.0 / sum(p.legal_balls) END AS run_rate
FROM p JOIN innings_rows i ON i.id = p.inning_id JOIN match_rows m ON m.id = i.match_id
GROUP BY 1, 2, 3
"""
