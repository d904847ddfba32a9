"""Data-quality reports: broken links between tables and matches loaded twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import count_if
from ..sources.tables import Warehouse

PLAYER_COLUMNS = [("batter_id", "unknown_batter"), ("bowler_id", "unknown_bowler"),
                  ("non_striker_id", "unknown_non_striker"), ("player_out", "unknown_player_out"),
                  ("fielder", "unknown_fielder")]

CHECK_NAMES = ["innings_without_match", "ball_without_innings", "ball_match_mismatch",
               "unknown_batter", "unknown_bowler", "unknown_non_striker", "unknown_player_out",
               "unknown_fielder", "null_batter", "null_bowler", "extras_mismatch"]


def referential_checks(matches: DataFrame, innings: DataFrame, deliveries: DataFrame,
                       players: DataFrame) -> DataFrame:
    """Count rows failing each link between the tables; all eleven checks are listed.

    The ball checks share one scan of the ball table: one join to the innings
    and five lookups against the set of known registry ids, then a single
    global aggregate.
    """
    known = players.where(F.col("registry").isNotNull()).select("registry").distinct()
    balls = deliveries.join(
        innings.select(F.col("id").alias("inning_id"), F.col("match_id").alias("_innings_match"),
                       F.lit(True).alias("_has_innings")), "inning_id", "left")
    for column, flag in PLAYER_COLUMNS:
        balls = balls.join(known.select(F.col("registry").alias(column),
                                        F.lit(True).alias(f"_{flag}")), column, "left")
    extras_sum = F.col("wides") + F.col("no_balls") + F.col("byes") + F.col("leg_byes")
    ball_counts = balls.agg(
        count_if(F.col("_has_innings").isNull()).alias("ball_without_innings"),
        count_if(F.col("_has_innings") & (F.col("match_id") != F.col("_innings_match")))
        .alias("ball_match_mismatch"),
        *[count_if(F.col(c).isNotNull() & F.col(f"_{flag}").isNull()).alias(flag)
          for c, flag in PLAYER_COLUMNS],
        count_if(F.col("batter_id").isNull()).alias("null_batter"),
        count_if(F.col("bowler_id").isNull()).alias("null_bowler"),
        count_if(F.col("runs_extra") != extras_sum).alias("extras_mismatch"))
    orphans = (innings.join(matches.select(F.col("id").alias("match_id")), "match_id",
                            "left_anti")
               .agg(F.lit("innings_without_match").alias("check_name"),
                    F.count(F.lit(1)).alias("bad_rows")))
    ball_names = CHECK_NAMES[1:]
    stacked = ", ".join(f"'{name}', CAST({name} AS BIGINT)" for name in ball_names)
    ball_rows = ball_counts.selectExpr(
        f"stack({len(ball_names)}, {stacked}) AS (check_name, bad_rows)")
    return orphans.unionByName(ball_rows)


MATCH_COLUMNS = ["city", "date", "event_name", "match_number", "gender", "match_type",
                 "match_type_number", "match_referee", "reserve_umpire", "tv_umpire", "umpire1",
                 "umpire2", "winner", "win_by_wickets", "overs", "player_of_match", "season",
                 "team_type", "venue", "toss_decision", "toss_winner"]


def duplicate_matches(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Groups of matches equal in every column but id and with agreeing balls.

    Grouping on all columns treats NULLs as equal; the ball statistics are
    reduced to one row per match before they join the matches.
    """
    ball_stats = (deliveries.groupBy("match_id")
                  .agg(F.count(F.lit(1)).alias("_balls"), F.sum("runs_total").alias("_runs"),
                       count_if(F.col("wicket")).alias("_wickets")))
    keyed = matches.join(ball_stats, matches["id"] == ball_stats["match_id"], "left").select(
        "id", *MATCH_COLUMNS,
        F.coalesce("_balls", F.lit(0)).alias("_balls"), "_runs",
        F.coalesce("_wickets", F.lit(0)).alias("_wickets"))
    keys = MATCH_COLUMNS + ["_balls", "_runs", "_wickets"]
    groups = (keyed.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"),
                   F.array_sort(F.collect_list("id")).alias("ids")))
    return (groups.where(F.col("copies") >= 2)
            .select("first_id", F.col("copies").cast("bigint").alias("copies"), "ids"))


def run_referential_checks(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return referential_checks(w.matches, w.innings, w.deliveries, w.players)


def run_duplicate_matches(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return duplicate_matches(w.matches, w.deliveries)


# Reference SQL (DuckDB dialect) over the stored tables, used to test the plans above.

REFERENTIAL_CHECKS_SQL = """
WITH reg AS (SELECT DISTINCT registry FROM player_rows WHERE registry IS NOT NULL),
     d AS (SELECT d.*, i.id AS i_id, i.match_id AS i_match FROM delivery_rows d
           LEFT JOIN innings_rows i ON i.id = d.inning_id)
SELECT 'innings_without_match' AS check_name,
       (SELECT count(*) FROM innings_rows WHERE match_id NOT IN (SELECT id FROM match_rows
        WHERE id IS NOT NULL)) AS bad_rows
UNION ALL SELECT 'ball_without_innings', (SELECT count(*) FROM d WHERE i_id IS NULL)
UNION ALL SELECT 'ball_match_mismatch', (SELECT count(*) FROM d WHERE i_id IS NOT NULL
                                          AND match_id <> i_match)
UNION ALL SELECT 'unknown_batter', (SELECT count(*) FROM d WHERE batter_id IS NOT NULL
                                    AND batter_id NOT IN (SELECT registry FROM reg))
UNION ALL SELECT 'unknown_bowler', (SELECT count(*) FROM d WHERE bowler_id IS NOT NULL
                                    AND bowler_id NOT IN (SELECT registry FROM reg))
UNION ALL SELECT 'unknown_non_striker', (SELECT count(*) FROM d WHERE non_striker_id IS NOT NULL
                                         AND non_striker_id NOT IN (SELECT registry FROM reg))
UNION ALL SELECT 'unknown_player_out', (SELECT count(*) FROM d WHERE player_out IS NOT NULL
                                        AND player_out NOT IN (SELECT registry FROM reg))
UNION ALL SELECT 'unknown_fielder', (SELECT count(*) FROM d WHERE fielder IS NOT NULL
                                     AND fielder NOT IN (SELECT registry FROM reg))
UNION ALL SELECT 'null_batter', (SELECT count(*) FROM d WHERE batter_id IS NULL)
UNION ALL SELECT 'null_bowler', (SELECT count(*) FROM d WHERE bowler_id IS NULL)
UNION ALL SELECT 'extras_mismatch', (SELECT count(*) FROM d
                                     WHERE runs_extra <> wides + no_balls + byes + leg_byes)
"""

DUPLICATE_MATCHES_SQL = """
WITH s AS (SELECT match_id, count(*) AS balls, sum(runs_total) AS runs,
                  count(*) FILTER (WHERE wicket) AS wickets FROM delivery_rows GROUP BY match_id),
     k AS (SELECT m.*, coalesce(s.balls, 0) AS balls, s.runs, coalesce(s.wickets, 0) AS wickets
           FROM match_rows m LEFT JOIN s ON s.match_id = m.id)
SELECT min(id) AS first_id, count(*) AS copies, list_sort(list(id)) AS ids
FROM k
GROUP BY city, date, event_name, match_number, gender, match_type, match_type_number,
         match_referee, reserve_umpire, tv_umpire, umpire1, umpire2, winner, win_by_wickets,
         overs, player_of_match, season, team_type, venue, toss_decision, toss_winner,
         balls, runs, wickets
HAVING count(*) >= 2
"""
