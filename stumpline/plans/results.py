"""Team results: wins, matches batted, win records and head-to-head tables.

All of these work on the matches and innings tables. Aggregations run before
joins so that each shuffle carries one row per group, not one per match.
"""

from __future__ import annotations

import sys
import uuid

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import count_if, percent_rounded
from ..session import checkpoint_dir, scratch_path
from ..sources.tables import Warehouse


def wins_per_team(matches: DataFrame) -> DataFrame:
    """Wins per (season, gender, winner); '' (no result or tie) is a group of its own."""
    return (matches.where(F.col("winner").isNotNull())
            .groupBy("season", "gender", "winner")
            .agg(F.count(F.lit(1)).alias("total_wins")))


def matches_batted(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Distinct matches in which each team batted, per season and gender.

    The distinct count is two plain aggregations: first to (group, match),
    then a count per group, so both shuffles are map-side combined.
    """
    joined = innings.select("match_id", "team").join(
        matches.select(F.col("id").alias("match_id"), "season", "gender"), "match_id")
    per_match = joined.select("season", "gender", "team", "match_id").distinct()
    return (per_match.groupBy("season", "gender", "team")
            .agg(F.count(F.lit(1)).alias("total_matches")))


def win_records(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Wins, matches batted in and win percentage for teams that won at least once.

    ``year`` is the season text. The percentage can pass 100 when a team wins
    a match in which it did not bat.
    """
    wins = wins_per_team(matches).withColumnRenamed("winner", "team")
    played = matches_batted(matches, innings)
    return (wins.join(played, ["season", "gender", "team"])
            .select(F.col("season").alias("year"), "gender", "team", "total_wins",
                    "total_matches",
                    percent_rounded(F.col("total_wins"), F.col("total_matches"))
                    .alias("win_percentage"))
            .orderBy(F.desc("year"), "gender", F.desc("win_percentage"), "team"))


def best_team_by_gender(matches: DataFrame, innings: DataFrame,
                        season: str = "2019") -> DataFrame:
    """The team with the highest rounded win percentage per gender in one season.

    Ties go to the smallest team name. The season filter is applied to the
    matches before any aggregation, so the scan prunes by it.
    """
    in_season = matches.where(F.col("season") == F.lit(season))
    records = win_records(in_season, innings)
    best = Window.partitionBy("gender").orderBy(F.desc("win_percentage"), "team")
    return (records.withColumn("_rank", F.row_number().over(best))
            .where(F.col("_rank") == 1)
            .select("gender", "team", F.col("win_percentage").alias("max_win_percentage"))
            .orderBy("gender"))


def win_records_all_teams(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Season records of every team that batted, with zero wins shown."""
    wins = wins_per_team(matches).withColumnRenamed("winner", "team")
    played = matches_batted(matches, innings)
    return (played.join(wins, ["season", "gender", "team"], "left")
            .select(F.col("season").alias("year"), "gender", "team",
                    F.coalesce("total_wins", F.lit(0)).cast("bigint").alias("total_wins"),
                    "total_matches")
            .withColumn("win_percentage",
                        percent_rounded(F.col("total_wins"), F.col("total_matches"))))


def match_teams(innings: DataFrame) -> DataFrame:
    """Matches whose innings hold exactly two distinct non-empty team values.

    Gives match_id, team_a (the smaller name) and team_b. The set per match is
    bounded by its innings count.
    """
    teams = (innings.where(F.col("team").isNotNull())
             .groupBy("match_id").agg(F.array_sort(F.collect_set("team")).alias("teams")))
    return (teams.where((F.size("teams") == 2) & (F.get("teams", 0) != ""))
            .select("match_id", F.get("teams", 0).alias("team_a"),
                    F.get("teams", 1).alias("team_b")))


def team_head_to_head(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Matches, wins each way and results without a winner for each pair of teams."""
    pairs = match_teams(innings)
    joined = pairs.join(matches.select(F.col("id").alias("match_id"), "gender", "winner"),
                        "match_id")
    return (joined.groupBy("gender", "team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("matches"),
                 count_if(F.col("winner") == F.col("team_a")).alias("wins_a"),
                 count_if(F.col("winner") == F.col("team_b")).alias("wins_b"),
                 count_if(F.col("winner").isNull() | (F.col("winner") == ""))
                 .alias("no_winner")))


def toss_outcomes(matches: DataFrame) -> DataFrame:
    """How often the toss winner won the match, by gender and toss decision."""
    decided = matches.where(F.col("winner").isNotNull() & (F.col("winner") != "")
                            & F.col("toss_winner").isNotNull() & (F.col("toss_winner") != ""))
    return (decided.groupBy("gender", "toss_decision")
            .agg(F.count(F.lit(1)).alias("matches"),
                 count_if(F.col("winner") == F.col("toss_winner")).alias("toss_winner_won"))
            .withColumn("win_share", percent_rounded(F.col("toss_winner_won"), F.col("matches"))))


def chase_outcomes(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Success of chases by gender and target band of twenty runs."""
    chases = innings.where(F.col("target_runs") > 0).select(
        "match_id", "team", (F.floor(F.col("target_runs") / 20) * 20).cast("bigint").alias("band"))
    joined = chases.join(matches.select(F.col("id").alias("match_id"), "gender", "winner"),
                         "match_id")
    return (joined.groupBy("gender", "band")
            .agg(F.count(F.lit(1)).alias("chases"),
                 count_if(F.col("winner") == F.col("team")).alias("won"),
                 count_if(F.col("winner").isNull() | (F.col("winner") == "")).alias("no_winner"))
            .withColumn("win_share", percent_rounded(F.col("won"), F.col("chases"))))


def reduced_targets(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Chases set over fewer overs than the match format, with the overs lost."""
    chases = innings.where((F.col("target_runs") > 0) & (F.col("target_overs") > 0))
    joined = chases.join(matches.select(F.col("id").alias("match_id"),
                                        F.col("overs").alias("match_overs")), "match_id")
    return (joined.where(F.col("target_overs") < F.col("match_overs"))
            .select(F.col("id").alias("innings_id"), "match_id", "team", "target_runs",
                    "target_overs", "match_overs",
                    (F.col("match_overs") - F.col("target_overs")).alias("overs_lost")))


def innings_runs(deliveries: DataFrame) -> DataFrame:
    """Runs (sum of runs_total) per innings id, pre-aggregated on the ball table."""
    return deliveries.groupBy("inning_id").agg(F.sum("runs_total").alias("runs"))


def first_two_innings(innings: DataFrame) -> DataFrame:
    """Per match: first and second innings (smallest ids) and the innings count."""
    ordered = (innings.groupBy("match_id")
               .agg(F.array_sort(F.collect_list(F.struct("id", "team"))).alias("rows")))
    return ordered.select(
        "match_id",
        F.get("rows", 0)["id"].alias("first_id"), F.get("rows", 0)["team"].alias("first_team"),
        F.get("rows", 1)["id"].alias("second_id"), F.get("rows", 1)["team"].alias("second_team"),
        F.size("rows").cast("bigint").alias("innings"))


def match_summary(matches: DataFrame, innings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One line per match: teams and scores of the first two innings, and the result."""
    per_innings = (deliveries.groupBy("inning_id", "match_id")
                   .agg(F.sum("runs_total").alias("runs"), F.count(F.lit(1)).alias("balls")))
    runs = per_innings.groupBy("inning_id").agg(F.sum("runs").alias("runs"))
    balls = per_innings.groupBy("match_id").agg(F.sum("balls").alias("balls"))
    two = first_two_innings(innings)
    first = runs.select(F.col("inning_id").alias("first_id"), F.col("runs").alias("first_runs"))
    second = runs.select(F.col("inning_id").alias("second_id"), F.col("runs").alias("second_runs"))
    with_runs = two.join(first, "first_id", "left").join(second, "second_id", "left")
    out = (matches.select(F.col("id").alias("match_id"), "season", "gender", "winner")
           .join(with_runs, "match_id", "left")
           .join(balls, "match_id", "left"))
    return out.select(
        "match_id", "season", "gender", "winner", "first_team",
        F.when(F.col("first_id").isNotNull(), F.coalesce("first_runs", F.lit(0)))
        .cast("bigint").alias("first_runs"),
        "second_team",
        F.when(F.col("second_id").isNotNull(), F.coalesce("second_runs", F.lit(0)))
        .cast("bigint").alias("second_runs"),
        F.coalesce("innings", F.lit(0)).cast("bigint").alias("innings"),
        F.coalesce("balls", F.lit(0)).cast("bigint").alias("balls"))


def venue_summary(matches: DataFrame, innings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per venue: matches, mean first-innings runs and wins by the side batting first."""
    first = (innings.groupBy("match_id")
             .agg(F.min_by(F.struct("id", "team"), "id").alias("first")))
    first = first.select("match_id", F.col("first.id").alias("first_id"),
                         F.col("first.team").alias("first_team"))
    runs = innings_runs(deliveries).withColumnRenamed("inning_id", "first_id")
    first = first.join(runs, "first_id", "left").withColumn(
        "first_runs", F.coalesce("runs", F.lit(0)))
    joined = matches.select(F.col("id").alias("match_id"), "venue", "winner").join(
        first, "match_id", "left")
    return (joined.groupBy("venue")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.avg(F.when(F.col("first_id").isNotNull(), F.col("first_runs")))
                 .alias("avg_first_innings_runs"),
                 count_if(F.col("winner") == F.col("first_team")).alias("bat_first_wins")))


# Ship this module's Python functions by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELO_START = 1500.0
ELO_K = 20.0


def rated_matches(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Decided matches between exactly two named teams, with a date."""
    pairs = match_teams(innings)
    games = matches.where(F.col("date").isNotNull() & (F.col("date") != "")).select(
        F.col("id").alias("match_id"), "gender", "date", "winner")
    joined = games.join(pairs, "match_id")
    decided = (F.col("winner") == F.col("team_a")) | (F.col("winner") == F.col("team_b"))
    return (joined.where(decided)
            .select("gender", "date", "match_id", "team_a", "team_b", "winner"))


ELO_STATE_DDL = "gkey string, gender string, team string, rating double, rated_matches bigint"


def _gender_key(gender: Column) -> Column:
    """A non-null grouping key per gender, so a NULL gender is a group too."""
    return F.when(gender.isNull(), F.lit("null")).otherwise(F.concat(F.lit("="), gender))


def _elo_replay(games: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    """Continue one gender's ratings through a chunk of its matches, in (date, id) order."""
    rating = dict(zip(state["team"], state["rating"]))
    played = dict(zip(state["team"], state["rated_matches"]))
    source = games if len(games) else state
    if not len(source):
        return pd.DataFrame(columns=["gkey", "gender", "team", "rating", "rated_matches"])
    gkey, gender = source["gkey"].iloc[0], source["gender"].iloc[0]
    games = games.sort_values(["date", "match_id"], kind="mergesort")
    for a, b, w in zip(games["team_a"], games["team_b"], games["winner"]):
        ra = rating.get(a, ELO_START)
        rb = rating.get(b, ELO_START)
        expected_a = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0))
        delta = ELO_K * (1.0 - expected_a) if w == a else -ELO_K * expected_a
        rating[a] = ra + delta
        rating[b] = rb - delta
        played[a] = played.get(a, 0) + 1
        played[b] = played.get(b, 0) + 1
    teams = list(rating)
    return pd.DataFrame({"gkey": [gkey] * len(teams), "gender": [gender] * len(teams),
                         "team": teams, "rating": [rating[t] for t in teams],
                         "rated_matches": [played[t] for t in teams]})


def team_elo_ratings(matches: DataFrame, innings: DataFrame,
                     rows_per_chunk: int = 2_000_000) -> DataFrame:
    """Elo rating of every team after its last decided match, per gender.

    Elo is a sequential recurrence, so matches are replayed in (date, id)
    order. They are range-partitioned by (date, id) into chunks of bounded
    size; chunk after chunk, each gender's matches in the chunk are cogrouped
    with that gender's current ratings and replayed in one task. A task thus
    holds one chunk of one gender plus one rating per team, never the whole
    history, and the ratings stay in Spark between chunks.
    """
    spark = matches.sparkSession
    games = rated_matches(matches, innings).withColumn("gkey", _gender_key(F.col("gender")))
    state = spark.createDataFrame([], ELO_STATE_DDL)
    total = games.count()
    chunks = max(1, -(-total // rows_per_chunk))
    if chunks == 1:
        parts = [games]
    else:
        checkpoint_dir(spark)
        path = scratch_path(spark, f"elo-chunks-{uuid.uuid4().hex[:12]}")
        (games.repartitionByRange(chunks, "date", "match_id")
         .withColumn("_chunk", F.spark_partition_id())
         .write.partitionBy("_chunk").parquet(path))
        stored = spark.read.parquet(path)
        parts = [stored.where(F.col("_chunk") == c).drop("_chunk") for c in range(chunks)]
    for i, part in enumerate(parts):
        state = (part.groupBy("gkey").cogroup(state.groupBy("gkey"))
                 .applyInPandas(_elo_replay, ELO_STATE_DDL))
        if i < len(parts) - 1:
            state = state.checkpoint(eager=True)
    return state.select("gender", "team", "rating", "rated_matches")


def venue_phase_scoring(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Run rate per venue, format and innings phase.

    Balls are first reduced to one row per innings and phase. An innings lies
    in one match, so counting those rows counts distinct innings.
    """
    phase = F.when(F.col("over") < 6, "powerplay").when(F.col("over") < 15, "middle").otherwise("death")
    per_innings = (deliveries.where(F.col("over").isNotNull())
                   .groupBy("match_id", "inning_id", phase.alias("phase"))
                   .agg(F.sum(F.coalesce("runs_total", F.lit(0))).alias("runs"),
                        F.count_if(F.col("wicket")).alias("wickets"),
                        F.count_if((F.col("wides") == 0) & (F.col("no_balls") == 0)).alias("legal_balls")))
    venues = matches.select(F.col("id").alias("match_id"), "venue", "match_type")
    return (per_innings.join(venues, "match_id").groupBy("venue", "match_type", "phase")
            .agg(F.count("inning_id").alias("innings"), F.sum("runs").alias("runs"),
                 F.sum("wickets").alias("wickets"), F.sum("legal_balls").alias("legal_balls"))
            .withColumn("run_rate", F.when(F.col("legal_balls") > 0,
                                           F.col("runs") * 6.0 / F.col("legal_balls"))))


def run_venue_phase_scoring(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return venue_phase_scoring(w.matches, w.deliveries)


def run_wins_per_team(spark: SparkSession, base: str) -> DataFrame:
    return wins_per_team(Warehouse(spark, base).matches)


def run_matches_batted(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return matches_batted(w.matches, w.innings)


def run_win_records(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return win_records(w.matches, w.innings)


def run_best_team_by_gender(spark: SparkSession, base: str, season: str = "2019") -> DataFrame:
    w = Warehouse(spark, base)
    return best_team_by_gender(w.matches, w.innings, season)


def run_win_records_all_teams(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return win_records_all_teams(w.matches, w.innings)


def run_team_head_to_head(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return team_head_to_head(w.matches, w.innings)


def run_toss_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return toss_outcomes(Warehouse(spark, base).matches)


def run_chase_outcomes(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return chase_outcomes(w.matches, w.innings)


def run_reduced_targets(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return reduced_targets(w.matches, w.innings)


def run_match_summary(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return match_summary(w.matches, w.innings, w.deliveries)


def run_venue_summary(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return venue_summary(w.matches, w.innings, w.deliveries)


def run_team_elo_ratings(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return team_elo_ratings(w.matches, w.innings)


# Reference SQL (DuckDB dialect) over the stored tables, used to test the plans above.

WINS_PER_TEAM_SQL = """
SELECT season, gender, winner, count(*) AS total_wins
FROM match_rows WHERE winner IS NOT NULL
GROUP BY season, gender, winner
"""

MATCHES_BATTED_SQL = """
SELECT m.season, m.gender, i.team, count(DISTINCT i.match_id) AS total_matches
FROM innings_rows i JOIN match_rows m ON i.match_id = m.id
GROUP BY m.season, m.gender, i.team
"""

WIN_RECORDS_SQL = """
WITH w AS (SELECT season, gender, winner AS team, count(*) AS total_wins
           FROM match_rows WHERE winner IS NOT NULL GROUP BY 1, 2, 3),
     p AS (SELECT m.season, m.gender, i.team, count(DISTINCT m.id) AS total_matches
           FROM match_rows m JOIN innings_rows i ON m.id = i.match_id GROUP BY 1, 2, 3)
SELECT w.season AS year, w.gender, w.team, w.total_wins, p.total_matches,
       ((w.total_wins * 20000 + p.total_matches) // (2 * p.total_matches)) / 100.0
         AS win_percentage
FROM w JOIN p ON w.season = p.season AND w.gender = p.gender AND w.team = p.team
"""

BEST_TEAM_BY_GENDER_SQL = """
WITH r AS (""" + WIN_RECORDS_SQL + """)
SELECT gender, team, win_percentage AS max_win_percentage
FROM (SELECT *, row_number() OVER (PARTITION BY gender ORDER BY win_percentage DESC, team)
        AS rk FROM r WHERE year = '2019') t
WHERE rk = 1
"""

WIN_RECORDS_ALL_TEAMS_SQL = """
WITH p AS (SELECT m.season, m.gender, i.team, count(DISTINCT m.id) AS total_matches
           FROM match_rows m JOIN innings_rows i ON m.id = i.match_id GROUP BY 1, 2, 3),
     w AS (SELECT season, gender, winner AS team, count(*) AS total_wins
           FROM match_rows WHERE winner IS NOT NULL GROUP BY 1, 2, 3)
SELECT p.season AS year, p.gender, p.team, coalesce(w.total_wins, 0) AS total_wins,
       p.total_matches,
       ((coalesce(w.total_wins, 0) * 20000 + p.total_matches) // (2 * p.total_matches)) / 100.0
         AS win_percentage
FROM p LEFT JOIN w ON p.season = w.season AND p.gender = w.gender AND p.team = w.team
"""

TOSS_OUTCOMES_SQL = """
SELECT gender, toss_decision, count(*) AS matches,
       count(*) FILTER (WHERE winner = toss_winner) AS toss_winner_won,
       ((count(*) FILTER (WHERE winner = toss_winner) * 20000 + count(*)) // (2 * count(*)))
         / 100.0 AS win_share
FROM match_rows
WHERE winner IS NOT NULL AND winner <> '' AND toss_winner IS NOT NULL AND toss_winner <> ''
GROUP BY gender, toss_decision
"""

CHASE_OUTCOMES_SQL = """
SELECT m.gender, CAST(floor(i.target_runs / 20) * 20 AS BIGINT) AS band, count(*) AS chases,
       count(*) FILTER (WHERE m.winner = i.team) AS won,
       count(*) FILTER (WHERE m.winner IS NULL OR m.winner = '') AS no_winner,
       ((count(*) FILTER (WHERE m.winner = i.team) * 20000 + count(*)) // (2 * count(*)))
         / 100.0 AS win_share
FROM innings_rows i JOIN match_rows m ON i.match_id = m.id
WHERE i.target_runs > 0
GROUP BY 1, 2
"""

REDUCED_TARGETS_SQL = """
SELECT i.id AS innings_id, i.match_id, i.team, i.target_runs, i.target_overs,
       m.overs AS match_overs, m.overs - i.target_overs AS overs_lost
FROM innings_rows i JOIN match_rows m ON i.match_id = m.id
WHERE i.target_runs > 0 AND i.target_overs > 0 AND i.target_overs < m.overs
"""

TEAM_HEAD_TO_HEAD_SQL = """
WITH t AS (SELECT match_id, min(team) AS team_a, max(team) AS team_b
           FROM innings_rows WHERE team IS NOT NULL GROUP BY match_id
           HAVING count(DISTINCT team) = 2 AND min(team) <> '')
SELECT m.gender, t.team_a, t.team_b, count(*) AS matches,
       count(*) FILTER (WHERE m.winner = t.team_a) AS wins_a,
       count(*) FILTER (WHERE m.winner = t.team_b) AS wins_b,
       count(*) FILTER (WHERE m.winner IS NULL OR m.winner = '') AS no_winner
FROM t JOIN match_rows m ON m.id = t.match_id
GROUP BY 1, 2, 3
"""

MATCH_SUMMARY_SQL = """
WITH r AS (SELECT match_id, id, team,
                  row_number() OVER (PARTITION BY match_id ORDER BY id) AS rn,
                  count(*) OVER (PARTITION BY match_id) AS n
           FROM innings_rows),
     runs AS (SELECT inning_id, sum(runs_total) AS runs FROM delivery_rows GROUP BY 1),
     balls AS (SELECT match_id, count(*) AS balls FROM delivery_rows GROUP BY 1)
SELECT m.id AS match_id, m.season, m.gender, m.winner,
       f.team AS first_team,
       CAST(CASE WHEN f.id IS NOT NULL THEN coalesce(fr.runs, 0) END AS BIGINT) AS first_runs,
       s.team AS second_team,
       CAST(CASE WHEN s.id IS NOT NULL THEN coalesce(sr.runs, 0) END AS BIGINT) AS second_runs,
       coalesce(f.n, 0) AS innings, coalesce(b.balls, 0) AS balls
FROM match_rows m
LEFT JOIN r f ON f.match_id = m.id AND f.rn = 1
LEFT JOIN r s ON s.match_id = m.id AND s.rn = 2
LEFT JOIN runs fr ON fr.inning_id = f.id
LEFT JOIN runs sr ON sr.inning_id = s.id
LEFT JOIN balls b ON b.match_id = m.id
"""

VENUE_SUMMARY_SQL = """
WITH f AS (SELECT match_id, id AS first_id, team AS first_team FROM (
             SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY id) AS rn
             FROM innings_rows) WHERE rn = 1),
     runs AS (SELECT inning_id, sum(runs_total) AS runs FROM delivery_rows GROUP BY 1)
SELECT m.venue, count(*) AS matches,
       avg(CASE WHEN f.first_id IS NOT NULL THEN coalesce(r.runs, 0) END)
         AS avg_first_innings_runs,
       count(*) FILTER (WHERE m.winner = f.first_team) AS bat_first_wins
FROM match_rows m LEFT JOIN f ON f.match_id = m.id LEFT JOIN runs r ON r.inning_id = f.first_id
GROUP BY m.venue
"""
