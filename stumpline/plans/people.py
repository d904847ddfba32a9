"""People: player lookup, active players, officials, awards and named balls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import count_if
from ..operators.joins import names_by_id
from ..sources.tables import Warehouse


def player_lookup(players: DataFrame, name: str) -> DataFrame:
    """The stored row whose name equals ``name`` exactly, or no row."""
    return players.where(F.col("name") == F.lit(name)).select("name", "registry")


def active_players(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Every id that batted or bowled, with flags for each role and its name."""
    roles = deliveries.select(F.explode(F.array(
        F.struct(F.col("batter_id").alias("id"), F.lit(True).alias("bat"),
                 F.lit(False).alias("bowl")),
        F.struct(F.col("bowler_id").alias("id"), F.lit(False).alias("bat"),
                 F.lit(True).alias("bowl")))).alias("r")).where(F.col("r.id").isNotNull())
    flags = (roles.groupBy(F.col("r.id").alias("id"))
             .agg(F.max("r.bat").alias("batted"), F.max("r.bowl").alias("bowled")))
    names = names_by_id(players).withColumnRenamed("registry", "id")
    return flags.join(names, "id", "left").select("id", "batted", "bowled", "name")


OFFICIAL_ROLES = [("umpire1", "on_field"), ("umpire2", "on_field"), ("tv_umpire", "tv"),
                  ("reserve_umpire", "reserve"), ("match_referee", "referee")]


def umpire_appearances(matches: DataFrame) -> DataFrame:
    """Matches officiated by each person, by role."""
    named = matches.select("id", F.explode(F.array(*[
        F.struct(F.col(c).alias("official"), F.lit(role).alias("role"))
        for c, role in OFFICIAL_ROLES])).alias("o"))
    named = named.where(F.col("o.official").isNotNull() & (F.col("o.official") != ""))
    per_match = (named.groupBy("id", F.col("o.official").alias("official"))
                 .agg(*[F.max(F.col("o.role") == role).alias(role)
                        for role in ("on_field", "tv", "reserve", "referee")]))
    return (per_match.groupBy("official")
            .agg(*[count_if(F.col(role)).alias(role)
                   for role in ("on_field", "tv", "reserve", "referee")],
                 F.count(F.lit(1)).alias("matches")))


def player_of_match_awards(matches: DataFrame) -> DataFrame:
    """Player-of-the-match awards per name and season, the name as stored."""
    awarded = matches.where(F.col("player_of_match").isNotNull()
                            & (F.col("player_of_match") != ""))
    return (awarded.groupBy(F.col("player_of_match").alias("player_name"), "season")
            .agg(F.count(F.lit(1)).alias("awards")))


def named_deliveries(matches: DataFrame, innings: DataFrame, deliveries: DataFrame,
                     players: DataFrame) -> DataFrame:
    """Every ball with season, batting team and the names of the people on it."""
    names = names_by_id(players)
    out = deliveries.join(
        matches.select(F.col("id").alias("match_id"), "season", "gender"), "match_id", "left")
    out = out.join(innings.select(F.col("id").alias("inning_id"),
                                  F.col("team").alias("batting_team")), "inning_id", "left")
    for column, alias in [("batter_id", "batter"), ("bowler_id", "bowler"),
                          ("non_striker_id", "non_striker"), ("player_out", "player_out_name"),
                          ("fielder", "fielder_name")]:
        out = out.join(names.select(F.col("registry").alias(column), F.col("name").alias(alias)),
                       column, "left")
    return out.select(F.col("id").alias("delivery_id"), "season", "gender", "batting_team",
                      "batter", "bowler", "non_striker", "player_out_name", "fielder_name",
                      "over", "runs_batter", "runs_total", "wicket", "wicket_kind")


def run_player_lookup(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    players = Warehouse(spark, base).players
    if name is None:
        first = players.orderBy("name").select("name").first()
        name = first.name if first else ""
    return player_lookup(players, name)


def run_active_players(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return active_players(w.deliveries, w.players)


def run_umpire_appearances(spark: SparkSession, base: str) -> DataFrame:
    return umpire_appearances(Warehouse(spark, base).matches)


def run_player_of_match_awards(spark: SparkSession, base: str) -> DataFrame:
    return player_of_match_awards(Warehouse(spark, base).matches)


def run_named_deliveries(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return named_deliveries(w.matches, w.innings, w.deliveries, w.players)


# Reference SQL (DuckDB dialect) over the stored tables, used to test the plans above.

ACTIVE_PLAYERS_SQL = """
WITH names AS (SELECT registry, min(name) AS name FROM player_rows
               WHERE registry IS NOT NULL GROUP BY registry),
     r AS (SELECT batter_id AS id, true AS bat, false AS bowl FROM delivery_rows
           UNION ALL SELECT bowler_id, false, true FROM delivery_rows)
SELECT r.id, bool_or(bat) AS batted, bool_or(bowl) AS bowled, n.name
FROM r LEFT JOIN names n ON n.registry = r.id WHERE r.id IS NOT NULL GROUP BY r.id, n.name
"""

UMPIRE_APPEARANCES_SQL = """
WITH o AS (SELECT id, umpire1 AS official, 'on_field' AS role FROM match_rows
           UNION ALL SELECT id, umpire2, 'on_field' FROM match_rows
           UNION ALL SELECT id, tv_umpire, 'tv' FROM match_rows
           UNION ALL SELECT id, reserve_umpire, 'reserve' FROM match_rows
           UNION ALL SELECT id, match_referee, 'referee' FROM match_rows),
     per AS (SELECT id, official, bool_or(role = 'on_field') AS on_field,
                    bool_or(role = 'tv') AS tv,
                    bool_or(role = 'reserve') AS reserve, bool_or(role = 'referee') AS referee
             FROM o WHERE official IS NOT NULL AND official <> '' GROUP BY id, official)
SELECT official, count(*) FILTER (WHERE on_field) AS on_field, count(*) FILTER (WHERE tv) AS tv,
       count(*) FILTER (WHERE reserve) AS reserve, count(*) FILTER (WHERE referee) AS referee,
       count(*) AS matches
FROM per GROUP BY official
"""

PLAYER_OF_MATCH_AWARDS_SQL = """
SELECT player_of_match AS player_name, season, count(*) AS awards
FROM match_rows WHERE player_of_match IS NOT NULL AND player_of_match <> ''
GROUP BY 1, 2
"""

PLAYER_LOOKUP_SQL = """
SELECT name, registry FROM player_rows WHERE name = (SELECT min(name) FROM player_rows)
"""

NAMED_DELIVERIES_SQL = """
WITH names AS (SELECT registry, min(name) AS name FROM player_rows
               WHERE registry IS NOT NULL GROUP BY registry)
SELECT d.id AS delivery_id, m.season, m.gender, i.team AS batting_team, a.name AS batter,
       b.name AS bowler, c.name AS non_striker, o.name AS player_out_name, f.name AS fielder_name,
       d.over, d.runs_batter, d.runs_total, d.wicket, d.wicket_kind
FROM delivery_rows d
LEFT JOIN match_rows m ON m.id = d.match_id
LEFT JOIN innings_rows i ON i.id = d.inning_id
LEFT JOIN names a ON a.registry = d.batter_id
LEFT JOIN names b ON b.registry = d.bowler_id
LEFT JOIN names c ON c.registry = d.non_striker_id
LEFT JOIN names o ON o.registry = d.player_out
LEFT JOIN names f ON f.registry = d.fielder
"""
