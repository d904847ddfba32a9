"""Batting reports: totals, scorecards, strike rates, head-to-head and stands.

Strike rates follow the warehouse's counting of balls: every row a batter was
on strike for counts, wides included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import count_if, is_bowler_wicket, runs_conceded
from ..operators.joins import deal_by_key, names_by_id
from ..sources.tables import Warehouse


def batter_totals(deliveries: DataFrame) -> DataFrame:
    """Balls faced and runs per batter id over all matches."""
    return (deliveries.where(F.col("batter_id").isNotNull())
            .groupBy("batter_id")
            .agg(F.count(F.lit(1)).alias("balls"),
                 F.coalesce(F.sum("runs_batter"), F.lit(0)).cast("bigint").alias("runs")))


def batting_scorecard(deliveries: DataFrame) -> DataFrame:
    """Per innings and batter: runs, balls, fours, sixes and whether dismissed.

    A batter is dismissed when any ball of the innings names them as the
    player out, including a run out at the non-striker's end.
    """
    batted = (deliveries.where(F.col("batter_id").isNotNull())
              .groupBy("inning_id", "batter_id")
              .agg(F.min("match_id").alias("match_id"),
                   F.sum("runs_batter").alias("runs"),
                   F.count(F.lit(1)).alias("balls"),
                   count_if(F.col("runs_batter") == 4).alias("fours"),
                   count_if(F.col("runs_batter") == 6).alias("sixes")))
    outs = (deliveries.where(F.col("wicket") & F.col("player_out").isNotNull())
            .select("inning_id", F.col("player_out").alias("batter_id"))
            .groupBy("inning_id", "batter_id").agg(F.lit(True).alias("dismissed")))
    return (batted.join(outs, ["inning_id", "batter_id"], "left")
            .select("inning_id", "batter_id", "match_id", "runs", "balls", "fours", "sixes",
                    F.coalesce("dismissed", F.lit(False)).alias("dismissed"),
                    (F.col("runs") * F.lit(100.0) / F.col("balls")).alias("strike_rate")))


def top_strike_rates(deliveries: DataFrame, innings: DataFrame, matches: DataFrame,
                     players: DataFrame, season: str = "2019/20", k: int = 10) -> DataFrame:
    """The k best strike rates of one season, ties broken by player name.

    The season filter reaches the matches scan; the resulting innings ids are
    semi-joined to the balls, which are reduced to one row per batter id
    before the players join.
    """
    season_matches = matches.where(F.col("season") == F.lit(season)).select(
        F.col("id").alias("match_id"))
    season_innings = innings.join(season_matches, "match_id", "left_semi").select(
        F.col("id").alias("inning_id"))
    balls = deliveries.select("inning_id", "batter_id", "runs_batter").join(
        season_innings, "inning_id", "left_semi")
    per_batter = (balls.groupBy("batter_id")
                  .agg(F.sum("runs_batter").alias("runs"), F.count(F.lit(1)).alias("balls")))
    named = per_batter.join(players.select("name", "registry"),
                            F.col("batter_id") == F.col("registry"))
    rates = (named.groupBy(F.col("name").alias("player_name"))
             .agg((F.sum("runs") * F.lit(100.0) / F.sum("balls")).alias("strike_rate")))
    return rates.orderBy(F.desc("strike_rate"), "player_name").limit(k)


def strike_rates_by_season(deliveries: DataFrame, innings: DataFrame, matches: DataFrame,
                           players: DataFrame) -> DataFrame:
    """Strike rate of every named batter in every season, unrounded.

    Balls are first reduced to (innings, batter) totals, so the joins carry
    one row per batter innings instead of one per ball.
    """
    per_innings = (deliveries.groupBy("inning_id", "batter_id")
                   .agg(F.count(F.lit(1)).alias("balls"), F.sum("runs_batter").alias("runs")))
    seasons = innings.select(F.col("id").alias("inning_id"),
                             F.col("match_id").alias("_mid")).join(
        matches.select(F.col("id").alias("_mid"), "season"), "_mid")
    joined = per_innings.join(seasons, "inning_id").join(
        players.select("name", "registry"),
        F.col("batter_id") == F.col("registry"))
    return (joined.groupBy("season", F.col("name").alias("player_name"))
            .agg(F.sum("balls").cast("bigint").alias("total_balls"),
                 F.sum("runs").cast("bigint").alias("total_runs"))
            .withColumn("strike_rate",
                        F.col("total_runs") * F.lit(100.0) / F.col("total_balls")))


def season_batting_leaders(deliveries: DataFrame, matches: DataFrame, players: DataFrame,
                           k: int = 5) -> DataFrame:
    """The k highest run scorers of each season and gender."""
    per_match = (deliveries.groupBy("match_id", "batter_id")
                 .agg(F.count(F.lit(1)).alias("balls"), F.sum("runs_batter").alias("runs")))
    joined = per_match.join(matches.select(F.col("id").alias("match_id"), "season", "gender"),
                            "match_id").join(
        players.select("name", "registry"),
        F.col("batter_id") == F.col("registry"))
    totals = (joined.groupBy("season", "gender", F.col("name").alias("player_name"))
              .agg(F.sum("runs").cast("bigint").alias("runs"),
                   F.sum("balls").cast("bigint").alias("balls")))
    order = Window.partitionBy("season", "gender").orderBy(F.desc("runs"), "player_name")
    return (totals.withColumn("rank", F.row_number().over(order).cast("bigint"))
            .where(F.col("rank") <= k)
            .select("season", "gender", "rank", "player_name", "runs", "balls"))


def player_id_by_name(players: DataFrame, name: str) -> list[str]:
    """Registry ids stored for an exact name (names are unique, so one at most)."""
    rows = (players.where(F.col("name") == F.lit(name)).where(F.col("registry").isNotNull())
            .select("registry").distinct().collect())
    return [r.registry for r in rows]


def head_to_head(deliveries: DataFrame, players: DataFrame, bowler: str) -> DataFrame:
    """Balls, runs and strike rate of each batter against one named bowler.

    The bowler's id is looked up first and becomes a literal filter, which
    Parquet uses to skip row groups of other bowlers.
    """
    ids = player_id_by_name(players, bowler)
    balls = deliveries.where(F.col("bowler_id").isin(ids) if ids else F.lit(False))
    per_batter = (balls.groupBy("batter_id")
                  .agg(F.count(F.lit(1)).alias("deliveries"),
                       F.sum("runs_batter").alias("total_runs")))
    named = per_batter.join(players.select("name", "registry"),
                            F.col("batter_id") == F.col("registry"))
    return named.select(
        "name", "deliveries", "total_runs",
        ((F.col("total_runs") / F.col("deliveries")) * F.lit(100)).cast("double")
        .alias("strike_rate"))


def all_head_to_head(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Every batter against every bowler: balls, runs, dismissals and strike rate."""
    pairs = (deliveries.where(F.col("batter_id").isNotNull() & F.col("bowler_id").isNotNull())
             .groupBy("batter_id", "bowler_id")
             .agg(F.count(F.lit(1)).alias("deliveries"),
                  F.sum("runs_batter").alias("total_runs"),
                  count_if(F.col("wicket") & (F.col("player_out") == F.col("batter_id")))
                  .alias("dismissals")))
    names = names_by_id(players)
    batter_names = names.select(F.col("registry").alias("batter_id"),
                                F.col("name").alias("batter_name"))
    bowler_names = names.select(F.col("registry").alias("bowler_id"),
                                F.col("name").alias("bowler_name"))
    return (pairs.join(batter_names, "batter_id", "left").join(bowler_names, "bowler_id", "left")
            .select("batter_id", "bowler_id", "batter_name", "bowler_name", "deliveries",
                    "total_runs", "dismissals",
                    ((F.col("total_runs") / F.col("deliveries")) * F.lit(100)).cast("double")
                    .alias("strike_rate")))


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Batting stands: maximal runs of consecutive balls by the same two batters."""
    return _stands(deliveries).drop("wickets_before")


def _stands(deliveries: DataFrame) -> DataFrame:
    """Stands, with the wickets that fell in their innings before them.

    Balls are ordered by id within an innings, so the window holds one
    innings at a time. A pair coming back after an interruption starts anew.
    Innings are dealt to more tasks as the table grows, and stands add up without
    sorting the balls again, so a task's memory stays the same.
    """
    b, n = F.col("batter_id"), F.col("non_striker_id")
    either_null = b.isNull() | n.isNull()
    player_a = F.when(either_null, F.lit(None).cast("string")).otherwise(F.least(b, n))
    player_b = F.when(b.isNull(), n).when(n.isNull(), b).otherwise(F.greatest(b, n))
    balls = deal_by_key(deliveries.select("inning_id", "id", "runs_total", "wicket",
                                          player_a.alias("player_a"), player_b.alias("player_b")),
                        "inning_id")
    order = Window.partitionBy("inning_id").orderBy("id")
    prev_a = F.lag("player_a").over(order)
    prev_b = F.lag("player_b").over(order)
    first = F.lag("id").over(order).isNull()
    starts = first | ~(prev_a.eqNullSafe(F.col("player_a")) & prev_b.eqNullSafe(F.col("player_b")))
    marked = balls.withColumn("_start", F.when(starts, 1).otherwise(0))
    numbered = marked.withColumn(
        "_stand", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_fallen", F.coalesce(F.sum(F.when(F.col("wicket"), 1).otherwise(0)).over(
            order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (numbered.groupBy("inning_id", "_stand", "player_a", "player_b")
            .agg(F.min("id").alias("first_ball_id"), F.max("id").alias("last_ball_id"),
                 F.count(F.lit(1)).alias("balls"), F.sum("runs_total").alias("runs"),
                 F.max_by("wicket", "id").alias("ended_by_wicket"),
                 F.min("_fallen").alias("wickets_before"))
            .select("inning_id", "first_ball_id", "last_ball_id", "player_a", "player_b", "balls",
                    "runs", "ended_by_wicket", "wickets_before"))


def player_career(players: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Career batting and bowling totals of each registered player who batted or bowled.

    Counts are 0 when a player has no balls in a role; sums of runs follow SQL
    and are NULL when there is nothing to add.

    Each ball is unpivoted into its three roles and aggregated once per
    (player, match) and then per player, so the busiest bowler's balls are
    combined map-side rather than gathered in one task.
    """
    roles = deliveries.select(
        "match_id", "runs_batter", "wides", "no_balls", "wicket", "wicket_kind",
        F.explode(F.array(
            F.struct(F.col("batter_id").alias("pid"), F.lit("bat").alias("role")),
            F.struct(F.col("bowler_id").alias("pid"), F.lit("bowl").alias("role")),
            F.struct(F.col("non_striker_id").alias("pid"), F.lit("run").alias("role")),
        )).alias("r")).where(F.col("r.pid").isNotNull())
    is_bat = F.col("r.role") == "bat"
    is_bowl = F.col("r.role") == "bowl"
    per_match = (roles.groupBy(F.col("r.pid").alias("registry"), "match_id")
                 .agg(count_if(is_bat).alias("balls_faced"),
                      F.sum(F.when(is_bat, F.col("runs_batter"))).alias("runs"),
                      count_if(is_bowl).alias("balls_bowled"),
                      F.sum(F.when(is_bowl, runs_conceded())).alias("runs_conceded"),
                      count_if(is_bowl & is_bowler_wicket()).alias("wickets")))
    careers = (per_match.groupBy("registry")
               .agg(F.count(F.lit(1)).alias("matches"),
                    F.sum("balls_faced").cast("bigint").alias("balls_faced"),
                    F.sum("runs").cast("bigint").alias("runs"),
                    F.sum("balls_bowled").cast("bigint").alias("balls_bowled"),
                    F.sum("runs_conceded").cast("bigint").alias("runs_conceded"),
                    F.sum("wickets").cast("bigint").alias("wickets"))
               .where((F.col("balls_faced") > 0) | (F.col("balls_bowled") > 0)))
    return (players.select("name", "registry").where(F.col("registry").isNotNull())
            .join(careers, "registry")
            .select("registry", "name", "matches", "balls_faced", "runs", "balls_bowled",
                    "runs_conceded", "wickets"))


def run_batter_totals(spark: SparkSession, base: str) -> DataFrame:
    return batter_totals(Warehouse(spark, base).deliveries)


def run_batting_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return batting_scorecard(Warehouse(spark, base).deliveries)


def run_top_strike_rates(spark: SparkSession, base: str, season: str = "2019/20",
                         k: int = 10) -> DataFrame:
    w = Warehouse(spark, base)
    return top_strike_rates(w.deliveries, w.innings, w.matches, w.players, season, k)


def run_strike_rates_by_season(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return strike_rates_by_season(w.deliveries, w.innings, w.matches, w.players)


def run_season_batting_leaders(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    w = Warehouse(spark, base)
    return season_batting_leaders(w.deliveries, w.matches, w.players, k)


def run_all_head_to_head(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return all_head_to_head(w.deliveries, w.players)


def busiest_bowler_name(deliveries: DataFrame, players: DataFrame) -> str | None:
    """Name of the bowler with the most balls; the default subject of head-to-head."""
    top = (deliveries.where(F.col("bowler_id").isNotNull()).groupBy("bowler_id").count()
           .join(players, F.col("bowler_id") == F.col("registry"))
           .orderBy(F.desc("count"), "name").select("name").first())
    return top.name if top else None


def run_head_to_head(spark: SparkSession, base: str, bowler: str | None = None) -> DataFrame:
    w = Warehouse(spark, base)
    if bowler is None:
        bowler = busiest_bowler_name(w.deliveries, w.players) or ""
    return head_to_head(w.deliveries, w.players, bowler)


def run_partnerships(spark: SparkSession, base: str) -> DataFrame:
    return partnerships(Warehouse(spark, base).deliveries)


def run_player_career(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return player_career(w.players, w.deliveries)


# Reference SQL (DuckDB dialect) over the stored tables, used to test the plans above.

BATTER_TOTALS_SQL = """
SELECT batter_id, count(*) AS balls, CAST(coalesce(sum(runs_batter), 0) AS BIGINT) AS runs
FROM delivery_rows WHERE batter_id IS NOT NULL GROUP BY batter_id
"""

BATTING_SCORECARD_SQL = """
WITH outs AS (SELECT DISTINCT inning_id, player_out FROM delivery_rows
              WHERE wicket AND player_out IS NOT NULL)
SELECT d.inning_id, d.batter_id, min(d.match_id) AS match_id,
       CAST(sum(d.runs_batter) AS BIGINT) AS runs, count(*) AS balls,
       count(*) FILTER (WHERE d.runs_batter = 4) AS fours,
       count(*) FILTER (WHERE d.runs_batter = 6) AS sixes,
       bool_or(o.player_out IS NOT NULL) AS dismissed,
       sum(d.runs_batter) * 100.0 / count(*) AS strike_rate
FROM delivery_rows d
LEFT JOIN outs o ON o.inning_id = d.inning_id AND o.player_out = d.batter_id
WHERE d.batter_id IS NOT NULL
GROUP BY d.inning_id, d.batter_id
"""

STRIKE_RATES_BY_SEASON_SQL = """
SELECT m.season, p.name AS player_name, count(*) AS total_balls,
       CAST(sum(d.runs_batter) AS BIGINT) AS total_runs,
       sum(d.runs_batter) * 100.0 / count(*) AS strike_rate
FROM delivery_rows d
JOIN innings_rows i ON d.inning_id = i.id
JOIN match_rows m ON i.match_id = m.id
JOIN player_rows p ON p.registry = d.batter_id
GROUP BY m.season, p.name
"""

SEASON_BATTING_LEADERS_SQL = """
WITH t AS (SELECT m.season, m.gender, p.name AS player_name,
                  CAST(sum(d.runs_batter) AS BIGINT) AS runs, count(*) AS balls
           FROM delivery_rows d JOIN match_rows m ON d.match_id = m.id
           JOIN player_rows p ON p.registry = d.batter_id
           GROUP BY 1, 2, 3)
SELECT season, gender, rank, player_name, runs, balls FROM (
  SELECT *, row_number() OVER (PARTITION BY season, gender
                               ORDER BY runs DESC NULLS LAST, player_name) AS rank FROM t)
WHERE rank <= 5
"""

ALL_HEAD_TO_HEAD_SQL = """
WITH names AS (SELECT registry, min(name) AS name FROM player_rows
               WHERE registry IS NOT NULL GROUP BY registry),
     pairs AS (SELECT batter_id, bowler_id, count(*) AS deliveries,
                      CAST(sum(runs_batter) AS BIGINT) AS total_runs,
                      count(*) FILTER (WHERE wicket AND player_out = batter_id) AS dismissals
               FROM delivery_rows WHERE batter_id IS NOT NULL AND bowler_id IS NOT NULL
               GROUP BY 1, 2)
SELECT p.batter_id, p.bowler_id, a.name AS batter_name, b.name AS bowler_name, p.deliveries,
       p.total_runs, p.dismissals, (p.total_runs / p.deliveries) * 100 AS strike_rate
FROM pairs p LEFT JOIN names a ON a.registry = p.batter_id
LEFT JOIN names b ON b.registry = p.bowler_id
"""

HEAD_TO_HEAD_SQL = """
WITH busiest AS (SELECT p.name FROM delivery_rows d JOIN player_rows p
                 ON d.bowler_id = p.registry WHERE d.bowler_id IS NOT NULL
                 GROUP BY d.bowler_id, p.name ORDER BY count(*) DESC, p.name LIMIT 1),
     bowler AS (SELECT registry FROM player_rows WHERE name = (SELECT name FROM busiest))
SELECT p.name, count(*) AS deliveries, CAST(sum(d.runs_batter) AS BIGINT) AS total_runs,
       (sum(d.runs_batter) / count(*)) * 100 AS strike_rate
FROM delivery_rows d JOIN player_rows p ON p.registry = d.batter_id
WHERE d.bowler_id IN (SELECT registry FROM bowler)
GROUP BY d.batter_id, p.name
"""

PARTNERSHIPS_SQL = """
WITH b AS (SELECT inning_id, id, runs_total, wicket,
                  CASE WHEN batter_id IS NULL OR non_striker_id IS NULL THEN NULL
                       ELSE least(batter_id, non_striker_id) END AS player_a,
                  CASE WHEN batter_id IS NULL THEN non_striker_id
                       WHEN non_striker_id IS NULL THEN batter_id
                       ELSE greatest(batter_id, non_striker_id) END AS player_b
           FROM delivery_rows),
     s AS (SELECT *, CASE WHEN lag(id) OVER w IS NULL
                            OR lag(player_a) OVER w IS DISTINCT FROM player_a
                            OR lag(player_b) OVER w IS DISTINCT FROM player_b
                          THEN 1 ELSE 0 END AS start
           FROM b WINDOW w AS (PARTITION BY inning_id ORDER BY id)),
     g AS (SELECT *, sum(start) OVER (PARTITION BY inning_id ORDER BY id
                                      ROWS UNBOUNDED PRECEDING) AS stand FROM s)
SELECT inning_id, min(id) AS first_ball_id, max(id) AS last_ball_id,
       any_value(player_a) AS player_a, any_value(player_b) AS player_b, count(*) AS balls,
       CAST(sum(runs_total) AS BIGINT) AS runs, arg_max(wicket, id) AS ended_by_wicket
FROM g GROUP BY inning_id, stand
"""

PLAYER_CAREER_SQL = """
WITH r AS (SELECT batter_id AS pid, 'bat' AS role, * FROM delivery_rows
           UNION ALL SELECT bowler_id, 'bowl', * FROM delivery_rows
           UNION ALL SELECT non_striker_id, 'run', * FROM delivery_rows),
     c AS (SELECT pid AS registry, count(DISTINCT match_id) AS matches,
                  count(*) FILTER (WHERE role = 'bat') AS balls_faced,
                  CAST(sum(runs_batter) FILTER (WHERE role = 'bat') AS BIGINT) AS runs,
                  count(*) FILTER (WHERE role = 'bowl') AS balls_bowled,
                  CAST(sum(runs_batter + wides + no_balls) FILTER (WHERE role = 'bowl') AS BIGINT)
                    AS runs_conceded,
                  count(*) FILTER (WHERE role = 'bowl' AND wicket AND wicket_kind IN
                    ('bowled', 'caught', 'lbw', 'stumped', 'caught and bowled', 'hit wicket'))
                    AS wickets
           FROM r WHERE pid IS NOT NULL GROUP BY pid)
SELECT c.registry, p.name, c.matches, c.balls_faced, c.runs, c.balls_bowled, c.runs_conceded,
       c.wickets
FROM c JOIN player_rows p ON p.registry = c.registry
WHERE c.balls_faced > 0 OR c.balls_bowled > 0
"""


def batting_positions(deliveries: DataFrame) -> DataFrame:
    """Batting order of each innings, from the first ball each batter was on.

    A batter enters on the first ball (lowest id) that names them as striker
    or non-striker; on a shared first ball the striker comes first. Also
    gives the balls faced and runs of each batter in the innings. Windows
    hold one innings' batters at a time. The first ball at each end is a plain
    number, so balls are summed up where they are read instead of sorted there.
    """
    seen = deliveries.select("inning_id", F.explode(F.array(
        F.struct(F.col("batter_id").alias("pid"), F.col("id").alias("ball"), F.lit(0).alias("end"),
                 F.lit(1).alias("faced"), F.col("runs_batter").alias("runs")),
        F.struct(F.col("non_striker_id").alias("pid"), F.col("id").alias("ball"),
                 F.lit(1).alias("end"), F.lit(0).alias("faced"),
                 F.lit(None).cast("bigint").alias("runs")))).alias("s"))
    per_batter = (seen.where(F.col("s.pid").isNotNull())
                  .groupBy("inning_id", F.col("s.pid").alias("batter_id"))
                  .agg(F.min(F.when(F.col("s.end") == 0, F.col("s.ball"))).alias("_striker"),
                       F.min(F.when(F.col("s.end") == 1, F.col("s.ball"))).alias("_other"),
                       F.sum("s.faced").cast("bigint").alias("balls_faced"),
                       F.sum("s.runs").cast("bigint").alias("runs")))
    # The smaller of both ignores an end that the batter never was at.
    first = F.least("_striker", "_other")
    per_batter = per_batter.withColumn("first_ball_id", first).withColumn(
        "_end", F.when(F.col("_striker") == first, 0).otherwise(1))
    order = Window.partitionBy("inning_id").orderBy("first_ball_id", "_end", "batter_id")
    return per_batter.select(
        "inning_id", F.row_number().over(order).cast("bigint").alias("position"), "batter_id",
        "first_ball_id", "balls_faced", "runs")


def run_batting_positions(spark: SparkSession, base: str) -> DataFrame:
    return batting_positions(Warehouse(spark, base).deliveries)


def partnership_records(deliveries: DataFrame, innings: DataFrame,
                        matches: DataFrame) -> DataFrame:
    """The best stand for each wicket number in each season.

    A stand's wicket number is one more than the wickets that fell in its
    innings before its first ball. The best stand has the most runs, then the
    fewest balls, then the earliest innings and ball. It is picked with a max
    over a struct, an aggregate combined map-side, so a busy season is never
    gathered in one task.
    """
    seasons = innings.select(F.col("id").alias("inning_id"), F.col("match_id").alias("_m")).join(
        matches.select(F.col("id").alias("_m"), "season"), "_m")
    ranked = (_stands(deliveries).join(seasons, "inning_id")
              .withColumn("wicket_no", (F.col("wickets_before") + 1).cast("bigint")))
    best = ranked.groupBy("season", "wicket_no").agg(F.max(F.struct(
        F.coalesce("runs", F.lit(-1)).alias("_runs"), (-F.col("balls")).alias("_balls"),
        (-F.col("inning_id")).alias("_inning"), (-F.col("first_ball_id")).alias("_ball"),
        "inning_id", "first_ball_id", "player_a", "player_b", "runs", "balls")).alias("b"))
    return best.select("season", "wicket_no", "b.inning_id", "b.first_ball_id", "b.player_a",
                       "b.player_b", "b.runs", "b.balls")


def run_partnership_records(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return partnership_records(w.deliveries, w.innings, w.matches)
