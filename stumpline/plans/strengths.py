"""Team strengths from all results at once, as a logistic regression on pairs of teams."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dense_ids import dense_positions
from ..session import work_table
from ..sources.tables import Warehouse
from .results import match_teams


def decided_pairs(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Wins of one team over another: gender, winner, loser and how many."""
    games = matches.select(F.col("id").alias("match_id"), "gender", "winner")
    loser = F.when(F.col("winner") == F.col("team_a"), F.col("team_b")).when(
        F.col("winner") == F.col("team_b"), F.col("team_a"))
    return (games.join(match_teams(innings.where("team <> ''")), "match_id").withColumn("loser", loser)
            .where("loser IS NOT NULL").groupBy("gender", "winner", "loser")
            .agg(F.count(F.lit(1)).alias("wins")))


def team_strengths(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Bradley-Terry strength of every team, by gender, with a geometric mean of 1.

    A beats B with probability s(A) / (s(A) + s(B)), so the log strengths are
    the coefficients of a logistic regression whose rows have 1 at the winner
    and -1 at the loser. Each team also wins and loses once against an invented
    team of strength 1, which keeps unbeaten teams finite. Genders share no
    team, so one fit serves them all. Matches are counted per pair first; the
    driver holds one coefficient for each team.
    """
    pairs = work_table(decided_pairs(matches, innings), "pairs")
    sides = pairs.select("gender", "wins", F.explode(F.array("winner", "loser")).alias("team"))
    teams = sides.groupBy("gender", "team").agg(F.sum("wins").alias("rated_matches"))
    # The place of a team among the coefficients; a gender that is NULL has a key too.
    keyed = teams.withColumn("key", F.to_json(F.struct("gender", "team"))).withColumn("one", F.lit(1))
    places = dense_positions(keyed.select("key", "one"), ["key"], {"team": "one"})
    placed = work_table(keyed.join(places, "key").select(
        "gender", "team", "rated_matches", "key", F.col("team_start").alias("place")), "teams")
    size = placed.agg(F.max("place")).first()[0]
    if size is None:
        return placed.select("gender", "team", F.lit(None).cast("double").alias("strength"),
                             "rated_matches")
    vector = F.udf(lambda up, down: Vectors.sparse(
        size + 1, {up: 1.0} if down is None else {up: 1.0, down: -1.0}), VectorUDT())

    def place_of(team: str):
        return placed.select(F.col("key").alias(f"{team}_key"), F.col("place").alias(f"{team}_place"))

    key_of = lambda team: F.to_json(F.struct("gender", F.col(team).alias("team")))
    won = (pairs.withColumn("winner_key", key_of("winner")).withColumn("loser_key", key_of("loser"))
           .join(place_of("winner"), "winner_key").join(place_of("loser"), "loser_key")
           .select(vector("winner_place", "loser_place").alias("features"),
                   F.col("wins").cast("double").alias("weight"), F.lit(1.0).alias("label")))
    alone = placed.withColumn("features", vector("place", F.lit(None).cast("bigint")))
    # A regression needs both labels; the invented team gives one of each to every team.
    invented = alone.select("features", F.lit(1.0).alias("weight"),
                            F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label"))
    model = LogisticRegression(weightCol="weight", fitIntercept=False, standardization=False,
                               tol=1e-14, maxIter=1000).fit(won.unionByName(invented))
    # A team's own vector scored by the model gives its coefficient.
    fitted = model.transform(alone).withColumn("log", vector_to_array("rawPrediction")[1])
    middle = fitted.groupBy(F.col("gender").alias("of")).agg(F.avg("log").alias("middle"))
    return (fitted.join(middle, F.col("gender").eqNullSafe(F.col("of")))
            .select("gender", "team", F.exp(F.col("log") - F.col("middle")).alias("strength"),
                    "rated_matches"))


def run_team_strengths(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, base)
    return team_strengths(wh.matches, wh.innings)
