"""What players add to an innings, measured against the usual yield of each state of play."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import is_legal_ball
from ..session import work_table
from ..sources.tables import Warehouse


def ball_states(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Balls with the state of play before and after, and the runs from each to the end of its innings.

    The last ball of an innings has no state after it.
    """
    games = matches.select(F.col("id").alias("match_id"), "gender", "match_type")
    innings = Window.partitionBy("inning_id")
    order = innings.orderBy("id")
    runs = F.coalesce("runs_total", F.lit(0))
    earlier = lambda value: F.coalesce(F.sum(value).over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    legal, wicket = (F.when(c, 1).otherwise(0) for c in (is_legal_ball(), F.col("wicket")))
    goes_on = F.lead("id").over(order).isNotNull()
    return (deliveries.join(games, "match_id")
            .select("batter_id", "bowler_id", "gender", "match_type", runs.alias("runs"),
                    earlier(legal).alias("legal_before"), earlier(wicket).alias("wickets_before"),
                    F.when(goes_on, earlier(legal) + legal).alias("legal_after"),
                    F.when(goes_on, earlier(wicket) + wicket).alias("wickets_after"),
                    (F.sum(runs).over(innings) - earlier(runs)).alias("runs_to_come")))


def player_run_values(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs each player adds as batter or saves as bowler.

    A ball is worth its runs and what it does to the state of play: the mean
    yield from the state after it less that from the state before. The mean
    yields are a small table (legal balls by wickets for each format), stored
    so that Spark knows its size and need not shuffle the balls to look them up.
    """
    balls = work_table(ball_states(deliveries, matches), "ball_states")
    yields = work_table(balls.groupBy("gender", "match_type", "legal_before", "wickets_before")
                        .agg(F.avg("runs_to_come").alias("worth")), "state_yields")

    def with_worth(rows: DataFrame, when: str) -> DataFrame:
        state = yields.toDF("of_gender", "of_type", "of_legal", "of_wickets", f"worth_{when}")
        same = [F.col("gender").eqNullSafe(F.col("of_gender")), F.col("match_type").eqNullSafe(F.col("of_type")),
                F.col(f"legal_{when}") == F.col("of_legal"), F.col(f"wickets_{when}") == F.col("of_wickets")]
        return rows.join(state, same, "left").drop("of_gender", "of_type", "of_legal", "of_wickets")

    valued = with_worth(with_worth(balls, "before"), "after").withColumn(
        "value", F.col("runs") + F.coalesce("worth_after", F.lit(0.0)) - F.col("worth_before"))
    roles = F.array(F.struct(F.col("batter_id").alias("registry"), F.lit("batting").alias("role"),
                             F.col("value").alias("value")),
                    F.struct(F.col("bowler_id").alias("registry"), F.lit("bowling").alias("role"),
                             (-F.col("value")).alias("value")))
    return (valued.select(F.inline(roles)).where("registry IS NOT NULL").groupBy("registry", "role")
            .agg(F.count(F.lit(1)).alias("balls"), F.round(F.sum("value"), 6).alias("run_value")))


def run_player_run_values(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, base)
    return player_run_values(wh.deliveries, wh.matches)
