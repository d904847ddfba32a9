"""Form of batters: their latest innings, after each innings and before each match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import Warehouse
from .batting import batting_scorecard

FORM_INNINGS = 10
FORM_COLUMNS = ["innings", "runs", "balls", "dismissals", "average", "strike_rate"]


def _dated_form(deliveries: DataFrame, matches: DataFrame, span: int) -> DataFrame:
    """Form rows that still have the match they belong to, spread by batter."""
    dates = matches.where("date <> ''").select(F.col("id").alias("match_id"), "date")
    latest = (Window.partitionBy("batter_id").orderBy("date", "inning_id")
              .rowsBetween(1 - span, Window.currentRow))
    total = lambda column: F.sum(column).over(latest)
    return (batting_scorecard(deliveries).join(dates, "match_id")
            .select("match_id", "batter_id", "inning_id", "date",
                    F.count(F.lit(1)).over(latest).alias("innings"),
                    total(F.coalesce("runs", F.lit(0))).alias("runs"), total("balls").alias("balls"),
                    total(F.col("dismissed").cast("bigint")).alias("dismissals"))
            .withColumn("average", F.when(F.col("dismissals") > 0,
                                          F.col("runs") / F.col("dismissals")))
            .withColumn("strike_rate", F.col("runs") * F.lit(100.0) / F.col("balls")))


def batting_form(deliveries: DataFrame, matches: DataFrame, span: int = FORM_INNINGS) -> DataFrame:
    """Runs, average and strike rate over a batter's latest ``span`` innings, after each innings.

    Innings without a dated match are left out. Later innings never change
    earlier rows.
    """
    return _dated_form(deliveries, matches, span).select("batter_id", "inning_id", "date", *FORM_COLUMNS)


def form_before_match(deliveries: DataFrame, matches: DataFrame, span: int = FORM_INNINGS) -> DataFrame:
    """Each batter's form as it stood before the day of each match they batted in.

    The row before a batter's first innings of a day is their form on the
    latest earlier day. All windows and the removal of repeats keep the
    batters where the form needed them, so nothing is shuffled again.
    """
    form = _dated_form(deliveries, matches, span)
    standing = F.struct(F.col("date").alias("form_date"), *FORM_COLUMNS)
    in_order = Window.partitionBy("batter_id").orderBy("date", "inning_id")
    of_day = Window.partitionBy("batter_id", "date").orderBy("inning_id")
    return (form.select("match_id", "batter_id", "date", "inning_id",
                        F.lag(standing).over(in_order).alias("before"))
            .withColumn("before", F.first("before").over(of_day))
            .dropDuplicates(["match_id", "batter_id"])
            .select("match_id", "batter_id", "date", "before.*"))


def milestones(balls: DataFrame, step: int = 50) -> DataFrame:
    """The ball on which a batter's score in an innings first reached each multiple of ``step``."""
    order = Window.partitionBy("inning_id", "batter_id").orderBy("id")
    scored = (balls.where("batter_id IS NOT NULL")
              .withColumn("score", F.sum(F.coalesce("runs_batter", F.lit(0))).over(order))
              .withColumn("balls", F.row_number().over(order).cast("bigint")))
    best = lambda until: F.greatest(F.lit(0), F.max("score").over(
        order.rowsBetween(Window.unboundedPreceding, until)))
    passed = lambda score: F.floor(score / step).cast("bigint")
    return (scored.withColumn("before", passed(best(-1))).withColumn("after", passed(best(0)))
            .where(F.col("after") > F.col("before"))
            .select("inning_id", "batter_id", F.explode(F.sequence(F.col("before") + 1, "after")).alias("n"),
                    "match_id", F.col("id").alias("ball_id"), "balls")
            .select("inning_id", "batter_id", (F.col("n") * step).alias("milestone"), "match_id",
                    "ball_id", "balls"))


def run_batting_form(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, base)
    return batting_form(wh.deliveries, wh.matches)


def run_form_before_match(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, base)
    return form_before_match(wh.deliveries, wh.matches)
