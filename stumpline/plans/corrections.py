"""What re-sent match documents changed, ball by ball."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_table
from ..sources.documents import loadable_documents
from ..sources.tables import read_members
from .load import ball_values, match_file, parse_distinct

PLACE = ["innings_pos", "over_pos", "ball_pos"]


def match_corrections(members: DataFrame) -> DataFrame:
    """Balls that differ between each version of a match file and the version before it.

    A ball is known by its place in the document. Every version gives its balls
    to its own comparison and to that of the next version, so one grouping by
    place compares all neighbours, and only documents sent more than once are
    unnested.
    """
    docs = loadable_documents(parse_distinct(members)).withColumn(
        "match_file", match_file(F.col("member")))
    by_file = Window.partitionBy("match_file")
    in_order = by_file.orderBy("modified", "archive", "member_pos")
    version = F.struct("archive", "member_pos")
    versions = work_table(
        docs.select("match_file", "archive", "member_pos", "modified")
        .withColumn("first", F.row_number().over(in_order) == 1)
        .withColumn("next", F.lead(version).over(in_order))
        .where("NOT first OR next IS NOT NULL")
        .select("archive", "member_pos", "first", "next"), "versions")

    compared = F.array_compact(F.array(
        F.when(~F.col("first"), F.struct(version.alias("later"), F.lit(True).alias("new"))),
        F.when(F.col("next").isNotNull(),
               F.struct(F.col("next").alias("later"), F.lit(False).alias("new")))))
    innings = (docs.join(versions, ["archive", "member_pos"])
               .select("match_file", compared.alias("in"),
                       F.posexplode("doc.innings").alias("innings_pos", "i")))
    overs = innings.select("match_file", "in", "innings_pos", F.posexplode("i.overs").alias("over_pos", "o"))
    balls = overs.select("match_file", "in", "innings_pos", "over_pos",
                         F.coalesce("o.over", F.lit(0.0)).alias("over"),
                         F.posexplode("o.deliveries").alias("ball_pos", "d"))
    sides = balls.select("match_file", *PLACE, "over", *ball_values(F.col("d")), F.explode("in").alias("in"))
    keys = {"match_file", "in", *PLACE}
    sides = sides.withColumn("ball", F.struct(*[c for c in sides.columns if c not in keys]))
    pairs = (sides.groupBy("match_file", "in.later", *PLACE)
             .agg(F.max(F.when(F.col("in.new"), F.col("ball"))).alias("new"),
                  F.max(F.when(~F.col("in.new"), F.col("ball"))).alias("old")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .otherwise("changed"))
    return (pairs.where(~F.col("old").eqNullSafe(F.col("new")))
            .select("match_file", "later.archive", "later.member_pos",
                    *[F.col(c).cast("bigint").alias(c) for c in PLACE], change.alias("change"),
                    F.col("old.runs_total").alias("old_runs"), F.col("new.runs_total").alias("new_runs"),
                    F.col("old.wicket").alias("old_wicket"), F.col("new.wicket").alias("new_wicket")))


def run_match_corrections(spark: SparkSession, base: str) -> DataFrame:
    return match_corrections(read_members(spark, base))
