"""Rankings that one number cannot give: batters whom nobody outdoes, and circular results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import count_if
from ..sources.tables import Warehouse
from .batting import batting_scorecard
from .results import match_teams

SKYLINE_DDL = ("gender string, batter_id string, runs bigint, balls bigint, dismissals bigint, "
               "average double, strike_rate double")


def _front(batters: pd.DataFrame) -> pd.DataFrame:
    """The rows that no other row outdoes; rows equal in all three measures stay together."""
    measures = np.stack([batters["runs"].astype(float), batters["average"].astype(float).fillna(np.inf),
                         batters["strike_rate"].astype(float)], axis=1)
    kept: list[int] = []
    # In falling order a row can only be outdone by one that comes before it.
    for i in np.lexsort(-measures.T[::-1]):
        ahead = measures[kept]
        if not ((ahead >= measures[i]).all(axis=1) & (ahead > measures[i]).any(axis=1)).any():
            kept.append(i)
    return batters.iloc[kept]


def batter_skyline(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Batters of each gender whom no other outdoes in runs, average and strike rate together.

    Each task first keeps only its own front, a small part of its batters; the
    fronts then meet by gender. A batter who was never out has no average, which
    ranks above any.
    """
    genders = matches.select(F.col("id").alias("match_id"), "gender")
    totals = (batting_scorecard(deliveries).join(genders, "match_id").groupBy("gender", "batter_id")
              .agg(F.sum(F.coalesce("runs", F.lit(0))).alias("runs"), F.sum("balls").alias("balls"),
                   count_if(F.col("dismissed")).alias("dismissals"))
              .withColumn("average", F.when(F.col("dismissals") > 0, F.col("runs") / F.col("dismissals")))
              .withColumn("strike_rate", F.col("runs") * F.lit(100.0) / F.col("balls")))

    def own_fronts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for _, batters in part.groupby("gender", dropna=False):
                yield _front(batters)

    return totals.mapInPandas(own_fronts, SKYLINE_DDL).groupBy("gender").applyInPandas(_front, SKYLINE_DDL)


def winning_cycles(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Three teams that each had the better of the next within a season.

    Pairs of teams are seen from the team with fewer opponents. Only such pairs
    of one team are joined, so a team that met everybody adds few rows.
    """
    group = ["season", "gender"]
    results = (match_teams(innings)
               .join(matches.select(F.col("id").alias("match_id"), *group, "winner"), "match_id")
               .where("season IS NOT NULL AND gender IS NOT NULL").groupBy(*group, "team_a", "team_b")
               .agg(count_if(F.col("winner") == F.col("team_a")).alias("a"),
                    count_if(F.col("winner") == F.col("team_b")).alias("b")).where("a <> b")
               .select(*group, "team_a", "team_b",
                       F.when(F.col("a") > F.col("b"), F.col("team_a")).otherwise(F.col("team_b"))
                       .alias("leader")))
    opponents = (results.select(*group, F.explode(F.array("team_a", "team_b")).alias("team"))
                 .groupBy(*group, "team").agg(F.count(F.lit(1)).alias("met")))
    rank = lambda side: opponents.select(*group, F.col("team").alias(f"team_{side}"),
                                         F.struct("met", "team").alias(f"rank_{side}"))
    seen = (results.join(rank("a"), [*group, "team_a"]).join(rank("b"), [*group, "team_b"])
            .select(*group, "leader", F.least("rank_a", "rank_b").alias("near"),
                    F.greatest("rank_a", "rank_b").alias("far")))
    one, two = (seen.select(*group, "near", F.col("far").alias(f"far_{k}"),
                            F.col("leader").alias(f"leader_{k}")) for k in (1, 2))
    closing = seen.select(*group, F.col("near").alias("far_1"), F.col("far").alias("far_2"),
                          F.col("leader").alias("leader_3"))
    threes = (one.join(two, [*group, "near"]).where("far_1 < far_2")
              .join(closing, [*group, "far_1", "far_2"]))
    near, far_1, far_2 = F.col("near.team"), F.col("far_1.team"), F.col("far_2.team")
    # In a circle each team leads once: either near > far_1 > far_2 > near, or the other way round.
    onward = ((F.col("leader_1") == near) & (F.col("leader_3") == far_1) & (F.col("leader_2") == far_2))
    back = ((F.col("leader_2") == near) & (F.col("leader_3") == far_2) & (F.col("leader_1") == far_1))
    circle = F.when(onward, F.array(near, far_1, far_2)).when(back, F.array(near, far_2, far_1))
    first = F.array_position("circle", F.array_min("circle")).cast("int") - 1
    return (threes.select(*group, circle.alias("circle")).where("circle IS NOT NULL")
            .withColumn("first", first)
            .select(*group, *[F.get("circle", (F.col("first") + k) % 3).alias(f"team_{name}")
                              for k, name in enumerate("abc")]))


def run_batter_skyline(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, base)
    return batter_skyline(wh.deliveries, wh.matches)


def run_winning_cycles(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark, base)
    return winning_cycles(wh.matches, wh.innings)
