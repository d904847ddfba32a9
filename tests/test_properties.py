"""Properties of the load and the graph that hold on any input."""

from __future__ import annotations
from hypothesis import strategies as st
from pyspark.sql import functions as F
from stumpline.plans import graph, load
from stumpline.sources.tables import Warehouse, read_members


def test_ids_are_dense_and_children_have_parents(spark, sf001):
    tables = load.build_tables(read_members(spark, sf001))
    for df in (tables.matches, tables.innings, tables.deliveries):
        stats = df.agg(F.min("id"), F.max("id"), F.count("id"), F.countDistinct("id")).first()
        assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
    innings_orphans = tables.innings.join(
        tables.matches.select(F.col("id").alias("match_id")), "match_id", "left_anti").count()
    balls = tables.deliveries.join(
        tables.innings.select(F.col("id").alias("inning_id"),
                              F.col("match_id").alias("innings_match")), "inning_id", "left")
    assert innings_orphans == 0
    assert balls.where(F.col("innings_match").isNull()).count() == 0
    assert balls.where(F.col("innings_match") != F.col("match_id")).count() == 0


def test_edge_weights_sum_to_known_balls(spark, odd):
    d = Warehouse(spark, odd).deliveries
    total = graph.matchup_edges(d).agg(F.sum("weight")).first()[0]
    known = d.where(F.col("batter_id").isNotNull() & F.col("bowler_id").isNotNull()).count()
    assert total == known
    assert graph.pair_ball_counts(d).agg(F.sum("balls")).first()[0] == d.count()


claim = st.tuples(st.sampled_from("ABCDEF"), st.one_of(st.none(), st.sampled_from("123456")))
