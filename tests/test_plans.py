"""Plan shape of the reports, and results that do not depend on partitioning."""

from __future__ import annotations

import pytest

from stumpline.operators import joins
from stumpline.plans import approx, batting, innings, people, results

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def test_ball_windows_are_partitioned(spark, sf001):
    for job in (batting.run_partnerships, innings.run_over_progression):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan


def test_stands_sort_balls_once_in_tasks_of_bounded_size(spark, sf001, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 10_000)
    stands = batting.run_partnerships(spark, sf001)
    plan = stands._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and plan.count("Sort [") == 1
    balls = spark.read.parquet(f"{sf001}/delivery_rows.parquet").count()
    assert "hashpartitioning(inning_id" in plan and f", {-(-balls // 10_000)})" in plan


def test_batting_positions_sum_balls_without_sorting_them(spark, sf001):
    plan = batting.run_batting_positions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and plan.count("Sort [") == 1


def test_partnership_records_read_the_balls_once(spark, sf001):
    plan = batting.run_partnership_records(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("delivery_rows.parquet") == 1
