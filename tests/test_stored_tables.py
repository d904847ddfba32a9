"""Jobs that read tables as they are stored, and the session's work folder."""

from __future__ import annotations

from collections import defaultdict
from types import SimpleNamespace

import pytest

from stumpline import session
from stumpline.plans import batting, load, quality, results
from stumpline.schemas import TABLE_DDL
from stumpline.sources.tables import Warehouse, read_members


def test_all_checks_are_zero_on_empty_tables(spark):
    empty = {t: spark.createDataFrame([], TABLE_DDL[t]) for t in TABLE_DDL}
    rows = quality.referential_checks(empty["matches"], empty["innings"], empty["deliveries"],
                                      empty["players"]).collect()
    assert len(rows) == 11 and {r.bad_rows for r in rows} == {0}


def fake_session(master: str) -> SimpleNamespace:
    """A session without a checkpoint folder that remembers what is set."""
    state = {"dir": None}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: state["dir"],
                              setCheckpointDir=lambda d: state.update(dir=d))
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))


def test_only_local_sessions_may_do_without_a_work_folder():
    assert session.checkpoint_dir(fake_session("local[4]"))
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            session.checkpoint_dir(fake_session(master))


def test_top_strike_rates_equal_a_plain_count(spark, sf001):
    w = Warehouse(spark, sf001)
    matches = {r.id for r in w.matches.where("season = '2019/20'").collect()}
    innings = {r.id for r in w.innings.collect() if r.match_id in matches}
    names = {r.registry: r.name for r in w.players.collect()}
    runs, balls = defaultdict(int), defaultdict(int)
    for r in w.deliveries.select("inning_id", "batter_id", "runs_batter").collect():
        if r.inning_id in innings and r.batter_id in names:
            runs[names[r.batter_id]] += r.runs_batter
            balls[names[r.batter_id]] += 1
    best = sorted((-runs[n] * 100 / balls[n], n) for n in balls)[:10]
    got = batting.top_strike_rates(w.deliveries, w.innings, w.matches, w.players).collect()
    assert [(r.player_name, r.strike_rate) for r in got] == [(n, pytest.approx(-x)) for x, n in best]


def test_loads_do_not_depend_on_broadcasts(spark, sf001):
    def tables():
        built = load.build_tables(read_members(spark, sf001))
        return {name: sorted(map(str, df.collect())) for name, df in built.as_dict().items()}

    usual = tables()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert tables() == usual
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_venue_phases_on_a_few_balls(spark):
    matches = spark.createDataFrame([(1, "Oval ", "T20"), (2, None, "ODI")],
                                    "id bigint, venue string, match_type string")
    balls = spark.createDataFrame(
        [(1, 10, 5.0, 4, False, 0, 0), (1, 10, 5.0, None, True, 1, 0), (1, 11, 15.0, 6, False, 0, 0),
         (2, 20, 6.0, 1, True, 0, 1), (1, 10, None, 9, False, 0, 0), (9, 90, 1.0, 9, False, 0, 0)],
        "match_id bigint, inning_id bigint, over double, runs_total bigint, wicket boolean, "
        "wides bigint, no_balls bigint")
    got = {tuple(r) for r in results.venue_phase_scoring(matches, balls).collect()}
    assert got == {("Oval ", "T20", "powerplay", 1, 4, 1, 1, 24.0),
                   ("Oval ", "T20", "death", 1, 6, 0, 1, 36.0), (None, "ODI", "middle", 1, 1, 1, 0, None)}
