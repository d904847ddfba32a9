"""Skylines, circular results, season sketches and chase chances against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest

from stumpline.plans import batting, innings, rankings, season_sketches

from .compare import duck


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_skyline_equals_all_pairs_check(spark, base):
    genders = dict(duck(base).execute("SELECT id, gender FROM match_rows").fetchall())
    totals = defaultdict(lambda: [0, 0, 0])
    for r in batting.run_batting_scorecard(spark, base).collect():
        if r.match_id in genders:
            total = totals[genders[r.match_id], r.batter_id]
            total[0] += r.runs or 0
            total[1] += r.balls
            total[2] += r.dismissed is True
    rows = defaultdict(list)
    for (gender, batter), (runs, balls, out) in totals.items():
        rows[gender].append(((runs, runs / out if out else math.inf, runs * 100.0 / balls),
                             (gender, batter, runs, balls, out)))
    outdoes = lambda x, y: x != y and all(a >= b for a, b in zip(x, y))
    expected = {row for of_gender in rows.values() for measures, row in of_gender
                if not any(outdoes(other, measures) for other, _ in of_gender)}
    found = [tuple(r)[:5] for r in rankings.run_batter_skyline(spark, base).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_cycles_equal_brute_force(spark):
    """Results made up for the test: a few teams, one of which meets everybody."""
    draw = random.Random(6)
    matches, sides, wins = [], [], Counter()
    for i in range(700):
        season, gender = draw.choice(["2019", "2020", None]), draw.choice(["male", "female"])
        a, b = draw.sample("ABCDEFGHéZ", 2) if i % 3 else ("A", draw.choice("BCDEFGHéZ"))
        winner = draw.choice([a, b, a, b, "", None, "Q"])
        matches.append((i, season, gender, winner))
        sides += [(i, a), (i, b)]
        if season and winner in (a, b):
            wins[season, gender, winner, b if winner == a else a] += 1
    expected = set()
    for season, gender in {k[:2] for k in wins}:
        leads = lambda x, y: wins[season, gender, x, y] > wins[season, gender, y, x]
        for a, b, c in permutations("ABCDEFGHéZ", 3):
            if a == min(a, b, c) and leads(a, b) and leads(b, c) and leads(c, a):
                expected.add((season, gender, a, b, c))
    found = rankings.winning_cycles(
        spark.createDataFrame(matches, "id long, season string, gender string, winner string"),
        spark.createDataFrame(sides, "match_id long, team string")).collect()
    assert expected and len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_shared_batters_within_bounds_and_added_by_season(spark, base, tmp_path):
    batters = defaultdict(set)
    for season, batter in duck(base).execute(
            "SELECT DISTINCT season, batter_id FROM delivery_rows d JOIN match_rows m ON m.id = d.match_id "
            "WHERE season IS NOT NULL AND batter_id IS NOT NULL").fetchall():
        batters[season].add(batter)
    found = {(r.season_a, r.season_b): r.shared
             for r in season_sketches.run_players_in_both_seasons(spark, base).collect()}
    assert set(found) == {(a, b) for a in batters for b in batters if a < b}
    for (a, b), shared in found.items():
        assert abs(shared - len(batters[a] & batters[b])) <= 0.05 * len(batters[a] | batters[b])

    # Two drops: the second has a new season and repeats a ball of the first.
    path = str(tmp_path / "seasons")
    matches = spark.createDataFrame([(1, "2019"), (2, "2020")], "id long, season string")
    for balls in ([(1, "a"), (1, "b")], [(1, "a"), (2, "b"), (2, "c")]):
        season_sketches.store_season_batters(
            spark.createDataFrame(balls, "match_id long, batter_id string"), matches, path)
    assert [tuple(r) for r in season_sketches.players_in_both_seasons(spark, path).collect()] == [
        ("2019", "2020", 1.0)]


def test_chase_chances_match_loop(spark, base):
    con = duck(base)
    matches = {i: (g, w) for i, g, w in con.execute("SELECT id, gender, winner FROM match_rows").fetchall() if w}
    chases = {i: (m, t, o, r) for i, m, t, o, r in con.execute(
        "SELECT id, match_id, team, target_overs, target_runs FROM innings_rows").fetchall()
        if r and r > 0 and m in matches}
    counts = defaultdict(lambda: [0, 0])
    for r in innings.run_over_progression(spark, base).collect():
        if r.inning_id not in chases or r.over is None or r.cumulative_runs is None:
            continue
        match, team, overs, target = chases[r.inning_id]
        if overs is None:
            continue
        left, needed = math.ceil(overs) - r.over - 1, target - r.cumulative_runs
        if left > 0 and needed > 0:
            count = counts[matches[match][0], left, r.cumulative_wickets, needed // 10 * 10]
            count[0] += 1
            count[1] += matches[match][1] == team
    share = lambda won, n: float((Decimal(won * 100) / n).quantize(Decimal("0.01"), ROUND_HALF_UP))
    expected = {k: (n, won, share(won, n)) for k, (n, won) in counts.items()}
    found = innings.run_chase_win_chances(spark, base).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected
