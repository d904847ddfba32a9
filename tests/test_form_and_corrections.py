"""Form, teams of players and corrected documents against plain loops over the rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from stumpline.plans import batting, corrections, form, teams

from .compare import duck


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def plain_form(spark, base) -> tuple[dict, dict]:
    """Form rows by batter in order of date and innings, and the date of each match."""
    dates = {i: d for i, d in duck(base).execute("SELECT id, date FROM match_rows").fetchall() if d}
    careers = defaultdict(list)
    for r in batting.run_batting_scorecard(spark, base).collect():
        if r.match_id in dates:
            careers[r.batter_id].append((dates[r.match_id], r.inning_id, r))
    rows = {}
    for batter, career in careers.items():
        career.sort(key=lambda c: c[:2])
        for i, (date, inning, row) in enumerate(career):
            last = [r for _, _, r in career[max(0, i - 9):i + 1]]
            runs, balls = sum(r.runs or 0 for r in last), sum(r.balls for r in last)
            out = sum(r.dismissed is True for r in last)
            rows[batter, date, inning, row.match_id] = (
                len(last), runs, balls, out, runs / out if out else None, runs * 100.0 / balls)
    return rows, dates


def test_batting_form_matches_loop(spark, base):
    rows, _ = plain_form(spark, base)
    expected = [(batter, inning, date, *values) for (batter, date, inning, _), values in rows.items()]
    assert sorted(map(tuple, form.run_batting_form(spark, base).collect())) == sorted(expected)


def test_form_before_match_uses_earlier_days_only(spark, base):
    rows, _ = plain_form(spark, base)
    by_batter = defaultdict(list)
    for (batter, date, inning, _), values in rows.items():
        by_batter[batter].append((date, inning, values))
    expected = {}
    for batter, date, _, match in rows:
        earlier = [r for r in by_batter[batter] if r[0] < date]
        last = max(earlier, key=lambda r: r[:2]) if earlier else (None, None, (None,) * 6)
        expected[match, batter] = (date, last[0], *last[2])
    found = form.run_form_before_match(spark, base).collect()
    assert len(found) == len(expected)
    assert {(r.match_id, r.batter_id): tuple(r)[2:] for r in found} == expected


def plain_sides(con) -> dict:
    """Batting and bowling team by innings."""
    by_match, innings = defaultdict(set), con.execute("SELECT id, match_id, team FROM innings_rows").fetchall()
    for _, match, team in innings:
        if team:
            by_match[match].add(team)
    return {i: (match, team, next(iter(by_match[match] - {team})) if len(by_match[match]) == 2 else None)
            for i, match, team in innings if team}


def test_player_teams_match_loop(spark, base):
    con = duck(base)
    sides = plain_sides(con)
    matches = {i: (g, d) for i, g, d in con.execute("SELECT id, gender, date FROM match_rows").fetchall()}
    names = dict(con.execute("SELECT registry, min(name) FROM player_rows GROUP BY 1").fetchall())
    played = defaultdict(set)
    for inning, *players in con.execute("SELECT DISTINCT inning_id, batter_id, non_striker_id, "
                                        "bowler_id, fielder FROM delivery_rows").fetchall():
        match, bats, bowls = sides.get(inning, (None, None, None))
        for player, team in zip(players, (bats, bats, bowls, bowls)):
            if player is not None and team is not None and match in matches:
                played[player, matches[match][0], team].add(match)
    expected = {}
    for key, of in played.items():
        dates = sorted(matches[m][1] for m in of if matches[m][1])
        expected[key] = (names.get(key[0]), len(of), dates[0] if dates else None,
                         dates[-1] if dates else None)
    found = teams.run_player_teams(spark, base).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def test_bowler_phase_usage_matches_loop(spark, base):
    con = duck(base)
    sides = plain_sides(con)
    kinds = {i: k for i, *k in con.execute("SELECT id, gender, match_type FROM match_rows").fetchall()}
    totals = defaultdict(lambda: [0, 0])
    for match, inning, bowler, over, runs, wides, no_balls in con.execute(
            "SELECT match_id, inning_id, bowler_id, over, runs_batter, wides, no_balls "
            "FROM delivery_rows WHERE bowler_id IS NOT NULL AND over IS NOT NULL").fetchall():
        own, _, team = sides.get(inning, (None, None, None))
        if own != match or team is None or match not in kinds:
            continue
        phase = "powerplay" if over < 6 else "middle" if over < 15 else "death"
        total = totals[(*kinds[match], team, phase, bowler)]
        total[0] += wides == 0 and no_balls == 0
        total[1] += (runs or 0) + (wides or 0) + (no_balls or 0)
    expected = {k: (n, n / 6.0, runs, runs * 6.0 / n if n else None) for k, (n, runs) in totals.items()}
    found = teams.run_bowler_phase_usage(spark, base).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:5]: tuple(r)[5:] for r in found} == expected


def ball(runs: int, batter="A", **more) -> dict:
    return {"batter": batter, "bowler": "B", "runs": {"batter": runs, "total": runs}, **more}


def test_corrections_show_added_removed_and_changed_balls(spark):
    """Documents made up for the test: three versions of one file and one file sent once."""
    out = {"wickets": [{"kind": "bowled", "player_out": "A"}]}
    versions = [
        ("a.zip", 1, "7.json", 1, [[ball(1), ball(2), ball(3)], [ball(4)]]),
        # One ball fewer, a wicket, and an over more; a default written out changes nothing.
        ("a.zip", 2, "late/7.json", 2, [[ball(1, extras={"wides": 0}), ball(2, **out)], [ball(4)], [ball(6)]]),
        # The batter is another one; sent from an earlier archive.
        ("A.zip", 9, "7.json", 3, [[ball(1), ball(2, **out)], [ball(4, batter={"name": "C"})], [ball(6)]]),
        ("a.zip", 3, "8.json", 1, [[ball(1)]]),
        ("a.zip", 4, "7.json", 9, None),
    ]
    members = spark.createDataFrame(
        [(archive, pos, member, dt.datetime(2024, 1, day), "{" if overs is None else json.dumps(
            {"innings": [{"team": "X", "overs": [{"over": i, "deliveries": balls}
                                                 for i, balls in enumerate(overs)]}]}))
         for archive, pos, member, day, overs in versions],
        "archive string, member_pos bigint, member string, modified timestamp, body string")
    assert sorted(map(tuple, corrections.match_corrections(members).collect())) == [
        ("7.json", "A.zip", 9, 0, 1, 0, "changed", 4, 4, False, False),
        ("7.json", "a.zip", 2, 0, 0, 1, "changed", 2, 2, False, True),
        ("7.json", "a.zip", 2, 0, 0, 2, "removed", 3, None, False, None),
        ("7.json", "a.zip", 2, 0, 2, 0, "added", None, 6, None, False)]
