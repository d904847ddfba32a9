"""Team strengths, run values, milestones and names against plain Python."""

from __future__ import annotations

import json
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stumpline.plans import form, namesakes, run_values, strengths
from stumpline.schemas import TABLE_DDL
from stumpline.sources.tables import read_members

from .compare import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_team_strengths_are_the_likeliest(spark, folder, request):
    """At the maximum each team wins as often as its strength predicts."""
    base = request.getfixturevalue(folder)
    con = duck(base)
    teams = defaultdict(set)
    for match, team in con.execute("SELECT match_id, team FROM innings_rows WHERE team <> ''").fetchall():
        teams[match].add(team)
    games = defaultdict(list)
    for match, gender, winner in con.execute("SELECT id, gender, winner FROM match_rows").fetchall():
        if len(teams[match]) == 2 and winner in teams[match]:
            games[gender].append((winner, (teams[match] - {winner}).pop()))
    expected = {}
    for gender, results in games.items():
        names = sorted({team for pair in results for team in pair})
        place = {team: i for i, team in enumerate(names)}
        won, lost = np.array([[place[a], place[b]] for a, b in results]).T
        log = np.zeros(len(names))
        for _ in range(50):
            p, own = 1 / (1 + np.exp(log[lost] - log[won])), 1 / (1 + np.exp(-log))
            slope, curve = 1 - 2 * own, np.diag(2 * own * (1 - own))
            np.add.at(slope, won, 1 - p), np.add.at(slope, lost, p - 1)
            for i, j, sign in ((won, won, 1), (lost, lost, 1), (won, lost, -1), (lost, won, -1)):
                np.add.at(curve, (i, j), sign * p * (1 - p))
            log += np.linalg.solve(curve, slope)
        count = np.bincount(np.concatenate([won, lost]))
        for team, value, n in zip(names, np.exp(log - log.mean()), count):
            expected[gender, team] = (pytest.approx(value, rel=1e-6), n)
    found = strengths.run_team_strengths(spark, base).collect()
    assert {(r.gender, r.team): (r.strength, r.rated_matches) for r in found} == expected
    assert len(found) == len(expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_run_values_match_loop(spark, folder, request):
    base = request.getfixturevalue(folder)
    con = duck(base)
    innings = defaultdict(list)
    for inning, *ball in con.execute(
            "SELECT inning_id, m.gender, m.match_type, coalesce(runs_total, 0), wides = 0 AND no_balls = 0, "
            "wicket, batter_id, bowler_id FROM delivery_rows d JOIN match_rows m ON m.id = d.match_id "
            "ORDER BY inning_id, d.id").fetchall():
        innings[inning].append(ball)
    yields, states = defaultdict(list), {}
    for inning, balls in innings.items():
        legal = wickets = 0
        to_come = sum(b[2] for b in balls)
        for i, (gender, kind, runs, is_legal, wicket, *_) in enumerate(balls):
            states[inning, i] = (gender, kind, legal, wickets)
            yields[states[inning, i]].append(to_come)
            legal, wickets, to_come = legal + bool(is_legal), wickets + bool(wicket), to_come - runs
    worth = {state: sum(found) / len(found) for state, found in yields.items()}
    expected = defaultdict(lambda: [0, 0.0])
    for inning, balls in innings.items():
        for i, (_, _, runs, _, _, batter, bowler) in enumerate(balls):
            value = runs + worth.get(states.get((inning, i + 1)), 0) - worth[states[inning, i]]
            for key, sign in (((batter, "batting"), 1), ((bowler, "bowling"), -1)):
                if key[0] is not None:
                    expected[key][0] += 1
                    expected[key][1] += sign * value
    found = {(r.registry, r.role): (r.balls, r.run_value)
             for r in run_values.run_player_run_values(spark, base).collect()}
    assert found == {k: (n, pytest.approx(v, abs=2e-6)) for k, (n, v) in expected.items()}


def plain_milestones(balls) -> set:
    scores, found = defaultdict(lambda: [0, 0, 0]), set()
    for ball, inning, batter, match, runs in sorted(balls):
        if batter is None:
            continue
        state = scores[inning, batter]
        state[0] += runs or 0
        state[1] += 1
        while state[0] >= state[2] + 50:
            state[2] += 50
            found.add((inning, batter, state[2], match, ball, state[1]))
    return found


def test_milestones_of_odd_balls(spark):
    """Balls made up for the test: one worth 120 runs, a correction below zero, no runs, no batter."""
    rows = [(1, 1, "a", 9, 120), (2, 1, "a", 9, -30), (3, 1, "a", 9, 20), (4, 1, "a", 9, 60),
            (5, 1, "b", 9, None), (6, 1, None, 9, 70)]
    balls = spark.createDataFrame(
        rows, "id bigint, inning_id bigint, batter_id string, match_id bigint, runs_batter bigint")
    assert set(map(tuple, form.milestones(balls).collect())) == plain_milestones(rows)


def test_names_are_linked_through_one_error(spark):
    """Names and errors made up for the test."""
    players = spark.createDataFrame(
        [(n,) for n in ("Ö Sandvalen", "AB Kumar", "AC Kumar", "J Shanobvisor", "", "Li")], "name string")
    wanted = {"o  SANDVLAEN": "Ö Sandvalen", "Ö Sandvallen": "Ö Sandvalen", "Ö Sandvaln": "Ö Sandvalen",
              "A Kumar": None, "AB Kumaar": "AB Kumar", "AC Kumar": "AC Kumar", "nobody": None,
              "J Shanobvisor ": "J Shanobvisor", "": None, None: None, "Lu": "Li"}
    entries = spark.createDataFrame([(w,) for w in wanted], "written string")
    found = namesakes.link_names(entries, players).collect()
    assert {r.written: r.linked_name for r in found} == wanted and len(found) == len(wanted)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_namesake_repair_follows_each_document(spark, folder, request, tmp_path):
    base = request.getfixturevalue(folder)
    members = read_members(spark, base)
    found = namesakes.repair_namesakes(members, str(tmp_path)).collect()
    changes = {(r.delivery_id, r.role): r for r in found}
    assert len(changes) == len(found)
    load = namesakes.parse_load(members)
    balls = namesakes.resolve_names(namesakes.ball_rows(load), namesakes.accepted_players(load)).collect()
    people = {r.match_id: json.loads(r.people or "{}") for r in load.documents.select(
        "match_id", F.to_json("doc.info.registry.people").alias("people")).collect()}
    repaired = {r.id: r for r in spark.read.schema(TABLE_DDL["deliveries"]).parquet(
        str(tmp_path / "delivery_rows.parquet")).collect()}
    assert len(repaired) == len(balls)
    expected = 0
    for ball in balls:
        for name, column, role in namesakes.NAME_ROLES:
            own = people[ball.match_id].get(ball[name])
            assert repaired[ball.id][column] == (own or ball[column])
            if own and own != ball[column]:
                expected += 1
                assert tuple(changes[ball.id, role])[2:] == (ball[name], ball[column], own)
        assert repaired[ball.id].runs_total == ball.runs_total
    assert expected == len(found)
