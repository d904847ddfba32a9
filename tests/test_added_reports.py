"""Batting order and bowling spells against plain Python over the ball rows."""

from __future__ import annotations

from stumpline.plans import batting

from .compare import duck

BOWLER_KINDS = {"bowled", "caught", "lbw", "stumped", "caught and bowled", "hit wicket"}


def _balls(base):
    return duck(base).execute(
        "SELECT id, inning_id, batter_id, non_striker_id, bowler_id, over, runs_batter, wides, "
        "no_balls, wicket, wicket_kind FROM delivery_rows ORDER BY id").fetchall()


def test_batting_positions_match_python(spark, odd):
    entries, faced, runs = {}, {}, {}
    for bid, inn, bat, non, _, _, rb, *_ in _balls(odd):
        for pid, end in ((bat, 0), (non, 1)):
            if pid is None:
                continue
            key = (inn, pid)
            entries[key] = min(entries.get(key, (bid, end)), (bid, end))
            faced.setdefault(key, 0)
            runs.setdefault(key, None)
        if bat is not None:
            faced[(inn, bat)] += 1
            if rb is not None:
                runs[(inn, bat)] = (runs[(inn, bat)] or 0) + rb
    expected = []
    by_innings = {}
    for (inn, pid), entry in entries.items():
        by_innings.setdefault(inn, []).append((entry, pid))
    for inn, rows in by_innings.items():
        for pos, (entry, pid) in enumerate(sorted(rows), start=1):
            expected.append((inn, pos, pid, entry[0], faced[(inn, pid)], runs[(inn, pid)]))
    got = sorted(tuple(r) for r in batting.run_batting_positions(spark, odd).collect())
    assert got == sorted(expected)


def test_partnership_records_match_python(spark, sf001):
    con = duck(sf001)
    balls = con.execute("SELECT id, inning_id, batter_id, non_striker_id, runs_total, wicket "
                        "FROM delivery_rows ORDER BY inning_id, id").fetchall()
    season_of = dict(con.execute(
        "SELECT i.id, m.season FROM innings_rows i JOIN match_rows m ON m.id = i.match_id"
    ).fetchall())
    stands, prev, wickets = [], {}, {}
    for bid, inn, bat, non, runs, wicket in balls:
        pair = (None if bat is None or non is None else min(bat, non),
                non if bat is None else bat if non is None else max(bat, non))
        last = prev.get(inn)
        if last is None or last["pair"] != pair:
            last = {"inn": inn, "first": bid, "pair": pair, "runs": None, "balls": 0,
                    "before": wickets.get(inn, 0)}
            stands.append(last)
            prev[inn] = last
        last["balls"] += 1
        if runs is not None:
            last["runs"] = (last["runs"] or 0) + runs
        if wicket:
            wickets[inn] = wickets.get(inn, 0) + 1
    best = {}
    for s in stands:
        if s["inn"] not in season_of:
            continue
        key = (season_of[s["inn"]], s["before"] + 1)
        rank = (s["runs"] if s["runs"] is not None else -1, -s["balls"], -s["inn"], -s["first"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, s)
    expected = sorted((k[0], k[1], s["inn"], s["first"], s["pair"][0], s["pair"][1], s["runs"],
                       s["balls"]) for k, (_, s) in best.items())
    got = sorted(tuple(r) for r in batting.run_partnership_records(spark, sf001).collect())
    assert got == expected
