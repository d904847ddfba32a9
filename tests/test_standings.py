"""Points tables against a plain loop over the stored rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from stumpline.plans import quality, standings

from .compare import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_event_standings_match_loop(spark, folder, request):
    base = request.getfixturevalue(folder)
    con = duck(base)
    copies = {i for r in quality.run_duplicate_matches(spark, base).collect() for i in r.ids if i != r.first_id}
    scores = {i: rest for i, *rest in con.execute(
        "SELECT inning_id, sum(coalesce(runs_total, 0)), count(*) FILTER (wides = 0 AND no_balls = 0), "
        "count(*) FILTER (wicket) FROM delivery_rows GROUP BY 1").fetchall()}
    firsts = defaultdict(dict)
    for i, match, team in con.execute("SELECT id, match_id, team FROM innings_rows ORDER BY id").fetchall():
        if team:
            firsts[match].setdefault(team, scores.get(i, (0, 0, 0)))
    tables = defaultdict(lambda: defaultdict(lambda: [0] * 7))
    for match, event, season, gender, kind, winner, overs in con.execute(
            "SELECT id, event_name, season, gender, match_type, winner, overs FROM match_rows").fetchall():
        if not event or match in copies or len(firsts[match]) != 2:
            continue
        faced = {t: max(n, (overs or 0) * 6) if out >= 10 else n for t, (_, n, out) in firsts[match].items()}
        for team, other in (list(firsts[match]), list(firsts[match])[::-1]):
            row = tables[event, season, gender, kind][team]
            row[0] += 1
            row[1] += winner == team
            row[2] += winner == other
            if winner in (team, other):
                for k, value in enumerate((firsts[match][team][0], faced[team],
                                           firsts[match][other][0], faced[other]), 3):
                    row[k] += int(value)
    expected = {}
    for table, rows in tables.items():
        lines = []
        for team, (played, won, lost, runs, balls, other_runs, other_balls) in rows.items():
            rate = runs / (balls / 6.0) - other_runs / (other_balls / 6.0) if balls and other_balls else None
            points = 2 * won + played - won - lost
            lines.append(((-points, rate is None, -(rate or 0), team.encode()),
                          (team, played, won, lost, played - won - lost, points, rate)))
        for position, (_, line) in enumerate(sorted(lines), 1):
            expected[(*table, line[0])] = (*line[1:], position)
    found = standings.run_event_standings(spark, base).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:5]: tuple(r)[5:] for r in found} == expected
