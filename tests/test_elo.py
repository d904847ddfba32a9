"""Elo ratings against a plain sequential replay, whole and in chunks."""

from __future__ import annotations

import pytest

from stumpline.plans import results
from stumpline.sources.tables import Warehouse

from .compare import duck

RATED_SQL = """
WITH t AS (SELECT match_id, min(team) AS a, max(team) AS b FROM innings_rows
           WHERE team IS NOT NULL GROUP BY match_id
           HAVING count(DISTINCT team) = 2 AND min(team) <> '')
SELECT m.gender, m.date, m.id, t.a, t.b, m.winner FROM match_rows m JOIN t ON t.match_id = m.id
WHERE m.date IS NOT NULL AND m.date <> '' AND m.winner IN (t.a, t.b)
ORDER BY m.date, m.id
"""


def sequential_elo(rows):
    rating, played = {}, {}
    for gender, _, _, a, b, w in rows:
        ka, kb = (gender, a), (gender, b)
        ra, rb = rating.get(ka, 1500.0), rating.get(kb, 1500.0)
        ea = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0))
        delta = 20.0 * (1.0 - ea) if w == a else -20.0 * ea
        rating[ka], rating[kb] = ra + delta, rb - delta
        played[ka] = played.get(ka, 0) + 1
        played[kb] = played.get(kb, 0) + 1
    return {k: (rating[k], played[k]) for k in rating}


@pytest.mark.parametrize("folder,chunk", [("sf001", 2_000_000), ("sf001", 40), ("odd", 2_000_000)])
def test_elo_matches_sequential(spark, request, folder, chunk):
    base = request.getfixturevalue(folder)
    expected = sequential_elo(duck(base).execute(RATED_SQL).fetchall())
    w = Warehouse(spark, base)
    got = {(r.gender, r.team): (r.rating, r.rated_matches)
           for r in results.team_elo_ratings(w.matches, w.innings, rows_per_chunk=chunk).collect()}
    assert set(got) == set(expected)
    for key, (rating, n) in expected.items():
        assert got[key][1] == n
        assert abs(got[key][0] - rating) < 1e-9
