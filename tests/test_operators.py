"""Operators against brute-force versions on small inputs built here."""

from __future__ import annotations

import random

import numpy as np
from stumpline.operators.graph import connected_components, pagerank


def sequential_accept(claims):
    names, ids, out = set(), set(), []
    for name, key, arrival in sorted(claims, key=lambda c: c[2]):
        if key is None or name in names or key in ids:
            continue
        names.add(name)
        ids.add(key)
        out.append((name, key, arrival))
    return sorted(out)


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(5)
    ids = [f"v{i}" for i in range(12)]
    edges = {}
    for _ in range(30):
        a, b = rng.choice(ids[:10]), rng.choice(ids)
        if a != b:
            edges[(a, b)] = edges.get((a, b), 0) + rng.randrange(1, 5)
    vdf = spark.createDataFrame([(v,) for v in ids], "id string")
    edf = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()],
                                "src string, dst string, weight bigint")
    got = {r.id: r.rank for r in pagerank(vdf, edf, tol=1e-12).collect()}
    n, idx = len(ids), {v: i for i, v in enumerate(ids)}
    out_w = np.zeros(n)
    for (a, _), w in edges.items():
        out_w[idx[a]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n) + 0.85 * r[out_w == 0].sum() / n
        for (a, b), w in edges.items():
            new[idx[b]] += 0.85 * r[idx[a]] * w / out_w[idx[a]]
        r = new
    for v in ids:
        assert abs(got[v] - r[idx[v]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark):
    rng = random.Random(8)
    ids = [f"p{i:02d}" for i in range(40)]
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(25)]
    parent = {v: v for v in ids}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in ids:
        groups.setdefault(find(v), []).append(v)
    expected = {v: min(members) for members in groups.values() for v in members}
    edf = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.id: r.label for r in connected_components(edf).collect()}
    assert {v: got.get(v, v) for v in ids} == expected


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(300).selectExpr("id AS src", "id + 1 AS dst")
    labels = connected_components(chain).collect()
    assert len(labels) == 300 and {r.label for r in labels} == {0}


def test_pagerank_skips_steps_that_only_shrink_the_rest(spark, monkeypatch):
    # Vertex 0 has no edges out, so the sum of all ranks settles slowly.
    edges = [(i, (i * k + k) % 12, k) for i in range(1, 12) for k in (1, 2, 5)]
    step = np.zeros((12, 12))
    for src, dst, weight in edges:
        step[dst, src] += weight / 8
    exact = np.linalg.solve(np.eye(12) - 0.85 * step, np.full(12, 0.15 / 12))

    frame, joins = type(spark.range(1)), []
    join = frame.join
    monkeypatch.setattr(frame, "join", lambda *given: joins.append(1) or join(*given))
    ranks = pagerank(spark.range(12), spark.createDataFrame(edges, "src long, dst long, weight long"))
    assert len(joins) < 200
    found = dict(ranks.collect())
    assert np.allclose([found[i] for i in range(12)], exact / exact.sum(), rtol=0, atol=1e-9)
