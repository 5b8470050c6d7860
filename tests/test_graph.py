"""Graph jobs against direct computations on small built graphs."""

import numpy as np
import pytest

from rookery.context import IterationStore
from rookery.operators.graph import connected_components, pagerank
from rookery.operators.star import build_star
from rookery.operators.strength import bradley_terry
from rookery.schemas import LICHESS_STAGING

GAMES = [("a", "b", "white"), ("b", "c", "white"), ("c", "a", "black"), ("a", "c", "white"),
         ("d", "e", "black"), ("e", "f", "draw"), ("g", "a", "white"), ("h", "i", None)]


def _star(spark):
    rows = [(f"2024-01-0{i % 9 + 1} 10:00:0{i}", f"2024-01-0{i % 9 + 1}", "blitz", w, 1500.0, b, 1500.0,
             r, "x", "A", "e4", "lichess") for i, (w, b, r) in enumerate(GAMES)]
    return build_star(spark.createDataFrame(rows, LICHESS_STAGING)).star


def test_components(spark):
    got = {r.username: (r.component_id, r.component_size) for r in connected_components(_star(spark)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for w, b, _ in GAMES:
        parent[find(w)] = find(b)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    assert got == want


def test_pagerank(spark):
    got = {r.username: r.pagerank for r in pagerank(_star(spark), tol=1e-13).collect()}
    nodes = sorted({p for w, b, _ in GAMES for p in (w, b)})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for white, black, r in GAMES:
        if r == "white":
            w[idx[black], idx[white]] += 1
        elif r == "black":
            w[idx[white], idx[black]] += 1
    p = np.full(n, 1 / n)
    for _ in range(1000):
        out = w.sum(axis=1)
        contrib = np.array([sum(p[u] * w[u, v] / out[u] for u in range(n) if out[u] > 0) for v in range(n)])
        dangling = sum(p[u] for u in range(n) if out[u] == 0)
        p = 0.15 / n + 0.85 * (contrib + dangling / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for node in nodes:
        assert abs(got[node] - p[idx[node]]) < 1e-9


@pytest.mark.parametrize("job", [pagerank, bradley_terry])
def test_no_players_pass_through_the_driver(spark, monkeypatch, job):
    plans, save = [], IterationStore.save

    def noted(store, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save(store, df)

    monkeypatch.setattr(IterationStore, "save", noted)
    job(_star(spark), tol=10.0)
    # A broadcast goes through the driver. Only sums of one row may.
    assert len(plans) > 1 and not [p for p in plans if "BroadcastHashJoin" in p]
