"""Connected components against union-find, long chains and odd edges."""

import random

from rookery.operators.components import components


def _groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def _run(spark, pairs):
    edges = spark.createDataFrame(pairs, "p long, q long")
    rows = components(edges, "p", "q").collect()
    got = {r.node: r.component for r in rows}
    assert len(got) == len(rows)
    return got


def test_random_graph_and_long_chain(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    chain = list(range(1000, 2500))
    rng.shuffle(chain)
    pairs += list(zip(chain, chain[1:]))
    assert _run(spark, pairs) == _groups(pairs)


def test_loops_repeats_nulls_and_no_edges(spark):
    assert _run(spark, [(3, 3), (1, 2), (2, 1), (1, 2), (None, 7), (2, None)]) == {1: 1, 2: 1, 3: 3}
    assert _run(spark, []) == {}
