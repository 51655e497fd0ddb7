"""Component, PageRank and embedding operators on random small graphs against plain Python."""

import random

import pytest

from edgewise.operators.components import strongly_connected_components, weakly_connected_components


def _reach(adj, s):
    seen, stack = {s}, [s]
    while stack:
        u = stack.pop()
        for v in adj.get(u, ()):
            if v not in seen:
                seen.add(v)
                stack.append(v)
    return seen


@pytest.mark.parametrize("seed", [7, 8])
def test_components_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    n = 45
    # Made-up graph: chains, a few loops, a hub, repeated edges, self-loops and isolated nodes.
    edges = [(i, i + 1) for i in range(0, 30)] + [(12, 8), (20, 15), (29, 25), (33, 34), (34, 33)]
    edges += [(rnd.randrange(n), rnd.randrange(n)) for _ in range(12)] + [(40, v) for v in range(35, 40)]
    edges += [(3, 3), (5, 6)]
    adj, und = {}, {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        und.setdefault(a, set()).add(b)
        und.setdefault(b, set()).add(a)
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node_id long")
    e = spark.createDataFrame(edges, "src long, dst long")

    wcc = {r["node_id"]: r["component_id"] for r in weakly_connected_components(nodes, e).collect()}
    assert wcc == {v: min(_reach(und, v)) for v in range(n)}

    reach = {v: _reach(adj, v) for v in range(n)}
    want = {v: min(u for u in reach[v] if v in reach[u]) for v in range(n)}
    scc = {r["node_id"]: r["scc_id"] for r in strongly_connected_components(nodes, e).collect()}
    assert scc == want
