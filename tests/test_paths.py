"""Search operators on random small graphs against a brute-force search written here."""

import random

import pytest

from edgewise.operators.paths import hop_distances, shortest_path


def _lex_bfs(adj, source):
    best = {source: (source,)}
    frontier = [source]
    while frontier:
        nxt = {}
        for u in frontier:
            for v in adj.get(u, ()):
                if v in best:
                    continue
                cand = best[u] + (v,)
                if v not in nxt or cand < nxt[v]:
                    nxt[v] = cand
        best.update(nxt)
        frontier = list(nxt)
    return best


@pytest.mark.parametrize("seed,max_hops,growth", [(1, 8, 16.0), (2, 4, 16.0), (3, 8, 0.5), (4, 2, 16.0)])
def test_random_graphs(spark, seed, max_hops, growth):
    rnd = random.Random(seed)
    n = 40
    # Made-up graph: a long chain with random shortcuts, a hub, repeats and self-loops.
    edges = [(i, i + 1) for i in range(n - 1)]
    edges += [(rnd.randrange(n), rnd.randrange(n)) for _ in range(30)]
    edges += [(0, v) for v in range(10, 20)] + [(5, 5), (7, 8)]
    adj = {}
    for a, b in set(edges):
        if a != b:
            adj.setdefault(a, set()).add(b)
    nodes = spark.createDataFrame([(i,) for i in range(n + 1)], "node_id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    import edgewise.operators.paths as paths

    original = paths.shortcuts

    def limited(edges, max_hops=8, max_growth=16.0):
        return original(edges, max_hops=max_hops, max_growth=growth)

    paths.shortcuts = limited
    try:
        for source in (0, 17):
            truth = _lex_bfs(adj, source)
            got = {r["node_id"]: r["hops"] for r in hop_distances(nodes, e, source, max_hops=max_hops).collect()}
            assert got == {k: len(v) - 1 for k, v in truth.items()}
            for target in (n - 1, n):
                rows = shortest_path(nodes, e, source, target, max_hops=max_hops).collect()
                if target in truth:
                    assert tuple(rows[0]["node_ids"]) == truth[target]
                else:
                    assert rows == []
    finally:
        paths.shortcuts = original
