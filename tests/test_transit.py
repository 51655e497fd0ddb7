"""Transit jobs against a brute-force breadth-first search written here."""

import heapq
from collections import defaultdict

import duckdb
import pytest

from edgewise.plans.transit import jobs
from edgewise.plans.transit.core import UnknownStation
from tests.helpers import data_dir


def _network(src):
    con = duckdb.connect()
    st = {r[0]: r[1].strip() for r in con.execute(f"select station_id, station_name from '{src}/stations.parquet'").fetchall()}
    adj = defaultdict(set)
    for a, b in con.execute(f"select source_station_id, target_station_id from '{src}/track_links.parquet'").fetchall():
        if a in st and b in st and a != b:
            adj[a].add(b)
    return st, adj


def _lex_bfs(adj, source, closed=frozenset()):
    best = {source: (source,)}
    frontier = [source]
    while frontier:
        nxt = {}
        for u in frontier:
            for v in adj[u]:
                if v in best or v in closed:
                    continue
                cand = best[u] + (v,)
                if v not in nxt or cand < nxt[v]:
                    nxt[v] = cand
        best.update(nxt)
        frontier = list(nxt)
    return best


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def case(request, data_root):
    src = data_dir(data_root, request.param)
    st, adj = _network(src)
    source = min(s for s in st if adj[s])
    paths = _lex_bfs(adj, source)
    target = max(paths, key=lambda n: (len(paths[n]), -n))
    return src, st, adj, source, target, paths


def test_shortest_path(spark, case):
    src, st, adj, source, target, paths = case
    got = jobs.shortest_path(spark, src, source, target).collect()
    assert len(got) == 1
    assert tuple(got[0]["node_ids"]) == paths[target]
    assert got[0]["total_cost"] == len(paths[target]) - 1


def test_hop_distances(spark, case):
    src, st, adj, source, target, paths = case
    got = {r["station_id"]: r["hops"] for r in jobs.hop_distances_from_station(spark, src, source).collect()}
    assert got == {n: len(p) - 1 for n, p in paths.items()}


def test_closure_sensitivity(spark, case):
    src, st, adj, source, target, paths = case
    route = paths[target]
    got = {r["closed_station_id"]: (r["closed_hops"], r["delta"]) for r in jobs.closure_sensitivity(spark, src, source, target).collect()}
    want = {}
    for stop in route[1:-1]:
        alt = _lex_bfs(adj, source, frozenset([stop])).get(target)
        hops = None if alt is None else len(alt) - 1
        want[stop] = (hops, None if hops is None else hops - (len(route) - 1))
    assert got == want


def test_decode_path_keeps_order_and_unknown_ids(spark, case):
    src, st, adj, source, target, paths = case
    # A made-up path: the route, an id that is no station, and a repeat.
    ids = list(paths[target]) + [-1, source]
    rows = jobs.decode_path(spark, src, ids).collect()
    assert [r["station_id"] for r in rows] == ids
    assert rows[-2]["station_name"] is None
    assert rows[0]["station_name"] == st[source]


def test_unreachable_gives_no_row(spark, case):
    src, st, adj, source, target, paths = case
    unreachable = [n for n in st if n not in paths]
    if unreachable:
        assert jobs.shortest_path(spark, src, source, unreachable[0]).count() == 0


def test_symmetrize_doubles_rows(spark, case):
    src = case[0]
    n = duckdb.connect().execute(f"select count(*) from '{src}/track_links.parquet'").fetchone()[0]
    assert jobs.symmetrize_links(spark, src).count() == 2 * n


def test_default_route_and_its_jobs(spark, case):
    src, st, adj, *_ = case
    names = list(st.values())
    alone = sorted(n for n in st if names.count(st[n]) == 1)
    for source in alone:
        paths = _lex_bfs(adj, source)
        far = [n for n in alone if len(paths.get(n, ())) > 2]
        if far:
            break
    target = max(far, key=lambda n: (len(paths[n]), -n))
    inner = paths[target][1:-1]
    closed = next((s for s in reversed(inner) if target in _lex_bfs(adj, source, {s})), inner[-1])
    assert [tuple(r) for r in jobs.route_parameters(spark, src).collect()] == [
        (source, st[source], target, st[target], closed)
    ]
    stops = jobs.named_route(spark, src).collect()
    assert [(r["position"], r["station_id"], r["station_name"]) for r in stops] == [
        (i, n, st[n]) for i, n in enumerate(paths[target])
    ]
    around = {r["scenario"]: tuple(r["node_ids"]) for r in jobs.reroute_after_closure(spark, src).collect()}
    want = {"baseline": paths[target], "closed": _lex_bfs(adj, source, {closed}).get(target)}
    assert around == {k: v for k, v in want.items() if v}


def test_weighted_route_is_the_fastest(spark, case):
    src, st, adj, source, target, paths = case
    cost = {}
    rows = duckdb.connect().execute(
        f"select source_station_id, target_station_id, travel_seconds from '{src}/track_links.parquet'"
    ).fetchall()
    for a, b, s in rows:
        if a in st and b in st and a != b and s is not None and s >= 0:
            cost[a, b] = min(s, cost.get((a, b), s))
    heap, done = [(0, 0, (source,))], {}
    while heap:
        seconds, hops, path = heapq.heappop(heap)
        if path[-1] in done:
            continue
        done[path[-1]] = (source, path[-1], seconds, list(path))
        for nxt in adj[path[-1]]:
            if (path[-1], nxt) in cost and nxt not in done:
                heapq.heappush(heap, (seconds + cost[path[-1], nxt], hops + 1, path + (nxt,)))
    got = [tuple(r) for r in jobs.weighted_route(spark, src, source, target).collect()]
    assert got == ([done[target]] if target in done else [])


def test_unknown_name_keeps_the_stored_network(spark, case, fresh_store):
    src = case[0]
    with pytest.raises(UnknownStation):
        jobs.transit_route_job(spark, src, "no such station", "nor this", store=fresh_store)
    assert not fresh_store.exists("graphs/transit/nodes")
