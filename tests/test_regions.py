"""Searches go region by region: few rounds on a wide network, and one search for all closures of a route."""

import random

import pytest

from edgewise.operators import paths

_SIDE = 24


def _grid(rnd, kept=0.85):
    # Made-up network: a grid of streets, some of them one-way or missing.
    at = lambda x, y: x * _SIDE + y
    ways = [(at(x, y), at(x + i, y + j)) for x in range(_SIDE) for y in range(_SIDE) for i, j in ((0, 1), (1, 0)) if x + i < _SIDE and y + j < _SIDE]
    return [way for a, b in ways for way in ((a, b), (b, a)) if rnd.random() < kept]


def _hops(edges, source, closed=None):
    onward = {}
    for a, b in edges:
        onward.setdefault(a, []).append(b)
    found, moving = {source: 0}, [source]
    for node in moving:
        for b in onward.get(node, ()):
            if b not in found and b != closed:
                found[b] = found[node] + 1
                moving.append(b)
    return found


@pytest.mark.parametrize("links", [400_000, 300])
def test_far_nodes_take_few_rounds(spark, monkeypatch, links):
    monkeypatch.setattr(paths, "_REGION_LINKS", links)
    edges = _grid(random.Random(5))
    nodes = spark.range(_SIDE**2).withColumnRenamed("id", "node_id")
    rounds = 30 if links > 300 else 60
    got = paths.hop_distances(nodes, spark.createDataFrame(edges, "src long, dst long"), 0, max_rounds=rounds)
    want = _hops(edges, 0)
    assert max(want.values()) > 45
    assert {r["node_id"]: r["hops"] for r in got.collect()} == want


def test_every_closure_of_a_route(spark):
    edges = _grid(random.Random(6), 0.65) + [(_SIDE**2 - 1, 1000), (1000, 1001), (1001, 1002)]
    nodes = spark.range(1003).withColumnRenamed("id", "node_id")
    e = spark.createDataFrame(edges, "src long, dst long")
    route = paths.shortest_path(nodes, e, 0, 1002).localCheckpoint()
    stops = route.first()["node_ids"][1:-1]
    got = {r["closed_id"]: r["hops"] for r in paths.hops_with_closures(e, route).collect()}
    want = {stop: _hops(edges, 0, stop).get(1002) for stop in stops}
    assert None in want.values() and len({*want.values()}) > 2
    assert got == {stop: hops for stop, hops in want.items() if hops is not None}
