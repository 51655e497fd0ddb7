"""Weak points of a network and common orders of treatment against plain versions."""

import collections
import datetime as dt
import itertools
import random

from edgewise.operators.weak_points import weak_points


def _pieces(nodes, edges):
    near, left, sizes = collections.defaultdict(set), set(nodes), []
    for a, b in edges:
        near[a].add(b), near[b].add(a)
    while left:
        todo, size = [left.pop()], 0
        while todo:
            size += 1
            new = near[todo.pop()] & left
            left -= new
            todo += new
        sizes.append(size)
    return sizes


def _part(node, nodes, edges):
    part = {node}
    while True:
        more = part | {y for a, b in edges for x, y in ((a, b), (b, a)) if x in part}
        if more == part:
            return part
        part = more


def test_weak_points_equal_removing_each_station_and_link(spark):
    rng = random.Random(4)
    nodes = range(45)
    edges = [(rng.randrange(20), rng.randrange(20)) for _ in range(24)] + [(rng.randrange(20, 42), rng.randrange(20, 42)) for _ in range(26)]
    edges += [(b, a) for a, b in edges[::3]] + edges[:4]
    pairs, want = {(min(e), max(e)) for e in edges if e[0] != e[1]}, set()
    for n in nodes:
        sizes = _pieces(_part(n, nodes, pairs) - {n}, [e for e in pairs if n not in e])
        if len(sizes) > 1:
            want.add((n, None, sum(sizes) - max(sizes)))
    for link in pairs:
        sizes = _pieces(_part(link[0], nodes, pairs), pairs - {link})
        if len(sizes) > 1:
            want.add((*link, sum(sizes) - max(sizes)))
    frame = spark.createDataFrame([(n,) for n in nodes], "node_id long")
    got = [tuple(r) for r in weak_points(frame, spark.createDataFrame(edges, "src long, dst long")).collect()]
    assert len(got) == len(want) > 10 and set(got) == want
    assert weak_points(frame, spark.createDataFrame([(1, 1)], "src long, dst long")).count() == 0
