"""Failure impact against taking out one node at a time."""

import random

from edgewise.operators import impact
from edgewise.operators.impact import failure_impact
from edgewise.plans.plant import jobs
from tests.helpers import data_dir


def _reached(starts, after, without=None):
    seen, todo = set(), [s for s in starts if s != without]
    while todo:
        node = todo.pop()
        if node not in seen:
            seen.add(node)
            todo += [n for n in after.get(node, ()) if n != without]
    return seen


def _one_by_one(nodes, edges):
    after = {}
    for a, b in edges:
        if a != b:
            after.setdefault(a, set()).add(b)
    entries = set(nodes) - {b for a, b in edges if a != b}
    supplied = _reached(entries, after)
    return {(n, len(_reached([n], after) - {n}), len(supplied - _reached(entries, after, n) - {n})) for n in nodes}


def test_equals_removing_each_node(spark):
    rng = random.Random(3)
    nodes, edges = [], []
    for graph in range(40):  # separate graphs, so one run checks them all
        n, first = rng.randrange(1, 12), 100 * graph
        nodes += range(first, first + n)
        edges += [(first + rng.randrange(n), first + rng.randrange(n)) for _ in range(rng.randrange(0, 2 * n))]
    edges += [(5000 + i, 5001 + i) for i in range(25)] + edges[:30]
    nodes += list(range(5000, 5026)) + nodes[:5]
    got = failure_impact(spark.createDataFrame([(n,) for n in nodes], "node_id long"), spark.createDataFrame(edges, "src long, dst long"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(nodes)) and set(rows) == _one_by_one(set(nodes), edges)


def test_outage_impact_of_a_plant(spark, data_root):
    src = data_dir(data_root, "odd")
    feeds = [(r["src_machine_id"], r["dst_machine_id"]) for r in jobs.merge_feed_edges(spark, src).collect()]
    machines = {r["machine_id"] for r in jobs.merge_machine_nodes(spark, src).collect()}
    assert {tuple(r) for r in jobs.machine_outage_impact(spark, src).collect()} == _one_by_one(machines, feeds)


def test_plans_of_rounds_stay_small(spark, monkeypatch):
    joins, write = [], impact.write_and_read

    def noted(df):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join"))
        return write(df)

    monkeypatch.setattr(impact, "write_and_read", noted)
    nodes = spark.range(9).withColumnRenamed("id", "node_id")
    edges = spark.createDataFrame([(i, i + 1) for i in range(8)], "src long, dst long")
    assert impact.starving_pairs(nodes, edges).count() == 45
    # Every task reports on each part of its plan, so large plans send much to the driver.
    assert max(joins) <= 6
