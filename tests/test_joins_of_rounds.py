"""Tables that grow with the graph are shuffled in every round of an algorithm, never broadcast."""

import pytest

from edgewise.operators import components, impact, paths, weak_points
from edgewise.operators.iterate import write_and_read

_LINKS = [(i, i + 1) for i in range(12)] + [(12, 0), (3, 20), (20, 21), (21, 3)]


@pytest.mark.parametrize(
    "run",
    [
        lambda nodes, edges: paths.hop_distances(nodes, edges, 0),
        lambda nodes, edges: paths.shortest_path(nodes, edges, 0, 12),
        lambda nodes, edges: paths.cheapest_path(nodes, edges.selectExpr("*", "1 AS cost"), 0, 5),
        lambda nodes, edges: components.strongly_connected_components(nodes, edges),
        lambda nodes, edges: weak_points.weak_points(nodes, edges),
    ],
    ids=["hops", "path", "cheapest", "strong components", "weak points"],
)
def test_growing_tables_are_not_broadcast(spark, monkeypatch, run):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return write_and_read(df)

    for module in (components, impact, paths, weak_points):
        for name in {"materialize", "write_and_read"} & set(vars(module)):
            # Parquet files, whose small size makes Spark choose a broadcast unless told otherwise.
            monkeypatch.setattr(module, name, noted)
    monkeypatch.setattr(paths, "_BROADCAST_NODES", 0, raising=False)
    nodes = spark.createDataFrame([(i,) for i in range(22)], "node_id long")
    edges = spark.createDataFrame(_LINKS, "src long, dst long")
    assert run(nodes, edges).count() > 0
    assert plans and not [p for p in plans if "BroadcastHashJoin" in p]
