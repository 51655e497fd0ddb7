from pyspark.sql import functions as F

from edgewise.graph import Graph
from edgewise.sources import graphs


def _graph(spark):
    # A made-up graph: three machines, one dangling edge end and a repeated id.
    nodes = spark.createDataFrame(
        [(1, ["Machine"], "a"), (2, ["Machine"], "b"), (2, ["Machine"], "b"), (3, ["Machine"], None)],
        "node_id long, labels array<string>, name string",
    )
    edges = spark.createDataFrame([(1, 2, "FEEDS", 5), (2, 3, "FEEDS", 6), (3, 9, "FEEDS", 7)], "src long, dst long, rel_type string, rate long")
    return Graph(nodes, edges)


def test_validation_findings(spark):
    got = {tuple(r) for r in _graph(spark).validation_findings().collect()}
    assert got == {("duplicate_node_id", 2, 2), ("dangling_target", 9, 1)}


def test_symmetrize_and_exclude(spark):
    g = _graph(spark)
    assert g.symmetrize().edges.count() == 6
    ex = g.exclude_nodes([2])
    assert {r["node_id"] for r in ex.nodes.collect()} == {1, 3}
    assert [(r["src"], r["dst"]) for r in ex.edges.collect()] == [(3, 9)]
    ids = g.nodes.sparkSession.createDataFrame([(3,)], "id long")
    assert g.exclude_nodes(ids).edges.count() == 1


def test_write_node_property_keeps_other_values(spark):
    g = _graph(spark)
    result = spark.createDataFrame([(1, "z")], "node_id long, name string")
    got = {r["node_id"]: r["name"] for r in g.write_node_property(result, "name").nodes.collect()}
    assert got == {1: "z", 2: "b", 3: None}


def test_add_label_and_counts(spark):
    g = _graph(spark).add_label("Root", F.col("node_id") == 1).add_label("Root", F.col("node_id") == 1)
    counts = {r["node_label"]: r["node_count"] for r in g.label_counts().collect()}
    assert counts == {"Machine": 4, "Root": 1}


def test_sql_binds_parameters(spark):
    g = _graph(spark)
    rows = g.sql("SELECT dst FROM {edges} WHERE src = :s", s=2).collect()
    assert [r["dst"] for r in rows] == [3]


def test_named_graphs_and_merges(spark, fresh_store):
    g = _graph(spark)
    assert not graphs.graph_exists(fresh_store, "plant")
    graphs.save_graph(fresh_store, "plant", g)
    assert graphs.graph_exists(fresh_store, "plant")
    assert graphs.load_graph(fresh_store, "plant").edges.count() == 3
    graphs.drop_graph(fresh_store, "plant")
    assert graphs.load_graph(fresh_store, "plant") is None

    once = graphs.merge_nodes(None, g.nodes, ["node_id", "name"])
    twice = graphs.merge_nodes(once, g.nodes, ["node_id", "name"])
    assert once.count() == twice.count() == 3

    new = spark.createDataFrame([(1, 2, "FEEDS", 9, 10), (1, 2, "FEEDS", 8, 11), (1, 7, "FEEDS", 1, 12)],
                                "src long, dst long, rel_type string, rate long, seq long")
    merged = graphs.merge_edges(None, new, g.nodes, seq="seq")
    assert [tuple(r) for r in merged.collect()] == [(1, "FEEDS", 2, 8, 11)]
    again = graphs.merge_edges(merged, new, g.nodes, seq="seq")
    assert again.count() == 1

    graphs.insert_rows(fresh_store, "t", new)
    assert graphs.insert_rows(fresh_store, "t", new).count() == 6


def test_read_csv_trims_and_fails_on_bad_values(spark, tmp_path):
    import pytest

    from edgewise.sources.tables import read_csv

    good = tmp_path / "good.csv"
    # Made-up rows; the second value carries a trailing blank.
    good.write_text("a,b\n1,2 \n3,4\n")
    rows = read_csv(spark, str(good), "a long, b long").collect()
    assert [tuple(r) for r in rows] == [(1, 2), (3, 4)]
    bad = tmp_path / "bad.csv"
    bad.write_text("a,b\n1,x\n")
    with pytest.raises(Exception):
        read_csv(spark, str(bad), "a long, b long").collect()


def test_with_property_keeps_nodes_that_have_it(spark):
    g = _graph(spark).with_property("name")
    assert {r["node_id"] for r in g.nodes.collect()} == {1, 2}
    assert [(r["src"], r["dst"]) for r in g.edges.collect()] == [(1, 2)]
