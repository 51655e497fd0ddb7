"""What the failure of one node does to the nodes after it in a directed graph.

Downstream nodes are counted on the graph of strong components, which has no loops, so a
large loop is one node there. Its reachable pairs are found by doubling the path length.

A node starves another one if every way from an entry passes through it. These sets are a
greatest fixed point: a node is starved by itself and by whatever starves all nodes before
it. They are kept as pairs, at most as many for a node as the shortest way to it has steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.components import strongly_connected_components
from edgewise.operators.iterate import RoundLimitExceeded, discard, shuffled, write_and_read


def reachable_pairs(edges: DataFrame, *, max_rounds: int = 64) -> DataFrame:
    """All ``(src, dst)`` with a way from one to the other, for a graph without loops."""
    found = write_and_read(edges.select("src", "dst").distinct())
    size = found.count()
    for _ in range(max_rounds):
        onward = found.select(F.col("src").alias("dst"), F.col("dst").alias("next"))
        longer = found.join(shuffled(onward), "dst").select("src", F.col("next").alias("dst"))
        before, found = (found, size), write_and_read(found.unionByName(longer).distinct())
        discard(before[0])
        size = found.count()
        if size == before[1]:
            return found
    raise RoundLimitExceeded(f"reachable pairs did not settle in {max_rounds} rounds")


def downstream_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node_id, downstream_count)``: how many other nodes each node reaches."""
    parts = write_and_read(strongly_connected_components(nodes, edges))
    sizes = write_and_read(parts.groupBy("scc_id").agg(F.count(F.lit(1)).alias("size")))
    ends = lambda name: parts.select(F.col("node_id").alias(name), F.col("scc_id").alias(f"{name}_part"))
    between = edges.join(shuffled(ends("src")), "src").join(shuffled(ends("dst")), "dst").select(F.col("src_part").alias("src"), F.col("dst_part").alias("dst"))
    reached = reachable_pairs(between.where("src != dst"))
    beyond = reached.join(shuffled(sizes), reached["dst"] == sizes["scc_id"]).groupBy("src").agg(F.sum("size").alias("beyond"))
    total = sizes.join(shuffled(beyond), sizes["scc_id"] == beyond["src"], "left").select("scc_id", (F.col("size") - 1 + F.coalesce("beyond", F.lit(0))).alias("downstream_count"))
    return parts.join(shuffled(total), "scc_id").select("node_id", "downstream_count")


def starving_pairs(nodes: DataFrame, edges: DataFrame, *, max_rounds: int = 30_000) -> DataFrame:
    """``(node_id, cause)``: nodes that no entry reaches once ``cause`` is gone, each node itself included.

    Entries are nodes without an edge to them. Nodes that none reaches have no rows.
    """
    edges = write_and_read(edges.select("src", "dst").where("src != dst").distinct())
    entries = nodes.select("node_id").distinct().join(shuffled(edges.select(F.col("dst").alias("node_id"))), "node_id", "left_anti")
    entries = write_and_read(entries.select("node_id", F.col("node_id").alias("cause")))

    def step(state: DataFrame) -> DataFrame:
        passed = edges.join(shuffled(state.withColumnRenamed("node_id", "src")), "src")
        # Every node before this one that is reached so far has itself among its causes.
        before = passed.groupBy("dst").agg(F.count_if(F.col("cause") == F.col("src")).alias("before"))
        common = passed.groupBy("dst", "cause").agg(F.count(F.lit(1)).alias("n")).join(shuffled(before), "dst")
        causes = common.where("n = before").select(F.col("dst").alias("node_id"), "cause")
        return entries.unionByName(causes).unionByName(before.select(F.col("dst").alias("node_id"), F.col("dst").alias("cause"))).distinct()

    mark = lambda df: tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node_id", "cause"))).first())
    state, last = entries, mark(entries)
    for _ in range(max_rounds):
        # A step uses the one before it several times, so a plan of several steps would multiply.
        new = write_and_read(step(state))
        if state is not entries:
            discard(state)
        state, now = new, mark(new)
        if now == last:
            return state
        last = now
    raise RoundLimitExceeded(f"causes did not settle in {max_rounds} rounds")


def failure_impact(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node_id, downstream_count, starved_count)`` for every distinct node.

    ``starved_count`` is the number of other nodes that an entry reaches now, but none
    once the node fails. Edges from a node to itself and repeated ones don't matter.
    """
    nodes = nodes.select("node_id").distinct()
    starved = starving_pairs(nodes, edges).where("node_id != cause").groupBy("cause").agg(F.count(F.lit(1)).alias("starved_count"))
    return (
        downstream_counts(nodes, edges.where("src != dst"))
        .join(shuffled(starved.withColumnRenamed("cause", "node_id")), "node_id", "left")
        .select("node_id", "downstream_count", F.coalesce("starved_count", F.lit(0)).alias("starved_count"))
    )
