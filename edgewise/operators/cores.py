"""k-cores of an undirected graph: how deep in a tightly linked group a node lies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.operators.components import weakly_connected_components
from edgewise.operators.iterate import RoundLimitExceeded, discard, write_and_read


def both_ways(edges: DataFrame) -> DataFrame:
    """Distinct links between different nodes, each in both directions."""
    pairs = edges.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    return pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def core_numbers(edges: DataFrame, *, max_rounds: int = 10_000) -> DataFrame:
    """``(node_id, core_number)`` of every node with a link to another one.

    The core number is the greatest k for which a node belongs to a set of nodes that each
    have k links inside the set. Every node starts with its number of links. Then it takes,
    over and over, the greatest k for which k of its neighbours have at least k; this ends
    at the core numbers. Neighbours are counted by number, so a hub's links never meet in
    one task.
    """
    links = write_and_read(both_ways(edges))
    state = write_and_read(links.groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).cast("int").alias("core_number")))
    falling = Window.partitionBy("node_id").orderBy(F.desc("core_number"))
    for _ in range(max_rounds):
        numbers = links.join(state.withColumnRenamed("node_id", "dst"), "dst").groupBy(F.col("src").alias("node_id"), "core_number").agg(F.count(F.lit(1)).alias("n"))
        at_least = numbers.withColumn("n", F.sum("n").over(falling))
        new = at_least.groupBy("node_id").agg(F.max(F.least("core_number", "n")).cast("int").alias("new"))
        new = write_and_read(state.join(new, "node_id").select("node_id", "core_number", F.least("core_number", "new").alias("new")))
        discard(state)
        settled = new.where("new < core_number").isEmpty()
        state = new.select("node_id", F.col("new").alias("core_number"))
        if settled:
            discard(links)
            return state
    raise RoundLimitExceeded(f"core numbers did not settle in {max_rounds} rounds")


def rings(edges: DataFrame, cores: DataFrame) -> DataFrame:
    """``(ring, core_number, node_id, core)``: the members of every ring, with their own core numbers.

    A ring of core number k is a connected group of nodes whose core numbers are at least k, and
    that holds one of exactly k. A node belongs to one ring for each core number that occurs, up to its own.
    """
    numbers = sorted(r[0] for r in cores.select("core_number").distinct().collect())  # few: k of them need k * k / 2 links
    levels = F.filter(F.lit(numbers).cast("array<int>"), lambda level: level <= F.col("core_number"))
    copies = cores.select("node_id", F.explode(levels).alias("level"), F.col("core_number").alias("core"))
    copies = write_and_read(copies.withColumn("copy", F.monotonically_increasing_id()))
    pairs = both_ways(edges).where("src < dst")
    ends = lambda name: copies.select(F.col("node_id").alias(name), "level", F.col("copy").alias(f"{name}_copy"))
    inside = pairs.join(ends("src"), "src").join(ends("dst"), ["dst", "level"])
    parts = weakly_connected_components(copies, inside, node_col="copy", src="src_copy", dst="dst_copy", split_hubs=True)
    members = copies.join(parts.withColumnRenamed("node_id", "copy"), "copy")
    return members.select(F.col("component_id").alias("ring"), F.col("level").alias("core_number"), "node_id", "core")
