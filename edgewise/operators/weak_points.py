"""Nodes and links whose removal cuts an undirected graph apart.

Each connected part is entered at its smallest node. A node that no way from there reaches
once another node is gone hangs on that node. What hangs on a node falls into pieces when it
goes, and a node that keeps only one neighbour outside of what hangs on it is tied to the
rest by a single link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.components import weakly_connected_components
from edgewise.operators.cores import both_ways
from edgewise.operators.impact import starving_pairs
from edgewise.operators.iterate import discard, shuffled, write_and_read


def weak_points(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node_id, other_id, cut_off_count)`` of every node, or link with ``other_id``, that holds its surroundings together.

    ``cut_off_count`` is the number of nodes outside the largest piece that the removal
    leaves of the connected part. Direction, repeats and loops of edges don't matter.
    """
    links = write_and_read(both_ways(edges))
    parts = write_and_read(weakly_connected_components(nodes, links))
    sizes = parts.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    sized = write_and_read(parts.join(shuffled(sizes), "component_id"))
    onward = links.join(shuffled(parts.select(F.col("component_id").alias("dst")).distinct()), "dst", "left_anti")
    hanging = write_and_read(starving_pairs(nodes, onward).select("node_id", F.col("cause").alias("holder")))
    held = write_and_read(hanging.groupBy(F.col("holder").alias("node_id")).agg(F.count(F.lit(1)).alias("held")))

    outside = links.join(shuffled(hanging), (links["src"] == hanging["holder"]) & (links["dst"] == hanging["node_id"]), "left_anti")
    single = outside.groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("n"), F.min("dst").alias("other")).where("n = 1")
    bridges = single.join(shuffled(held), "node_id").join(shuffled(sized), "node_id").select(
        F.least("node_id", "other").alias("node_id"), F.greatest("node_id", "other").alias("other_id"),
        F.least("held", F.col("size") - F.col("held")).alias("cut_off_count"),
    )

    copies = write_and_read(hanging.where("node_id != holder").withColumn("copy", F.monotonically_increasing_id()))
    ends = lambda name: copies.select(F.col("node_id").alias(name), "holder", F.col("copy").alias(f"{name}_copy"))
    inside = links.where("src < dst").join(shuffled(ends("src")), "src").join(shuffled(ends("dst")), ["dst", "holder"])
    pieces = weakly_connected_components(copies, inside, node_col="copy", src="src_copy", dst="dst_copy", split_hubs=True)
    pieces = copies.join(shuffled(pieces.withColumnRenamed("node_id", "copy")), "copy").groupBy("holder", "component_id").agg(F.count(F.lit(1)).alias("piece"))
    largest = pieces.groupBy(F.col("holder").alias("node_id")).agg(F.max("piece").alias("piece"))
    left = F.col("size") - 1
    joints = largest.join(shuffled(held), "node_id").join(shuffled(sized), "node_id").select(
        "node_id", F.lit(None).cast("long").alias("other_id"), (left - F.greatest("piece", F.col("size") - F.col("held"))).alias("cut_off_count")
    )
    found = write_and_read(joints.where("cut_off_count > 0").unionByName(bridges))
    discard(links, parts, sized, hanging, held, copies)
    return found
