"""Weakly and strongly connected components.

Weak components use the alternating large-star / small-star contraction of
Kiveris et al. (SoCC 2014): every round is two grouped minimums and two
joins, and the number of rounds grows with the logarithm of the component
size rather than with its diameter. Strong components use forward and
backward minimum-label propagation with class refinement.

Both label a component by its smallest node id, so results do not depend on
input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.iterate import RoundLimitExceeded, discard, materialize, shuffled, write_and_read


def _star_fingerprint(e: DataFrame) -> tuple[int, int]:
    row = e.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
    return int(row["n"]), int(row["h"] or 0)


def weakly_connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    node_col: str = "node_id",
    src: str = "src",
    dst: str = "dst",
    max_rounds: int = 64,
    split_hubs: bool = False,
) -> DataFrame:
    """Label every node with the smallest node id of its weak component.

    ``nodes`` holds every node (isolated ones become their own component);
    ``edges`` may repeat, point both ways or loop. Returns
    ``(node_id, component_id)``, one row per distinct node.

    With ``split_hubs`` each table of minimums is stored before it is joined
    back. A join of two stored tables is one whose skewed partitions Spark
    splits, so the edges of a hub do not meet in one task; it costs three more
    writes a round.
    """
    stored = write_and_read if split_hubs else lambda df: df
    # Undirected edge set, oriented from the larger id to the smaller: (a -> b), b < a.
    e = (
        edges.select(
            F.greatest(F.col(src), F.col(dst)).cast("long").alias("a"),
            F.least(F.col(src), F.col(dst)).cast("long").alias("b"),
        )
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    e = materialize(e)
    prev = _star_fingerprint(e)
    for _ in range(max_rounds):
        # Large star: every neighbour larger than x attaches to min(N(x) + x).
        both = e.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
            e.select(F.col("b").alias("x"), F.col("a").alias("y"))
        )
        mins = stored(both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m")))
        large = stored(
            both.where(F.col("y") > F.col("x"))
            .join(shuffled(mins), "x")
            .select(F.col("y").alias("a"), F.col("m").alias("b"))
            .distinct()
        )
        # Small star: a node and its smaller neighbours attach to the smallest of them.
        small_min = stored(large.groupBy("a").agg(F.min("b").alias("m")))
        small = (
            large.join(shuffled(small_min), "a")
            .where(F.col("b") != F.col("m"))
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(small_min.select("a", F.col("m").alias("b")))
            .distinct()
        )
        old, e = e, materialize(small)
        discard(old, mins, large, small_min)
        cur = _star_fingerprint(e)
        if cur == prev:
            break
        prev = cur
    else:
        raise RoundLimitExceeded(f"weak components did not converge in {max_rounds} rounds")

    ids = nodes.select(F.col(node_col).cast("long").alias("node_id")).distinct()
    return (
        ids.join(shuffled(e), ids["node_id"] == e["a"], "left")
        .select("node_id", F.coalesce(F.col("b"), F.col("node_id")).alias("component_id"))
    )


def _propagate_both(state: DataFrame, edges: DataFrame, max_rounds: int) -> DataFrame:
    """Forward and backward minimum labels inside each class, in one loop.

    ``state``: (node_id, f, b) with f = b = node_id; ``edges``: (src, dst)
    inside one class. Labels travel over a shortcut table that links every
    pair within several hops (built by doubling under a checked size bound),
    so a long chain needs proportionally fewer rounds. Each round sends f
    along the links and b against them, from the nodes whose label dropped
    in the previous round only, and updates both labels in one table.
    """
    from edgewise.operators.paths import shortcuts

    links, _ = shortcuts(edges)
    edges = materialize(links.select("src", "dst"))
    cur = materialize(state.select("node_id", "f", "b", F.lit(True).alias("fc"), F.lit(True).alias("bc")))
    for _ in range(max_rounds):
        fwd = (
            edges.join(shuffled(cur.where("fc").select(F.col("node_id").alias("src"), "f")), "src")
            .groupBy(F.col("dst").alias("node_id"))
            .agg(F.min("f").alias("fm"))
        )
        bwd = (
            edges.join(shuffled(cur.where("bc").select(F.col("node_id").alias("dst"), "b")), "dst")
            .groupBy(F.col("src").alias("node_id"))
            .agg(F.min("b").alias("bm"))
        )
        new = materialize(
            cur.join(shuffled(fwd), "node_id", "left")
            .join(shuffled(bwd), "node_id", "left")
            .select(
                "node_id",
                F.least("f", "fm").alias("f"),
                F.least("b", "bm").alias("b"),
                F.coalesce(F.col("fm") < F.col("f"), F.lit(False)).alias("fc"),
                F.coalesce(F.col("bm") < F.col("b"), F.lit(False)).alias("bc"),
            )
        )
        discard(cur)
        cur = new
        if cur.where(F.col("fc") | F.col("bc")).isEmpty():
            return cur.select("node_id", "f", "b")
    raise RoundLimitExceeded(f"label propagation did not converge in {max_rounds} rounds")


def strongly_connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    node_col: str = "node_id",
    src: str = "src",
    dst: str = "dst",
    max_rounds: int = 10_000,
) -> DataFrame:
    """Label every node with the smallest node id of its strong component.

    Each pass computes, per node, F = the smallest id that reaches it and
    B = the smallest id it reaches, both along edges inside its current
    class. Nodes of one strong component share (F, B), so edges between
    different (F, B) pairs cannot lie on a cycle and are dropped. A node
    with F = B = m is in m's component and m is that component's smallest
    id; such nodes are finished. Every pass finishes at least the component
    of each class's smallest node, and a chain finishes in one pass.
    Before the first pass, nodes without in- or out-edges are singletons.
    """
    ids = nodes.select(F.col(node_col).cast("long").alias("node_id")).distinct()
    e = (
        edges.select(F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    # Trim: a node with no in-edge or no out-edge lies on no cycle.
    with_in = e.select(F.col("dst").alias("node_id")).distinct()
    with_out = e.select(F.col("src").alias("node_id")).distinct()
    cyclic = with_in.join(shuffled(with_out), "node_id")
    e = e.join(shuffled(cyclic.withColumnRenamed("node_id", "src")), "src", "left_semi").join(
        shuffled(cyclic.withColumnRenamed("node_id", "dst")), "dst", "left_semi"
    )
    state = materialize(cyclic.select("node_id"))
    e = materialize(e.select("src", "dst"))
    done = None
    for _ in range(max_rounds):
        if state.isEmpty():
            break
        both = _propagate_both(
            state.select("node_id", F.col("node_id").alias("f"), F.col("node_id").alias("b")), e, max_rounds
        )
        finished = both.where(F.col("f") == F.col("b")).select("node_id", F.col("f").alias("scc_id"))
        done = finished if done is None else done.unionByName(finished)
        done = materialize(done)
        rest = materialize(
            both.where(F.col("f") != F.col("b")).select("node_id", F.xxhash64("f", "b").alias("cls"))
        )
        # Keep only edges inside one refined class.
        s = rest.select(F.col("node_id").alias("src"), F.col("cls").alias("cs"))
        d = rest.select(F.col("node_id").alias("dst"), F.col("cls").alias("cd"))
        old_e = e
        e = materialize(
            e.join(shuffled(s), "src").join(shuffled(d), "dst").where(F.col("cs") == F.col("cd")).select("src", "dst")
        )
        discard(old_e, state)
        state = rest.select("node_id")
    else:
        raise RoundLimitExceeded(f"strong components did not converge in {max_rounds} passes")

    if done is None:
        return ids.select("node_id", F.col("node_id").alias("scc_id"))
    return ids.join(shuffled(done), "node_id", "left").select(
        "node_id", F.coalesce(F.col("scc_id"), F.col("node_id")).alias("scc_id")
    )
