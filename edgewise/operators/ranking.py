"""PageRank and FastRP embeddings over an edge DataFrame ``(src, dst)``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.columns import unit_hash
from edgewise.operators.iterate import discard, materialize


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    max_iterations: int = 20,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    weight: str | None = None,
) -> DataFrame:
    """Unnormalized PageRank: ``score(v) = (1-d) + d * sum(score(u) / outdeg(u))``.

    Every parallel edge counts, by its ``weight`` if that column is named; sinks do not spread their score. Parallel
    edges are folded into one weighted edge before the loop, and the edge
    table is hash-partitioned by source once and reused every round, so a
    round shuffles only the per-target partial sums.
    Returns ``(node_id, score)`` for every node of ``nodes``.
    """
    base = 1.0 - damping
    ids = materialize(nodes.select(F.col("node_id").cast("long").alias("node_id")).distinct())
    amount = F.lit(1).cast("long") if weight is None else F.col(weight)
    e = edges.select(F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst"), amount.alias("n"))
    outdeg = e.groupBy("src").agg(F.sum("n").cast("double").alias("deg"))
    weighted = (
        e.groupBy("src", "dst")
        .agg(F.sum("n").cast("double").alias("n"))
        .join(outdeg, "src")
        .select("src", "dst", (F.col("n") / F.col("deg")).alias("w"))
    )
    weighted = materialize(weighted.repartition("src"))
    ranks = materialize(ids.select("node_id", F.lit(base).alias("score")))
    held = ranks
    for _ in range(max_iterations):
        sums = (
            weighted.join(ranks.withColumnRenamed("node_id", "src"), "src")
            .groupBy(F.col("dst").alias("node_id"))
            .agg(F.sum(F.col("w") * F.col("score")).alias("s"))
        )
        new = materialize(
            ids.join(sums, "node_id", "left")
            .join(ranks.withColumnRenamed("score", "old"), "node_id")
            .select(
                "node_id",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("s"), F.lit(0.0))).alias("score"),
                "old",
            )
        )
        moved = new.agg(F.max(F.abs(F.col("score") - F.col("old")))).first()[0]
        discard(held)
        held = new
        ranks = new.select("node_id", "score")
        if moved is None or moved <= tolerance:
            break
    discard(weighted)
    return ranks


def _normalize(vec: F.Column) -> F.Column:
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm > 0, F.transform(vec, lambda x: x / norm)).otherwise(F.transform(vec, lambda x: x * 0.0))


def _hop(edges: DataFrame, vectors: DataFrame, dimension: int) -> DataFrame:
    """Average the out-neighbours' vectors (each parallel edge counts), then L2-normalize."""
    j = edges.join(vectors.withColumnRenamed("node_id", "dst"), "dst")
    avg = j.groupBy(F.col("src").alias("node_id")).agg(
        *[F.avg(F.col("v")[i]).alias(f"c{i}") for i in range(dimension)]
    )
    return avg.select("node_id", _normalize(F.array(*[F.col(f"c{i}") for i in range(dimension)])).alias("v"))


def fastrp(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    dimension: int = 16,
    seed: int = 42,
) -> DataFrame:
    """Seeded two-hop FastRP embedding: ``hop1 + hop2`` (Chen et al., CIKM 2019).

    Start entries are ``+sqrt(3)``, ``0`` or ``-sqrt(3)`` with probability
    1/6, 2/3 and 1/6, drawn from md5 of ``'seed:node:dim'`` so any engine can
    reproduce them. Each hop averages the out-neighbours' previous vectors and
    scales to unit length; a node without out-edges gets zeros.
    Returns ``(node_id, embedding ARRAY<DOUBLE>)``.
    """
    root3 = math.sqrt(3.0)
    ids = nodes.select(F.col("node_id").cast("long").alias("node_id")).distinct()
    e = edges.select(F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst"))
    e = materialize(e)

    def start(i: F.Column) -> F.Column:
        u = unit_hash(F.lit(str(seed)), F.col("node_id").cast("string"), i.cast("string"))
        return F.when(u < 1.0 / 6.0, F.lit(root3)).when(u >= 5.0 / 6.0, F.lit(-root3)).otherwise(F.lit(0.0))

    zeros = F.array_repeat(F.lit(0.0), dimension)
    r = ids.select("node_id", F.transform(F.sequence(F.lit(0), F.lit(dimension - 1)), start).alias("v"))
    hop1 = materialize(_hop(e, r, dimension))
    # A sink's hop-1 vector is zero and still counts in its in-neighbours' hop-2 average.
    hop1_all = ids.join(hop1, "node_id", "left").select("node_id", F.coalesce("v", zeros).alias("v"))
    hop2 = _hop(e, hop1_all, dimension)
    return (
        ids.join(hop1.withColumnRenamed("v", "h1"), "node_id", "left")
        .join(hop2.withColumnRenamed("v", "h2"), "node_id", "left")
        .select(
            "node_id",
            F.zip_with(F.coalesce("h1", zeros), F.coalesce("h2", zeros), lambda a, b: a + b).alias("embedding"),
        )
    )
