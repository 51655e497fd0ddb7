"""Plant analytics: machines feeding each other and sensors logging to machines.

The stored plant graph is loaded with merge semantics (replayed loads add
nothing), projected to plain typed edges, and analysed with weak and strong
components (loops where material can flow back), PageRank (critical
machines) and FastRP embeddings with nearest neighbours (interchangeable
machines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.functions.columns import trimmed
from edgewise.graph import Graph
from edgewise.operators import impact
from edgewise.operators.components import strongly_connected_components, weakly_connected_components
from edgewise.operators.iterate import write_and_read
from edgewise.operators.medians import exact_medians
from edgewise.operators.neighbors import alike_groups, knn
from edgewise.operators.ranking import fastrp, pagerank

MACHINE, SENSOR = "Machine", "Sensor"
FEEDS_INTO, LOGS = "FEEDS_INTO", "LOGS"
READING_KEY = ["sensor_id", "machine_id", "reading_type", "reading_value", "reading_ts"]


# -- merge loads ----------------------------------------------------------------
def merge_machine_nodes(machines: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One node per distinct row (nulls equal, text exact); merging again adds nothing."""
    rows = machines if existing is None else existing.unionByName(machines)
    return rows.distinct()


def merge_feed_edges(machines: DataFrame, feeds: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert FEEDS_INTO edges between existing machines; the greatest load_seq wins, even with a null rate."""
    ids = machines.select("machine_id").distinct()
    rows = feeds.select("src_machine_id", "dst_machine_id", "relationship_type", "throughput_rate", "load_seq")
    if existing is not None:
        rows = existing.unionByName(rows)
    rows = rows.join(ids.withColumnRenamed("machine_id", "src_machine_id"), "src_machine_id", "left_semi").join(
        ids.withColumnRenamed("machine_id", "dst_machine_id"), "dst_machine_id", "left_semi"
    )
    return (
        rows.groupBy("src_machine_id", "dst_machine_id", "relationship_type")
        .agg(F.max_by(F.struct("throughput_rate", "load_seq"), "load_seq").alias("last"))
        .select("src_machine_id", "dst_machine_id", "relationship_type", "last.throughput_rate", "last.load_seq")
    )


def merge_reading_edges(readings: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One LOGS edge per distinct reading; a resent reading keeps its first received time."""
    rows = readings.select(*READING_KEY, F.col("received_ts").alias("first_received_ts"))
    if existing is not None:
        rows = existing.select(*READING_KEY, "first_received_ts").unionByName(rows)
    return rows.groupBy(*READING_KEY).agg(F.min("first_received_ts").alias("first_received_ts"))


def replace_created_nodes(stored: DataFrame, machines: DataFrame) -> DataFrame:
    """``stored`` without nodes that have only an id where ``machines`` now has the machine's own row."""
    only_id = F.lit(True)
    for c in stored.columns:
        only_id = only_id & (F.lit(True) if c == "machine_id" else F.col(c).isNull())
    return stored.where(~only_id).unionByName(stored.where(only_id).join(machines.select("machine_id"), "machine_id", "left_anti"))


def created_nodes(known: DataFrame, key: str, referenced: DataFrame) -> DataFrame:
    """Ids referenced by edges but absent from ``known``, as nodes with only an id."""
    ids = referenced.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    return ids.join(known.select(key), key, "left_anti")


# -- checks ---------------------------------------------------------------------
def graph_construct_validation(machines: DataFrame, feeds: DataFrame) -> DataFrame:
    g = Graph.construct(machines, feeds, node_id="machine_id", src="src_machine_id", dst="dst_machine_id")
    return g.validation_findings()


def quarantine_bad_readings(readings: DataFrame, sensors: DataFrame, machines: DataFrame) -> DataFrame:
    """Readings that fail a check, each with the first failing reason."""
    mounts = sensors.select(
        "sensor_id", F.col("machine_id").alias("mount"), F.col("sensor_type"), F.lit(True).alias("known_sensor")
    )
    ids = machines.select("machine_id").distinct().withColumn("known_machine", F.lit(True))
    j = readings.join(mounts, "sensor_id", "left").join(ids, "machine_id", "left")
    reason = (
        F.when(F.col("reading_value").isNull(), F.lit("null_value"))
        .when(F.col("known_sensor").isNull(), F.lit("unknown_sensor"))
        .when(F.col("known_machine").isNull(), F.lit("unknown_machine"))
        .when(F.col("mount").isNull() | (F.col("mount") != F.col("machine_id")), F.lit("wrong_machine"))
        .when(F.col("reading_type") != F.col("sensor_type"), F.lit("wrong_type"))
    )
    return j.select(*readings.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def machine_type_value_counts(machines: DataFrame) -> DataFrame:
    """Machines per type, with types compared trimmed and in lower case; nulls left out."""
    typed = (
        machines.select("machine_id", F.lower(trimmed("machine_type")).alias("machine_type"))
        .where(F.col("machine_type").isNotNull())
        .distinct()
    )
    return (
        typed.groupBy("machine_type")
        .agg(F.count_distinct("machine_id").alias("machine_count"))
        .orderBy(F.col("machine_count").desc(), F.col("machine_type").asc())
    )


# -- projection and algorithms ---------------------------------------------------
def plant_projection(feed_edges: DataFrame, reading_edges: DataFrame) -> DataFrame:
    """All stored relationships as typed edges with endpoint labels; properties dropped."""
    feeds = feed_edges.select(
        F.col("src_machine_id").alias("source_id"),
        F.lit(MACHINE).alias("source_label"),
        F.col("dst_machine_id").alias("target_id"),
        F.lit(MACHINE).alias("target_label"),
        F.col("relationship_type"),
    )
    logs = reading_edges.select(
        F.col("sensor_id").alias("source_id"),
        F.lit(SENSOR).alias("source_label"),
        F.col("machine_id").alias("target_id"),
        F.lit(MACHINE).alias("target_label"),
        F.lit(LOGS).alias("relationship_type"),
    )
    return feeds.unionByName(logs)


def projection_nodes(projection: DataFrame) -> DataFrame:
    return (
        projection.select(F.col("source_id").alias("node_id"))
        .unionByName(projection.select(F.col("target_id").alias("node_id")))
        .distinct()
    )


def projection_edges(projection: DataFrame) -> DataFrame:
    return projection.select(F.col("source_id").alias("src"), F.col("target_id").alias("dst"))


def machine_wcc(projection: DataFrame) -> DataFrame:
    comps = weakly_connected_components(projection_nodes(projection), projection_edges(projection))
    return comps.select("node_id", "component_id")


def machine_scc(projection: DataFrame) -> DataFrame:
    return strongly_connected_components(projection_nodes(projection), projection_edges(projection))


def machine_pagerank(projection: DataFrame, max_iterations: int = 20, damping: float = 0.85) -> DataFrame:
    return pagerank(
        projection_nodes(projection), projection_edges(projection), max_iterations=max_iterations, damping=damping
    )


def fastrp_embeddings(projection: DataFrame, dimension: int = 16, seed: int = 42) -> DataFrame:
    return fastrp(projection_nodes(projection), projection_edges(projection), dimension=dimension, seed=seed)


def machine_ids(machines: DataFrame) -> DataFrame:
    return machines.select(F.col("machine_id").alias("node_id")).distinct()


def component_sizes(wcc: DataFrame, machines: DataFrame, top: int = 5) -> DataFrame:
    """Machines per weak component, the ``top`` largest (ties to the smaller id)."""
    return (
        wcc.join(machine_ids(machines), "node_id", "left_semi")
        .groupBy("component_id")
        .agg(F.count(F.lit(1)).alias("machine_count"))
        .orderBy(F.col("machine_count").desc(), F.col("component_id").asc())
        .limit(top)
    )


def rework_loops(scc: DataFrame, machines: DataFrame) -> DataFrame:
    """Machines sharing a strong component with at least one other machine."""
    m = scc.join(machine_ids(machines), "node_id", "left_semi")
    multi = m.groupBy("scc_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return (
        m.join(multi, "scc_id", "left_semi")
        .select("scc_id", F.col("node_id").alias("machine_id"))
        .orderBy("scc_id", "machine_id")
    )


def critical_nodes(scores: DataFrame, machines: DataFrame, top: int = 10) -> DataFrame:
    """Machines with the highest PageRank; scores come from the whole projection."""
    typed = machines.select(F.col("machine_id").alias("node_id"), "machine_type").dropDuplicates(["node_id"])
    return (
        scores.join(typed, "node_id")
        .select(F.col("node_id").alias("machine_id"), "machine_type", F.round("score", 6).alias("score"))
        .orderBy(F.col("score").desc(), F.col("machine_id").asc())
        .limit(top)
    )


def feeding(feed_edges: DataFrame) -> DataFrame:
    """``(src, dst)`` of the feeds between two different machines."""
    return feed_edges.select(F.col("src_machine_id").alias("src"), F.col("dst_machine_id").alias("dst")).where("src != dst").distinct()


def machine_outage_impact(machines: DataFrame, feed_edges: DataFrame) -> DataFrame:
    """For every machine: how many machines lie downstream of it, and how many its failure leaves without supply."""
    return impact.failure_impact(machine_ids(machines), feeding(feed_edges)).withColumnRenamed("node_id", "machine_id")


def machine_vectors(embeddings: DataFrame, machines: DataFrame) -> DataFrame:
    return embeddings.join(machine_ids(machines), "node_id", "left_semi")


def machine_knn(embeddings: DataFrame, machines: DataFrame, k: int = 5, reach: float = 1.0) -> DataFrame:
    return knn(machine_vectors(embeddings, machines), k=k, reach=reach)


def interchangeable_machines(embeddings: DataFrame, machines: DataFrame) -> DataFrame:
    """Groups of machines with the same place in the plant; machines without a double have no row."""
    groups = write_and_read(alike_groups(machine_vectors(embeddings, machines)))
    sizes = write_and_read(groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")))
    return groups.join(sizes, "group_id").select(F.col("node_id").alias("machine_id"), "group_id", "group_size")


def ranked_neighbors(pairs: DataFrame) -> DataFrame:
    """Neighbours of each machine with their rank, the most similar first."""
    order = Window.partitionBy("node1").orderBy(F.desc("similarity"), "node2")
    return pairs.select("node1", F.row_number().over(order).alias("rank_no"), "node2", "similarity")


def embedding_projection(projection: DataFrame, embeddings: DataFrame, machines: DataFrame) -> DataFrame:
    """Relationships among machines that have an embedding, with both embeddings.

    A machine without an outgoing relationship keeps one row with no target.
    """
    nodes = machine_vectors(embeddings, machines)
    ends = nodes.select(F.col("node_id").alias("target_id"), F.col("embedding").alias("target_embedding"))
    edges = projection.select("source_id", "target_id", "relationship_type").join(ends, "target_id")
    return (
        nodes.select(F.col("node_id").alias("source_id"), F.col("embedding").alias("source_embedding"))
        .join(edges, "source_id", "left")
        .select("source_id", "target_id", "relationship_type", "source_embedding", "target_embedding")
    )


def structural_twins(pairs: DataFrame, top: int = 10) -> DataFrame:
    return pairs.orderBy(F.col("similarity").desc(), F.col("node1").asc(), F.col("node2").asc()).limit(top)


def unusual_machines(machines: DataFrame, reading_edges: DataFrame) -> DataFrame:
    """Per machine and reading type: its median reading, that of the plant, and how far it deviates.

    The deviation counts in median absolute differences of all machines with that type;
    it is null where those differences have a median of 0.
    """
    kind = F.lower(trimmed("reading_type"))
    values = (
        reading_edges.where(F.col("reading_value").isNotNull() & ~F.isnan("reading_value"))
        .join(machines.select("machine_id").distinct(), "machine_id", "left_semi")
        .select("machine_id", kind.alias("reading_type"), "reading_value")
    )
    own = write_and_read(exact_medians(values, ["machine_id", "reading_type"], "reading_value").withColumnRenamed("median", "machine_median"))
    plant = write_and_read(exact_medians(own, ["reading_type"], "machine_median").withColumnRenamed("median", "plant_median"))
    both = own.join(plant, "reading_type")
    apart = both.select("reading_type", F.abs(F.col("machine_median") - F.col("plant_median")).alias("apart"))
    spread = write_and_read(exact_medians(apart, ["reading_type"], "apart").withColumnRenamed("median", "spread"))
    deviation = F.when(F.col("spread") != 0, (F.col("machine_median") - F.col("plant_median")) / F.nullif("spread", F.lit(0.0)))
    return both.join(spread, "reading_type").select("machine_id", "reading_type", "machine_median", "plant_median", deviation.alias("deviation"))


def approx_reading_percentiles(reading_edges: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per machine and reading type: exact count, approximate median and 95th percentile.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    machine with a third of all readings is combined map-side.
    """
    return (
        reading_edges.where(F.col("reading_value").isNotNull())
        .groupBy("machine_id", "reading_type")
        .agg(
            F.count(F.lit(1)).alias("reading_count"),
            F.percentile_approx("reading_value", [0.5, 0.95], accuracy).alias("p"),
        )
        .select("machine_id", "reading_type", "reading_count", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"))
    )

