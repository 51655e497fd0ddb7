"""Plant jobs that read the source tables from a folder: ``job(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.operators.iterate import materialize
from edgewise.plans.plant import core
from edgewise.sources.store import TableStore
from edgewise.sources.tables import read_table
from edgewise.streaming.feeds import ingest_feeds
from edgewise.streaming.ingest import append_deliveries


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def merge_machine_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.merge_machine_nodes(_read(spark, source_dir, "machines"))


def merge_feed_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.merge_feed_edges(_read(spark, source_dir, "machines"), _read(spark, source_dir, "feeds"))


def _reading_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.merge_reading_edges(_read(spark, source_dir, "sensor_readings"))


def merge_reading_edges(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """LOGS edges of all readings; sensors and machines that only readings name are stored as nodes."""
    store = store or TableStore.of_source(spark, source_dir)
    edges = _reading_edges(spark, source_dir)
    for name, key in (("sensors", "sensor_id"), ("machines", "machine_id")):
        store.write(f"plant/created_{name}", core.created_nodes(_read(spark, source_dir, name), key, edges))
    return edges


def graph_construct_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.graph_construct_validation(_read(spark, source_dir, "machines"), _read(spark, source_dir, "feeds"))


def quarantine_bad_readings(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store readings that fail a check apart from the source, each with its reason, and return them."""
    store = store or TableStore.of_source(spark, source_dir)
    bad = core.quarantine_bad_readings(
        _read(spark, source_dir, "sensor_readings"),
        _read(spark, source_dir, "sensors"),
        _read(spark, source_dir, "machines"),
    )
    return store.write("plant/quarantined_readings", bad)


def machine_type_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.machine_type_value_counts(_read(spark, source_dir, "machines"))


def approx_reading_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.approx_reading_percentiles(_reading_edges(spark, source_dir))


def unusual_machines(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.unusual_machines(_read(spark, source_dir, "machines"), _reading_edges(spark, source_dir))


def feed_ingest_changes(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge arriving feeds into the stored edges and say what each row did."""
    store = store or TableStore.of_source(spark, source_dir)
    return ingest_feeds(_read(spark, source_dir, "machines"), _read(spark, source_dir, "feeds"), store)


def plant_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.plant_projection(merge_feed_edges(spark, source_dir), _reading_edges(spark, source_dir))


def _projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The projection materialized once, for jobs that iterate over it."""
    return materialize(plant_projection(spark, source_dir))


def machine_wcc(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.machine_wcc(_projection(spark, source_dir))


def machine_scc(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.machine_scc(_projection(spark, source_dir))


def machine_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.machine_pagerank(_projection(spark, source_dir))


def fastrp_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.fastrp_embeddings(_projection(spark, source_dir))


def embedding_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    projection = _projection(spark, source_dir)
    return core.embedding_projection(
        projection, core.fastrp_embeddings(projection), _read(spark, source_dir, "machines")
    )


def component_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.component_sizes(machine_wcc(spark, source_dir), _read(spark, source_dir, "machines"))


def rework_loops(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.rework_loops(machine_scc(spark, source_dir), _read(spark, source_dir, "machines"))


def critical_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.critical_nodes(machine_pagerank(spark, source_dir), _read(spark, source_dir, "machines"))


def machine_knn(spark: SparkSession, source_dir: str) -> DataFrame:
    emb = materialize(fastrp_embeddings(spark, source_dir))
    return core.machine_knn(emb, _read(spark, source_dir, "machines"))


def machine_knn_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    emb = materialize(fastrp_embeddings(spark, source_dir))
    return core.machine_knn(emb, _read(spark, source_dir, "machines"), reach=0.5)


def machine_knn_scaling(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact nearest machines by rank, found over an index that skips far groups of machines."""
    return core.ranked_neighbors(machine_knn(spark, source_dir))


def interchangeable_machines(spark: SparkSession, source_dir: str) -> DataFrame:
    emb = materialize(fastrp_embeddings(spark, source_dir))
    return core.interchangeable_machines(emb, _read(spark, source_dir, "machines"))


def structural_twins(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.structural_twins(machine_knn(spark, source_dir))


def append_readings(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The stored log of sensor readings after adding the days it lacks, resent and repeated rows included."""
    store = store or TableStore.of_source(spark, source_dir)
    return append_deliveries(store, "plant/reading_log", _read(spark, source_dir, "sensor_readings"), "received_ts")


def machine_outage_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.machine_outage_impact(_read(spark, source_dir, "machines"), merge_feed_edges(spark, source_dir))


def reload_sensors(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the stored sensor table with the source rows; the swap is atomic."""
    store = store or TableStore.of_source(spark, source_dir)
    return store.write("plant/sensors", _read(spark, source_dir, "sensors"))


def plant_load_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the plant graph with merge semantics and store every table.

    Each stored table is computed from the sources merged with what is
    already stored, so a rerun or a resume after a stop writes equal
    tables. Invalid readings are stored apart with their reason.
    """
    store = store or TableStore.of_source(spark, source_dir)
    machines = _read(spark, source_dir, "machines")
    sensors = _read(spark, source_dir, "sensors")
    feeds = _read(spark, source_dir, "feeds")
    readings = _read(spark, source_dir, "sensor_readings")

    old_machines = store.read("plant/machines")
    machine_nodes = core.merge_machine_nodes(machines)
    if old_machines is not None:
        old_machines = core.replace_created_nodes(old_machines, machines)
        machine_nodes = old_machines.unionByName(machine_nodes, allowMissingColumns=True).distinct()
    logs_old = store.read("plant/logs")
    logs = core.merge_reading_edges(readings, logs_old)
    feeds_old = store.read("plant/feeds")
    feed_edges = core.merge_feed_edges(machines, feeds, feeds_old)

    store.write("plant/quarantined_readings", core.quarantine_bad_readings(readings, sensors, machines))
    logs = store.write("plant/logs", logs)
    extra_machines = core.created_nodes(machine_nodes, "machine_id", logs)
    machine_nodes = store.write("plant/machines", machine_nodes.unionByName(extra_machines, allowMissingColumns=True).distinct())
    extra_sensors = core.created_nodes(sensors, "sensor_id", logs)
    sensor_nodes = store.write("plant/sensors", sensors.unionByName(extra_sensors, allowMissingColumns=True))
    feed_edges = store.write("plant/feeds", feed_edges)

    counts = (
        machine_nodes.select(F.lit(core.MACHINE).alias("element_kind"))
        .unionByName(sensor_nodes.select(F.lit(core.SENSOR).alias("element_kind")))
        .unionByName(feed_edges.select(F.lit(core.FEEDS_INTO).alias("element_kind")))
        .unionByName(logs.select(F.lit(core.LOGS).alias("element_kind")))
    )
    return counts.groupBy("element_kind").agg(F.count(F.lit(1)).alias("element_count"))


def plant_analysis_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Project the plant, run every algorithm on the whole projection and store the results."""
    store = store or TableStore.of_source(spark, source_dir)
    machines = _read(spark, source_dir, "machines")
    projection = _projection(spark, source_dir)
    wcc = materialize(core.machine_wcc(projection))
    scc = materialize(core.machine_scc(projection))
    scores = materialize(core.machine_pagerank(projection))
    emb = materialize(core.fastrp_embeddings(projection))
    props = (
        wcc.join(scc, "node_id")
        .join(scores, "node_id")
        .join(emb, "node_id")
        .join(core.machine_ids(machines), "node_id", "left_semi")
        .select(F.col("node_id").alias("machine_id"), "component_id", "scc_id", "score", "embedding")
    )
    props = store.write("plant/machine_properties", props)
    previous = store.read("plant/machine_properties_all")
    if previous is not None:
        kept = previous.join(props.select("machine_id"), "machine_id", "left_anti")
        store.write("plant/machine_properties_all", kept.unionByName(props))
    else:
        store.write("plant/machine_properties_all", props)
    store.write("plant/component_sizes", core.component_sizes(wcc, machines))
    store.write("plant/rework_loops", core.rework_loops(scc, machines))
    store.write("plant/critical_nodes", core.critical_nodes(scores, machines))
    store.write("plant/structural_twins", core.structural_twins(core.machine_knn(emb, machines)))
    return props
