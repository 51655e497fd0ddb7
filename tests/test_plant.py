import pytest

from edgewise.plans.plant import jobs
from tests.helpers import assert_matches_oracle, data_dir

ORACLE_QUERIES = [
    "merge_machine_nodes",
    "merge_feed_edges",
    "merge_reading_edges",
    "graph_construct_validation",
    "quarantine_bad_readings",
    "machine_type_value_counts",
    "plant_projection",
    "machine_wcc",
    "component_sizes",
    "machine_scc",
    "rework_loops",
    "machine_pagerank",
    "critical_nodes",
    "fastrp_embeddings",
    "machine_knn",
    "structural_twins",
    "unusual_machines",
    "feed_ingest_changes",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ORACLE_QUERIES)
def test_matches_oracle(spark, data_root, folder, name):
    src = data_dir(data_root, folder)
    digits = 5 if name in ("machine_pagerank", "fastrp_embeddings") else 6
    assert_matches_oracle(getattr(jobs, name)(spark, src), src, name, digits=digits)


def test_embedding_projection_covers_all_machines_with_an_embedding(spark, data_root):
    src = data_dir(data_root, "odd")
    rows = jobs.embedding_projection(spark, src).collect()
    machines = {r["machine_id"] for r in jobs.merge_machine_nodes(spark, src).collect()}
    vectors = {r["node_id"]: r["embedding"] for r in jobs.fastrp_embeddings(spark, src).collect() if r["node_id"] in machines}
    edges = {
        (r["source_id"], r["target_id"]) for r in jobs.plant_projection(spark, src).collect()
        if r["source_id"] in vectors and r["target_id"] in vectors
    }
    assert {r["source_id"] for r in rows} == set(vectors)
    assert {(r["source_id"], r["target_id"]) for r in rows if r["target_id"] is not None} == edges
    assert all(r["target_embedding"] == vectors.get(r["target_id"]) for r in rows)


def test_machines_that_come_after_their_readings_replace_the_created_nodes(spark, tmp_path, fresh_store):
    from edgewise.sources.schemas import TABLE_SCHEMAS

    def deliver(folder, known):
        machine = "date'2025-01-01'"
        machines = spark.range(known).selectExpr("id AS machine_id", "'Press\t' AS machine_type", "'ok' AS current_status", "'low' AS risk_level", "'P1' AS plant_code", f"timestamp({machine}) AS installed_ts")
        readings = spark.range(20).selectExpr("1L AS sensor_id", "id AS machine_id", "'heat' AS reading_type", "1.5D AS reading_value", f"timestamp({machine}) AS reading_ts", f"timestamp({machine}) AS received_ts")
        tables = {"machines": machines, "sensor_readings": readings}
        for name in ("machines", "sensors", "feeds", "sensor_readings"):
            table = tables.get(name, spark.createDataFrame([], TABLE_SCHEMAS[name]))
            table.write.parquet(f"{tmp_path}/{folder}/{name}.parquet")
        return f"{tmp_path}/{folder}"

    for folder, known in (("a", 10), ("b", 20)):
        counts = dict(jobs.plant_load_job(spark, deliver(folder, known), fresh_store).collect())
        assert counts["Machine"] == 20
    assert fresh_store.read("plant/machines").where("machine_type IS NULL").isEmpty()
    assert [tuple(r) for r in jobs.machine_type_value_counts(spark, f"{tmp_path}/b").collect()] == [("press", 20)]
