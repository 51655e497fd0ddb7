"""Incremental loads: growing sources, other sources and stops at any batch equal one full run."""

import pytest
from pyspark.sql import functions as F

from edgewise.plans.fraud import jobs
from edgewise.sources.tables import read_table
from edgewise.streaming.entities import incremental_entities
from edgewise.streaming.ingest import ingest_transfers
from tests.helpers import assert_matches_oracle, data_dir, spark_rows


def test_upsert_matches_latest_versions_after_resume(spark, data_root, fresh_store):
    src = data_dir(data_root, "odd")
    transfers = read_table(spark, src, "transfers")
    # Stop after two batches, then resume; then rerun the whole load.
    ingest_transfers(transfers, fresh_store, batches=5, stop_after=1)
    ingest_transfers(transfers, fresh_store, batches=5)
    out = ingest_transfers(transfers, fresh_store, batches=5)
    assert_matches_oracle(out, src, "transfer_ingest_upsert")


@pytest.mark.parametrize("first", ["ingest_ts < '2025-01-01'", "transfer_id % 2 = 0"])
def test_upsert_takes_rows_that_the_source_gained(spark, data_root, fresh_store, first):
    src = data_dir(data_root, "sf0.001")
    transfers = read_table(spark, src, "transfers")
    ingest_transfers(transfers.where(first), fresh_store, batches=3)
    out = ingest_transfers(transfers, fresh_store, batches=3)
    assert_matches_oracle(out, src, "transfer_ingest_upsert")


def test_upsert_of_a_few_rows_leaves_other_files_alone(spark, fresh_store):
    def transfers(rows):
        return spark.createDataFrame(rows, "transfer_id long, sender_id long, receiver_id long, amount int, currency string, status string, day int, memo string").select(
            "transfer_id", "sender_id", "receiver_id", F.col("amount").cast("decimal(18,2)").alias("amount"), "currency", "status",
            *(F.timestamp_seconds(F.col("day") * 86400).alias(c) for c in ("transfer_ts", "ingest_ts")), "memo",
        )

    first = [(i, 1, 2, i, "USD", "pending", 1 + i % 9, None) for i in range(500)]
    later = [(7, 1, 2, 7, "USD", "completed", 20, None), (900, 1, 2, 9, "USD", "pending", 21, None)]
    files = set(ingest_transfers(transfers(first), fresh_store).inputFiles())
    out = ingest_transfers(transfers(first + later), fresh_store)
    assert len(files & set(out.inputFiles())) >= len(files) - 2 and {r["status"] for r in out.where("transfer_id = 7").collect()} == {"completed"}
    assert out.count() == 501
    # Another source in the same place: nothing of the former one stays.
    assert {r["transfer_id"] for r in ingest_transfers(transfers(later), fresh_store, batches=1).collect()} == {7, 900}
    assert ingest_transfers(transfers(first).limit(0), fresh_store).count() == 0


def test_sources_are_kept_apart(spark, data_root):
    for name in ("sf0.001", "odd", "sf0.001"):
        src = data_dir(data_root, name)
        assert_matches_oracle(jobs.transfer_ingest_upsert(spark, src), src, "transfer_ingest_upsert")


def test_incremental_entities_equal_full_resolution(spark, data_root, fresh_store):
    src = data_dir(data_root, "sf0.001")
    accounts, links, transfers = (read_table(spark, src, t) for t in ("accounts", "identifier_links", "transfers"))
    # Part of the links, stopped early; then the grown source.
    incremental_entities(accounts, links.where(F.col("identifier_id") % 3 > 0), transfers, fresh_store, stop_after=1)
    incremental_entities(accounts, links, transfers, fresh_store, stop_after=0)
    out = incremental_entities(accounts, links, transfers, fresh_store)
    assert_matches_oracle(out, src, "incremental_entity_resolution")


def test_common_identifier_ends_links_and_splits_entities(spark, fresh_store):
    day = "timestamp'2025-01-{:02d}'"
    schema = "account_id long, identifier_id long, relationship_type string, day int"
    pairs = [(a, i, "USED", 1) for a in (1, 2) for i in (101, 102, 103)]
    pairs += [(a, i, "USED", 1) for a in (2, 3) for i in (201, 202, 203)]
    # Later, many accounts use the devices that tie 2 to 3.
    later = [(a, i, "USED", 9) for a in range(20, 31) for i in (201, 202, 203)]
    links = spark.createDataFrame(pairs + later, schema).select(
        "account_id", "identifier_id", "relationship_type",
        F.when(F.col("day") == 1, F.expr(day.format(1))).otherwise(F.expr(day.format(9))).alias("linked_ts"),
    )
    accounts = spark.range(1, 31).select(F.col("id").alias("account_id"))
    transfers = spark.createDataFrame([], "transfer_id long, sender_id long, receiver_id long, ingest_ts timestamp")
    first = incremental_entities(accounts, links, transfers, fresh_store, batches=2, stop_after=0)
    assert {(1, 1), (2, 1), (3, 1)} <= set(spark_rows(first))
    last = incremental_entities(accounts, links, transfers, fresh_store, batches=2)
    assert {(1, 1), (2, 1), (3, 3)} <= set(spark_rows(last)) and last.count() == 30


def test_fraud_ring_job_follows_its_parts(spark, data_root, fresh_store):
    jobs.fraud_ring_job(spark, data_dir(data_root, "odd"), fresh_store)
    src = data_dir(data_root, "sf0.001")
    out = jobs.fraud_ring_job(spark, src, fresh_store)
    assert_matches_oracle(out.drop("entity_size"), src, "propagate_risk")
    for share in ("flagged_flow_share", "new_risk_volume_share"):
        assert_matches_oracle(fresh_store.read(f"fraud/{share}"), src, share)
