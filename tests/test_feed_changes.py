"""Feeds merged batch by batch: a growing source, a stop and another source lose nothing."""

from edgewise.plans.plant import core, jobs
from edgewise.sources.tables import read_table
from edgewise.streaming.feeds import ingest_feeds, stored_feed_edges
from tests.helpers import assert_matches_oracle, data_dir, spark_rows


def test_growth_and_stop_change_nothing(spark, data_root, fresh_store):
    src = data_dir(data_root, "sf0.001")
    machines, feeds = read_table(spark, src, "machines"), read_table(spark, src, "feeds")
    half = feeds.agg({"load_seq": "avg"}).first()[0]
    ingest_feeds(machines, feeds.where(feeds.load_seq <= half), fresh_store, batches=3)
    ingest_feeds(machines, feeds, fresh_store, batches=4, stop_after=1)
    assert_matches_oracle(ingest_feeds(machines, feeds, fresh_store, batches=2), src, "feed_ingest_changes")
    assert spark_rows(stored_feed_edges(fresh_store).select("src_machine_id", "dst_machine_id", "relationship_type", "throughput_rate", "load_seq")) == spark_rows(
        core.merge_feed_edges(machines, feeds)
    )


def test_changed_source_starts_over(spark, data_root, fresh_store):
    first, second = (data_dir(data_root, name) for name in ("sf0.001", "odd"))
    jobs.feed_ingest_changes(spark, first, fresh_store)
    assert_matches_oracle(jobs.feed_ingest_changes(spark, second, fresh_store), second, "feed_ingest_changes")


def test_actions(spark, fresh_store):
    machines = spark.createDataFrame([(1,), (2,)], "machine_id long")
    rows = [(1, 1, 2, "F", None), (2, 1, 2, "F", None), (3, 1, 2, "F", 5), (4, 1, 9, "F", 5), (5, 1, 2, "F", None)]
    feeds = spark.createDataFrame(rows, "load_seq long, src_machine_id long, dst_machine_id long, relationship_type string, throughput_rate long")
    got = {r["load_seq"]: (r["action"], r["old_rate"]) for r in ingest_feeds(machines, feeds, fresh_store, batches=5).collect()}
    assert got == {1: ("created", None), 2: ("unchanged", None), 3: ("updated", None), 4: ("skipped", None), 5: ("updated", 5)}


def test_no_feeds(spark, data_root, fresh_store):
    src = data_dir(data_root, "sf0.001")
    assert ingest_feeds(read_table(spark, src, "machines"), read_table(spark, src, "feeds").limit(0), fresh_store).count() == 0
