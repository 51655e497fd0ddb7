"""Feeds arriving in load order, merged into stored edges with a report of what each row did.

Each batch is stored once, as the changes that its rows made; the stored edges are the last
change of every edge. So a batch writes nothing about edges that it does not touch.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.sources.store import TableStore

CHANGES = "plant/feed_changes"
EDGE = ["src_machine_id", "dst_machine_id", "relationship_type"]


def stored_feed_edges(store: TableStore) -> DataFrame | None:
    """Current edges ``(*EDGE, throughput_rate, load_seq)``, or None before the first batch."""
    changes = store.read_all(CHANGES)
    if changes is None:
        return None
    last = F.max_by(F.struct(F.col("new_rate").alias("throughput_rate"), "load_seq"), "load_seq").alias("last")
    return changes.where("action != 'skipped'").groupBy(*EDGE).agg(last).select(*EDGE, "last.*")


def feed_changes(machines: DataFrame, rows: DataFrame, edges: DataFrame | None) -> DataFrame:
    """What each of ``rows`` does to ``edges``, applied in ``load_seq`` order.

    The action is created, updated or unchanged (null rates equal each other), or skipped
    if an end of the edge is no machine.
    """
    ids = machines.select("machine_id").distinct()
    for end in ("src", "dst"):
        known = ids.select(F.col("machine_id").alias(f"{end}_machine_id"), F.lit(True).alias(f"{end}_known"))
        rows = rows.join(known, f"{end}_machine_id", "left")
    if edges is None:
        rows = rows.withColumn("stored", F.lit(None).cast("struct<rate:bigint>"))
    else:
        rows = rows.join(edges.select(*EDGE, F.struct(F.col("throughput_rate").alias("rate")).alias("stored")), EDGE, "left")
    earlier = F.lag(F.struct(F.col("throughput_rate").alias("rate"))).over(Window.partitionBy(*EDGE).orderBy("load_seq"))
    rows = rows.withColumn("old", F.coalesce(earlier, "stored"))
    skipped = F.col("src_known").isNull() | F.col("dst_known").isNull()
    action = (
        F.when(skipped, "skipped")
        .when(F.col("old").isNull(), "created")
        .when(F.col("old.rate").eqNullSafe(F.col("throughput_rate")), "unchanged")
        .otherwise("updated")
    )
    return rows.select(
        "load_seq", *EDGE, action.alias("action"), F.when(~skipped, F.col("old.rate")).alias("old_rate"), F.col("throughput_rate").alias("new_rate")
    )


def _progress(feeds: DataFrame, until: int) -> dict:
    row = feeds.where(F.col("load_seq") < until).agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*feeds.columns)).alias("digest")).first()
    return {"until": until, "rows": row["rows"], "digest": row["digest"]}


def ingest_feeds(machines: DataFrame, feeds: DataFrame, store: TableStore, *, batches: int = 8, stop_after: int | None = None) -> DataFrame:
    """Apply the feeds that the store lacks, in ``batches`` slices of ``load_seq``; return the changes of all rows.

    A run goes on after the last committed batch. If the rows applied so far are no longer
    those of the source, it starts over. ``stop_after`` ends it after the batch of that number.
    """
    applied = store.notes(CHANGES)
    since = None
    if applied:
        last = max((json.loads(note) for note in applied.values()), key=lambda done: done["until"])
        if _progress(feeds, last["until"]) == last:
            since = last["until"]
        else:
            for name in applied:
                store.drop(name)
    pending = feeds if since is None else feeds.where(F.col("load_seq") >= since)
    low, high = pending.agg(F.min("load_seq"), F.max("load_seq")).first()
    if low is not None:
        step = -(-(high + 1 - low) // batches)
        for i, start in enumerate(range(low, high + 1, step)):
            until = min(start + step, high + 1)
            rows = feeds.where((F.col("load_seq") >= start) & (F.col("load_seq") < until))
            changes = feed_changes(machines, rows, stored_feed_edges(store))
            store.write(f"{CHANGES}/{until}", changes, note=json.dumps(_progress(feeds, until)))
            if i == stop_after:
                break
    changes = store.read_all(CHANGES)
    return feed_changes(machines, feeds, None) if changes is None else changes
