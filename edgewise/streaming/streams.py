"""Structured Streaming jobs over arriving transfers and sensor readings.

Each stream processes micro-batches with ``foreachBatch``. Alerts are updated in
place. A batch of readings writes one small table of its own (``<sink>/epoch=N``, see
``edgewise.sources.store``), so the work and the writes of a batch grow
with the batch, not with everything stored so far; readers combine the
batch tables per key. The stream's checkpoint records which batches were
handed out and the batch tables record which were committed, so a batch
replayed after a failure is skipped and a restarted stream resumes without
loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.operators.iterate import discard, write_and_read
from edgewise.plans.fraud.core import latest_transfers
from edgewise.plans.plant.core import READING_KEY, merge_reading_edges
from edgewise.sources.schemas import TABLE_SCHEMAS
from edgewise.sources.store import TableStore


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files of ``folder`` in arrival order with the table's declared schema."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _epoch_table(prefix: str, epoch: int) -> str:
    return f"{prefix}/epoch={epoch:010d}"


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# -- transfer alerts ------------------------------------------------------------
def alert_batch(
    current: DataFrame | None, batch: DataFrame, at_risk: DataFrame, keep_cleared: bool = False
) -> DataFrame:
    """Merge one batch into alerts: newest version per transfer_id, kept when it touches risk.

    With ``keep_cleared`` the rows of versions that touch no risk are kept
    too (risky_party null), so they can withdraw an earlier alert.
    """
    risky = at_risk.select("account_id").distinct()
    latest = latest_transfers(batch, ["sender_id", "receiver_id", "amount", "status"]).select(
        "transfer_id", "sender_id", "receiver_id", "amount", "status", "ingest_ts"
    )
    flagged = (
        latest.join(risky.select(F.col("account_id").alias("sender_id"), F.lit(True).alias("s")), "sender_id", "left")
        .join(risky.select(F.col("account_id").alias("receiver_id"), F.lit(True).alias("r")), "receiver_id", "left")
        .select(
            "transfer_id", "sender_id", "receiver_id", "amount", "status", "ingest_ts",
            F.when(F.col("s") & F.col("r"), F.lit("both"))
            .when(F.col("s"), F.lit("sender"))
            .when(F.col("r"), F.lit("receiver"))
            .alias("risky_party"),
        )
    )
    merged = flagged if current is None else current.unionByName(flagged)
    cols = [c for c in merged.columns if c != "transfer_id"]
    newest = (
        merged.groupBy("transfer_id")
        .agg(F.max_by(F.struct(*cols), "ingest_ts").alias("x"))
        .select("transfer_id", "x.*")
    )
    return newest if keep_cleared else newest.where(F.col("risky_party").isNotNull())


def current_alerts(store: TableStore, name: str) -> DataFrame | None:
    """Alerts as of the last committed batch, one row per transfer_id."""
    alerts = store.read_all(name)
    return None if alerts is None else alerts.where(F.col("risky_party").isNotNull())


def risky_transfer_alerts(
    stream: DataFrame, at_risk: DataFrame, store: TableStore, checkpoint: str, name: str = "fraud/alerts", parts: int = 16
) -> DataFrame:
    """Stream transfers into an alert table keyed by transfer_id, updated in place.

    The table is cut into ``parts`` by a hash of the key; a batch rewrites those that its
    transfers belong to. An alert whose transfer no longer touches an account at risk stays
    as a row without a risky party. The number of the last batch is committed with its
    rows, so a batch that comes again after a stop is skipped.
    """
    part = F.pmod(F.xxhash64("transfer_id"), F.lit(parts)).cast("int").alias("_part")

    def handle(batch: DataFrame, epoch: int) -> None:
        done = store.note(name)
        if done is not None and int(done) >= epoch:
            return
        touched = sorted(r[0] for r in batch.select(part).distinct().collect())
        known = store.read_all(name, [f"{name}/{i}" for i in touched]) if touched else None
        merged = alert_batch(known, batch, at_risk, keep_cleared=True)
        if known is None:
            merged = merged.where(F.col("risky_party").isNotNull())
        else:  # what never was an alert needs no row
            alerted = known.select("transfer_id").withColumn("alerted", F.lit(True))
            merged = merged.join(alerted, "transfer_id", "left").where(F.col("risky_party").isNotNull() | F.col("alerted")).drop("alerted")
        merged = write_and_read(merged.select("*", part))
        filled = sorted(r[0] for r in merged.select("_part").distinct().collect())
        store.write_parts(name, merged, "_part", filled, note=str(epoch))
        discard(merged)

    _run(stream, handle, checkpoint)
    return current_alerts(store, name)


# -- sensor readings --------------------------------------------------------------
def hourly_stats_batch(current: DataFrame | None, new_readings: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Add first-seen readings to hourly partial statistics per sensor and reading type."""
    timely = new_readings.where(
        F.col("first_received_ts") <= F.col("reading_ts") + F.expr(f"INTERVAL {max_delay_hours} HOURS")
    )
    # Hours of UTC, whatever the session's time zone.
    micros = F.unix_micros("reading_ts")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    part = timely.groupBy("sensor_id", "reading_type", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count("reading_value").alias("value_count"),
        F.sum("reading_value").alias("value_sum"),
        F.min("reading_value").alias("min_value"),
        F.max("reading_value").alias("max_value"),
    )
    merged = part if current is None else current.unionByName(part)
    return merged.groupBy("sensor_id", "reading_type", "window_start").agg(
        F.sum("reading_count").alias("reading_count"),
        F.sum("value_count").alias("value_count"),
        F.sum("value_sum").alias("value_sum"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def hourly_stats_view(stats: DataFrame) -> DataFrame:
    return stats.select(
        "sensor_id", "reading_type", "window_start", "reading_count", "value_count",
        F.try_divide(F.col("value_sum"), F.col("value_count")).alias("avg_value"), "min_value", "max_value",
    )


def merge_reading_stream(
    stream: DataFrame,
    store: TableStore,
    checkpoint: str,
    edges_name: str = "plant/logs_streamed",
    stats_name: str = "plant/hourly_stats",
) -> tuple[DataFrame, DataFrame]:
    """Merge streamed readings into stored LOGS edges and hourly statistics.

    Readings arrive in received_ts order, so a reading's first arrival holds
    its first received time; readings already stored are resent copies and
    are not counted again. Late readings are never dropped from the edges.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        # Statistics are committed before edges, so the edge table marks a finished batch.
        edges_table, stats_table = _epoch_table(edges_name, epoch), _epoch_table(stats_name, epoch)
        if store.exists(edges_table):
            return
        seen = store.read_all(edges_name)
        fresh = merge_reading_edges(batch)
        if seen is not None:
            # Null-safe anti join: readings with null values are matched as equal.
            fresh = fresh.alias("f").join(
                seen.select(*READING_KEY).alias("c"),
                [F.col(f"f.{k}").eqNullSafe(F.col(f"c.{k}")) for k in READING_KEY],
                "left_anti",
            )
        fresh = fresh.select(*READING_KEY, "first_received_ts")
        if not store.exists(stats_table):
            store.write(stats_table, hourly_stats_batch(None, fresh))
        store.write(edges_table, fresh)

    _run(stream, handle, checkpoint)
    edges = store.read_all(edges_name)
    stats = hourly_stats_batch(store.read_all(stats_name), edges.limit(0))
    return edges, hourly_stats_view(stats)
