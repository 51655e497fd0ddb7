"""Incremental loads with resume: every step commits a new table version with its progress.

Rows are applied in slices of arrival time. Each commit notes the time up to
which rows are applied, with the number and a digest of those rows. The next
run goes on from that time, so rows that arrived since are picked up, wherever
the slices of either run end. If the rows before that time are no longer the
noted ones (older rows came in afterwards, or it is another source), the table
starts over with the source as it is now.

A table is cut into parts by a hash of its key. A slice rewrites only the parts
that its rows belong to, and they change in one commit with the progress.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.plans.fraud.core import latest_transfers
from edgewise.sources.store import TableStore

#: Parts of a stored table. Few rows touch few parts, so tables with small batches gain from more.
PARTS = 16


def time_batches(df: DataFrame, ts: str, batches: int) -> list[tuple[int, int]]:
    """Equal-width [lo, hi) ranges of ``ts`` in microseconds, covering every row that has a time."""
    row = df.agg(F.unix_micros(F.min(ts)).alias("lo"), F.unix_micros(F.max(ts)).alias("hi")).first()
    if row["lo"] is None:
        return []
    lo, hi = int(row["lo"]), int(row["hi"]) + 1
    step = max(1, -(-(hi - lo) // batches))
    return [(lo + i * step, min(hi, lo + (i + 1) * step)) for i in range(batches) if lo + i * step < hi]


def arrived(ts: str, until: int | None) -> Column:
    """Rows that arrived before ``until`` (microseconds); rows without a time come first.

    The limit is a timestamp literal, which Spark pushes into the scan.
    """
    if until is None:
        return F.lit(False)
    return F.col(ts).isNull() | (F.col(ts) < F.timestamp_micros(F.lit(until)))


def progress(df: DataFrame, ts: str, key: str, until: int | None) -> dict:
    """``until`` with the number and an order-free digest of the rows that arrived before it."""
    row = df.where(arrived(ts, until)).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(key, ts)).alias("digest")
    ).first()
    return {"until": until, "rows": row["rows"], "digest": row["digest"]}


def apply_batches(
    store: TableStore,
    name: str,
    source: DataFrame,
    ts: str,
    key: str,
    batches: int,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    stop_after: int | None = None,
    parts: int = PARTS,
) -> DataFrame:
    """Merge the rows of ``source`` that ``name`` lacks, in ``batches`` slices of ``ts`` order.

    ``stop_after`` ends the run after the slice of that number, as a stop would.
    """
    note = store.note(name)
    done = json.loads(note) if note else None
    since = done["until"] if done and progress(source, ts, key, done["until"]) == done else None
    stale = list(range(parts)) if done and since is None else []
    pending = source.where(~arrived(ts, since))
    for i, (_, until) in enumerate(time_batches(pending, ts, batches)):
        if stop_after is not None and i > stop_after:
            break
        rows = pending.where(arrived(ts, until) & ~arrived(ts, since))
        touched = sorted(r[0] for r in rows.select(_part(key, parts)).distinct().collect())
        current = None if stale else store.read_all(name, [f"{name}/{part}" for part in touched])
        merged = merge(current, rows).withColumn("_part", _part(key, parts))
        store.write_parts(name, merged, "_part", touched, retired=stale, note=json.dumps(progress(source, ts, key, until)))
        since, stale = until, []
    if stale:  # nothing of the former source is left
        store.write_parts(name, source, "_part", [], retired=stale)
    current = store.read_all(name)
    return merge(None, source) if current is None else current


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("_part")


def append_deliveries(store: TableStore, name: str, rows: DataFrame, ts: str) -> DataFrame:
    """Add ``rows`` to a stored log as they are, one delivery for each UTC day of ``ts``, and return the log.

    Deliveries that the log has are neither written nor compared again. The others are
    added in one commit, so one that breaks off leaves nothing behind.
    """
    day = F.coalesce(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"), F.lit(-1))
    rows = rows.withColumn("_delivery", day)
    known = [int(table.rpartition("/")[2]) for table in store.notes(name)]
    new = sorted(r[0] for r in rows.select("_delivery").distinct().collect() if r[0] not in known)
    if new:
        store.write_parts(name, rows.where(F.col("_delivery").isin(new)), "_delivery", new)
    log = store.read_all(name)
    return rows.drop("_delivery").limit(0) if log is None else log


def merge_transfers(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Current state per transfer_id: the version with the greatest ingest_ts; replays change nothing."""
    merged = rows if current is None else current.unionByName(rows)
    return latest_transfers(merged).select(*rows.columns)


def ingest_transfers(
    transfers: DataFrame, store: TableStore, *, batches: int = 8, name: str = "fraud/transfers_current",
    stop_after: int | None = None,
) -> DataFrame:
    return apply_batches(store, name, transfers, "ingest_ts", "transfer_id", batches, merge_transfers, stop_after)
