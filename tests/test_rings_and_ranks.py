"""Fraud rings, important accounts, appended readings and alerts against plain versions."""

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from edgewise.plans.fraud import core
from edgewise.sources.schemas import TABLE_SCHEMAS
from edgewise.streaming import streams
from edgewise.streaming.ingest import append_deliveries


def _core_numbers(near):
    near, found, k = {n: set(x) for n, x in near.items()}, {}, 0
    while near:
        n = min(near, key=lambda n: len(near[n]))
        k = max(k, len(near[n]))
        found[n] = k
        for other in near.pop(n):
            near[other].discard(n)
    return found


def test_rings_equal_peeling_one_account_at_a_time(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(110)] + [(a, b) for a in range(100, 106) for b in range(100, 106)] + [(105, 3)]
    flagged = {3, 104, 105, 17}
    near = collections.defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b), near[b].add(a)
    cores, want = _core_numbers(near), set()
    for n, k in cores.items():
        ring, todo = set(), [n]
        while todo:
            x = todo.pop()
            if x not in ring:
                ring.add(x)
                todo += [y for y in near[x] if cores[y] >= k]
        want.add((n, k, min(ring), len(ring), len(ring & flagged)))
    accounts = spark.createDataFrame([(n, int(n in flagged)) for n in range(200)], "account_id long, fraud_money_transfer int")
    got = [tuple(r) for r in core.dense_fraud_rings(accounts, spark.createDataFrame(edges, "source_id long, target_id long")).collect()]
    assert len(got) == len(want) and set(got) == want
    assert core.dense_fraud_rings(accounts, spark.createDataFrame([(1, 1)], "source_id long, target_id long")).count() == 0


def test_money_carries_importance(spark):
    rng = random.Random(5)
    totals = {(rng.randrange(12), rng.randrange(12)): rng.randrange(-3, 50) for _ in range(50)}
    paid = {pair: w for pair, w in totals.items() if w > 0 and pair[0] != pair[1]}
    out, nodes = collections.Counter(), {n for pair in paid for n in pair}
    for (a, _), w in paid.items():
        out[a] += w
    scores = dict.fromkeys(nodes, 0.15)
    for _ in range(20):
        new = dict.fromkeys(nodes, 0.15)
        for (a, b), w in paid.items():
            new[b] += 0.85 * scores[a] * w / out[a]
        moved, scores = max(abs(new[n] - scores[n]) for n in nodes), new
        if moved <= 1e-7:
            break
    frame = spark.createDataFrame([(a, b, w) for (a, b), w in totals.items()], "sender_id long, receiver_id long, amount int")
    got = dict(core.important_accounts(frame.select("sender_id", "receiver_id", F.col("amount").cast("decimal(28,2)").alias("total_amount"))).collect())
    assert got.keys() == scores.keys() and all(abs(got[n] - scores[n]) < 1e-9 for n in nodes)


def test_log_takes_each_delivery_once(spark, fresh_store):
    rows = [(i % 7, " raw " if i % 3 else None, dt.datetime(2025, 1, 1 + i % 5, 23, 59)) for i in range(60)]
    readings = spark.createDataFrame(2 * rows, "sensor_id long, note string, received_ts timestamp")
    first = append_deliveries(fresh_store, "log", readings.where("received_ts < '2025-01-03'"), "received_ts")
    files = set(first.inputFiles())
    log = append_deliveries(fresh_store, "log", readings, "received_ts")
    again = append_deliveries(fresh_store, "log", readings, "received_ts")
    assert files < set(log.inputFiles()) == set(again.inputFiles())
    assert collections.Counter(map(tuple, again.collect())) == collections.Counter(map(tuple, readings.collect()))


def test_alerts_are_updated_in_place_also_after_a_restart(spark, fresh_store, tmp_path):
    def arrive(number, rows):
        frame = spark.createDataFrame(rows, "transfer_id long, sender_id long, receiver_id long, status string, day int")
        day = F.timestamp_seconds(F.col("day") * 86400)
        columns = {"amount": F.lit(5), "currency": F.lit("USD"), "transfer_ts": day, "ingest_ts": day, "memo": F.lit(None)}
        schema = spark.createDataFrame([], TABLE_SCHEMAS["transfers"]).schema
        frame.select(*((columns.get(f.name, F.col(f.name) if f.name in frame.columns else F.lit(None))).cast(f.dataType).alias(f.name) for f in schema)).coalesce(1).write.parquet(
            str(tmp_path / "in" / f"slice={number}")
        )

    def run():
        stream = streams.read_stream(spark, str(tmp_path / "in" / "*"), "transfers")
        return streams.risky_transfer_alerts(stream, spark.createDataFrame([(1,)], "account_id long"), fresh_store, str(tmp_path / "state"))

    arrive(0, [(10, 1, 2, "pending", 1), (11, 3, 2, "pending", 1), (12, 2, 1, "pending", 1)])
    assert {r["transfer_id"] for r in run().collect()} == {10, 12}
    arrive(1, [(10, 1, 2, "completed", 2), (12, 2, 3, "completed", 2), (13, 1, 1, "failed", 2)])
    arrive(2, [(10, 1, 2, "completed", 2)])
    rows = run().collect()
    assert sorted((r["transfer_id"], r["status"], r["risky_party"]) for r in rows) == [(10, "completed", "sender"), (13, "failed", "both")]
    assert fresh_store.read_all("fraud/alerts").count() == 3  # one of them no longer at risk
