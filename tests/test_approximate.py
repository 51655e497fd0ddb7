"""Approximate and learned jobs against exact answers computed here."""

import math

import duckdb
import pytest

from edgewise.plans.fraud import jobs as fraud
from edgewise.plans.plant import jobs as plant
from tests.helpers import data_dir


@pytest.mark.parametrize("source", ["odd", "sf0.01"])
def test_counterparty_counts_are_exact(spark, data_root, source):
    src = data_dir(data_root, source)
    exact = dict(
        duckdb.connect().execute(
            f"""
            WITH ends AS (
                SELECT sender_id AS a, receiver_id AS b FROM '{src}/transfers.parquet'
                UNION ALL SELECT receiver_id, sender_id FROM '{src}/transfers.parquet')
            SELECT a, count(DISTINCT b) FILTER (WHERE a <> b) FROM ends GROUP BY a
            """
        ).fetchall()
    )
    got = {r["account_id"]: r["counterparties"] for r in fraud.approx_counterparty_counts(spark, src).collect()}
    assert got == exact


def test_reading_percentiles_within_rank_bound(spark, data_root):
    src = data_dir(data_root, "sf0.01")
    values = {}
    rows = duckdb.connect().execute(
        f"""SELECT DISTINCT sensor_id, machine_id, reading_type, reading_value, reading_ts
            FROM '{src}/sensor_readings.parquet' WHERE reading_value IS NOT NULL"""
    ).fetchall()
    for _, m, t, v, _ in rows:
        values.setdefault((m, t), []).append(v)
    for r in plant.approx_reading_percentiles(spark, src).collect():
        vals = sorted(values[(r["machine_id"], r["reading_type"])])
        n = len(vals)
        assert r["reading_count"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_knn_approx_recall(spark, data_root, size):
    src = data_dir(data_root, size)
    exact = plant.machine_knn(spark, src).collect()
    approx = plant.machine_knn_approx(spark, src).collect()
    truth, fifth = {}, {}
    for r in exact:
        truth.setdefault(r["node1"], set()).add(r["node2"])
        fifth[r["node1"]] = min(fifth.get(r["node1"], 2.0), r["similarity"])
    got = {}
    for r in approx:
        assert r["node1"] != r["node2"]
        got.setdefault(r["node1"], []).append((r["node2"], r["similarity"]))
    recalls = []
    for n1, peers in truth.items():
        rows = got.get(n1, [])
        assert len(rows) <= 5
        hits = sum(1 for n2, s in rows if n2 in peers or abs(s - fifth[n1]) < 1e-9)
        recalls.append(min(hits, len(peers)) / len(peers))
    assert sum(recalls) / len(recalls) >= 0.9


def test_classifier_heldout_auc(spark, data_root, fresh_store):
    src = data_dir(data_root, "sf0.01")
    scores = {r["account_id"]: r["fraud_score"] for r in fraud.fraud_risk_classifier(spark, src, fresh_store).collect()}
    labels = dict(
        duckdb.connect().execute(
            f"SELECT account_id, fraud_money_transfer FROM '{src}/accounts.parquet' "
            "WHERE account_id % 5 = 0 AND fraud_money_transfer IS NOT NULL"
        ).fetchall()
    )
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    pos = [scores[a] for a, l in labels.items() if l == 1]
    neg = [scores[a] for a, l in labels.items() if l == 0]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc >= 0.75


def test_stored_jobs_are_idempotent(spark, data_root, fresh_store):
    src = data_dir(data_root, "odd")
    first = sorted(map(tuple, plant.plant_load_job(spark, src, fresh_store).collect()))
    second = sorted(map(tuple, plant.plant_load_job(spark, src, fresh_store).collect()))
    assert first == second
    a = sorted(map(tuple, fraud.write_entity_ids(spark, src, fresh_store).collect()))
    b = sorted(map(tuple, fraud.write_entity_ids(spark, src, fresh_store).collect()))
    assert a == b
