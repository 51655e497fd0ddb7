"""Nearest neighbours over the pivot index against comparing all pairs."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from edgewise.operators import neighbors


def _vectors(n, groups, seed=1):
    rng = np.random.default_rng(seed)
    return rng.standard_normal((groups, 16))[rng.integers(0, groups, n)] + 0.2 * rng.standard_normal((n, 16))


def _frame(spark, x):
    return spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "node_id long, embedding array<double>")


def _all_pairs(x, k):
    norms = np.linalg.norm(x, axis=1, keepdims=True)
    unit = np.divide(x, norms, out=np.zeros_like(x), where=norms > 0)
    sims = np.round(unit @ unit.T, 6) + 0.0
    np.fill_diagonal(sims, -np.inf)
    best = [np.lexsort((np.arange(len(x)), -row))[: min(k, len(x) - 1)] for row in sims]
    return {(i, int(j), float(sims[i, j])) for i, row in enumerate(best) for j in row}


@pytest.mark.parametrize("case", ["groups", "spread", "zeros", "copies", "few", "opposite"])
def test_equals_comparing_all_pairs(spark, case):
    x = {
        "groups": lambda: _vectors(900, 12), "spread": lambda: _vectors(300, 300), "few": lambda: _vectors(3, 2),
        "zeros": lambda: np.vstack([np.zeros((9, 16)), _vectors(60, 3), -_vectors(2, 1)]),
        "copies": lambda: np.repeat(_vectors(40, 4), 12, axis=0), "opposite": lambda: np.vstack([_vectors(20, 1), np.zeros((2, 16)), -5 * _vectors(3, 1)]),
    }[case]()
    got = {tuple(r) for r in neighbors.knn(_frame(spark, x), block_rows=64).collect()}
    want = _all_pairs(x, 5)
    # A cosine on the border of two roundings may fall to either side.
    near = lambda rows: {(a, round(s, 5)) for a, _, s in rows}
    assert len(got) == len(want) and (got == want or near(got) == near(want))


def test_compared_pairs_grow_slower_than_the_square(spark):
    compared = []
    rng = np.random.default_rng(7)
    turns = rng.standard_normal((2, 16))
    for n in (1000, 8000):
        x = np.sin(rng.random((n, 2)) * 3 @ turns + turns[0])  # two hidden properties shape 16 numbers
        frame = _frame(spark, x).selectExpr("node_id AS class_id", "embedding AS vec")
        cells, placed = neighbors._Cells.of(frame, 5, 256)
        home = cells.with_rings(placed)
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        bounds = {i: float(np.arccos(np.sort(unit @ unit[i])[-6])) for i in range(0, n, n // 100)}
        asked = spark.createDataFrame([(i, x[i].tolist(), b) for i, b in bounds.items()], "class_id long, vec array<double>, bound double")
        sizes = home.groupBy("cell", "ring").count()
        compared.append(cells.within(asked, 5, 1.0).join(sizes, ["cell", "ring"]).agg({"count": "sum"}).first()[0])
    assert compared[1] < 4 * compared[0]  # per class; the input grows eightfold


def test_a_class_is_sent_once_to_each_share_of_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "_SHARE_NODES", 150)
    monkeypatch.setattr(neighbors, "_SHARE_CLASSES", 200)
    x = np.vstack([_vectors(400, 400), _vectors(300, 1, seed=2)])  # the last ones fill cells larger than a share
    sent, toward = [], neighbors._Cells.toward

    def counted(cells, *args):
        out = toward(cells, *args)
        sent.append((out.count(), out.select("class_id", "share").distinct().count(), out.select("share").distinct().count()))
        return out

    monkeypatch.setattr(neighbors._Cells, "toward", counted)
    got = {(a, round(s, 5)) for a, _, s in neighbors.knn(_frame(spark, x), block_rows=64).collect()}
    assert got == {(a, round(s, 5)) for a, _, s in _all_pairs(x, 5)}
    (rows, once, shares), = sent
    assert rows == once <= len(x) * shares and 5 <= shares <= 12


def test_groups_join_all_alike_pairs(spark):
    rng = np.random.default_rng(9)
    base = _vectors(30, 30)
    turned = [np.cos(a) * np.eye(16)[0] + np.sin(a) * np.eye(16)[1] for a in np.arange(12) * 6e-4]  # each like the next, not like all
    x = np.vstack([base, 3 * base[:9], base[:4], np.zeros((3, 16)), -base[:2], turned, np.repeat(rng.standard_normal((1, 16)), 40, axis=0)])
    norms = np.linalg.norm(x, axis=1, keepdims=True)
    unit = np.divide(x, norms, out=np.zeros_like(x), where=norms > 0)
    alike = np.round(unit @ unit.T, 6) >= 1
    group = np.arange(len(x))
    for _ in x:
        group = np.where(alike, group[None, :], len(x)).min(axis=1, initial=len(x)).clip(max=group)
    want = {(i, int(g)) for i, g in enumerate(group) if (group == g).sum() > 1}
    for block_rows in (8, 1024):
        assert {tuple(r) for r in neighbors.alike_groups(_frame(spark, x), block_rows=block_rows).collect()} == want


def test_finding_cells_takes_little_memory():
    x = _vectors(10_000, 50)
    batch = pa.record_batch([pa.array(range(len(x))), pa.array(x.tolist())], ["class_id", "vec"])
    cells = neighbors._Cells(neighbors._unit(_vectors(2048, 2048)))
    tracemalloc.start()
    placed = sum(len(part) for part in cells._place(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert placed == len(x) and peak < 100e6
