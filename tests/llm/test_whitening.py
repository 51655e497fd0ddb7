"""Whitened components against dense linear algebra."""

import numpy as np
import pytest

from edgewise.llm import queries, whitening


def test_inertia_counts_positive_eigenvalues():
    rng = np.random.default_rng(1)
    for d in (1, 2, 5, 12):
        for _ in range(20):
            a = rng.standard_normal((d, d))
            a = a + a.T
            if rng.random() < 0.3:
                np.fill_diagonal(a, 0)
            assert whitening.inertia(a) == (np.linalg.eigvalsh(a) > 0).sum()
    assert whitening.inertia(np.zeros((3, 3))) == 0


@pytest.mark.parametrize("values", [[9, 8.99, 5, 4, 3.999, 1], [3, 3, 3, 3, 3, 1], [100, 1e-3, 1e-4, 1e-5, 1e-6, 0], [5, 0, 0, 0, 0, 0]])
def test_contour_finds_all_components(values):
    q = np.linalg.qr(np.random.default_rng(2).standard_normal((6, 6)))[0]
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    for k in range(1, sum(v > 0 for v in values) + 1):
        found, axes = whitening.components_in(a, whitening._border(a, k, 1.1 * np.abs(a).sum(axis=1).max()), 1.1 * np.abs(a).sum(axis=1).max())
        assert np.allclose(found[:k], np.sort(values)[::-1][:k], atol=1e-12 * max(values))
        assert np.allclose(a @ axes, axes * found, atol=1e-12 * max(values)) and np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)


def _write(spark, path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").write.parquet(str(path / "embeddings.parquet"))


def test_query_equals_dense_computation(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 8)) * [3, 2, 1.5, 1.2, 0.5, 0.4, 0.3, 0.1] + 7).astype(np.float32).tolist()
    vectors[50:90] = [vectors[0]] * 40  # one vector many times
    odd = [(900, None, 1), (901, [None] + vectors[0][1:], 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] * 8, 1), (904, [], 1), (None, vectors[1], 1), (5, vectors[2], 1)]
    _write(spark, tmp_path, [(i, v, 0) for i, v in enumerate(vectors)] + odd)
    got = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(256 * np.array([v for v in vectors], float)).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * 302 and {r["n"] for r in got} == {n} and max(r["identity_error"] for r in got) < 1e-10
    for r in got:
        i = {None: 1}.get(r["vec_id"], r["vec_id"])
        if r["vec_id"] == 5 and r["deviation"] != sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[5], total)):
            i = 2  # the second row with this id
        assert r["deviation"] == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[i], total))
        c = r["component"]
        assert abs(abs(r["whitened"]) - abs((x[i] - total / n) @ axes[:, -c] / values[-c] ** 0.5)) < 1e-9
        assert abs(r["explained"] - values[-c] / values.sum()) < 1e-12


def test_empty_constant_and_flat_tables(spark, tmp_path):
    for name, rows, expected in [("none", [], 0), ("same", [(i, [1.0, 2.0], 0) for i in range(5)], 0), ("line", [(i, [float(i), 2.0 * i], 0) for i in range(5)], 5)]:
        (tmp_path / name).mkdir()
        _write(spark, tmp_path / name, rows)
        assert queries.whitened_embeddings(spark, str(tmp_path / name)).count() == expected
