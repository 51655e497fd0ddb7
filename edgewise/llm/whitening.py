"""Whitened principal components of embeddings, extracted by contour integration (FEAST).

Vectors are held on an integer grid, so that sums over the corpus are exact and do not
depend on how Spark splits the rows. Every distinct vector counts once in the fit.

1. Sums and products of the centred vectors are added up in parallel; what reaches the
   driver has one number per pair of dimensions, however many rows there are.
2. The inertia of ``covariance - shift`` tells how many eigenvalues lie above a shift. It
   gives an interval that holds the wanted ones.
3. An integral of ``(z - covariance)^-1`` on a circle around that interval projects random
   vectors onto the wanted eigenvectors. It is a weighted sum of solutions of complex
   shifted systems.
4. Rayleigh-Ritz extracts the eigenvectors from the projection, which is repeated until
   they no longer improve. The inertia counts verify that none is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.iterate import write_and_read

GRID = 256
_NODES = 12
#: A share of the total variance below which a direction counts as having none.
_NOTHING = 1e-13


def inertia(a: np.ndarray) -> int:
    """Number of positive eigenvalues of a symmetric matrix, from the pivots of its factorisation."""
    a, positive = a.copy(), 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        beside = np.abs(a - np.diag(np.diag(a)))
        i = int(diagonal.argmax())
        if diagonal[i] >= 0.64 * beside.max():
            if not diagonal[i]:
                break
            positive += a[i, i] > 0
            pivot = [i]
        else:  # a pair of rows whose 2 x 2 block has one positive and one negative eigenvalue
            pivot = list(np.unravel_index(beside.argmax(), a.shape))
            positive += 1
        rest = np.delete(np.arange(len(a)), pivot)
        a = a[np.ix_(rest, rest)] - a[np.ix_(rest, pivot)] @ np.linalg.solve(a[np.ix_(pivot, pivot)], a[np.ix_(pivot, rest)])
        a = (a + a.T) / 2
    return int(positive)


def _above(a: np.ndarray, shift: float) -> int:
    return inertia(a - shift * np.eye(len(a)))


def _border(a: np.ndarray, k: int, top: float) -> float:
    """A shift between eigenvalue ``k`` and the next one, in the middle of the gap; below all equal to number ``k`` if there is no gap."""

    def crossing(more_than: int) -> tuple[float, float]:
        """Borders around the least shift with at most ``more_than`` eigenvalues above it."""
        low, high = -top * 1e-3, top
        while high - low > 1e-12 * top:
            middle = (low + high) / 2
            low, high = (middle, high) if _above(a, middle) > more_than else (low, middle)
        return low, high

    kth = crossing(k - 1)[0]
    following = crossing(k)[1] if k < len(a) else -top * 1e-3
    return (kth + following) / 2 if following < kth else kth - 1e-9 * top


def components_in(a: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues of a symmetric matrix between two shifts, falling, and their unit eigenvectors as columns."""
    expected = _above(a, low) - _above(a, high)
    size = min(len(a), max(2 * expected, expected + 4))
    points, weights = np.polynomial.legendre.leggauss(_NODES)
    turn = np.exp(-0.5j * np.pi * (points - 1))  # upper half of the circle; the lower half is its mirror image
    shifts = (low + high) / 2 + (high - low) / 2 * turn
    basis = np.random.default_rng(0).standard_normal((len(a), size))
    best = np.inf
    for _ in range(50):
        projected = np.zeros_like(basis)
        for z, weight, direction in zip(shifts, weights, turn):
            projected += weight / 2 * (direction * (high - low) / 2 * np.linalg.solve(z * np.eye(len(a)) - a, basis)).real
        frame = np.linalg.qr(projected)[0]
        values, mix = np.linalg.eigh(frame.T @ a @ frame)
        basis = frame @ mix
        inside = (values > low) & (values < high)
        error = np.abs(a @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
        if inside.sum() == expected and error >= best / 2:
            break
        best = min(best, error) if inside.sum() == expected else np.inf
    if inside.sum() != expected:
        raise ArithmeticError(f"{expected} eigenvalues lie between {low} and {high}, but {inside.sum()} were found")
    order = np.flatnonzero(inside)[::-1]
    return values[order], basis[:, order]


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with sums ``total`` (exact); components are columns, each with its variance."""

    n: int
    total: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(rows: DataFrame, vector_col: str) -> DataFrame:
    """``rows`` whose vector is complete, with it as integers ``_x``; rows with null, NaN or infinite entries leave."""
    complete = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.where(complete & (F.size(vector_col) > 0)).withColumn("_x", F.transform(vector_col, lambda c: F.floor(GRID * c.cast("double"))))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _totals(vectors: DataFrame, summands) -> dict[int, float]:
    """Sums over all vectors of the numbers that ``summands`` makes from a block of them, by place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = summands(_matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    rows = vectors.select("_x").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return {r["place"]: r["value"] for r in rows.collect()}


def _square(found: dict[int, float]) -> np.ndarray:
    d = round(len(found) ** 0.5)
    return np.array([found[i] for i in range(d * d)]).reshape(d, d)


def fit(rows: DataFrame, *, components: int = 4) -> Whitening | None:
    """Learn the first principal components of the vectors ``_x`` of ``on_grid``; None without vectors.

    Directions without variance are no components, so there can be fewer than asked for.
    All vectors must have one length.
    """
    vectors = write_and_read(rows.select("_x").distinct())
    sums = vectors.select(F.posexplode("_x")).groupBy("pos").agg(F.sum("col").alias("total"), F.count(F.lit(1)).alias("n")).orderBy("pos").collect()
    if not sums:
        return None
    n, total = sums[0]["n"], [r["total"] for r in sums]
    if any(r["n"] != n for r in sums):
        raise ValueError("the vectors differ in length")
    # Centred on whole numbers, products stay exact; what is left of the mean is under one half.
    near = np.array([(2 * t + n) // (2 * n) for t in total])
    rest = np.array([t - n * int(m) for t, m in zip(total, near)], float) / n
    products = _totals(vectors, lambda x: (c := (x - near).astype(float)).T @ c)
    covariance = _square(products) / n - np.outer(rest, rest)
    covariance = (covariance + covariance.T) / 2
    trace = float(np.trace(covariance))
    if trace <= 0:
        return Whitening(n, total, np.zeros((len(total), 0)), np.zeros(0), np.zeros(0), 0.0)
    top = 1.01 * float(np.abs(covariance).sum(axis=1).max())
    k = min(components, _above(covariance, _NOTHING * trace))
    values, axes = components_in(covariance, _border(covariance, k, top), top)
    values, axes = values[:k], axes[:, :k]
    scaled = axes / np.sqrt(values)
    measured = _square(_totals(vectors, lambda x: (w := (x - near - rest) @ scaled).T @ w)) / n
    return Whitening(n, total, axes, values, values / trace, float(np.abs(measured - np.eye(k)).max()))


def whiten(rows: DataFrame, model: Whitening, *, id_col: str) -> DataFrame:
    """``(id_col, component, deviation, whitened, explained)`` for each row of ``on_grid`` and each component, numbered from 1.

    ``deviation`` is the squared distance from the mean times the square of ``n``, exact.
    """
    near = np.array([(2 * t + model.n) // (2 * model.n) for t in model.total])
    rest = [t - model.n * int(m) for t, m in zip(model.total, near)]
    scaled, k = model.components / np.sqrt(model.variances), len(model.variances)
    constant = sum(r * r for r in rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            centred = _matrix(batch.column(1)) - near
            squares = (centred * centred).sum(axis=1).tolist()
            mixed = (centred.astype(object) @ np.array(rest, object)).tolist() if model.n > 2**31 else (centred @ np.array(rest)).tolist()
            # sum of (n c - r)^2, in whole numbers of any size
            deviation = [model.n * model.n * s - 2 * model.n * m + constant for s, m in zip(squares, mixed)]
            white = (centred - np.array(rest, float) / model.n) @ scaled
            again = np.repeat(np.arange(len(batch)), k)
            columns = [
                batch.column(0).take(pa.array(again)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(again)), pa.array(white.ravel()), pa.array(np.tile(model.explained, len(batch))),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "component", "deviation", "whitened", "explained"])

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.select(F.col(id_col), "_x").mapInArrow(run, f"`{id_col}` {kind}, component int, deviation decimal(38,0), whitened double, explained double")
