"""What the text classifiers share: bounded training samples and a gradient method.

A classifier learns on the driver from a sample whose size is a parameter; every
row of a table is then scored in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of ``key``; null labels are left out.

    The choice does not depend on partitioning. Never more than twice the expected
    number of rows is returned.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return rows.where(F.lit(False))
    chosen = F.lit(False)
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000))
    for row in counts:
        chosen = chosen | ((F.col(label) == F.lit(row[label])) & (place < F.lit(int(1_000_000 * per_label / row["count"]) + 1)))
    return rows.where(chosen).limit(2 * per_label * len(counts))


def adam(gradient: Callable[[np.ndarray], np.ndarray], weights: np.ndarray, *, rounds: int, rate: float) -> np.ndarray:
    """Minimise a function by Adam steps with a rate that falls to zero."""
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, rounds + 1):
        g = gradient(weights)
        mean = 0.9 * mean + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        step = mean / (1 - 0.9**t) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
        weights = weights - rate * (1 - (t - 1) / rounds) * step
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
