"""Gradient boosted trees for small training samples, and calibration of their scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from edgewise.llm.learning import sigmoid

_BINS = 32
_STIFFNESS = 1.0


@dataclass(frozen=True)
class Trees:
    """Full binary trees of one depth: a row goes right where its feature exceeds the node's limit."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return total


def boost(x: np.ndarray, y: np.ndarray, *, rounds: int = 40, depth: int = 3, rate: float = 0.3) -> Trees:
    """Fit trees to labels 0 and 1 by the second-order gain of the logistic loss."""
    n, features = x.shape
    limits = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, _BINS + 1)[:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(limits[f], x[:, f], "left") for f in range(features)], axis=1)  # above limit i: bin > i
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score = np.full(n, start)
    inner, width = 2**depth - 1, _BINS + 2
    trees = []
    for _ in range(rounds):
        p = sigmoid(score)
        gradient, curve = y - p, p * (1 - p)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            best = np.full(nodes, 1e-6)
            for f in range(features):
                at = (node - first) * width + binned[:, f]
                g = np.bincount(at, gradient, nodes * width).reshape(nodes, width)
                h = np.bincount(at, curve, nodes * width).reshape(nodes, width)
                left_g, left_h = g.cumsum(axis=1), h.cumsum(axis=1)
                all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                worth = lambda a, b: a * a / (b + _STIFFNESS)
                gain = (worth(left_g, left_h) + worth(all_g - left_g, all_h - left_h) - worth(all_g, all_h))[:, : len(limits[f])]
                at_best = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(nodes), at_best] > best)
                best[better] = gain[better, at_best[better]]
                feature[first + better], limit[first + better] = f, limits[f][at_best[better]]
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > limit[node])
        at = node - inner
        leaf = rate * np.bincount(at, gradient, inner + 1) / (np.bincount(at, curve, inner + 1) + _STIFFNESS)
        score += leaf[at]
        trees.append((feature, limit, leaf))
    return Trees(start, *(np.array(part) for part in zip(*trees)))


def threshold(scores: np.ndarray, y: np.ndarray, precision: float) -> float:
    """The score from which the calibrated chance of label 1 is at least ``precision``; infinite if none reaches it.

    Chances are the rising step function closest to the labels of rows that the trees have
    not seen. The border lies halfway between the two steps that it parts.
    """
    steps: list[tuple[float, int, float, float]] = []  # of each step: sum of labels, rows, least and greatest score
    levels, level = np.unique(scores, return_inverse=True)
    for score, total, rows in zip(levels.tolist(), np.bincount(level, y, len(levels)).tolist(), np.bincount(level, minlength=len(levels)).tolist()):
        least = score
        while steps and steps[-1][0] * rows >= total * steps[-1][1]:
            before = steps.pop()
            total, rows, least = total + before[0], rows + before[1], before[2]
        steps.append((total, rows, least, score))
    for i, (total, rows, least, _) in enumerate(steps):
        if total >= precision * rows:
            return (least + steps[i - 1][3]) / 2 if i else least
    return float("inf")
