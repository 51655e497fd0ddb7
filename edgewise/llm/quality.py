"""Text quality learnt from good examples and unlabelled text.

Trusted good documents are easy to name, a fair sample of bad ones is not. The
classifier therefore learns from positives and from unlabelled web text, which
holds good documents in an unknown share, the class prior. It minimises the
non-negative unbiased risk

    prior * E_pos[loss(+)] + max(0, E_unl[loss(-)] - prior * E_pos[loss(-)]),

where the second part estimates the risk on bad documents without seeing any.

A document is described by a few shares (symbols, capitals, repeated words and so
on). Each is cut at its quantiles and every interval has a weight of its own, so
the model can judge a share that is too high or too low.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.learning import adam, sigmoid
from edgewise.llm.text import LOWER, SPACE, SpanHashes, Texts, repeated, slices, sums, window_hashes

#: Trusted and unlabelled documents that a model learns from.
SAMPLE_TRUSTED = 5000
SAMPLE_UNLABELLED = 10000
_INTERVALS = 24

_BYTES = np.arange(256)
_KINDS = {
    "symbols": np.isin(_BYTES, list(b"#*$%&|<>{}[]\\^~=_@")),
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "marks": np.isin(_BYTES, list(b"!?;:")),
    "stops": np.isin(_BYTES, list(b".,")),
    "lines": _BYTES == 10,
}


def describe(texts: Texts) -> np.ndarray:
    """One row of measures per text."""
    data = texts.data
    start, end, first = texts.spans(~SPACE[data])
    words = SpanHashes(LOWER[data])(start, end)
    n_words = np.diff(first)
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    follows = np.zeros(len(words), bool)
    follows[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    _, seen = repeated(words ^ (row * np.uint64(0x9E3779B97F4A7C15)))
    triples = window_hashes(words ^ (row * np.uint64(0x9E3779B97F4A7C15)), 3)
    _, seen_triple = repeated(triples)
    bytes_, per_word = np.maximum(1, np.diff(texts.offsets)), np.maximum(1, n_words)
    measures = [sums(kind[data], texts.offsets) / (bytes_ if name == "capitals" else per_word) for name, kind in _KINDS.items()]
    measures += [
        sums(follows, first) / per_word,
        sums(seen, first) / per_word / np.log(per_word + 2),
        sums(np.append(seen_triple, np.zeros(len(words) - len(triples), bool)), first) / per_word,
        sums(end - start, first) / per_word,
        np.log1p(n_words),
    ]
    return np.stack(measures, axis=1).astype(np.float64)


@dataclass
class QualityModel:
    edges: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def logits(self, measures: np.ndarray) -> np.ndarray:
        total = np.full(len(measures), self.bias)
        for column, edges, weights in zip(measures.T, self.edges, self.weights):
            total += weights[np.searchsorted(edges, column, "right")]
        return total


def _measure(rows: DataFrame, text_col: str) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(describe(texts).tolist(), pa.list_(pa.float64()))], ["measures"])

    found = rows.select(F.col(text_col).cast("binary")).mapInArrow(run, "measures array<double>").toArrow()
    return np.array(found.column("measures").to_pylist(), np.float64)


def _fit(edges: np.ndarray, trusted: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 600) -> QualityModel:
    width = edges.shape[1] + 1

    def places(x: np.ndarray) -> np.ndarray:
        return np.stack([1 + j * width + np.searchsorted(e, c, "right") for j, (e, c) in enumerate(zip(edges, x.T))], axis=1)

    p, u = places(trusted), places(unlabelled)
    size = 1 + len(edges) * width

    def gradient(w: np.ndarray) -> np.ndarray:
        zp, zu = w[0] + w[p].sum(axis=1), w[0] + w[u].sum(axis=1)
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        up, uu = sigmoid(zp) / len(zp), sigmoid(zu) / len(zu)
        if bad_risk >= 0:
            gp, gu = prior * (up - 1 / len(zp)) - prior * up, uu
        else:  # the estimate has gone below what a risk can be: step back from there
            gp, gu = prior * up, -uu
        g = np.bincount(p.ravel(), np.repeat(gp, p.shape[1]), size) + np.bincount(u.ravel(), np.repeat(gu, u.shape[1]), size)
        g[0] = gp.sum() + gu.sum()
        return g + 1e-4 * np.append(0, w[1:])

    w = adam(gradient, np.zeros(size), rounds=rounds, rate=0.05)
    return QualityModel(edges, w[1:].reshape(len(edges), width), float(w[0]), prior)


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good rows among the unlabelled, from scores of rows that the scorer has not learnt from.

    Among the highest scores nearly all rows are good, so the share of unlabelled
    rows above a threshold, divided by that of trusted rows, bounds the prior from
    above. The estimate is the least such ratio, less its sampling error: a prior that
    is too high leaves no room for bad documents in the risk and blocks learning,
    while one slightly too low only makes the scores of good documents a little lower.
    """
    thresholds = np.quantile(trusted, np.linspace(0.02, 0.9, 60))
    p = np.array([(trusted >= t).mean() for t in thresholds])
    u = np.array([(unlabelled >= t).mean() for t in thresholds])
    error = np.sqrt(np.log(200) / 2 / len(trusted)) + np.sqrt(np.log(200) / 2 / len(unlabelled))
    best = int(np.argmin((u + error) / np.maximum(p, 1e-9)))
    return float(np.clip((u[best] - error) / max(p[best], 1e-9), 0.01, 0.99))


def train(trusted: DataFrame, unlabelled: DataFrame, *, text_col: str = "text") -> QualityModel:
    """Learn from good documents and unlabelled ones, both bounded samples.

    If either is empty, every document scores one half.
    """
    p, u = _measure(trusted, text_col), _measure(unlabelled, text_col)
    if not len(p) or not len(u):
        return QualityModel(np.zeros((0, 0)), np.zeros((0, 1)), 0.0, 0.5)
    both = np.concatenate([p, u])
    edges = np.stack([np.quantile(c, np.linspace(0, 1, _INTERVALS + 1)[1:-1]) for c in both.T])
    half_p, half_u = len(p) // 2, len(u) // 2
    scorer = _fit(edges, p[:half_p] if half_p else p, u[:half_u] if half_u else u, 0.5)
    prior = estimate_prior(scorer.logits(p[half_p:]), scorer.logits(u[half_u:]))
    return _fit(edges, p, u, prior)


def score(docs: DataFrame, model: QualityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row: the probability that the text is good. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                scores = sigmoid(shared.value.logits(describe(texts)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(scores)], [id_col, "score"])

    picked = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    return picked.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")
