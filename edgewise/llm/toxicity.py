"""Toxic documents by multiple-instance learning.

Only documents carry labels, yet a few sentences make a document toxic. Each
sentence gets a probability from a linear model over its words and word
beginnings; a document is toxic if any of its sentences is, the noisy-or

    P(document) = 1 - product over sentences of (1 - P(sentence)),

and the sentence model is trained through that formula from document labels.
Afterwards it points at the sentences themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.learning import adam, sigmoid
from edgewise.llm.text import LETTER_OR_DIGIT, LOWER, SpanHashes, Texts, slices, sums

#: Documents of each label that a model learns from.
SAMPLE_PER_LABEL = 2000
#: A word counts as itself and by its first bytes, so that unseen forms of a stem are known.
_BEGINNINGS = (4, 6)
_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))
#: A feature is learnt if its share among toxic documents differs from that among others by so many standard errors.
#: Chance and groups of near copies stay below it, so that no document is learnt by heart.
_LEAST_DIFFERENCE = 5.0


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature hashes per word, first word of each sentence, first sentence of each text, byte where each word starts."""
    start, end, first = texts.spans(LETTER_OR_DIGIT[texts.data])
    hashes = SpanHashes(LOWER[texts.data])
    found = [hashes(start, end)]
    found += [hashes(start, np.minimum(start + n, end)) ^ np.uint64(n) for n in _BEGINNINGS]
    sentence = np.cumsum(_SENTENCE_END[texts.data])[start] if len(start) else start
    begins = np.ones(len(start), bool)
    begins[1:] = sentence[1:] != sentence[:-1]
    begins[first[:-1][first[:-1] < first[1:]]] = True
    sentences = np.flatnonzero(begins)
    return np.stack(found, axis=1), sentences, np.searchsorted(sentences, first), start


@dataclass
class ToxicityModel:
    """Weights of features by 64-bit hash, in a table addressed by the low bits and checked by the rest."""

    bias: float
    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, bias: float, features: np.ndarray, weights: np.ndarray) -> ToxicityModel:
        size = 1 << max(10, int(8 * len(features)).bit_length())
        keys, table = np.zeros(size, np.uint64), np.zeros(size, np.float32)
        order = np.argsort(np.abs(weights))  # of two features in one place, the weightier stays
        place = (features[order] & np.uint64(size - 1)).astype(np.int64)
        keys[place], table[place] = features[order], weights[order]
        return cls(bias, keys, table)

    def sentence_logits(self, features: np.ndarray, sentences: np.ndarray) -> np.ndarray:
        place = (features & np.uint64(len(self.keys) - 1)).astype(np.int64)
        words = np.where(self.keys[place] == features, self.weights[place], 0).sum(axis=1, dtype=np.float64)
        return self.bias + sums(words, np.append(sentences, len(words)), np.float64)


def train(examples: DataFrame, *, text_col: str = "text", label_col: str = "toxic", rounds: int = 80) -> ToxicityModel:
    """Fit the sentence model to documents labelled 0 or 1. ``examples`` must be a bounded sample.

    Rows without a label are ignored. With no toxic example, or nothing that sets them apart, every score is near 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                features, sentences, first, _ = _features(texts)
                lengths = np.diff(np.append(sentences, len(features)))
                for i in range(len(texts)):
                    a, b = first[i], first[i + 1]
                    words = features[sentences[a] : sentences[a] + lengths[a:b].sum()] if b > a else features[:0]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(1).slice(texts.first + i, 1), pa.array([words.tobytes()]), pa.array([lengths[a:b].astype("<i8").tobytes()])],
                        ["label", "words", "lengths"],
                    )

    rows = (
        examples.where(F.col(label_col).isNotNull())
        .select(F.col(text_col).cast("binary"), F.col(label_col).cast("int"))
        .mapInArrow(run, "label int, words binary, lengths binary")
        .toArrow()
    )
    label = rows.column("label").to_numpy().astype(np.float64)
    if not label.any():
        return ToxicityModel.of(-20.0, np.zeros(0, np.uint64), np.zeros(0))
    width = 1 + len(_BEGINNINGS)
    lengths = [np.frombuffer(x.as_py(), "<i8") for x in rows.column("lengths")]
    per_document = np.append(0, np.cumsum([len(x) for x in lengths]))
    per_sentence = np.append(0, np.cumsum(np.concatenate(lengths))) * width
    documents = [np.frombuffer(x.as_py(), np.uint64) for x in rows.column("words")]
    del rows
    by_label = [np.unique(np.concatenate([np.unique(d) for d, y in zip(documents, label) if y == of] or [np.zeros(0, np.uint64)]), return_counts=True) for of in (0, 1)]
    vocabulary = np.union1d(by_label[0][0], by_label[1][0])
    # A feature without clear evidence is left out of the model.
    in_clean, in_toxic = np.zeros(len(vocabulary)), np.zeros(len(vocabulary))
    for counts, (features, n) in zip((in_clean, in_toxic), by_label):
        counts[np.searchsorted(vocabulary, features)] = n
    n_toxic, n_clean = label.sum(), max(1, (label == 0).sum())
    share = (in_toxic + in_clean) / len(label)
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean)) + 1e-9
    vocabulary = vocabulary[np.abs(in_toxic / n_toxic - in_clean / n_clean) > _LEAST_DIFFERENCE * error]
    del by_label, in_clean, in_toxic, share, error
    if not len(vocabulary):
        return ToxicityModel.of(-20.0, vocabulary, np.zeros(0))
    found, kept = [], []
    for d in documents:
        place = np.minimum(np.searchsorted(vocabulary, d), len(vocabulary) - 1)
        known = vocabulary[place] == d
        found.append(place[known] + 1)
        kept.append(known)
    index = np.concatenate(found)
    per_sentence = np.append(0, np.cumsum(np.concatenate(kept)))[per_sentence]
    del documents, found, kept
    per_feature = np.diff(per_sentence)

    def gradient(w: np.ndarray) -> np.ndarray:
        z = w[0] + sums(w[index], per_sentence, np.float64)
        total = sums(np.logaddexp(0, z), per_document, np.float64)
        pull = np.where(label == 1, -1 / np.expm1(np.clip(total, 1e-6, 500)), 1.0) / len(label)
        by_sentence = sigmoid(z) * np.repeat(pull, np.diff(per_document))
        g = np.bincount(index, np.repeat(by_sentence, per_feature), len(w))
        g[0] = by_sentence.sum()
        return g + 1e-5 * np.append(0, w[1:])

    start = np.zeros(len(vocabulary) + 1)
    start[0] = -5.0
    w = adam(gradient, start, rounds=rounds, rate=0.3)
    weighty = np.abs(w[1:]) > 1e-3
    return ToxicityModel.of(float(w[0]), vocabulary[weighty], w[1:][weighty])


def score(
    docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text", sentence_threshold: float = 0.5
) -> DataFrame:
    """``(id_col, score, sentences)`` for every row: the document's probability and its offending sentences.

    A null or empty text scores 0 and has no sentences. Rows stay as they are, repeated or not.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for texts in slices(batch.column(1)):
                features, sentences, first, start = _features(texts)
                z = model.sentence_logits(features, sentences)
                scores = -np.expm1(-sums(np.logaddexp(0, z), first, np.float64))
                found: list[list[str]] = [[] for _ in range(len(texts))]
                for s in np.flatnonzero(sigmoid(z) >= sentence_threshold):
                    row = int(np.searchsorted(first, s, "right")) - 1
                    stop = start[sentences[s + 1]] if s + 1 < first[row + 1] else texts.offsets[row + 1]
                    found[row].append(texts.data[start[sentences[s]] : stop].tobytes().decode(errors="replace").strip())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(scores), pa.array(found, pa.list_(pa.string()))],
                    [id_col, "score", "sentences"],
                )

    picked = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    return picked.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double, sentences array<string>")


def without_toxic(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(text_col)):
                features, sentences, first, _ = _features(texts)
                z = shared.value.sentence_logits(features, sentences)
                scores = -np.expm1(-sums(np.logaddexp(0, z), first, np.float64))
                yield batch.slice(texts.first, len(texts)).filter(pa.array(scores < threshold))

    return docs.mapInArrow(run, docs.schema)
