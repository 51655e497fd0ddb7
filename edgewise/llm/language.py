"""Language of documents, decided in two steps.

A linear classifier per language family sees the relative frequencies of byte
trigrams and picks the family. Within it, a linear support vector machine for
each pair of languages votes, since telling close relatives apart needs other
trigrams than telling families apart. All machines are linear in the trigram
frequencies, so a text's margins are means of per-trigram weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.learning import adam, sigmoid
from edgewise.llm.text import LETTER_OR_DIGIT, LOWER, Texts, slices, sums

#: Documents of each language that a model learns from.
SAMPLE_PER_LANGUAGE = 800
UNDETERMINED = "und"

#: Families of common languages by ISO 639-1 code. A language that is not listed forms its own family.
FAMILIES = {
    "germanic": "af da de en is lb nl no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "celtic": "br cy ga gd",
    "baltic": "lt lv",
}
_FAMILY = {language: family for family, members in FAMILIES.items() for language in members.split()}
_BUCKETS = 4096


def _trigrams(texts: Texts) -> np.ndarray:
    """A bucket per byte: that byte and the two before it in the text, other characters than letters as spaces."""
    data = np.where(LETTER_OR_DIGIT, LOWER, 32)[texts.data].astype(np.uint32)
    begins = texts.offsets[:-1][texts.offsets[1:] > texts.offsets[:-1]]
    before, two_before = np.full_like(data, 32), np.full_like(data, 32)
    before[1:] = data[:-1]
    before[begins] = 32
    two_before[1:] = before[:-1]
    two_before[begins] = 32
    codes = data | before << np.uint32(8) | two_before << np.uint32(16)
    return ((codes * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)


@dataclass
class LanguageModel:
    families: list[str]
    members: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence per row of margins."""
        n = len(self.families)
        by_family = margins[:, :n]
        family = by_family.argmax(axis=1)
        sure = sigmoid(3 * by_family.max(axis=1)) if n > 1 else np.ones(len(margins))
        languages = np.empty(len(margins), object)
        for f, members in enumerate(self.members):
            rows = np.flatnonzero(family == f)
            votes = np.zeros((len(rows), len(members)))
            for j, (a, b) in enumerate(self.pairs, n):
                if a in members and b in members:
                    chance = sigmoid(3 * margins[rows, j])
                    # A won duel is a vote; the chances only break ties.
                    votes[:, members.index(a)] += (chance >= 0.5) + 1e-3 * chance
                    votes[:, members.index(b)] += (chance < 0.5) + 1e-3 * (1 - chance)
            best = votes.argmax(axis=1)
            languages[rows] = np.array(members, object)[best]
            for j, (a, b) in enumerate(self.pairs, n):
                if a in members and b in members:
                    chance = sigmoid(3 * margins[rows, j])
                    won = np.where(best == members.index(a), chance, np.where(best == members.index(b), 1 - chance, 1))
                    sure[rows] = np.minimum(sure[rows], won)
        return languages, sure


def _machine(x: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, both classes weighing the same."""
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))

    def gradient(w: np.ndarray) -> np.ndarray:
        short = np.maximum(0, 1 - sign * (x @ w[1:].astype(np.float32) + w[0]))
        pull = -2 * share * sign * short
        return np.append(pull.sum(), pull.astype(np.float32) @ x + 1e-4 * w[1:])

    w = adam(gradient, np.zeros(x.shape[1] + 1), rounds=150, rate=0.05)
    return w[1:], float(w[0])


def train(examples: DataFrame, *, text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Learn from texts with a language. ``examples`` must be a bounded sample; rows without a language are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                buckets = _trigrams(texts)
                counts = [np.bincount(buckets[a:b], minlength=_BUCKETS).astype("<f4").tobytes() for a, b in zip(texts.offsets, texts.offsets[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(texts.first, len(texts)), pa.array(counts, pa.binary())], ["label", "counts"])

    rows = (
        examples.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
        .select(F.col(text_col).cast("binary"), F.col(label_col).cast("string"))
        .mapInArrow(run, "label string, counts binary")
        .toArrow()
    )
    label = np.array(rows.column("label").to_pylist(), object)
    x = np.array([np.frombuffer(c.as_py(), "<f4") for c in rows.column("counts")], np.float32).reshape(-1, _BUCKETS)
    x /= np.maximum(1, x.sum(axis=1, keepdims=True))
    scale = (1 / np.sqrt(x.mean(axis=0) / _BUCKETS + 1e-9)).astype(np.float32) if len(x) else np.ones(_BUCKETS, np.float32)
    x *= scale  # rare trigrams tell as much as frequent ones
    languages = sorted(set(label))
    family_of = {language: _FAMILY.get(language, language) for language in languages}
    families = sorted(set(family_of.values()))
    members = [[language for language in languages if family_of[language] == f] for f in families]
    machines = [_machine(x, np.array([family_of[y] == f for y in label], bool)) for f in families]
    pairs = [pair for group in members for pair in combinations(group, 2)]
    for a, b in pairs:
        rows_of = np.flatnonzero((label == a) | (label == b))
        machines.append(_machine(x[rows_of], label[rows_of] == a))
    weights = np.array([w * scale for w, _ in machines], np.float32).reshape(len(machines), _BUCKETS)
    return LanguageModel(families, members, pairs, weights, np.array([b for _, b in machines]))


def predict(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score)`` for every row.

    The score is the least certainty among the decisions that led to the language.
    Null texts, texts without any letter, and all texts if the model knows no
    language, are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for texts in slices(batch.column(1)):
                n = len(texts)
                known = batch.column(2).slice(texts.first, n).to_numpy(zero_copy_only=False).astype(bool)
                languages, sure = np.full(n, UNDETERMINED, object), np.zeros(n)
                if model.families:
                    buckets, length = _trigrams(texts), np.maximum(1, np.diff(texts.offsets))
                    margins = [b + sums(w[buckets], texts.offsets, np.float64) / length for w, b in zip(model.weights, model.bias)]
                    guess, chance = model.predict(np.stack(margins, axis=1))
                    languages[known], sure[known] = guess[known], chance[known]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, n), pa.array(languages, pa.string()), pa.array(sure)], [id_col, "lang_pred", "score"])

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    picked = docs.select(F.col(id_col), F.col(text_col).cast("binary"), has_letter.alias("has_letter"))
    return picked.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")
