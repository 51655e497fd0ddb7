"""Quality rules for documents, among them lines that many documents of a host share.

Menus, notices and footers stand in many documents of one host. Lines are compared
after lower-casing and joining white space, by 64-bit hashes; a line that stands in many
documents of a host, or in a large enough share of them, is removed (``without_boilerplate``), and a
document that loses most of its words is rejected (``apply_rules``). Equal texts count as one document, so mere copies do not
turn each other's lines into boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from edgewise.llm.text import LOWER, SPACE, SpanHashes, Texts, repeated, slices, sums, window_hashes
from edgewise.operators.iterate import write_and_read

#: A line is boilerplate if at least this number of a host's documents hold it, however large the host is,
LINE_DOCUMENTS = 20
#: or at least this share of them, which must be a few documents.
LINE_SHARE = 0.05
FEW_DOCUMENTS = 6
#: A document is rejected if boilerplate makes up more than this share of its words.
MOST_REMOVED = 0.5

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LATER_BYTE = (np.arange(256) & 0xC0) == 0x80  # of a character of several bytes
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _normal_lines(data: np.ndarray, words: tuple[np.ndarray, np.ndarray], lines: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which lines hold words; and of those the hash, as a sequence of lower-cased words, and the number of words."""
    first, last = (np.searchsorted(words[0], border) for border in lines)
    filled = last > first
    return filled, SpanHashes(SpanHashes(LOWER[data])(*words))(first[filled], last[filled]), (last - first)[filled]


def _measure(texts: Texts) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The counts per text; hashes of texts; and per text its distinct lines by hash, with their words."""
    data, n = texts.data, len(texts)
    in_word = ~SPACE[data]
    start, end, first = texts.spans(in_word)
    exact = SpanHashes(data)
    words = exact(start, end)
    document = np.repeat(np.arange(n), np.diff(first))
    salt = document.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)

    triples = window_hashes(words ^ salt, 3)
    whole = document[2:] == document[:-2]
    several = np.zeros(len(triples), bool)
    several[whole], _ = repeated(triples[whole])
    again = np.zeros(len(words), bool)
    for shift in range(3):
        again[shift : shift + len(triples)] |= several

    line_start, line_end, line_first = texts.spans(data != 10)
    filled, normal, in_line = _normal_lines(data, (start, end), (line_start, line_end))
    line_document = np.repeat(np.arange(n), np.diff(line_first))
    line_salt = line_document.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    _, seen = repeated((exact(line_start, line_end) ^ line_salt)[filled])
    duplicates = np.bincount(line_document[filled][seen], minlength=n)

    order = np.lexsort((normal, line_document[filled]))
    normal, in_line, of = normal[order], in_line[order], line_document[filled][order]
    new = np.ones(len(of), bool)
    new[1:] = (normal[1:] != normal[:-1]) | (of[1:] != of[:-1])
    at = np.flatnonzero(new)
    counts = [np.diff(first), sums(in_word & ~_LATER_BYTE[data], texts.offsets), sums(_SYMBOL[data], texts.offsets), duplicates, sums(again, first)]
    return counts, exact(texts.offsets[:-1], texts.offsets[1:]), np.searchsorted(of[at], np.arange(n + 1)), normal[at], sums(in_line, np.append(at, len(of)))


def _host(host_col: str) -> Column:
    return F.coalesce(F.xxhash64(F.col(host_col).cast("string")), F.lit(0))


def measure(docs: DataFrame, *, id_col: str, host_col: str, text_col: str) -> DataFrame:
    """Counts and distinct normalised lines of every row, with the row's ``host`` and a hash of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(2)):
                counts, text, offsets, lines, in_line = _measure(texts)
                kept = [batch.column(i).slice(texts.first, len(texts)) for i in (0, 1)]
                offsets = pa.array(offsets, pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int64))) for x in (lines, in_line)]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(text.view(np.int64)), *(pa.array(c.astype(np.int64)) for c in counts), *lists],
                    [id_col, "host", "text_hash", *_COUNTS, "lines", "line_words"],
                )

    picked = docs.select(F.col(id_col), _host(host_col).alias("host"), F.col(text_col).cast("binary"))
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    kind = docs.schema[id_col].dataType.simpleString()
    return picked.mapInArrow(run, f"`{id_col}` {kind}, host long, text_hash long, {counts}, lines array<long>, line_words array<long>")


def _boilerplate(rows: DataFrame, key: str, line_share: float, line_documents: int) -> DataFrame:
    """Boilerplate lines in measured rows: ``(host, line, key, words)``."""
    texts = rows.groupBy("host", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    hosts = write_and_read(texts.groupBy("host").agg(F.count(F.lit(1)).alias("documents")))
    lines = rows.select(key, "host", "text_hash", F.explode(F.arrays_zip("lines", "line_words")).alias("l")).select(
        key, "host", "text_hash", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words")
    )
    shared = lines.select("host", "line", "text_hash").distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    shared = shared.where(F.col("n") >= min(FEW_DOCUMENTS, line_documents)).join(hosts, "host")
    shared = shared.where((F.col("n") >= line_documents) | ((F.col("n") >= FEW_DOCUMENTS) & (F.col("n") >= line_share * F.col("documents"))))
    # Stored, so that the join below is one whose hot lines Spark can split.
    boilerplate = write_and_read(shared.select("host", "line"))
    return lines.join(boilerplate, ["host", "line"]).select("host", "line", key, "words")


def without_boilerplate(
    docs: DataFrame,
    *,
    host_col: str = "source",
    text_col: str = "text",
    line_share: float = LINE_SHARE,
    line_documents: int = LINE_DOCUMENTS,
) -> DataFrame:
    """``docs`` with the boilerplate lines of their host cut out of the texts; all rows and columns stay."""
    marked = docs.withColumn("_host", _host(host_col)).withColumn("_text_hash", F.xxhash64(text_col))
    rows = write_and_read(measure(marked, id_col="_text_hash", host_col=host_col, text_col=text_col))
    found = _boilerplate(rows, "_text_hash", line_share, line_documents)
    cuts = write_and_read(found.groupBy(F.col("host").alias("_host"), "_text_hash").agg(F.collect_set("line").alias("_lines")))
    joined = marked.join(cuts, ["_host", "_text_hash"], "left")
    # Only texts with such lines go through Python.
    cut = _cut_lines(F.when(F.col("_lines").isNotNull(), F.col(text_col).cast("binary")), F.col("_lines")).cast(docs.schema[text_col].dataType)
    new = F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(cut)
    return joined.select(*(new.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns))


@F.pandas_udf(BinaryType())
def _cut_lines(texts: pd.Series, lines: pd.Series) -> pd.Series:
    """Texts without the lines of the given hashes and the line breaks after them."""

    def one(text, hashes):
        if text is None or hashes is None:
            return None
        (whole,) = slices(pa.array([text], pa.large_binary()))
        start, end, _ = whole.spans(~SPACE[whole.data])
        line_start, line_end, _ = whole.spans(whole.data != 10)
        filled, normal, _ = _normal_lines(whole.data, (start, end), (line_start, line_end))
        leaves = np.isin(normal.view(np.int64), np.asarray(hashes, np.int64))
        keep = np.ones(len(whole.data), bool)
        for i, j in zip(line_start[filled][leaves], line_end[filled][leaves]):
            keep[i : j + 1] = False
        return whole.data[keep].tobytes()

    return pd.Series([one(*row) for row in zip(texts, lines)], dtype=object)


def apply_rules(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
    line_share: float = LINE_SHARE,
    line_documents: int = LINE_DOCUMENTS,
    most_removed: float = MOST_REMOVED,
) -> DataFrame:
    """Counts and verdict for every row: ``(id_col, n_words, ..., removed_words, base_failed, kept)``.

    ``base_failed`` rejects texts of fewer than 50 words and those in which more than
    half of the words lie in repeated three-word runs. ``kept`` also requires that
    boilerplate lines hold at most ``most_removed`` of the words. A null text counts as
    empty and fails. Rows without a host form one host. Repeated rows get equal verdicts.
    """
    rows = write_and_read(measure(docs, id_col=id_col, host_col=host_col, text_col=text_col).withColumn("row", F.monotonically_increasing_id()))
    found = _boilerplate(rows, "row", line_share, line_documents)
    removed = write_and_read(found.groupBy("row").agg(F.sum("words").alias("removed_words")))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    depleted = F.col("removed_words") > most_removed * F.col("n_words")
    return (
        rows.drop("lines", "line_words")
        .join(removed, "row", "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
        .select(id_col, *_COUNTS, base_failed.alias("base_failed"), (~base_failed & ~depleted).alias("kept"), "removed_words")
    )
