"""Benchmark items inside documents, found by size-partitioned MinHash containment search.

The MinHash similarity of a short item and a long document is tiny even if the document
holds all of the item. Items are therefore partitioned by size, and for each partition
every document is seen as overlapping windows one and a half times as long as its
longest item. A window that holds an item resembles it, so they agree in one of
``HASHES`` minimum hashes almost surely (over 99.8 % for a contained share of 0.8).
Each such candidate is verified by the exact share of the item's shingles that the
document holds.

Tasks only pass on minimum hashes that some item may have, so what is joined grows with
the number of matches, not with the corpus. The same scan notes which shingles of the
document occur in items; verification needs no second look at the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.sieve import Sieve
from edgewise.llm.text import LETTER_OR_DIGIT, LOWER, SpanHashes, Texts, lists, mix, slices, window_hashes
from edgewise.operators.iterate import write_and_read

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
HASHES = 24
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and the index of the first of each text. Case and punctuation do not count."""
    start, end, first = texts.spans(LETTER_OR_DIGIT[texts.data])
    hashes = window_hashes(SpanHashes(LOWER[texts.data])(start, end), SHINGLE_WORDS)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    whole = row[SHINGLE_WORDS - 1 :] == row[: len(hashes)]
    return hashes[whole], np.searchsorted(row[: len(hashes)][whole], np.arange(len(texts) + 1))


def _signature_key(least: np.ndarray, which: int, size_class: int) -> np.ndarray:
    return mix(least ^ np.uint64((size_class << 8 | which) + 1))


def _size_class(n: int) -> int:
    return n.bit_length()


def _item_rows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct shingles and signature of every item with at least one shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                shingles, first = _shingles(texts)
                for i in np.flatnonzero(np.diff(first)):
                    own = np.unique(shingles[first[i] : first[i + 1]])
                    keys = [_signature_key((own * f).min(keepdims=True), p, _size_class(len(own)))[0] for p, f in enumerate(_FACTORS)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(texts.first + i, 1), pa.array([own.view(np.int64)]), pa.array([np.array(keys, np.uint64).view(np.int64)]), pa.array([_size_class(len(own))], pa.int32())],
                        [id_col, "shingles", "keys", "size_class"],
                    )

    kind = items.schema[id_col].dataType.simpleString()
    picked = items.select(F.col(id_col), F.col(text_col).cast("binary"))
    found = picked.mapInArrow(run, f"`{id_col}` {kind}, shingles array<long>, keys array<long>, size_class int")
    return write_and_read(found.withColumn("item", F.monotonically_increasing_id()))


def _window_keys(shingles: np.ndarray, first: np.ndarray, size_classes: list[int], known: Sieve) -> tuple[np.ndarray, np.ndarray]:
    """Signature keys of all windows that an item may share, with the row of each; rows rise."""
    keys, rows = [], []
    counts = np.diff(first)
    grids = []
    for size_class in size_classes:
        block = max(1, (1 << size_class) // 2)  # items of the class have up to two blocks
        blocks = -(-counts // block)
        row = np.repeat(np.arange(len(counts)), blocks)
        at = first[:-1][row] + (np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * block
        grids.append((size_class, row, at))
    for which, factor in enumerate(_FACTORS):
        values = shingles * factor
        for size_class, row, at in grids:
            if not len(at):
                continue
            least = np.minimum.reduceat(values, at)
            window = least.copy()
            for ahead in (1, 2):
                same = row[ahead:] == row[:-ahead]
                window[:-ahead][same] = np.minimum(window[:-ahead][same], least[ahead:][same])
            key = _signature_key(window, which, size_class)
            hit = known(key)
            keys.append(key[hit])
            rows.append(row[hit])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, rows = np.concatenate(keys), np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return keys[order], rows[order]


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    least: float = LEAST_CONTAINED,
) -> DataFrame:
    """Documents and the items they hold: ``(id_col, item_id_col, containment)``.

    ``containment`` is the share of the item's distinct five-word shingles that the
    document holds anywhere, at least ``least``. Items of fewer than five words, null or
    empty texts match nothing. Repeated rows on either side are reported each.
    """
    item_rows = _item_rows(items, item_id_col, item_text_col)
    signatures = write_and_read(item_rows.select("item", F.explode("keys").alias("key")))
    wanted = write_and_read(item_rows.select("item", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")))
    size_classes = sorted(r[0] for r in item_rows.select("size_class").distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast((Sieve(signatures, "key"), Sieve(wanted, "shingle")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_keys, known_shingles = shared.value
        for batch in batches:
            for texts in slices(batch.column(1)):
                shingles, first = _shingles(texts)
                keys, rows = _window_keys(shingles, first, size_classes, known_keys)
                held = known_shingles(shingles)
                held_row = np.repeat(np.arange(len(texts)), np.diff(first))[held]
                out = pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), lists(keys.view(np.int64), rows, len(texts)), lists(shingles[held].view(np.int64), held_row, len(texts))],
                    [id_col, "keys", "shingles"],
                )
                yield out.filter(pa.array(np.bincount(rows, minlength=len(texts)) > 0))

    kind = docs.schema[id_col].dataType.simpleString()
    picked = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    scanned = picked.mapInArrow(run, f"`{id_col}` {kind}, keys array<long>, shingles array<long>")
    scanned = write_and_read(scanned.withColumn("row", F.monotonically_increasing_id()))
    candidates = write_and_read(scanned.select("row", F.explode("keys").alias("key")).join(signatures, "key").select("row", "item").distinct())
    held = scanned.select("row", F.explode(F.array_distinct("shingles")).alias("shingle"))
    counted = candidates.join(wanted, "item").join(held, ["row", "shingle"]).groupBy("row", "item").agg((F.count(F.lit(1)) / F.first("n")).alias("containment"))
    return (
        counted.where(F.col("containment") >= least)
        .join(scanned.select("row", F.col(id_col)), "row")
        .join(item_rows.select("item", F.col(item_id_col)), "item")
        .select(id_col, item_id_col, "containment")
    )
