"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all
word shingles of a text. Two documents are linked when their fingerprints differ
in at most ``max_bits`` bits, and links join into components.

Links are found with an index over byte positions. Two fingerprints that differ
in at most d bits differ in at most d bytes, so at least 8 - d of their eight
positional bytes agree: that is the guaranteed minimum number of matches. A
posting list for a single byte value would hold 1/256 of the corpus and tallying
its pairs would grow with the square of the corpus, so the lists are intersected
in advance: every distinct fingerprint is filed once under each choice of 8 - d
positions together with their bytes. Two fingerprints meet in such a list exactly
if their tally reaches the minimum. Within a list only d bytes are free, so it
never holds more than 256 ** d fingerprints, whatever the size of the corpus,
and the bit distance is verified there by looking up each member's neighbours.

Work grows in proportion to the number of distinct fingerprints; copies of a text
share one fingerprint and are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.components import weakly_connected_components
from edgewise.operators.iterate import write_and_read

SHINGLE_WORDS = 3
MAX_BITS = 2
_HASH_SEED = 42


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()  # on bytes, both treat ASCII alone
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(run), _HASH_SEED) for run in runs], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``(id_col, fingerprint)`` for every row, the fingerprint as a signed 64-bit number.

    A text with fewer words than a shingle is hashed whole; one without words, or
    null, has fingerprint 0. Only A-Z are lower-cased; words are split at ASCII
    white space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], [id_col, "fingerprint"])

    picked = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    return picked.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, fingerprint long")


def _neighbours_in_list(members: np.ndarray, free: tuple[int, ...], max_bits: int) -> np.ndarray:
    """Join the members of one posting list: for each, the smallest member reachable by steps of ``max_bits`` bits.

    Only the bytes at the ``free`` positions differ, so a table over their values
    finds each neighbour by one look-up.
    """
    members = np.sort(members)
    bits = 8 * len(free)
    value = np.zeros(len(members), np.int64)
    for i, position in enumerate(free):
        value |= ((members.view(np.uint64) >> np.uint64(8 * position)) & np.uint64(255)).astype(np.int64) << (8 * i)
    flips = [sum(1 << b for b in some) for n in range(1, max_bits + 1) for some in combinations(range(bits), n)]
    label = np.full(1 << bits, len(members), np.int64)
    label[value] = np.arange(len(members))
    while True:
        best = label[value]
        for flip in flips:
            np.minimum(best, label[value ^ flip], out=best)
        if (best == label[value]).all():
            return np.stack([members, members[best]], axis=1)
        label[value] = best


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fingerprint`` values at most ``max_bits`` bits apart.

    Two values that close are always connected by links; a link never joins values
    that no chain of such pairs connects.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    choices = list(combinations(range(8), max_bits))
    masks = [~sum(255 << (8 * p) for p in free) & (2**64 - 1) for free in choices]
    entries = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m - 2**64 if m >> 63 else m)).alias("kept_bytes"))
        for i, m in enumerate(masks)
    ])
    index = prints.select("fingerprint", F.explode(entries).alias("entry")).select("entry.*", "fingerprint")
    lists = write_and_read(
        index.groupBy("choice", "kept_bytes")
        .agg(F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
        .where("n > 1")
    )
    pairs = lists.where("n = 2").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b")

    def join_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for choice, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                links = _neighbours_in_list(members.values.to_numpy(), choices[choice], max_bits)
                links = links[links[:, 0] != links[:, 1]]
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    longer = (
        index.join(lists.where("n > 2").select("choice", "kept_bytes"), ["choice", "kept_bytes"])
        .groupBy("choice", "kept_bytes")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("choice", "members")
        .mapInArrow(join_lists, "a long, b long")
    )
    return pairs.unionByName(longer).distinct()


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that links reach from the row, itself
    included; null only if no row of the component has an id. Repeated rows stay
    repeated, an empty table gives an empty result, and other columns are ignored.
    """
    marked = write_and_read(fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words))
    distinct = write_and_read(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    links = write_and_read(fingerprint_links(distinct, max_bits))
    groups = weakly_connected_components(distinct, links, node_col="fingerprint", src="a", dst="b", split_hubs=True)
    members = write_and_read(groups.withColumnRenamed("node_id", "fingerprint").join(distinct, "fingerprint"))
    smallest = members.groupBy("component_id").agg(F.min("first_id").alias("smallest"))
    labels = write_and_read(
        members.join(write_and_read(smallest), "component_id").select("fingerprint", F.col("smallest").alias("component_id"))
    )
    return marked.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the row with its smallest id stays.

    A row without an id stays, since nothing tells it from others.
    """
    groups = near_duplicates(docs, id_col=id_col, text_col=text_col, **settings)
    leaving = write_and_read(groups.where(F.col("component_id") != F.col(id_col)).select(id_col).distinct())
    return docs.join(leaving, id_col, "left_anti").select(docs.columns)
