"""Packing documents into token sequences of fixed length by linear grouping.

Documents are tokenized and cut into pieces no longer than a sequence. To fill few
sequences,

1. pieces longer than an eighth of a sequence are sorted by length and cut into groups
   of equally many, and each length is rounded up to the longest of its group;
2. with so few sizes left, a linear program over configurations (how many pieces of
   each group share a sequence) is solved by column generation;
3. each place of a configuration is given to an actual piece of its group;
4. the short pieces go, longest first, to the fullest sequence they still fit.

Decisions are made on the driver from counts per length and per free space, at most
one number per possible length however large the corpus is. Pieces find their places
by their rank in the sorted order, in parallel.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewise.llm.order import numbered_table
from edgewise.llm.tokens import Encoder
from edgewise.operators.iterate import discard, write_and_read

SEQUENCE_TOKENS = 2048
GROUPS = 64
_PIECES = ["piece", "start", "length", "ids", "ids_crc32"]
_BATCH_PIECES = 4096


def pieces(docs: DataFrame, ranks_file: str, *, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Token pieces ``(id_col, piece, start, length, ids, ids_crc32)`` of every text, each text ended by id 0.

    ``ids`` has two bytes for each token, or four with a vocabulary of over 65,536 ids, the
    lowest first; ``ids_crc32`` is the checksum of the form with four. Longer texts are cut into
    pieces of ``capacity`` tokens, the first one shorter where the length does not divide.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(ranks_file)

        def cut(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int, bytes, int]]:
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encode((text.as_py() or b"").decode(errors="replace")), encode.dtype.type(0))
                begin = 0
                for n, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    some = ids[begin:end]
                    yield i, n, begin, end - begin, some.tobytes(), zlib.crc32(some.astype("<u4").tobytes())
                    begin = end

        for batch in batches:
            found = cut(batch)
            while some := list(itertools.islice(found, _BATCH_PIECES)):
                row, *columns = zip(*some)
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
                arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *arrays], [id_col, *_PIECES])

    picked = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    kind = docs.schema[id_col].dataType.simpleString()
    return picked.mapInArrow(run, f"`{id_col}` {kind}, piece int, start long, length long, ids binary, ids_crc32 long")


def best_configurations(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations ``(pieces of each size, times used)`` that hold all pieces in nearly the fewest sequences."""
    sizes_, need = np.array(sizes), np.array(counts, float)
    k = len(sizes)
    columns = np.diag(capacity // sizes_).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    used = inverse @ need
    for _ in range(100 * k):  # every round's configurations hold all pieces; further rounds only save sequences
        worth = inverse.sum(axis=0)  # of one piece of each size, in sequences
        best = np.zeros(capacity + 1)
        took = np.zeros((capacity + 1, k), np.int16)
        for i in np.argsort(-sizes_):
            for _ in range(capacity // sizes_[i]):
                gain = best[: -sizes_[i]] + worth[i]
                better = np.flatnonzero(gain > best[sizes_[i] :] + 1e-12)
                if not len(better):
                    break
                new = took[better]
                new[:, i] += 1
                best[better + sizes_[i]], took[better + sizes_[i]] = gain[better], new
        if best[-1] <= 1 + 1e-7:
            break
        entering = took[-1].astype(float)
        change = inverse @ entering
        falls = change > 1e-9
        ratio = np.where(falls, used / np.where(falls, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        used = used - step * change
        used[out] = step
        columns[:, out] = entering
        inverse[out] /= change[out]
        others = np.arange(k) != out
        inverse[others] -= np.outer(change[others], inverse[out])
    plan = [(columns[:, j].astype(int), int(used[j] + 1e-6)) for j in range(k) if used[j] >= 1 - 1e-6]
    # Rounding down leaves a few pieces of each size: best fit, longest first.
    left = np.array(counts) - sum((c * n for c, n in plan), np.zeros(k, int))
    free: list[int] = []
    extra: list[np.ndarray] = []
    for i in np.argsort(-sizes_):
        for _ in range(max(0, left[i])):
            fits = [(room, j) for j, room in enumerate(free) if room >= sizes_[i]]
            if not fits:
                free.append(capacity)
                extra.append(np.zeros(k, int))
                fits = [(capacity, len(free) - 1)]
            j = min(fits)[1]
            free[j] -= int(sizes_[i])
            extra[j][i] += 1
    return plan + [(c, 1) for c in extra]


@dataclass
class Places:
    """Ranges of ranks and the sequence of each: rank r of range i goes to ``to[i] + (r - start[i]) // per[i]``."""

    start: np.ndarray
    per: np.ndarray
    to: np.ndarray

    @classmethod
    def of(cls, ranges: list[tuple[int, int, int]]) -> Places:
        return cls(*np.array(sorted(ranges) or [(0, 1, 0)], np.int64).T)

    def assign(self, rows: DataFrame, rank: str, name: str) -> DataFrame:
        places = rows.sparkSession.sparkContext.broadcast(self)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            p = places.value
            for batch in batches:
                ranks = batch.column(rank).to_numpy()
                i = np.searchsorted(p.start, ranks, "right") - 1
                yield batch.append_column(name, pa.array(p.to[i] + (ranks - p.start[i]) // p.per[i]))

        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        return rows.mapInArrow(run, f"{fields}, {name} long")


def place_long(lengths: list[tuple[int, int]], capacity: int, groups: int) -> tuple[Places, int]:
    """Places for pieces sorted by falling length, given the number of each length; and the number of sequences."""
    full = sum(n for length, n in lengths if length == capacity)
    total = sum(n for _, n in lengths)
    ranges = [(0, 1, 0)]
    if total == full:
        return Places.of(ranges), full
    size = np.array([length for length, _ in lengths])
    until = np.cumsum([n for _, n in lengths])
    cuts = np.unique(np.linspace(full, total, min(groups, total - full) + 1).astype(np.int64))
    longest = [int(size[np.searchsorted(until, c, "right")]) for c in cuts[:-1]]
    same: dict[int, list[int]] = {}
    for i, length in enumerate(longest):  # neighbouring groups of one size are one group
        same.setdefault(length, []).append(i)
    starts = [int(cuts[i[0]]) for i in same.values()]
    counts = [int(cuts[i[-1] + 1] - cuts[i[0]]) for i in same.values()]
    at, sequences = list(starts), full
    for configuration, times in best_configurations(list(same), counts, capacity):
        for g in np.flatnonzero(configuration):
            room = min(times * int(configuration[g]), starts[g] + counts[g] - at[g])
            if room > 0:
                ranges.append((at[g], int(configuration[g]), sequences))
                at[g] += room
        sequences += times
    return Places.of(ranges), sequences


def place_short(lengths: list[tuple[int, int]], free: list[tuple[int, int]], capacity: int) -> tuple[Places, int]:
    """Best-fit places for short pieces sorted by falling length among sequences sorted by rising free space.

    ``free`` has the number of sequences for each free space. A place is the rank of a
    sequence in that order; new sequences continue the ranks. Also returns how many ranks there are.
    """
    rooms: dict[int, list[tuple[int, int]]] = {}
    ranks = 0
    for room, n in free:
        rooms[room] = [(ranks, n)]
        ranks += n
    ranges, piece = [], 0
    for length, n in lengths:
        while n:
            room = min((r for r in rooms if r >= length), default=None)
            if room is None:
                new = max(1, n // (capacity // length))
                rooms[capacity], room = [(ranks, new)], capacity
                ranks += new
            first, several = rooms[room].pop()
            if not rooms[room]:
                del rooms[room]
            taken = min(n, several)
            ranges.append((piece, 1, first))
            if taken < several:
                rooms.setdefault(room, []).append((first + taken, several - taken))
            if room > length:
                rooms.setdefault(room - length, []).append((first, taken))
            piece, n = piece + taken, n - taken
    return Places.of(ranges), ranks


def _counts(rows: DataFrame, column: str, *order: Column) -> list[tuple[int, int]]:
    return [(r[0], r[1]) for r in rows.groupBy(column).count().orderBy(*order).collect()]


def pack(
    docs: DataFrame,
    *,
    ranks_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    groups: int = GROUPS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of all documents with their sequence: ``(id_col, piece, start, length, ids, ids_crc32, sequence_id, offset)``.

    The ``ids`` of a sequence's pieces, joined by rising ``offset``, are the training sequence;
    ``pieces`` tells their form.
    ``ranks_file`` is read by every executor; by default it is ``byte_bpe_50k.tiktoken``
    in the folder that the environment variable TOKENIZER_DIR names. A null or empty text
    is a piece of one token. Repeated rows are packed each. Places in a sequence are gapless.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # Stored first: sorting reads its input twice, once to find the ranges.
    tokens = pieces(docs, ranks_file, capacity=capacity, id_col=id_col, text_col=text_col)
    tokens = write_and_read(tokens.withColumn("_row", F.monotonically_increasing_id()))
    # The ids stay behind while places are sought; ``_row`` finds them again, also for repeated or null document ids.
    cut = numbered_table(tokens.drop("ids"), F.desc("length"), F.xxhash64(id_col, "piece"), F.col(id_col), F.col("piece"), name="rank")
    limit = capacity // 8
    lengths = _counts(cut, "length", F.desc("length"))
    long_lengths, short_lengths = ([x for x in lengths if (x[0] > limit) == is_long] for is_long in (True, False))
    n_long = sum(n for _, n in long_lengths)
    places, sequences = place_long(long_lengths, capacity, groups)
    placed = write_and_read(places.assign(cut.where(F.col("rank") < n_long), "rank", "sequence_id"))

    room = placed.groupBy("sequence_id").agg((F.lit(capacity) - F.sum("length")).alias("room")).where("room > 0")
    rooms = numbered_table(room, F.col("room"), F.col("sequence_id"), name="at")
    free = _counts(rooms, "room", F.asc("room"))
    n_rooms = sum(n for _, n in free)
    fits, _ = place_short(short_lengths, free, capacity)
    short = fits.assign(cut.where(F.col("rank") >= n_long).withColumn("order", F.col("rank") - n_long), "order", "at").drop("order")
    filled = short.join(rooms.select("at", "sequence_id"), "at", "left")
    # Ranks past the known sequences are new ones.
    filled = filled.withColumn("sequence_id", F.coalesce("sequence_id", F.col("at") - n_rooms + sequences)).drop("at")

    before = Window.partitionBy("sequence_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    everything = placed.unionByName(filled).withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    everything = write_and_read(everything.select("_row", "sequence_id", "offset"))
    discard(cut, placed, rooms)
    tokens = tokens.select("_row", id_col, *_PIECES)
    return everything.join(tokens, "_row").select(id_col, *_PIECES, "sequence_id", "offset")
