"""Top-k cosine neighbours of node vectors.

Both methods first fold nodes with equal vectors into one class. Only a
class's ``k + 1`` smallest ids can ever appear in anyone's top k (any other
member is outranked by those, at equal similarity, on id), so a class of a
million identical vectors costs as much as one of six. Each class is then
ranked against those representatives, and every member takes its class's
list minus itself.

Classes are found again over an index of pivots. About the square root of their number serve
as pivots; every class belongs to the cell of its nearest pivot, and large cells are cut into
rings by the angle to the pivot. Each class first meets its own ring, which gives an upper
bound for the angle of its k-th neighbour. Angles obey the triangle inequality, so a cell is
skipped when the angle of the class to its pivot exceeds the cell's width by more than that bound,
or when the border of the cell is farther away. The result is the same as that of comparing all pairs.

In many dimensions most cells stay in reach of most classes. A class is therefore not sent to every
cell: cells are gathered into a few large shares, a class goes once to each share with the list of its
cells there, and matrix products compare them. What is shuffled grows with the number of shares.

With a ``reach`` under 1 that share of the bound is used, which skips more cells and can miss
neighbours in them. A missed neighbour is never nearer than ``reach`` times the bound, however
many nodes there are, and the scores returned are exact.

Similarity is the cosine rounded to ``digits`` decimals, 0 when either
vector is all zeros; ties go to the smaller ``node2``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.operators.components import weakly_connected_components
from edgewise.operators.iterate import discard, write_and_read

_PAIR_SCHEMA = "class_id long, node2 long, similarity double"
_IN_RING = "class_id long, vec array<double>, cell int, ring long"
_TO_SHARE = "class_id long, vec array<double>, least double, share int, cells binary"
#: Pivots are sent to every task; with more classes the cells grow instead.
_MOST_PIVOTS = 2048
_ROWS_AT_ONCE = 1024
#: Nearest pivots whose borders with a cell are looked at before the cell is searched.
_BORDERS = 8
#: Nodes in a share of cells, and classes that meet it in one task.
_SHARE_NODES = 131_072
_SHARE_CLASSES = 65_536
#: Screening by single precision errs by less than this.
_SLACK = 1e-5
_MOST_CANDIDATES = 2_000_000


def _classes(vectors: DataFrame, k: int, digits: int = 9):
    """(members, classes, reps): node -> class, class vector, and k+1 smallest ids per class.

    Rounded vectors only tell which nodes are equal; scores use the vector as given.
    """
    keyed = vectors.select(
        F.col("node_id").cast("long").alias("node_id"),
        F.col("embedding").alias("vec"),
        F.transform("embedding", lambda x: F.round(x, digits) + F.lit(0.0)).alias("key"),
    )
    keys = keyed.groupBy("key").agg(F.min("node_id").alias("class_id"), F.min_by("vec", "node_id").alias("vec"))
    members = keyed.select("node_id", "key").join(keys, "key").select("node_id", "class_id")
    classes = keys.select("class_id", "vec")
    w = Window.partitionBy("class_id").orderBy("node_id")
    reps = (
        members.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= k + 1)
        .drop("rn")
        .join(classes, "class_id")
    )
    return members, classes, reps


def _top_per_class(pairs: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("class_id").orderBy(F.col("similarity").desc(), F.col("node2").asc())
    return pairs.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k + 1).drop("rn")


def _expand(members: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("node1").orderBy(F.col("similarity").desc(), F.col("node2").asc())
    return (
        members.withColumnRenamed("node_id", "node1")
        .join(lists, "class_id")
        .where(F.col("node1") != F.col("node2"))
        .withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= k)
        .select("node1", "node2", "similarity")
    )


def _unit(m: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    out = np.zeros_like(m)
    nz = norms[:, 0] > 0
    out[nz] = m[nz] / norms[nz]
    return out


def _first_of_each(row: np.ndarray, score: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Positions of the ``keep`` best of every row, by falling score and then by id."""
    order = np.lexsort((ids, -score, row))
    rank = np.arange(len(row)) - np.searchsorted(row[order], row[order])
    return order[rank < keep]


def _nearest(k: int, digits: int):
    """The ``k + 1`` nearest nodes of each class among those it is compared with.

    Classes may come with the score of their ``k + 1``-th node so far (``least``) and with the cells
    to look at (``cells``, one bit each, for the nodes' ``place``).
    """
    keep = k + 1

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"class_id": [], "node2": [], "similarity": []})
        if "place" in right:
            right = right.sort_values("place")
            wanted = np.unpackbits(np.frombuffer(b"".join(left["cells"]), np.uint8).reshape(len(left), -1), axis=1)
            places, starts = np.unique(right["place"].to_numpy(), return_index=True)
            blocks = [(np.flatnonzero(wanted[:, p]), i, j) for p, i, j in zip(places, starts, [*starts[1:], len(right)])]
            least = left["least"].fillna(-2).to_numpy(np.float32, copy=True)
        else:
            blocks, least = [(np.arange(len(left)), 0, len(right))], np.full(len(left), -2, np.float32)
        q, r = (_unit(np.vstack(side["vec"].to_numpy()).astype(float)) for side in (left, right))
        rough_q, rough_r, ids = q.astype(np.float32), r.astype(np.float32), right["node_id"].to_numpy()
        best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        new, waiting = [], 0

        def settled():
            row, other = (np.concatenate(x) for x in zip(*new)) if new else best[:2]
            score = np.concatenate([np.round(np.einsum("ij,ij->i", q[row[i : i + 65536]], r[other[i : i + 65536]]), digits) for i in range(0, len(row), 65536)] or [best[2]])
            row, other, score = (np.concatenate(x) for x in zip(best, (row, other, score))) if new else best
            first = _first_of_each(row, score, ids[other], keep)
            row, other, score = row[first], other[first], score[first]
            full = np.flatnonzero(np.bincount(row, minlength=len(q)) == keep)
            least[full] = np.maximum(least[full], score[np.searchsorted(row, full, "right") - 1])
            return row, other, score

        for rows, start, end in blocks:
            for some in (rows[i : i + _ROWS_AT_ONCE] for i in range(0, len(rows), _ROWS_AT_ONCE)):
                for at in range(start, end, _ROWS_AT_ONCE):
                    rough = rough_q[some] @ rough_r[at : min(at + _ROWS_AT_ONCE, end)].T
                    unknown = np.flatnonzero(least[some] < -1)
                    if len(unknown) and rough.shape[1] >= keep:
                        least[some[unknown]] = np.partition(rough[unknown], -keep, axis=1)[:, -keep]
                    row, other = np.divmod(np.flatnonzero(rough >= least[some][:, None] - np.float32(_SLACK)), rough.shape[1])
                    new.append((some[row], other + at))
                    waiting += len(row)
                    if waiting > _MOST_CANDIDATES:
                        best, new, waiting = settled(), [], 0
        row, other, score = settled()
        return pd.DataFrame({"class_id": left["class_id"].to_numpy()[row], "node2": ids[other], "similarity": score})

    return run


class _Cells:
    """Pivots, and the number of rings and the widest angle of each one's cell."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots
        self.rings, self.widest, self.sizes = np.zeros(len(pivots), np.int64), np.zeros(len(pivots)), np.zeros(len(pivots), np.int64)
        self.apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))

    @classmethod
    def of(cls, classes: DataFrame, k: int, block_rows: int) -> tuple[_Cells, DataFrame]:
        """Cells of the given classes, and ``(class_id, vec, cell, angle)``, the place of each class."""
        wanted = min(_MOST_PIVOTS, max(k + 2, math.isqrt(classes.count())))
        some = classes.orderBy(F.xxhash64("class_id"), "class_id").limit(wanted).collect()
        pivots = _unit(np.array([r["vec"] for r in some], float))
        # Cells that lie in one direction stand together, and so get into one share.
        cells = cls(pivots[np.argsort((pivots @ pivots[: math.isqrt(len(pivots))].T).argmax(axis=1), kind="stable")])
        placed = write_and_read(classes.mapInArrow(cells._place, "class_id long, vec array<double>, cell int, angle double"))
        for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("angle").alias("widest")).collect():
            cells.rings[r["cell"]], cells.widest[r["cell"]], cells.sizes[r["cell"]] = -(-r["n"] // block_rows), r["widest"], r["n"]
        return cells, placed

    def _angles(self, vec: pa.Array) -> np.ndarray:
        return np.arccos(np.clip(_unit(vec.flatten().to_numpy().reshape(len(vec), -1)) @ self.pivots.T, -1, 1))

    def _place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, _ROWS_AT_ONCE) for i in range(0, len(whole), _ROWS_AT_ONCE)):
                angles = self._angles(batch.column("vec"))
                cell = angles.argmin(axis=1)
                yield batch.append_column("cell", pa.array(cell, pa.int32())).append_column("angle", pa.array(angles[np.arange(len(cell)), cell]))

    def ring(self, cell: np.ndarray, angle: np.ndarray) -> np.ndarray:
        width = np.where(self.widest[cell] > 0, self.widest[cell], 1)
        return np.clip((angle / width * self.rings[cell]).astype(np.int64), 0, np.maximum(self.rings[cell] - 1, 0))

    def with_rings(self, placed: DataFrame) -> DataFrame:
        """``(class_id, vec, cell, ring)``: the ring that holds each class."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rings = self.ring(batch.column("cell").to_numpy(), batch.column("angle").to_numpy())
                yield batch.select(["class_id", "vec", "cell"]).append_column("ring", pa.array(rings, pa.int64()))

        return placed.mapInArrow(run, _IN_RING)

    def _reached(self, bounded: Iterator[pa.RecordBatch], k: int, reach: float) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Classes with their angles to the pivots, their bounds, and which cells can hold a neighbour no farther than that."""
        for whole in bounded:
            for batch in (whole.slice(i, _ROWS_AT_ONCE) for i in range(0, len(whole), _ROWS_AT_ONCE)):
                angles = self._angles(batch.column("vec"))
                # As many pivots lie within this angle as are needed, besides the class itself.
                bound = np.partition(angles, k, axis=1)[:, k] if angles.shape[1] > k else np.full(len(batch), np.pi)
                bound = np.fmin(bound, batch.column("bound").to_numpy(zero_copy_only=False).astype(float))[:, None] * reach + 1e-6
                near = (angles - bound <= self.widest) & (self.rings > 0)
                # A cell lies wholly on its pivot's side of the plane halfway to any other pivot.
                cosines, sine = np.cos(angles), np.sin(np.minimum(bound, np.pi / 2))
                borders = min(_BORDERS, angles.shape[1])
                for other in np.argpartition(angles, borders - 1, axis=1)[:, :borders].T:
                    near &= cosines[np.arange(len(other)), other][:, None] - cosines <= self.apart[other] * sine + 1e-9
                yield batch, angles, bound, near

    def within(self, bounded: DataFrame, k: int, reach: float) -> DataFrame:
        """``(class_id, vec, cell, ring)``: the rings that can hold a neighbour no farther than ``bound``, null for unknown."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, angles, bound, near in self._reached(batches, k, reach):
                row, cell = np.nonzero(near)
                first = self.ring(cell, np.maximum(angles - bound, 0)[row, cell])
                several = self.ring(cell, (angles + bound)[row, cell]) - first + 1
                again = np.repeat(np.arange(len(row)), several)
                rings = first[again] + np.arange(len(again)) - np.repeat(np.cumsum(several) - several, several)
                taken = batch.select(["class_id", "vec"]).take(pa.array(row[again]))
                yield taken.append_column("cell", pa.array(cell[again], pa.int32())).append_column("ring", pa.array(rings, pa.int64()))

        return bounded.mapInArrow(run, _IN_RING)

    def shares(self) -> list[tuple[int, int, int, int]]:
        """``(cell, share, place, parts)``: the share of each cell and its place there. A cell too large for one fills the next ``parts`` shares."""
        out, share, place, held = [], 0, 0, 0
        for cell, n in enumerate(self.sizes.tolist()):
            if place and held + n > _SHARE_NODES:
                share, place, held = share + 1, 0, 0
            parts = max(1, -(-n // _SHARE_NODES))
            out.append((cell, share, place, parts))
            share, place, held = (share, place + 1, held + n) if parts == 1 else (share + parts, 0, 0)
        return out

    def toward(self, bounded: DataFrame, k: int, reach: float) -> DataFrame:
        """``(class_id, vec, least, share, cells)``: the shares that can hold a neighbour no farther than ``bound``, and the cells there as bits."""
        of_share: dict[int, list[int]] = {}
        for cell, share, _, parts in self.shares():
            for part in range(parts):
                of_share.setdefault(share + part, []).append(cell)
        width = max(map(len, of_share.values()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, _, _, near in self._reached(batches, k, reach):
                for share, cells in of_share.items():
                    wanted = np.zeros((len(batch), width), bool)
                    wanted[:, : len(cells)] = near[:, cells]
                    rows = np.flatnonzero(wanted.any(axis=1))
                    if len(rows):
                        bits = [b.tobytes() for b in np.packbits(wanted[rows], axis=1)]
                        taken = batch.select(["class_id", "vec", "least"]).take(pa.array(rows))
                        yield taken.append_column("share", pa.array(np.full(len(rows), share), pa.int32())).append_column("cells", pa.array(bits, pa.binary()))

        return bounded.mapInArrow(run, _TO_SHARE)


def _meet_in_shares(cells: _Cells, bounded: DataFrame, nodes: DataFrame, k: int, digits: int, reach: float) -> DataFrame:
    """The nearest nodes of each class in every share that it can have neighbours in, no farther than those it has."""
    spark, classes = nodes.sparkSession, int(cells.sizes.sum())
    places = cells.shares()
    shares = places[-1][1] + places[-1][3]
    # Enough groups to keep all cores busy, unless they would be tiny.
    lefts = max(-(-classes // _SHARE_CLASSES), min(-(-classes // _ROWS_AT_ONCE), -(-3 * spark.sparkContext.defaultParallelism // shares)))
    placed = F.broadcast(spark.createDataFrame(places, "cell int, share int, place int, parts int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(lefts - 1))).alias("l")
    rights = nodes.join(placed, "cell").select(
        "node_id", "vec", "place", (F.col("share") + F.pmod(F.xxhash64("node_id"), F.col("parts"))).cast("int").alias("share"), every
    )
    asking = cells.toward(bounded, k, reach).withColumn("l", F.pmod(F.xxhash64("class_id"), F.lit(lefts)).cast("int"))
    # Few bytes take long to compare, so the number of tasks follows the groups and not the size.
    group = (2 * lefts * shares, "share", "l")
    return asking.repartition(*group).groupBy("share", "l").cogroup(rights.repartition(*group).groupBy("share", "l")).applyInPandas(_nearest(k, digits), _PAIR_SCHEMA)


def _meet(left: DataFrame, right: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], block_rows: int) -> DataFrame:
    """What ``compare`` returns for the classes of ``left`` and the nodes of ``right`` in every ring. Large rings meet in blocks."""
    ring = ["cell", "ring"]
    sizes = left.groupBy(*ring).agg(F.ceil(F.count(F.lit(1)) / F.lit(4 * block_rows)).alias("lefts"))
    sizes = sizes.join(right.groupBy(*ring).agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).alias("rights")), ring)
    sizes = write_and_read(sizes)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    lefts = left.join(sizes, ring).select("class_id", "vec", *ring, F.pmod(F.xxhash64("class_id"), F.col("lefts")).alias("l"), every("rights").alias("r"))
    rights = right.join(sizes, ring).select("node_id", "vec", *ring, every("lefts").alias("l"), F.pmod(F.xxhash64("node_id"), F.col("rights")).alias("r"))
    return lefts.groupBy(*ring, "l", "r").cogroup(rights.groupBy(*ring, "l", "r")).applyInPandas(compare, _PAIR_SCHEMA)


def _best_of(pairs: DataFrame) -> DataFrame:
    """Pairs once each; met twice, they can differ in the last bit of their score."""
    return pairs.groupBy("class_id", "node2").agg(F.max("similarity").alias("similarity"))


def _lists(classes: DataFrame, reps: DataFrame, k: int, digits: int, block_rows: int, reach: float) -> DataFrame:
    zero = F.forall("vec", lambda x: x == 0)
    # A vector of zeros scores 0 with all others, whose smallest ids then count.
    all_ids, zero_ids = ([r["node_id"] for r in nodes.orderBy("node_id").limit(k + 1).collect()] for nodes in (reps, reps.where(zero)))
    listed = lambda rows, ids: rows.select("class_id", F.explode(F.lit(ids).cast("array<long>")).alias("node2"), F.lit(0.0).alias("similarity"))
    lists = listed(classes.where(zero), all_ids).unionByName(listed(classes.where(~zero), zero_ids))
    classes = classes.where(~zero)
    if classes.isEmpty():
        return lists
    cells, placed = _Cells.of(classes, k, block_rows)
    home = write_and_read(cells.with_rings(placed))
    nodes = write_and_read(reps.select("class_id", "node_id").join(home, "class_id"))
    own = write_and_read(_top_per_class(_meet(home, nodes, _nearest(k, digits), block_rows), k))
    # Similarities are compared rounded, so equal ones may lie a little beyond.
    bounds = own.groupBy("class_id").agg(F.when(F.count(F.lit(1)) > k, F.min("similarity")).alias("least"))
    bound = F.acos(F.greatest(F.col("least") - 2 * 10**-digits, F.lit(-1.0))).alias("bound")
    bounded = home.join(bounds, "class_id", "left").select("class_id", "vec", "least", bound)
    met = _meet_in_shares(cells, bounded, nodes, k, digits, reach)
    found = write_and_read(_top_per_class(_best_of(met.unionByName(own)).unionByName(lists), k))
    discard(placed, own, home, nodes)
    return found


def _block_links(digits: int):
    """Links that join what is alike in a block: each class or node to the smallest id it is joined with there."""

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"class_id": [], "node2": [], "similarity": []})
        alike = np.round(_unit(np.vstack(left["vec"].to_numpy()).astype(float)) @ _unit(np.vstack(right["vec"].to_numpy()).astype(float)).T, digits) >= 1
        ids, others = left["class_id"].to_numpy(), right["node_id"].to_numpy()
        last = np.iinfo(np.int64).max
        group, reached = ids.copy(), np.full(len(others), last)
        while True:
            reached = np.minimum(reached, np.where(alike, group[:, None], last).min(axis=0))
            new = np.minimum(group, np.where(alike, reached[None, :], last).min(axis=1))
            if (new == group).all():
                break
            group = new
        met = alike.any(axis=0)
        return pd.DataFrame({"class_id": np.append(ids, others[met]), "node2": np.append(group, reached[met]), "similarity": 1.0})

    return run


def alike_groups(vectors: DataFrame, *, digits: int = 6, block_rows: int = 1024) -> DataFrame:
    """``(node_id, group_id)``: nodes joined by pairs whose cosine, rounded, is 1, directly or through others.

    ``group_id`` is the smallest id of the group. Nodes like no other one and vectors of zeros have no row.
    Equal vectors count as one, and blocks pass on one link per vector, so a large group needs no list of its pairs.
    """
    nonzero = vectors.where(F.exists("embedding", lambda x: x != 0))
    members, classes, _ = _classes(nonzero, 0)
    members, classes = write_and_read(members), write_and_read(classes)
    if classes.isEmpty():
        return members.select("node_id", F.col("class_id").alias("group_id"))
    cells, placed = _Cells.of(classes, 0, block_rows)
    home = write_and_read(cells.with_rings(placed))
    limit = math.acos(1 - 10**-digits)
    near = write_and_read(cells.within(classes.withColumn("bound", F.lit(limit)), len(cells.pivots), 1.0))
    links = write_and_read(_meet(near, home.withColumnRenamed("class_id", "node_id"), _block_links(digits), block_rows).where("class_id != node2"))
    parts = weakly_connected_components(classes, links, node_col="class_id", src="class_id", dst="node2", split_hubs=True)
    parts = write_and_read(parts.select(F.col("node_id").alias("class_id"), F.col("component_id").alias("group_id")))
    grouped = write_and_read(members.join(parts, "class_id").select("node_id", "group_id"))
    several = grouped.groupBy("group_id").count().where("count > 1").select("group_id")
    discard(placed, home, near, links)
    return grouped.join(several, "group_id", "left_semi").select("node_id", "group_id")


def knn(
    vectors: DataFrame, *, k: int = 5, digits: int = 6, block_rows: int = 1024, reach: float = 1.0
) -> DataFrame:
    """For each node, its ``k`` most cosine-similar other nodes.

    ``vectors``: (node_id, embedding ARRAY<DOUBLE>). Returns
    (node1, node2, similarity); the relation is not symmetric. Exact unless ``reach`` is under 1.
    """
    members, classes, reps = (write_and_read(df) for df in _classes(vectors, k))
    return _expand(members, _lists(classes, reps, k, digits, block_rows, reach), k)
