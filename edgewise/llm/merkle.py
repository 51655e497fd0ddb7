"""Merkle manifest of a dataset: one digest for all rows, and short proofs for single rows.

Every row has a digest. The rows of a group (say, a source) are sorted by a key and every
``FAN_OUT`` successive digests are hashed together, level by level, until one is left. The
groups' digests, sorted by group, are hashed in the same way into the root.

The manifest is a graph addressed by content: a record leads from a digest to the digests
it was made of, ``LEVELS`` levels below. A record holds at most ``FAN_OUT ** LEVELS``
children, so a group of any size is built and read in parallel, in as many steps as its
depth divided by ``LEVELS``.

A proof is found by descending from the root: the digits of a row's rank choose one child
at each level, the others are collected, and the path is reversed at the end. Rows under
one record descend together, so the root is not asked for once per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.llm.order import numbered_table
from edgewise.operators.iterate import discard, write_and_read

FAN_OUT = 3
LEVELS = 4
_WIDTH = FAN_OUT**LEVELS
_RECORDS_AT_ONCE = 32
_PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_PROOF_TYPE = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values that cannot run into each other: byte count, colon and value, or ``-`` for null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text)), 256)


def _levels(children: list[str], n: int) -> list[list[str]]:
    """All levels from the children up to their common digest. ``n`` nodes lie on the children's level of the tree."""
    levels = [children]
    while len(levels) <= LEVELS and (n > _WIDTH or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + FAN_OUT]).encode()).hexdigest() for i in range(0, len(below), FAN_OUT)])
    return levels


def _path(levels: list[list[str]], rank: int) -> list[tuple[str, str]]:
    """The digests beside the way from the top to child ``rank``, as (those before, those after), lowest first."""
    path = []
    for height in reversed(range(len(levels) - 1)):
        at = rank // FAN_OUT**height
        first = at - at % FAN_OUT
        path.append(("".join(levels[height][first:at]), "".join(levels[height][at + 1 : first + FAN_OUT])))
    return path[::-1]


def _proofs(paths: list[list[tuple[str, str]]]) -> pa.Array:
    offsets = [0]
    for path in paths:
        offsets.append(offsets[-1] + len(path))
    sides = [pa.array([step[i] for path in paths for step in path], pa.string()) for i in (0, 1)]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(sides, ["before", "after"]))


def _grow(nodes: DataFrame, most: int) -> tuple[DataFrame, list[DataFrame]]:
    """Build trees over ``(tree, at, digest, n)``, where ``n`` nodes, at most ``most``, form a tree.

    Returns the top of each tree, ``(tree, digest, height)``, and the records of each height.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [_levels(c, n)[-1][0] for c, n in zip(batch.column("children").to_pylist(), batch.column("n").to_pylist())]
            yield batch.append_column("digest", pa.array(tops, pa.string()))

    tops, records = [], []
    while True:
        runs = nodes.groupBy("tree", F.expr(f"at div {_WIDTH}").alias("at"), "n").agg(F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("s"))
        runs = runs.select("tree", "at", "n", F.col("s.digest").alias("children"))
        made = write_and_read(runs.mapInArrow(run, "tree long, at long, n long, children array<string>, digest string"))
        tops.append(made.where(F.col("n") <= _WIDTH).select("tree", "digest", F.lit(len(records)).alias("height")))
        records.append(made.select("digest", "n", "children").dropDuplicates(["digest"]))
        if most <= _WIDTH:
            break
        most = -(-most // _WIDTH)
        nodes = made.where(F.col("n") > _WIDTH).select("tree", "at", "digest", F.expr(f"(n + {_WIDTH - 1}) div {_WIDTH}").alias("n"))
    everything = tops[0]
    for more in tops[1:]:
        everything = everything.unionByName(more)
    return everything, records


def _descend(tops: DataFrame, records: list[DataFrame]) -> DataFrame:
    """Lowest records of all trees with the proof of each: ``(tree, at, top, proof, n, children)``.

    ``tops`` has ``(tree, digest, height, proof)``, the proof being that of the top itself.
    """
    reached = None
    for height in reversed(range(len(records))):
        here = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("at"), F.col("digest").alias("top"), "digest", "proof")
        here = here if reached is None else here.unionByName(reached)
        found = here.join(records[height], "digest").select("tree", "at", "top", "proof", "n", "children")
        if height:
            reached = _children(found)
    return found


def _children(found: DataFrame) -> DataFrame:
    """One row per child of the given records, with the child's own proof."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, _RECORDS_AT_ONCE) for i in range(0, len(batch), _RECORDS_AT_ONCE)):
                rows = some.to_pylist()
                trees = [r["tree"] for r in rows for _ in r["children"]]
                at = [r["at"] * _WIDTH + i for r in rows for i in range(len(r["children"]))]
                paths = []
                for r in rows:
                    levels, above = _levels(r["children"], r["n"]), [(s["before"], s["after"]) for s in r["proof"]]
                    paths += [_path(levels, i) + above for i in range(len(r["children"]))]
                columns = [pa.array(trees, pa.int64()), pa.array(at, pa.int64()), pa.array([r["top"] for r in rows for _ in r["children"]], pa.string())]
                digests = pa.array([c for r in rows for c in r["children"]], pa.string())
                yield pa.RecordBatch.from_arrays([*columns, digests, _proofs(paths)], ["tree", "at", "top", "digest", "proof"])

    return found.mapInArrow(run, f"tree long, at long, top string, digest string, proof {_PROOF_TYPE}")


@dataclass(frozen=True)
class Manifest:
    """``root`` is null for a table without rows. ``leaves`` has ``(tree, at, row)``: a row's group by number, its rank there, and its columns."""

    root: str | None
    leaves: DataFrame
    groups: tuple[DataFrame, list[DataFrame]]
    trees: tuple[DataFrame, list[DataFrame]]


def build(rows: DataFrame, *, digest: str, key: str, group: str) -> Manifest:
    """Build the manifest of ``rows``, whose column ``digest`` has the digest of each.

    Rows of a group are sorted by ``key``, those with a null key first and those with equal
    keys by digest; groups are sorted by their UTF-8 bytes, the null group first.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # keeps the order, null first
    # Stored first: sorting reads its input twice, once to find the ranges.
    plain = write_and_read(rows.select(F.struct("*").alias("row"), named.alias("group")))
    sorted_rows = numbered_table(plain, F.col("group"), F.col(f"row.`{key}`"), F.col(f"row.`{digest}`"))
    groups = write_and_read(sorted_rows.groupBy("group").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("n")))
    leaves = sorted_rows.join(groups, "group").select("tree", (F.col("position") - F.col("tree")).alias("at"), "n", "row")
    leaves = write_and_read(leaves)
    discard(plain, sorted_rows)
    most, n_groups = groups.agg(F.max("n"), F.count(F.lit(1))).first()
    if not n_groups:
        return Manifest(None, leaves, (leaves, []), (leaves, []))
    tops, records = _grow(leaves.select("tree", "at", F.col(f"row.`{digest}`").alias("digest"), "n"), most)
    ordered = numbered_table(tops, F.col("tree"), name="at").withColumnRenamed("tree", "group")
    upper = _grow(ordered.select(F.lit(0).cast("long").alias("tree"), "at", "digest", F.lit(n_groups).cast("long").alias("n")), n_groups)
    return Manifest(upper[0].first()["digest"], leaves, upper, (ordered, records))


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The columns of each requested row with ``top``, the digest of its group, and ``proof``.

    ``requests`` are rows of ``manifest.leaves``, by default all. ``proof`` has a step for each level
    from the row to the root: the joined digests ``before`` and ``after`` its own place.
    """
    requests = manifest.leaves if requests is None else requests
    payload = requests.schema["row"].dataType
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in payload), "top string", f"proof {_PROOF_TYPE}"])
    if manifest.root is None:
        return requests.select("row.*", F.lit(None).cast("string").alias("top"), F.lit(None).cast(_PROOF_TYPE).alias("proof"))
    tops, records = manifest.groups
    start = tops.withColumn("proof", F.array().cast(_PROOF_TYPE))
    groups = _children(_descend(start, records)).select("at", "proof")
    ordered, tree_records = manifest.trees
    below = ordered.join(groups, "at").select(F.col("group").alias("tree"), "digest", "height", "proof")
    found = _descend(below, tree_records)
    wanted = requests.groupBy("tree", F.expr(f"at div {_WIDTH}").alias("at")).agg(F.collect_list(F.struct("at", "row")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, _RECORDS_AT_ONCE) for i in range(0, len(batch), _RECORDS_AT_ONCE)):
                asked = some.column("wanted").flatten()
                ranks = iter(asked.field("at").to_pylist())
                paths, tops = [], []
                for r, several in zip(some.select(["top", "proof", "n", "children"]).to_pylist(), some.column("wanted").value_lengths().to_pylist()):
                    levels, above = _levels(r["children"], r["n"]), [(s["before"], s["after"]) for s in r["proof"]]
                    paths += [_path(levels, next(ranks) % _WIDTH) + above for _ in range(several)]
                    tops += [r["top"]] * several
                columns = [*asked.field("row").flatten(), pa.array(tops, pa.string()), _proofs(paths)]
                yield pa.RecordBatch.from_arrays(columns, [*payload.names, "top", "proof"])

    return found.join(wanted, ["tree", "at"]).mapInArrow(run, schema)


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda h, step: F.sha2(F.concat(step["before"], h, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof in their order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
