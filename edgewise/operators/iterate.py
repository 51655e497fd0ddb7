"""Materialization for iterative algorithms.

Every round of a graph algorithm adds joins to the logical plan, so each
round's result is materialized to cut the lineage: a lost executor then
recomputes at most one round, and every round plans in constant time.

Most rounds use a reliable ``checkpoint()`` into the session's shared
checkpoint folder, the cheapest way to cut lineage. A checkpointed
DataFrame keeps the size estimate of the plan it came from, however, and
Spark multiplies the children's estimates at every join; in loops that join
a round's result with itself the estimate's number of digits doubles each
round until planning stalls. Every few rounds ``materialize`` therefore
writes the result as Parquet into the checkpoint folder instead and reads
it back, which resets the estimate to the real file size.

Parquet round folders are made by this module in this run. The folder's path
travels with the DataFrame that reads it, and ``discard`` removes the folder
once the next round no longer needs it.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame

from edgewise.sources.store import checkpoint_dir

_ROUND_FOLDER = "edgewise-rounds"
_RESET_EVERY = 4
_calls = itertools.count(1)
_STORED_AT = "_edgewise_stored_at"


def write_and_read(df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder under the checkpoint folder and return a scan of it."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{_ROUND_FOLDER}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    setattr(out, _STORED_AT, path)
    return out


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df``: a checkpoint, or every few calls a Parquet round trip."""
    checkpoint_dir(df.sparkSession)
    if next(_calls) % _RESET_EVERY == 0:
        return write_and_read(df)
    return df.checkpoint(eager=True)


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join that shuffles both sides.

    For tables that grow with the graph: a small size estimate would have them collected
    and broadcast, in loops once a round.
    """
    return df.hint("merge")


def discard(*frames: DataFrame | None) -> None:
    """Delete the Parquet folders behind DataFrames that this module wrote in this run."""
    for df in frames:
        if df is None:
            continue
        path = df.__dict__.pop(_STORED_AT, None)
        if path is None:
            continue
        spark = df.sparkSession
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hpath, True)


class RoundLimitExceeded(RuntimeError):
    """Raised when a fixed-point loop does not converge within its round limit."""
