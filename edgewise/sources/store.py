"""Versioned table storage on plain Parquet.

Plain Parquet has no MERGE, no row-level DELETE, and cannot overwrite a table
that the same plan is reading. Stored tables are therefore immutable
versions: every write goes to a fresh directory, and a version becomes
current only when a row naming it is appended to a small commit log after
the data write has finished. Readers always resolve the newest committed
version, so a table is never seen half written, a failed or interrupted
write leaves the previous version current, and rerunning a step simply
commits an equal version.

The store lives in a shared folder: ``edgewise.store.dir`` when set,
otherwise a folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "table STRING, version BIGINT, path STRING, committed_at TIMESTAMP, note STRING"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder the session names.

    ``spark.checkpoint.dir`` is read from the session; when the SparkContext
    has no checkpoint directory yet, it is set from that value.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder"
            )
        # A single-machine session has no shared storage to name; use a fresh folder.
        configured = tempfile.mkdtemp(prefix="edgewise-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get("edgewise.store.dir", None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/edgewise-store"


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")
        self.commit_log = f"{self.root}/_commits"

    @classmethod
    def of_source(cls, spark: SparkSession, source_dir: str) -> TableStore:
        """The default store for tables loaded from one source folder.

        Every source has a folder of its own, so loads of two sources never mix.
        """
        key = hashlib.md5(source_dir.rstrip("/").encode()).hexdigest()[:16]
        return cls(spark, f"{store_root(spark)}/source-{key}")

    # -- commit log -------------------------------------------------------
    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.commit_log)
        except Exception as exc:  # no commit has been written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _latest(self, name: str):
        log = self._log()
        if log is None:
            return None
        rows = (
            log.where(F.col("table") == name)
            .orderBy(F.col("version").desc(), F.col("committed_at").desc(), F.col("path").desc_nulls_first())
            .limit(1)
            .collect()
        )
        return rows[0] if rows else None

    def _append_log(self, name: str, version: int, path: str | None, note: str | None) -> None:
        self._append_rows([(name, version, path, note)])

    def _append_rows(self, rows: list[tuple[str, int, str | None, str | None]]) -> None:
        now = _dt.datetime.now(_dt.timezone.utc)
        (
            self.spark.createDataFrame([(name, version, path, now, note) for name, version, path, note in rows], _COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .parquet(self.commit_log)
        )

    # -- tables -----------------------------------------------------------
    def write(self, name: str, df: DataFrame, note: str | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and make it current."""
        latest = self._latest(name)
        version = (latest["version"] + 1) if latest else 1
        path = f"{self.root}/{name}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self._append_log(name, version, path, note)
        return self.spark.read.parquet(path)

    def write_parts(self, name: str, df: DataFrame, part: str, parts: list[int], *, retired: list[int] = (), note: str | None = None) -> None:
        """Replace parts of a table, all in one commit; other parts keep their files.

        ``part`` is the column with a row's part, and ``parts`` lists those that ``df`` holds. Parts in
        ``retired`` lose their rows. ``part_names`` and ``read_all`` find the parts again, ``note`` the note.
        """
        latest = self._latest(name)
        version = (latest["version"] + 1) if latest else 1
        path = f"{self.root}/{name}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        if parts:
            df.repartition(len(parts), part).write.partitionBy(part).parquet(path)
        rows = [(f"{name}/{i}", version, f"{path}/{part}={i}" if i in parts else None, None) for i in {*parts, *retired}]
        self._append_rows([*rows, (name, version, None, note)])

    def read(self, name: str) -> DataFrame | None:
        latest = self._latest(name)
        if latest is None or latest["path"] is None:
            return None
        return self.spark.read.parquet(latest["path"])

    def note(self, name: str) -> str | None:
        """The note stored with the current version (used as a progress marker)."""
        latest = self._latest(name)
        return None if latest is None else latest["note"]

    def read_all(self, prefix: str, names: list[str] | None = None) -> DataFrame | None:
        """Union of the current versions of every table named ``prefix/...``, or of those in ``names``.

        Lets an incremental job keep one small table per batch (written once,
        never rewritten) and combine them when reading.
        """
        log = self._log()
        if log is None:
            return None
        rows = (
            log.where(F.col("table").startswith(prefix.rstrip("/") + "/") if names is None else F.col("table").isin(names))
            .groupBy("table")
            .agg(F.max_by("path", F.struct("version", "committed_at")).alias("path"))
            .where(F.col("path").isNotNull())
            .collect()
        )
        paths = sorted(r["path"] for r in rows)
        return self.spark.read.parquet(*paths) if paths else None

    def notes(self, prefix: str) -> dict[str, str | None]:
        """Notes of all current tables named ``prefix/...``, one for each batch of an incremental job."""
        log = self._log()
        if log is None:
            return {}
        last = F.max_by(F.struct("path", "note"), F.struct("version", "committed_at")).alias("last")
        rows = log.where(F.col("table").startswith(prefix.rstrip("/") + "/")).groupBy("table").agg(last)
        return {r["table"]: r["last"]["note"] for r in rows.where("last.path IS NOT NULL").collect()}

    def exists(self, name: str) -> bool:
        latest = self._latest(name)
        return latest is not None and latest["path"] is not None

    def drop(self, name: str) -> None:
        """Retire a table: later reads find nothing. Old files are left in place."""
        latest = self._latest(name)
        if latest is not None and latest["path"] is not None:
            self._append_log(name, latest["version"] + 1, None, "dropped")
