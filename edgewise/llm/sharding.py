"""Shards that each hold the corpus's mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. A row's rank
divided by the size of its source says how far through the source it lies; sorted
by that fraction, every stretch of the corpus holds all sources in proportion, and
cutting it into equal stretches gives shards whose sizes differ by at most one row.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.order import numbered_table
from edgewise.operators.iterate import discard, write_and_read
from edgewise.sources.store import checkpoint_dir

#: Text bytes of a written file, about.
FILE_BYTES = 32 << 20
_KEY = ["file", "line"]


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("line"))


def _with_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``docs`` as ``(row, file, line)``, the place in the files it is read from, and the copy that had to be stored for that, if any."""
    try:
        keyed = _keyed(docs)
        if keyed.groupBy(*_KEY).count().where("count > 1").isEmpty():
            return keyed, None
    except AnalysisException:  # not read from Parquet files
        pass
    stored = write_and_read(docs)
    return _keyed(stored), stored


def write_shards(
    docs: DataFrame, path: str, *, shards: int = 8, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 42
) -> DataFrame:
    """Write all rows and columns of ``docs`` to the new folder ``path``, one subfolder per shard, and return them.

    Two columns are added: ``shard``, and ``slot``, the place in the shard from 0; columns that
    ``docs`` has under these names are replaced. The files of a shard follow each other by slot,
    and so do the rows in them. Rows without a source form a source of their own. With fewer rows
    than shards some shards are empty.
    """
    # Places are sought without the texts; the place in the input finds the rows again, also those with null or repeated ids.
    keyed, copy = _with_keys(docs)
    text = F.coalesce(F.col(f"row.`{text_col}`").cast("binary"), F.lit(b""))
    rows = keyed.select(
        *_KEY,
        F.coalesce(F.xxhash64(F.col(f"row.`{source_col}`").cast("string")), F.lit(0)).alias("source"),
        F.xxhash64(F.lit(seed), F.col(f"row.`{id_col}`"), text).alias("draw"),
        F.octet_length(text).alias("bytes"),
    )
    rows = write_and_read(rows)
    by_source = numbered_table(rows, F.col("source"), F.col("draw"), *_KEY, name="place")
    sources = write_and_read(by_source.groupBy("source").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("rows"), F.sum("bytes").alias("bytes")))
    total, size = sources.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    spread = by_source.join(sources.drop("bytes"), "source").withColumn("fraction", (F.col("place") - F.col("start") + 0.5) / F.col("rows"))
    mixed = numbered_table(spread.select(*_KEY, "fraction", "draw"), F.col("fraction"), F.col("draw"), *_KEY)
    discard(rows, by_source, sources)
    files = max(shards, size // FILE_BYTES)
    shard = F.expr(f"position * {shards} div {max(1, total)}")
    start = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    stretch = F.expr(f"position * {files} div {max(1, total)}").cast("int").alias("stretch")
    places = mixed.withColumn("shard", shard.cast("int")).select(*_KEY, stretch, "shard", (F.col("position") - start).cast("long").alias("slot"))
    own = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    placed = keyed.join(places, _KEY).repartitionById(files, F.col("stretch")).select(*own, "shard", "slot")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").option("compression", "zstd").parquet(path)
    discard(mixed, copy)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def interleaved_shards(
    docs: DataFrame, *, shards: int = 8, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 42
) -> DataFrame:
    """``(id_col, size, text_crc32, shard, slot)`` for every row of shards written under the checkpoint folder.

    ``size`` is the text's UTF-8 length plus 1; a null text counts as empty.
    """
    path = f"{checkpoint_dir(docs.sparkSession).rstrip('/')}/edgewise-shards/{uuid.uuid4().hex}"
    written = write_shards(docs, path, shards=shards, id_col=id_col, source_col=source_col, text_col=text_col, seed=seed)
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return written.select(id_col, (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"), "shard", "slot")
