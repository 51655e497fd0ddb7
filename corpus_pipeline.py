"""From raw documents to packed training sequences.

``run`` sends the documents of a folder through all stages; each stage's result is
written once and the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import contamination, packing, passages, queries, simhash, toxicity
from edgewise.operators.iterate import discard, write_and_read


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without those that hold toxic sentences."""
    return toxicity.without_toxic(docs, queries.toxicity_model(spark, docs, source_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose long shared passages stay in one of them only."""
    cut = passages.without_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Those without an id stay, since an item is reported by id."""
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    leaving = write_and_read(contamination.contained_items(docs, items).select("doc_id").distinct())
    return docs.join(leaving, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All token pieces, with their ids and their places in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Packed sequences of ``<source_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        before, docs = docs, write_and_read(stage(spark, docs, source_dir))
        discard(before)
    return docs
