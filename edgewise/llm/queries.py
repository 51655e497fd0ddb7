"""Queries that apply the corpus operators to the tables of a folder.

Each takes ``(spark, source_dir)`` and reads ``<source_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import contamination, language, merkle, packing, personal, quality, rules, sharding, simhash, toxicity, whitening
from edgewise.llm.learning import labelled_sample


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """Fold of a row by its id, the same in every table and at every size."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def toxicity_model(spark: SparkSession, docs: DataFrame, source_dir: str) -> toxicity.ToxicityModel:
    """Learn toxicity from labelled documents outside fold 1 of 3."""
    labels = _table(spark, source_dir, "labels").where(_fold("doc_id", 3) != 1).select("doc_id", "toxic")
    sample = labelled_sample(labels, "toxic", "doc_id", toxicity.SAMPLE_PER_LABEL)
    return toxicity.train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each document is toxic, and the sentences that make it so."""
    docs = _table(spark, source_dir, "documents")
    scored = toxicity.score(docs, toxicity_model(spark, docs, source_dir))
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "sentences")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learnt from those outside fold 0 of 5 that name theirs."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    known = docs.where(_fold("doc_id", 5) != 0)
    model = language.train(labelled_sample(known, "lang", "doc_id", language.SAMPLE_PER_LANGUAGE))
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each document is good, learnt outside fold 0 of 5 from good documents and unlabelled ones."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    good = _table(spark, source_dir, "labels").where((F.col("quality") == 1) & (_fold("doc_id", 5) != 0)).select("doc_id", "quality")
    trusted = docs.join(F.broadcast(labelled_sample(good, "quality", "doc_id", quality.SAMPLE_TRUSTED)), "doc_id")
    web = docs.where(_fold("doc_id", 5) != 0).withColumn("unlabelled", F.lit(1))
    model = quality.train(trusted, labelled_sample(web, "unlabelled", "doc_id", quality.SAMPLE_UNLABELLED))
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    scored = quality.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-copy component of every document."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return rules.apply_rules(_table(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards with the corpus's mixture of sources, their row counts at most one apart."""
    found = sharding.interleaved_shards(_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    packed = packing.pack(_table(spark, source_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with the share of each that is there."""
    return contamination.contained_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proof that each document belongs to the corpus, checked on a copy that lost its line breaks for half of the ids."""
    docs = _table(spark, source_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    digest = lambda text: merkle.row_digest(*(F.col(c) for c in fields), text)
    damaged = F.coalesce(_fold("doc_id", 2) == 0, F.lit(False))
    arrived = F.when(damaged, digest(F.replace("text", F.lit("\n"), F.lit("")))).otherwise(F.col("leaf"))
    rows = docs.withColumn("leaf", digest(F.col("text"))).select("doc_id", "source", "leaf", arrived.alias("arrived"))
    manifest = merkle.build(rows, digest="leaf", key="doc_id", group="source")
    proofs = merkle.prove(manifest).withColumn("folded_root", merkle.folded(F.col("arrived"), F.col("proof")))
    root = F.lit(manifest.root)
    return proofs.select(
        "doc_id", "leaf", F.col("top").alias("subroot"), root.alias("root"), merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == root).alias("verified"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding along the first four principal components, each with unit variance."""
    rows = whitening.on_grid(_table(spark, source_dir, "embeddings"), "embedding")
    model = whitening.fit(rows, components=4)
    if model is None:
        none = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], none)
    found = whitening.whiten(rows, model, id_col="vec_id")
    deviation = F.col("deviation").try_cast("long").alias("deviation")
    return found.select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), deviation, "whitened", "explained", F.lit(model.identity_error).alias("identity_error")
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: what the strict patterns find by kind, and all spans with those a model adds."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = personal.find(docs, personal.train(docs))
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))
