"""Fraud jobs that read the source tables from a folder: ``job(spark, source_dir)``.

Each returns a lazy DataFrame. Jobs that store results write versioned
tables to the session's table store (see ``edgewise.sources.store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.operators.iterate import write_and_read
from edgewise.plans.fraud import core
from edgewise.sources.store import TableStore
from edgewise.sources.tables import read_table


def _tables(spark: SparkSession, source_dir: str):
    return (
        read_table(spark, source_dir, "accounts"),
        read_table(spark, source_dir, "identifier_links"),
        read_table(spark, source_dir, "transfers"),
    )


def link_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    accounts, links, transfers = _tables(spark, source_dir)
    return core.link_edges(
        core.link_shared_card(accounts, links, transfers), core.link_shared_ids(accounts, links)
    )


def label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    accounts, links, _ = _tables(spark, source_dir)
    return core.label_counts(accounts, links)


def relationship_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    _, links, transfers = _tables(spark, source_dir)
    return core.relationship_type_counts(links, transfers)


def fraud_flag_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.fraud_flag_distribution(read_table(spark, source_dir, "accounts"))


def identifier_hub_degrees(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.identifier_hub_degrees(read_table(spark, source_dir, "identifier_links"))


def flag_fraud_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.flag_fraud_users(read_table(spark, source_dir, "accounts"))


def link_shared_card(spark: SparkSession, source_dir: str) -> DataFrame:
    accounts, links, transfers = _tables(spark, source_dir)
    return core.link_shared_card(accounts, links, transfers)


def link_shared_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    accounts, links, _ = _tables(spark, source_dir)
    return core.link_shared_ids(accounts, links)


def shared_identifier_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    accounts, links, _ = _tables(spark, source_dir)
    return core.shared_identifier_pairs(accounts, links)


def project_subgraph(spark: SparkSession, source_dir: str) -> DataFrame:
    accounts = read_table(spark, source_dir, "accounts")
    return core.project_subgraph(accounts, link_edges(spark, source_dir))


def resolve_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    accounts = read_table(spark, source_dir, "accounts")
    return core.resolve_entities(accounts, link_edges(spark, source_dir))


def _risk(spark: SparkSession, source_dir: str) -> DataFrame:
    accounts = read_table(spark, source_dir, "accounts")
    return core.propagate_risk_detail(accounts, resolve_entities(spark, source_dir))


def propagate_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return _risk(spark, source_dir).select("account_id", "entity_id", "labels", "fraud_risk")


def new_risk_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    accounts = read_table(spark, source_dir, "accounts")
    edges = write_and_read(link_edges(spark, source_dir))
    return core.new_risk_evidence(core.propagate_risk_detail(accounts, core.resolve_entities(accounts, edges)), edges)


def risk_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.risk_uplift(_risk(spark, source_dir))


def community_size_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.community_size_report(_risk(spark, source_dir))


def flagged_flow_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.flagged_flow_share(_risk(spark, source_dir), read_table(spark, source_dir, "transfers"))


def new_risk_volume_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.new_risk_volume_share(_risk(spark, source_dir), read_table(spark, source_dir, "transfers"))


def entity_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.entity_profiles(_risk(spark, source_dir), read_table(spark, source_dir, "transfers"))


def p2p_pair_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.p2p_pair_totals(read_table(spark, source_dir, "transfers"))


def important_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.important_accounts(p2p_pair_totals(spark, source_dir))


def dense_fraud_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.dense_fraud_rings(read_table(spark, source_dir, "accounts"), link_edges(spark, source_dir))


def top_counterparties_per_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.top_counterparties(read_table(spark, source_dir, "transfers"))


def approx_counterparty_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.approx_counterparty_counts(read_table(spark, source_dir, "transfers"))


FLAGGED_PARTNERS = """
WITH flagged AS (SELECT node_id FROM {nodes} WHERE array_contains(labels, :flag)),
met AS (
    SELECT source_id AS node_id, target_id AS other, amount FROM {edges}
    UNION ALL
    SELECT target_id, source_id, amount FROM {edges}
)
SELECT m.node_id, count(*) AS transfer_count,
       CAST(coalesce(sum(m.amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM met m
LEFT SEMI JOIN flagged f ON m.other = f.node_id
LEFT SEMI JOIN (
    SELECT node_id FROM {nodes} WHERE array_contains(labels, :label) AND NOT array_contains(labels, :flag)
) n ON m.node_id = n.node_id
GROUP BY m.node_id
"""


def graph_sql_query(
    spark: SparkSession, source_dir: str, query: str = FLAGGED_PARTNERS, parameters: dict | None = None
) -> DataFrame:
    """Answer a SQL question over the payment graph.

    The query names the tables ``{nodes}`` (node_id, labels) and ``{edges}``
    (source_id, target_id, relationship_type, amount), and its parameters as
    ``:name``. By default: unflagged users who exchanged money with flagged ones.
    """
    accounts, _, transfers = _tables(spark, source_dir)
    nodes = core.flag_fraud_users(accounts).select(F.col("account_id").alias("node_id"), "labels")
    edges = core.latest_transfers(transfers, ["sender_id", "receiver_id", "amount"]).select(
        F.col("sender_id").alias("source_id"), F.col("receiver_id").alias("target_id"),
        F.lit("P2P").alias("relationship_type"), "amount",
    )
    if parameters is None:
        parameters = {"label": "User", "flag": core.FLAGGED} if query is FLAGGED_PARTNERS else {}
    return spark.sql(query, args=parameters, nodes=nodes, edges=edges)


def write_entity_ids(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the account table with ``wcc_id`` added; the new version replaces the old atomically."""
    store = store or TableStore.of_source(spark, source_dir)
    accounts = read_table(spark, source_dir, "accounts")
    entities = resolve_entities(spark, source_dir)
    out = accounts.join(entities.withColumnRenamed("entity_id", "wcc_id"), "account_id", "left")
    return store.write("fraud/accounts_with_wcc", out.select(*accounts.columns, "wcc_id"))


def _failing_rows(accounts: DataFrame, links: DataFrame, transfers: DataFrame) -> dict[str, DataFrame]:
    """Rows of each source that fail validation, each with a reason."""
    reasons = {
        "accounts": (accounts, F.when(F.col("account_id").isNull(), F.lit("null_key"))),
        "identifier_links": (
            links,
            F.when(F.col("account_id").isNull() | F.col("identifier_id").isNull(), F.lit("null_key")).when(
                ~F.coalesce(F.col("relationship_type").isin(*core.IDENTIFIER_TYPES), F.lit(False)),
                F.lit("unknown_relationship_type"),
            ),
        ),
        "transfers": (
            transfers,
            F.when(
                F.col("transfer_id").isNull() | F.col("sender_id").isNull() | F.col("receiver_id").isNull(),
                F.lit("null_key"),
            ).when(F.col("amount") < 0, F.lit("invalid_amount")),
        ),
    }
    return {name: df.withColumn("reason", reason).where(F.col("reason").isNotNull()) for name, (df, reason) in reasons.items()}


def fraud_ring_job(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """End-to-end fraud job: link, resolve, spread risk, store tables and reports.

    Rows that fail validation are stored apart with a reason; they still take
    part in links and reports, whose definitions cover the whole input. Every
    stored table replaces its predecessor and depends on the sources alone, so a
    rerun or a resume after a stop writes equal tables and returns equal rows.
    """
    store = store or TableStore.of_source(spark, source_dir)
    accounts, links, transfers = _tables(spark, source_dir)
    for name, rows in _failing_rows(accounts, links, transfers).items():
        store.write(f"fraud/quarantine/{name}", rows)
    edges = store.write("fraud/link_edges", link_edges(spark, source_dir).distinct())
    entities = core.resolve_entities(accounts, edges)
    risk = store.write("fraud/risk", core.propagate_risk_detail(accounts, entities))
    sizes = risk.groupBy("entity_id").agg(F.count(F.lit(1)).alias("entity_size"))
    found = risk.join(sizes, "entity_id").select("account_id", "entity_id", "labels", "fraud_risk", "entity_size")
    result = store.write("fraud/accounts", accounts.drop("labels").join(found, "account_id"))
    store.write("fraud/community_size_report", core.community_size_report(risk))
    store.write("fraud/risk_uplift", core.risk_uplift(risk))
    store.write("fraud/flagged_flow_share", core.flagged_flow_share(risk, transfers))
    store.write("fraud/new_risk_volume_share", core.new_risk_volume_share(risk, transfers))
    return result.select("account_id", "entity_id", "labels", "fraud_risk", "entity_size")


def fraud_risk_classifier(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Train a fraud scorer on graph features and score every account."""
    from edgewise.plans.fraud import model

    store = store or TableStore.of_source(spark, source_dir)
    accounts, links, transfers = _tables(spark, source_dir)
    return model.train_and_score(accounts, links, transfers, store)


def transfer_ingest_upsert(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Apply the transfers table in ingest-time batches to a stored current-state table."""
    from edgewise.streaming.ingest import ingest_transfers

    store = store or TableStore.of_source(spark, source_dir)
    return ingest_transfers(read_table(spark, source_dir, "transfers"), store)


def incremental_entity_resolution(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Keep entity ids current while links and transfers arrive in time batches."""
    from edgewise.streaming.entities import incremental_entities

    store = store or TableStore.of_source(spark, source_dir)
    accounts, links, transfers = _tables(spark, source_dir)
    return incremental_entities(accounts, links, transfers, store)
