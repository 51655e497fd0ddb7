"""A fraud scorer trained on graph surroundings of each account.

Features come from the three tables only, never from the scored account's
own label: link counts by kind, how many accounts share its identifiers,
transfer counts and amounts in each direction, the size of its resolved
entity, and how many *other* training accounts in its entity and among its
counterparties carry the chargeback flag. Accounts whose id is divisible
by 5 are held out: they are never trained on, and their labels never feed
any feature. A logistic regression from Spark ML is trained on the rest;
the fitted pipeline is stored and every account is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.plans.fraud import core
from edgewise.sources.store import TableStore

FEATURES = [
    "cards", "devices", "ips", "shared_cards", "shared_devices", "sent_n", "recv_n",
    "sent_amt", "recv_amt", "entity_size", "entity_flagged_others", "partner_flagged",
]


def _holdout(col: F.Column) -> F.Column:
    return F.pmod(col, F.lit(5)) == 0


def features(accounts: DataFrame, links: DataFrame, transfers: DataFrame) -> DataFrame:
    acc = accounts.select("account_id", "fraud_money_transfer")
    train_flag = acc.select(
        "account_id",
        F.when(~_holdout(F.col("account_id")) & (F.col("fraud_money_transfer") == 1), 1).otherwise(0).alias("tf"),
    )
    dl = core.distinct_links(links)
    per_kind = dl.groupBy("account_id").agg(
        F.count_if(F.col("relationship_type") == core.CARD).alias("cards"),
        F.count_if(F.col("relationship_type") == core.DEVICE).alias("devices"),
        F.count_if(F.col("relationship_type") == core.IP).alias("ips"),
    )
    pairs = core.shared_identifier_pairs(accounts, links)
    shared = (
        pairs.select(F.col("account_a").alias("account_id"), "shared_cards", "shared_devices")
        .unionByName(pairs.select(F.col("account_b").alias("account_id"), "shared_cards", "shared_devices"))
        .groupBy("account_id")
        .agg(F.sum("shared_cards").alias("shared_cards"), F.sum("shared_devices").alias("shared_devices"))
    )
    t = core.latest_transfers(transfers, ["sender_id", "receiver_id", "amount"]).select("sender_id", "receiver_id", F.coalesce("amount", F.lit(0)).cast("double").alias("amt"))
    sent = t.groupBy(F.col("sender_id").alias("account_id")).agg(F.count(F.lit(1)).alias("sent_n"), F.sum("amt").alias("sent_amt"))
    recv = t.groupBy(F.col("receiver_id").alias("account_id")).agg(F.count(F.lit(1)).alias("recv_n"), F.sum("amt").alias("recv_amt"))
    partners = (
        t.select(F.col("sender_id").alias("account_id"), F.col("receiver_id").alias("other"))
        .unionByName(t.select(F.col("receiver_id").alias("account_id"), F.col("sender_id").alias("other")))
        .where(F.col("account_id") != F.col("other"))
        .distinct()
        .join(train_flag.withColumnRenamed("account_id", "other"), "other")
        .groupBy("account_id")
        .agg(F.sum("tf").alias("partner_flagged"))
    )
    edges = core.link_edges(core.link_shared_card(accounts, links, transfers), core.link_shared_ids(accounts, links))
    ent = core.resolve_entities(accounts, edges)
    ent_stats = ent.join(train_flag, "account_id").groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("entity_size"), F.sum("tf").alias("ent_tf")
    )
    ent_feat = (
        ent.join(ent_stats, "entity_id")
        .join(train_flag, "account_id")
        .select("account_id", "entity_size", (F.col("ent_tf") - F.col("tf")).alias("entity_flagged_others"))
    )
    out = acc
    for part in (per_kind, shared, sent, recv, partners, ent_feat):
        out = out.join(part, "account_id", "left")
    return out.fillna(0, subset=FEATURES).select(
        "account_id", "fraud_money_transfer", *[F.col(c).cast("double").alias(c) for c in FEATURES]
    )


def train_and_score(accounts: DataFrame, links: DataFrame, transfers: DataFrame, store: TableStore) -> DataFrame:
    feats = store.write("fraud/model_features", features(accounts, links, transfers))
    train = feats.where(~_holdout(F.col("account_id")) & F.col("fraud_money_transfer").isNotNull()).withColumn(
        "label", F.col("fraud_money_transfer").cast("double")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    fitted = pipeline.fit(train)
    fitted.write().overwrite().save(f"{store.root}/fraud/model")
    scored = fitted.transform(feats).select(
        "account_id", vector_to_array("probability")[1].alias("fraud_score")
    )
    return store.write("fraud/scores", scored)
