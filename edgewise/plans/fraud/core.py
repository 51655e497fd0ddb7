"""Payment-fraud analytics over accounts, identifier links and transfers.

Accounts that share cards, devices and addresses, or that pay each other
while sharing a card, are probably one actor. The jobs here derive those
same-actor links with joins, resolve them into entities with weak
components, spread the chargeback flag to whole entities and report what
that adds.

Every function takes and returns DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.functions.columns import rounded_ratio, size_band, with_label
from edgewise.operators import cores
from edgewise.operators.components import weakly_connected_components
from edgewise.operators.iterate import discard, write_and_read
from edgewise.operators.ranking import pagerank

CARD, DEVICE, IP = "HAS_CC", "USED", "HAS_IP"
IDENTIFIER_TYPES = (CARD, DEVICE, IP)
# Node label of an identifier, by the type of the link that reaches it.
IDENTIFIER_LABELS = {CARD: "Card", DEVICE: "Device", IP: "IP"}
FLAGGED, AT_RISK = "FlaggedUser", "FraudRiskUser"
SHARED_CARD_TYPE, SHARED_IDS_TYPE = "P2P_WITH_SHARED_CARD", "SHARED_IDS"


# -- cleaning -----------------------------------------------------------------
def distinct_links(links: DataFrame) -> DataFrame:
    """One row per (account_id, identifier_id, relationship_type); times dropped."""
    return links.select("account_id", "identifier_id", "relationship_type").distinct()


def latest_transfers(transfers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per transfer_id: the version with the greatest ingest_ts.

    Rows equal in (transfer_id, ingest_ts) are copies, so the pick is exact.
    A grouped ``max_by`` combines map-side, so repeated ids never gather in
    one task. Pass ``columns`` to carry only what the caller uses: the
    version struct is opaque to column pruning, so listing the columns keeps
    the scan from reading the others.
    """
    keep = [c for c in (columns or transfers.columns) if c not in ("transfer_id", "ingest_ts")]
    cols = keep + ["ingest_ts"]
    return (
        transfers.groupBy("transfer_id")
        .agg(F.max_by(F.struct(*cols), "ingest_ts").alias("t"))
        .select("transfer_id", "t.*")
    )


def user_ids(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id")


# -- labels -------------------------------------------------------------------
def flag_fraud_users(accounts: DataFrame) -> DataFrame:
    """Add FlaggedUser to accounts charged back (flag = 1); null or 0 adds nothing."""
    flagged = F.coalesce(F.col("fraud_money_transfer") == 1, F.lit(False))
    return accounts.select(
        "account_id",
        with_label(F.col("labels"), FLAGGED, flagged).alias("labels"),
        flagged.alias("flagged"),
    )


# -- same-actor links ---------------------------------------------------------
def link_shared_card(accounts: DataFrame, links: DataFrame, transfers: DataFrame) -> DataFrame:
    """Directed (source_id, target_id) for users who paid each other and share a card.

    Only cards of users take part, so the joins with them also hold both ends to users.
    """
    cards = (
        links.where(F.col("relationship_type") == CARD)
        .select("account_id", F.col("identifier_id").alias("card"))
        .distinct()
        .join(user_ids(accounts), "account_id", "left_semi")
    )
    pairs = (
        transfers.select(F.col("sender_id").alias("source_id"), F.col("receiver_id").alias("target_id"))
        .where(F.col("source_id") != F.col("target_id"))
        .distinct()
    )
    with_card = pairs.join(cards.withColumnRenamed("account_id", "source_id"), "source_id")
    return (
        with_card.join(
            cards.withColumnRenamed("account_id", "target_id"), ["target_id", "card"], "left_semi"
        )
        .select("source_id", "target_id")
        .distinct()
    )


def identifier_in_degrees(links: DataFrame) -> DataFrame:
    """Distinct accounts per identifier, over every link type and every account id."""
    return (
        links.select("identifier_id", "account_id")
        .distinct()
        .groupBy("identifier_id")
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )


def identifier_hub_degrees(links: DataFrame, min_degree: int = 10) -> DataFrame:
    """Identifiers linked to more than ``min_degree`` distinct accounts."""
    return identifier_in_degrees(links).where(F.col("in_degree") > min_degree)


def link_shared_ids(
    accounts: DataFrame, links: DataFrame, max_in_degree: int = 10, min_shared: int = 3
) -> DataFrame:
    """User pairs (source_id < target_id) sharing a rare card or device and many identifiers.

    Stage one proposes pairs from cards and devices linked to at most
    ``max_in_degree`` accounts; the degree filter runs before the self-join,
    so no hub ever produces its quadratic pair set. Stage two counts every
    identifier both users link to, hubs and IPs included, and keeps pairs
    with at least ``min_shared``.
    """
    users = user_ids(accounts)
    rare = identifier_in_degrees(links).where(F.col("in_degree") <= max_in_degree).select("identifier_id")
    typed = (
        links.where(F.col("relationship_type").isin(*IDENTIFIER_TYPES))
        .select("account_id", "identifier_id", "relationship_type")
        .join(users, "account_id", "left_semi")
    )
    seeds = (
        typed.where(F.col("relationship_type").isin(CARD, DEVICE))
        .select("account_id", "identifier_id")
        .distinct()
        .join(rare, "identifier_id", "left_semi")
    )
    a = seeds.select(F.col("account_id").alias("source_id"), "identifier_id")
    b = seeds.select(F.col("account_id").alias("target_id"), "identifier_id")
    candidates = (
        a.join(b, "identifier_id").where(F.col("source_id") < F.col("target_id")).select("source_id", "target_id").distinct()
    )
    held = typed.select("account_id", "identifier_id").distinct()
    shared = candidates.join(held.withColumnRenamed("account_id", "source_id"), "source_id").join(
        held.withColumnRenamed("account_id", "target_id"), ["target_id", "identifier_id"], "left_semi"
    )
    return (
        shared.groupBy("source_id", "target_id")
        .agg(F.count(F.lit(1)).alias("shared_count"))
        .where(F.col("shared_count") >= min_shared)
    )


def shared_identifier_pairs(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Account pairs sharing at least one card or device, with counts per kind."""
    held = (
        links.where(F.col("relationship_type").isin(CARD, DEVICE))
        .select("account_id", "identifier_id", "relationship_type")
        .distinct()
        .join(user_ids(accounts), "account_id", "left_semi")
    )
    a = held.withColumnRenamed("account_id", "account_a")
    b = held.withColumnRenamed("account_id", "account_b")
    return (
        a.join(b, ["identifier_id", "relationship_type"])
        .where(F.col("account_a") < F.col("account_b"))
        .groupBy("account_a", "account_b")
        .agg(
            F.count_if(F.col("relationship_type") == CARD).alias("shared_cards"),
            F.count_if(F.col("relationship_type") == DEVICE).alias("shared_devices"),
        )
    )


def link_edges(card_links: DataFrame, id_links: DataFrame) -> DataFrame:
    """Both kinds of same-actor link as typed edges (source_id, target_id, relationship_type)."""
    return card_links.select("source_id", "target_id", F.lit(SHARED_CARD_TYPE).alias("relationship_type")).unionByName(
        id_links.select("source_id", "target_id", F.lit(SHARED_IDS_TYPE).alias("relationship_type"))
    )


def project_subgraph(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Users with their link edges turned low id -> high id; users with none keep one null row."""
    und = (
        edges.select(
            F.least("source_id", "target_id").alias("source_id"),
            F.greatest("source_id", "target_id").alias("target_id"),
            "relationship_type",
        )
        .where(F.col("source_id") != F.col("target_id"))
        .distinct()
    )
    return user_ids(accounts).withColumnRenamed("account_id", "source_id").join(und, "source_id", "left").select(
        "source_id", "target_id", "relationship_type"
    )


# -- entities and risk --------------------------------------------------------
def resolve_entities(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Entity id per account: the smallest account id of its weak component over link edges."""
    comps = weakly_connected_components(
        user_ids(accounts), edges, node_col="account_id", src="source_id", dst="target_id"
    )
    return comps.select(F.col("node_id").alias("account_id"), F.col("component_id").alias("entity_id"))


def propagate_risk_detail(accounts: DataFrame, entities: DataFrame, slices: int = 32) -> DataFrame:
    """Mark every account whose entity holds a flagged account.

    Returns the stored columns (account_id, entity_id, labels, fraud_risk)
    plus ``flagged`` and ``at_risk`` booleans for the reports. The ids of
    entities at risk are a map-side combined aggregate. Each is joined back
    once per slice of accounts, so the members of a giant entity are spread
    over ``slices`` tasks.
    """
    flagged = F.coalesce(F.col("fraud_money_transfer") == 1, F.lit(False))
    base = accounts.select("account_id", "labels", flagged.alias("flagged")).join(entities, "account_id")
    risky = base.where("flagged").select("entity_id").distinct().select(
        "entity_id", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.lit(True).alias("at_risk")
    )
    joined = (
        base.withColumn("slice", F.pmod(F.xxhash64("account_id"), F.lit(slices)).cast("int"))
        .join(risky, ["entity_id", "slice"], "left")
        .fillna(False, subset=["at_risk"])
    )
    labels = with_label(with_label(F.col("labels"), FLAGGED, F.col("flagged")), AT_RISK, F.col("at_risk"))
    return joined.select(
        "account_id",
        "entity_id",
        labels.alias("labels"),
        F.when(F.col("at_risk"), F.lit(1)).cast("int").alias("fraud_risk"),
        "flagged",
        "at_risk",
    )


def propagate_risk(accounts: DataFrame, entities: DataFrame) -> DataFrame:
    return propagate_risk_detail(accounts, entities).select("account_id", "entity_id", "labels", "fraud_risk")


def new_risk_evidence(risk: DataFrame, edges: DataFrame) -> DataFrame:
    """The shortest chain of links from each newly found risk account to a flagged one.

    ``risk`` has the columns of ``propagate_risk_detail``. Chains grow outwards from all flagged accounts at
    once, one link a round. Of several shortest chains the smallest id sequence is kept;
    its rest is the smallest chain of the next account, so one chain per account suffices.
    """
    links = edges.select(F.col("source_id").alias("near"), F.col("target_id").alias("account_id"))
    links = links.unionByName(links.select(F.col("account_id").alias("near"), F.col("near").alias("account_id")))
    links = write_and_read(links.where("near != account_id").distinct())
    risky = write_and_read(risk.where("at_risk").select("account_id", "entity_id", "flagged"))
    last = write_and_read(risky.where("flagged").select("account_id", F.array("account_id").alias("link_path")))
    open_ids = write_and_read(risky.where("NOT flagged").select("account_id"))
    found = last.limit(0)
    while True:
        step = links.join(last.select(F.col("account_id").alias("near"), "link_path"), "near").join(open_ids, "account_id", "left_semi")
        last = write_and_read(
            step.groupBy("account_id").agg(F.min("link_path").alias("rest")).select("account_id", F.concat(F.array("account_id"), "rest").alias("link_path"))
        )
        if last.isEmpty():
            break
        found = found.unionByName(last)
        left = write_and_read(open_ids.join(last, "account_id", "left_anti"))
        discard(open_ids)
        open_ids = left
    return found.join(risky.select("account_id", "entity_id"), "account_id").select(
        "account_id", "entity_id", F.element_at("link_path", -1).alias("flagged_id"), "link_path"
    )


def _risk_flags(risk: DataFrame) -> DataFrame:
    return risk.select("account_id", "flagged", "at_risk")


def risk_uplift(risk: DataFrame) -> DataFrame:
    f = _risk_flags(risk)
    agg = f.agg(
        F.count_if("flagged").alias("flagged_users"),
        F.count_if(F.coalesce("at_risk", F.lit(False))).alias("at_risk_users"),
        F.count_if(F.coalesce("at_risk", F.lit(False)) & ~F.col("flagged")).alias("new_risk_users"),
    )
    return agg.select(
        "flagged_users",
        "at_risk_users",
        "new_risk_users",
        rounded_ratio(F.col("new_risk_users").cast("double"), F.col("flagged_users").cast("double")).alias("uplift"),
    )


def community_size_report(risk: DataFrame) -> DataFrame:
    sizes = risk.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("size"), F.count_if(F.col("fraud_risk") == 1).alias("risky")
    )
    return (
        sizes.groupBy(size_band(F.col("size")).alias("component_size"))
        .agg(
            F.count(F.lit(1)).alias("number_of_components"),
            F.sum("size").alias("total_user_count"),
            F.sum("risky").alias("fraud_user_count"),
        )
        .orderBy("component_size")
    )


def _transfers_with_flags(risk: DataFrame, transfers: DataFrame) -> DataFrame:
    f = _risk_flags(risk)
    s = f.select(
        F.col("account_id").alias("sender_id"),
        F.lit(True).alias("s_known"),
        F.col("flagged").alias("s_flag"),
        F.coalesce("at_risk", F.lit(False)).alias("s_risk"),
    )
    r = f.select(
        F.col("account_id").alias("receiver_id"),
        F.col("flagged").alias("r_flag"),
        F.coalesce("at_risk", F.lit(False)).alias("r_risk"),
    )
    t = (
        latest_transfers(transfers, ["sender_id", "receiver_id", "amount"])
        .where(F.col("amount").isNotNull())
        .select("sender_id", "receiver_id", "amount")
    )
    j = t.join(s, "sender_id", "left").join(r, "receiver_id", "left")
    return j.fillna(False, subset=["s_known", "s_flag", "s_risk", "r_flag", "r_risk"])


def flagged_flow_share(risk: DataFrame, transfers: DataFrame) -> DataFrame:
    """Of money between flagged and unflagged users, the share touching newly found risk."""
    j = _transfers_with_flags(risk, transfers)
    one_flagged = F.col("s_flag") != F.col("r_flag")
    other_at_risk = F.when(F.col("s_flag"), F.col("r_risk")).otherwise(F.col("s_risk"))
    agg = j.agg(
        F.sum(F.when(one_flagged, F.col("amount"))).alias("total"),
        F.sum(F.when(one_flagged & other_at_risk, F.col("amount"))).alias("part"),
    )
    return agg.select(rounded_ratio(F.coalesce("part", F.lit(0)), F.col("total")).alias("share"))


def new_risk_volume_share(risk: DataFrame, transfers: DataFrame) -> DataFrame:
    """Share of all transfer volume sent or received by newly found risk users."""
    j = _transfers_with_flags(risk, transfers)
    s_new = F.col("s_risk") & ~F.col("s_flag")
    r_new = F.col("r_risk") & ~F.col("r_flag") & (F.col("sender_id") != F.col("receiver_id"))
    agg = j.agg(
        F.sum(F.when(F.col("s_known"), F.col("amount"))).alias("total"),
        F.coalesce(F.sum(F.when(s_new, F.col("amount"))), F.lit(0)).alias("sent"),
        F.coalesce(F.sum(F.when(r_new, F.col("amount"))), F.lit(0)).alias("received"),
    )
    return agg.select(rounded_ratio(F.col("sent") + F.col("received"), F.col("total")).alias("share"))


def entity_profiles(risk: DataFrame, transfers: DataFrame) -> DataFrame:
    profile = risk.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.count_if("flagged").alias("flagged_count"),
        F.coalesce(F.max("at_risk"), F.lit(False)).alias("at_risk"),
    )
    ent = risk.select("account_id", "entity_id")
    t = latest_transfers(transfers, ["sender_id", "receiver_id", "amount"]).where(F.col("amount").isNotNull())
    j = t.join(ent.withColumnsRenamed({"account_id": "sender_id", "entity_id": "s_ent"}), "sender_id").join(
        ent.withColumnsRenamed({"account_id": "receiver_id", "entity_id": "r_ent"}), "receiver_id", "left"
    )
    internal = F.col("r_ent") == F.col("s_ent")
    money = j.groupBy(F.col("s_ent").alias("entity_id")).agg(
        F.sum(F.when(internal, F.col("amount"))).alias("internal_amount"),
        F.sum(F.when(~F.coalesce(internal, F.lit(False)), F.col("amount"))).alias("outgoing_amount"),
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return profile.join(money, "entity_id", "left").select(
        "entity_id",
        "member_count",
        "flagged_count",
        "at_risk",
        F.coalesce(F.col("internal_amount").cast("decimal(28,2)"), zero).alias("internal_amount"),
        F.coalesce(F.col("outgoing_amount").cast("decimal(28,2)"), zero).alias("outgoing_amount"),
    )


# -- transfer summaries ---------------------------------------------------------
def p2p_pair_totals(transfers: DataFrame) -> DataFrame:
    return (
        latest_transfers(transfers, ["sender_id", "receiver_id", "amount", "transfer_ts"])
        .groupBy("sender_id", "receiver_id")
        .agg(
            F.count(F.lit(1)).alias("transfer_count"),
            F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
            F.min("transfer_ts").alias("first_ts"),
            F.max("transfer_ts").alias("last_ts"),
        )
    )


def important_accounts(totals: DataFrame) -> DataFrame:
    """Score of every account that sends or receives money: high where much money arrives, above all from accounts with a high score.

    An account passes its score on in proportion to what it paid each receiver.
    """
    paid = totals.where("total_amount > 0 AND sender_id != receiver_id")
    paid = write_and_read(paid.select(F.col("sender_id").alias("src"), F.col("receiver_id").alias("dst"), "total_amount"))
    ends = paid.select(F.col("src").alias("node_id")).unionByName(paid.select(F.col("dst").alias("node_id"))).distinct()
    return pagerank(ends, paid, weight="total_amount").select(F.col("node_id").alias("account_id"), "score")


def dense_fraud_rings(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """How tightly each linked account is tied in, and the ring of accounts tied in at least as tightly around it."""
    links = write_and_read(edges.select(F.col("source_id").alias("src"), F.col("target_id").alias("dst")))
    members = cores.rings(links, cores.core_numbers(links))
    flagged = accounts.where("fraud_money_transfer = 1").select(F.col("account_id").alias("node_id"), F.lit(True).alias("flagged"))
    members = write_and_read(members.join(flagged, "node_id", "left"))
    sizes = members.groupBy("ring").agg(F.min("node_id").alias("ring_id"), F.count(F.lit(1)).alias("ring_size"), F.count("flagged").alias("flagged_count"))
    own = members.where("core = core_number").join(write_and_read(sizes), "ring")
    return own.select(F.col("node_id").alias("account_id"), "core_number", "ring_id", "ring_size", "flagged_count")


def top_counterparties(transfers: DataFrame, k: int = 5) -> DataFrame:
    """Each sender's ``k`` receivers by total paid, ties to the smaller receiver.

    ``row_number() <= k`` lets Spark cut each sender to ``k`` rows before the
    window's shuffle, so a sender paying millions of receivers stays cheap.
    """
    pairs = p2p_pair_totals(transfers).where(F.col("total_amount").isNotNull())
    w = Window.partitionBy("sender_id").orderBy(F.col("total_amount").desc(), F.col("receiver_id").asc())
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("sender_id", F.col("rank").cast("int").alias("rank"), "receiver_id", "total_amount")
    )


def approx_counterparty_counts(transfers: DataFrame) -> DataFrame:
    """Distinct counterparties per account, self-transfers left out.

    Distinct pairs are counted in a second, map-side combined step, so a hub's
    counterparties are spread by pair and never held together in one task. That
    makes the count exact at the price of one shuffle of distinct pairs.
    """
    pairs = transfers.select("sender_id", "receiver_id").distinct()
    ends = pairs.unionByName(pairs.select(F.col("receiver_id").alias("sender_id"), F.col("sender_id").alias("receiver_id")))
    return (
        ends.distinct()
        .groupBy(F.col("sender_id").alias("account_id"))
        .agg(F.count_if(F.col("sender_id") != F.col("receiver_id")).cast("double").alias("counterparties"))
    )


# -- profiling ----------------------------------------------------------------
def label_counts(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Nodes per label: account labels plus Card, Device and IP identifiers."""
    acc = accounts.select(F.explode(F.array_distinct("labels")).alias("node_label"))
    mapping = F.create_map(*[x for kv in IDENTIFIER_LABELS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    ident = (
        links.select("identifier_id", mapping[F.col("relationship_type")].alias("node_label"))
        .where(F.col("node_label").isNotNull())
        .distinct()
        .select("node_label")
    )
    return acc.unionByName(ident).groupBy("node_label").agg(F.count(F.lit(1)).alias("node_count"))


def relationship_type_counts(links: DataFrame, transfers: DataFrame) -> DataFrame:
    ident = distinct_links(links).groupBy("relationship_type").agg(F.count(F.lit(1)).alias("relationship_count"))
    p2p = transfers.agg(F.count_distinct("transfer_id").alias("relationship_count")).select(
        F.lit("P2P").alias("relationship_type"), "relationship_count"
    ).where(F.col("relationship_count") > 0)
    return ident.unionByName(p2p)


def fraud_flag_distribution(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy("fraud_money_transfer").agg(F.count(F.lit(1)).alias("user_count"))
