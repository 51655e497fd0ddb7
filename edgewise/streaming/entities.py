"""Entity ids kept current as identifier links and transfers arrive in batches.

A batch can change the same-actor links of few accounts only: those that it
names, and the holders of an identifier that it makes common. Their links are
derived again, all others are kept. New links join entities and ended links
may split them: accounts of an entity that lost a link are regrouped by their
links, every other entity takes part as a single node, and components are
computed over these changes alone.

Links and entities are stored as one table, so a stopped run never finds one
without the other, and the next run continues from the noted arrival times.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.components import weakly_connected_components
from edgewise.operators.iterate import discard, write_and_read
from edgewise.plans.fraud import core
from edgewise.sources.store import TableStore
from edgewise.streaming.ingest import arrived, progress, time_batches

_ENTITY, _LINK = "entity", "link"
_PAIR = ["source_id", "target_id"]


def _state(kind: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), *[F.col(c).alias(n) for c, n in zip(df.columns, ("id", "other_id"))])


def _of_kind(state: DataFrame, kind: str, names: list[str]) -> DataFrame:
    return state.where(F.col("kind") == kind).select(F.col("id").alias(names[0]), F.col("other_id").alias(names[1]))


def touched_accounts(links: DataFrame, new_links: DataFrame, new_transfers: DataFrame, max_in_degree: int = 10) -> DataFrame:
    """Accounts with a same-actor link that the new rows could have made or ended.

    ``links`` holds the new links too. An identifier that was common before the
    batch supported no link, so only holders from before it became common count.
    """
    grown = new_links.select("identifier_id").distinct()
    before = (
        links.join(grown, "identifier_id", "left_semi").select("identifier_id", "account_id").distinct()
        .join(new_links.select("identifier_id", "account_id").distinct(), ["identifier_id", "account_id"], "left_anti")
    )
    rare = core.identifier_in_degrees(before).where(F.col("in_degree") <= max_in_degree)
    return (
        new_links.select("account_id")
        .unionByName(new_transfers.select(F.col("sender_id").alias("account_id")))
        .unionByName(before.join(rare, "identifier_id", "left_semi").select("account_id"))
        .distinct()
    )


def links_of(touched: DataFrame, accounts: DataFrame, links: DataFrame, transfers: DataFrame) -> DataFrame:
    """Same-actor links, low id to high id, that have a touched account at an end.

    All rows of every identifier that a touched account holds take part, so
    the numbers of holders and of shared identifiers are the full ones.
    """
    held = links.join(touched, "account_id", "left_semi").select("identifier_id").distinct()
    near = links.join(held, "identifier_id", "left_semi")
    paid = transfers.select("sender_id", "receiver_id").distinct()
    sent = paid.join(touched.withColumnRenamed("account_id", "sender_id"), "sender_id", "left_semi")
    received = paid.join(touched.withColumnRenamed("account_id", "receiver_id"), "receiver_id", "left_semi")
    found = core.link_edges(
        core.link_shared_card(accounts, near, sent.unionByName(received)), core.link_shared_ids(accounts, near)
    )
    found = found.select(F.least(*_PAIR).alias("source_id"), F.greatest(*_PAIR).alias("target_id")).distinct()
    return _split(found, touched)[0]


def _split(edges: DataFrame, touched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges with a touched account at an end, and the others."""
    s = touched.select(F.col("account_id").alias("source_id"), F.lit(True).alias("s"))
    t = touched.select(F.col("account_id").alias("target_id"), F.lit(True).alias("t"))
    marked = edges.join(s, "source_id", "left").join(t, "target_id", "left")
    hit = F.col("s").isNotNull() | F.col("t").isNotNull()
    return marked.where(hit).select(*_PAIR), marked.where(~hit).select(*_PAIR)


def regroup(entities: DataFrame, edges: DataFrame, ended: DataFrame) -> DataFrame:
    """Entity ids after the links ``ended`` are gone and ``edges`` hold."""
    loose = (
        ended.join(entities.withColumnRenamed("account_id", "source_id"), "source_id")
        .select("entity_id", F.lit(True).alias("loose")).distinct()
    )
    # An untouched entity is one node, named by its smallest account.
    nodes = write_and_read(
        entities.join(loose, "entity_id", "left")
        .select("account_id", F.when(F.col("loose"), F.col("account_id")).otherwise(F.col("entity_id")).alias("node"))
    )
    changes = (
        edges.join(nodes.withColumnsRenamed({"account_id": "source_id", "node": "a"}), "source_id")
        .join(nodes.withColumnsRenamed({"account_id": "target_id", "node": "b"}), "target_id")
        .where(F.col("a") != F.col("b"))
        .select("a", "b")
    )
    ends = changes.select(F.explode(F.array("a", "b")).alias("node_id"))
    groups = weakly_connected_components(ends, changes, src="a", dst="b").withColumnRenamed("node_id", "node")
    return nodes.join(groups, "node", "left").select("account_id", F.coalesce("component_id", "node").alias("entity_id"))


def incremental_entities(
    accounts: DataFrame,
    links: DataFrame,
    transfers: DataFrame,
    store: TableStore,
    *,
    batches: int = 4,
    name: str = "fraud/incremental_entities",
    stop_after: int | None = None,
) -> DataFrame:
    """(account_id, entity_id) over all rows, going on from what ``store`` holds."""
    spark = accounts.sparkSession

    def marks(link_until: int | None, transfer_until: int | None) -> dict:
        return {
            "links": progress(links, "linked_ts", "identifier_id", link_until),
            "transfers": progress(transfers, "ingest_ts", "transfer_id", transfer_until),
        }

    note = store.note(name)
    done = json.loads(note) if note else None
    if done and marks(done["links"]["until"], done["transfers"]["until"]) == done:
        l_since, t_since = done["links"]["until"], done["transfers"]["until"]
        state = store.read(name)
    else:
        l_since = t_since = None
        state = spark.createDataFrame([], "kind string, id long, other_id long")

    l_ends = [hi for _, hi in time_batches(links.where(~arrived("linked_ts", l_since)), "linked_ts", batches)]
    t_ends = [hi for _, hi in time_batches(transfers.where(~arrived("ingest_ts", t_since)), "ingest_ts", batches)]
    if l_since is None and not l_ends:
        l_ends = [0]  # links without any time still arrive, with the first batch
    known = _of_kind(state, _ENTITY, ["account_id", "entity_id"])
    steps = max(len(l_ends), len(t_ends))
    if not steps and not accounts.join(known, "account_id", "left_anti").isEmpty():
        steps = 1
    for i in range(steps):
        if stop_after is not None and i > stop_after:
            break
        l_until = l_ends[min(i, len(l_ends) - 1)] if l_ends else l_since
        t_until = t_ends[min(i, len(t_ends) - 1)] if t_ends else t_since
        so_far = links.where(arrived("linked_ts", l_until))
        paid = transfers.where(arrived("ingest_ts", t_until))
        known = _of_kind(state, _ENTITY, ["account_id", "entity_id"])
        touched = write_and_read(
            touched_accounts(
                so_far, so_far.where(~arrived("linked_ts", l_since)), paid.where(~arrived("ingest_ts", t_since))
            )
            .unionByName(accounts.select("account_id").join(known, "account_id", "left_anti"))
            .distinct()
        )
        before, kept = _split(_of_kind(state, _LINK, _PAIR), touched)
        found = write_and_read(links_of(touched, accounts, so_far, paid))
        edges = kept.unionByName(found)
        entities = accounts.select("account_id").join(known, "account_id", "left").select(
            "account_id", F.coalesce("entity_id", "account_id").alias("entity_id")
        )
        entities = regroup(entities, edges, before.join(found, _PAIR, "left_anti"))
        state = store.write(
            name,
            _state(_ENTITY, entities).unionByName(_state(_LINK, edges)),
            note=json.dumps(marks(l_until, t_until)),
        )
        discard(touched, found)
        l_since, t_since = l_until, t_until
    return _of_kind(state, _ENTITY, ["account_id", "entity_id"])
