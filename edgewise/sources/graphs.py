"""Named graphs and merge-style loads on top of the versioned table store.

A stored graph is two stored tables, ``graphs/<name>/nodes`` and
``graphs/<name>/edges``. Saving replaces both atomically per table, and
the loaders merge new rows into what is stored the way a graph database's
MERGE does, so a replayed load adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.graph import Graph
from edgewise.sources.store import TableStore


def save_graph(store: TableStore, name: str, graph: Graph) -> Graph:
    nodes = store.write(f"graphs/{name}/nodes", graph.nodes)
    edges = store.write(f"graphs/{name}/edges", graph.edges)
    return Graph(nodes, edges)


def load_graph(store: TableStore, name: str) -> Graph | None:
    nodes = store.read(f"graphs/{name}/nodes")
    edges = store.read(f"graphs/{name}/edges")
    if nodes is None or edges is None:
        return None
    return Graph(nodes, edges)


def graph_exists(store: TableStore, name: str) -> bool:
    return store.exists(f"graphs/{name}/nodes") and store.exists(f"graphs/{name}/edges")


def drop_graph(store: TableStore, name: str) -> None:
    store.drop(f"graphs/{name}/nodes")
    store.drop(f"graphs/{name}/edges")


def insert_rows(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to a stored table (a new version holding old and new rows)."""
    current = store.read(name)
    return store.write(name, rows if current is None else current.unionByName(rows))


def merge_nodes(existing: DataFrame | None, new: DataFrame, keys: list[str]) -> DataFrame:
    """Create a node for each new row unless one with equal ``keys`` exists (nulls equal)."""
    fresh = new.dropDuplicates(keys)
    if existing is None:
        return fresh
    cond = [fresh[k].eqNullSafe(existing[k]) for k in keys]
    return existing.unionByName(fresh.join(existing, cond, "left_anti"), allowMissingColumns=True)


def merge_edges(
    existing: DataFrame | None,
    new: DataFrame,
    nodes: DataFrame,
    *,
    seq: str,
    key: tuple[str, ...] = ("src", "rel_type", "dst"),
) -> DataFrame:
    """Upsert edges on ``key`` between existing nodes; the row with the greatest ``seq`` wins.

    Rows whose ends are not nodes are dropped, as a MATCH of both ends finds
    nothing for them.
    """
    ids = nodes.select("node_id")
    rows = new.join(ids.withColumnRenamed("node_id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("node_id", "dst"), "dst", "left_semi"
    )
    if existing is not None:
        rows = existing.unionByName(rows)
    props = [c for c in rows.columns if c not in key]
    return (
        rows.groupBy(*key)
        .agg(F.max_by(F.struct(*props), seq).alias("_last"))
        .select(*key, "_last.*")
    )
