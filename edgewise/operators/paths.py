"""Fewest-hop and cheapest paths by searches that settle distances first and read off the path last.

A plain search needs one Spark round per hop, so a network with a diameter of
hundreds pays hundreds of rounds. Here nodes that lie near each other are
gathered in regions first. A round searches every region that was entered anew
on its own, all of them at once, and passes on only what crosses a border. So the
number of rounds follows the regions on the way, not the hops, and between rounds
only nodes at borders are kept. A last pass settles all nodes of the regions.

Regions only decide how fast a search is, never what it finds. They grow with the
square root of the network, and one with very many links is dealt out by node.

A path is found from the distances to its target: at every node the smallest
neighbour that is one step nearer comes next, which makes the whole sequence the
lexicographically smallest one. These steps are followed by doubling, so a
path of a thousand stops takes ten rounds.

Closing each stop of a route in turn takes one search, too. The way around a closed
stop leaves the route before it and comes back after it, so the search starts at all
stops at once. Of the ways to a node it keeps those that leave earlier or are shorter.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.operators.iterate import RoundLimitExceeded, discard, materialize, shuffled, write_and_read

_EMPTY_PATHS = "source_id long, target_id long, total_cost double, node_ids array<long>"
#: A region with more links than this is dealt out by node.
_REGION_LINKS = 400_000


def _prepare(edges: DataFrame) -> DataFrame:
    e = (
        edges.select(F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    return materialize(e.repartition("src"))


def shortcuts(edges: DataFrame, *, max_hops: int = 8, max_growth: float = 16.0) -> tuple[DataFrame, int]:
    """(src, dst, d) for every pair within K hops, and K. ``edges``: distinct (src, dst) without self-loops."""
    cur = materialize(edges.select("src", "dst", F.lit(1).alias("d")))
    limit = max_growth * max(1, cur.count())
    k = 1
    while k * 2 <= max_hops:
        into = cur.groupBy(F.col("dst").alias("v")).agg(F.count(F.lit(1)).alias("i"))
        out = cur.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("o"))
        two_step = into.join(shuffled(out), "v").agg(F.sum(F.col("i") * F.col("o"))).first()[0] or 0
        if two_step > limit:
            break
        a = cur.select(F.col("src"), F.col("dst").alias("m"), F.col("d").alias("da"))
        b = cur.select(F.col("src").alias("m"), F.col("dst"), F.col("d").alias("db"))
        composed = (
            a.join(shuffled(b), "m")
            .where(F.col("src") != F.col("dst"))
            .select("src", "dst", (F.col("da") + F.col("db")).alias("d"))
        )
        nxt = cur.unionByName(composed).groupBy("src", "dst").agg(F.min("d").alias("d"))
        old, cur = cur, materialize(nxt.repartition("src"))
        discard(old)
        k *= 2
    return cur, k


def _regions(edges: DataFrame, reach: int) -> DataFrame:
    """``(node_id, region)`` of every end of an edge; nodes of a region mostly lie near each other.

    Every node joins the one with the smallest hash within ``reach`` steps. The groups
    are gathered in the same way, until there are few of them.
    """
    ends = edges.select(F.col("src").alias("node_id"), F.col("dst").alias("near"))
    both = ends.unionByName(ends.select(F.col("near").alias("node_id"), F.col("node_id").alias("near")))
    links = write_and_read(both.unionByName(both.select("node_id", F.col("node_id").alias("near"))).distinct())
    member, nodes, before = None, 0, None
    while True:
        lead = links.where("node_id = near").select("node_id", F.struct(F.xxhash64("node_id"), F.col("node_id").alias("region")).alias("lead"))
        for _ in range(reach):
            lead = links.join(shuffled(lead.withColumnRenamed("node_id", "near")), "near").groupBy("node_id").agg(F.min("lead").alias("lead"))
        lead = write_and_read(lead.select("node_id", "lead.region"))
        size = lead.agg(F.count(F.lit(1)).alias("nodes"), F.count_distinct("region").alias("regions")).first()
        nodes = nodes or size["nodes"]
        part = lead.withColumnRenamed("node_id", "part")
        member = lead if member is None else write_and_read(
            member.withColumnRenamed("region", "part").join(shuffled(part), "part").select("node_id", "region")
        )
        if (4 * size["regions"]) ** 2 <= nodes or size["regions"] == before:
            return member
        before = size["regions"]
        links = write_and_read(
            links.join(shuffled(lead), "node_id").join(shuffled(lead.withColumnsRenamed({"node_id": "near", "region": "to"})), "near")
            .select(F.col("region").alias("node_id"), F.col("to").alias("near")).distinct()
        )


def _explored(links: pd.DataFrame, entries: pd.DataFrame) -> list[tuple[int, int, int, int]]:
    """``(node_id, origin, cost, hops)`` of what the entries reach over links that start in their region.

    A node is reached again at a higher cost only from a smaller origin.
    """
    links = links.sort_values("src")
    starts, first, many = np.unique(links["src"].to_numpy(), return_index=True, return_counts=True)
    onward = {node: range(i, i + n) for node, i, n in zip(starts.tolist(), first.tolist(), many.tolist())}
    ends, costs = links["dst"].tolist(), links["cost"].tolist()
    least: dict[int, int] = {}
    found = []
    waiting = list(zip(*(entries[c].tolist() for c in ("cost", "hops", "origin", "node_id"))))
    heapq.heapify(waiting)
    while waiting:
        cost, hops, origin, node = heapq.heappop(waiting)
        if node not in least or origin < least[node]:
            least[node] = origin
            found.append((node, origin, cost, hops))
            for i in onward.get(node, ()):
                if ends[i] not in least or origin < least[ends[i]]:
                    heapq.heappush(waiting, (cost + costs[i], hops + 1, origin, ends[i]))
    return found


def _search(links: DataFrame, entries: DataFrame, inside: bool, until: int | None = None) -> DataFrame:
    """``(node_id, region, origin, cost, hops)`` found from the entries, region by region.

    With ``inside`` for the nodes of the regions themselves, else for those behind their borders and ``until``.
    """
    columns = ["node_id", "origin", "cost", "hops", "region"]

    def run(key: tuple, links: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        beyond = links[links["dst_region"] != key[0]]
        region = dict(zip(beyond["dst"].tolist(), beyond["dst_region"].tolist()))
        found = _explored(links, entries) if len(entries) else []
        rows = [
            (*label, region.get(label[0], key[0])) for label in found
            if (label[0] not in region if inside else label[0] in region or label[0] == until)
        ]
        return pd.DataFrame(rows, columns=columns, dtype="int64")

    schema = ", ".join(f"{c} long" for c in columns)
    return links.groupBy("region").cogroup(entries.drop("fresh").groupBy("region")).applyInPandas(run, schema)


def _in_regions(edges: DataFrame, reach: int) -> tuple[DataFrame, DataFrame]:
    """``(node_id, region)``, and ``(region, src, dst, cost, dst_region)`` where the region is that of ``src``."""
    member = _regions(edges, reach)
    # Of a region with very many links, every part is a region of its own.
    parts = (
        edges.join(shuffled(member.withColumnRenamed("node_id", "src")), "src")
        .groupBy("region").agg(F.ceil(F.count(F.lit(1)) / _REGION_LINKS).alias("parts"))
    )
    part = F.when(F.col("parts") > 1, F.xxhash64("region", F.pmod(F.xxhash64("node_id"), "parts"))).otherwise(F.col("region"))
    member = write_and_read(member.join(shuffled(parts), "region", "left").select("node_id", part.alias("region")))
    links = (
        edges.join(shuffled(member.withColumnRenamed("node_id", "src")), "src")
        .join(shuffled(member.withColumnsRenamed({"node_id": "dst", "region": "dst_region"})), "dst")
    )
    return member, write_and_read(links.select("region", "src", "dst", "cost", "dst_region"))


def _distances(edges: DataFrame, starts: DataFrame, *, until: int | None = None, max_rounds: int, reach: int) -> tuple[DataFrame, tuple[int, int] | None]:
    """``(node_id, origin, cost, hops)`` of what the starts reach, and the cost and hops to ``until``.

    ``edges``: distinct (src, dst, cost); ``starts``: (node_id, origin, cost, hops). The least cost counts,
    then the fewest hops. A node has further rows for ways that cost more but have a smaller origin. With
    ``until``, nodes that cost more than it may be missing or have too high a cost.
    """
    member, links = _in_regions(edges, reach)
    columns = ["node_id", "region", "origin", "cost", "hops", "fresh"]
    cheaper = Window.partitionBy("node_id").orderBy("cost", "hops", "origin", "fresh").rowsBetween(Window.unboundedPreceding, -1)
    entries = write_and_read(
        starts.join(shuffled(member), "node_id", "left")
        .withColumns({"region": F.coalesce("region", "node_id"), "fresh": F.lit(True)}).select(columns)
    )
    for _ in range(max_rounds):
        state = entries.agg(
            F.count_if("fresh").alias("fresh"), F.min(F.when(F.col("node_id") == F.lit(until), F.struct("cost", "hops"))).alias("found")
        ).first()
        if not state["fresh"]:
            break
        active = entries.where("fresh").select("region").distinct()
        offers = _search(
            links.join(shuffled(active), "region", "left_semi"), entries.join(shuffled(active), "region", "left_semi"), False, until
        ).withColumn("fresh", ~F.col("node_id").eqNullSafe(F.lit(until)))
        if state["found"] is not None:
            offers = offers.where(F.col("cost") <= state["found"]["cost"])
        old, entries = entries, write_and_read(
            entries.withColumn("fresh", F.lit(False)).unionByName(offers)
            .withColumn("smallest", F.min("origin").over(cheaper))
            .where("smallest IS NULL OR origin < smallest").select(columns)
        )
        discard(old)
    else:
        raise RoundLimitExceeded(f"distances still fall after {max_rounds} rounds")
    settled = write_and_read(_search(links, entries, True).select("node_id", "origin", "cost", "hops"))
    discard(links, entries, member)
    return settled, state["found"] and (state["found"]["cost"], state["found"]["hops"])


def _start(edges: DataFrame, node: int) -> DataFrame:
    return edges.sparkSession.createDataFrame([(node, 0, 0, 0)], "node_id long, origin long, cost long, hops long")


def _route(edges: DataFrame, source: int, target: int, max_rounds: int, reach: int) -> tuple[int, int, DataFrame] | None:
    """Cost, hops and nodes of the best route over distinct ``edges`` (src, dst, cost), None without one."""
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "cost")
    left, found = _distances(back, _start(back, target), until=source, max_rounds=max_rounds, reach=reach)
    if found is None:
        return None
    cost, hops = found
    left = left.where(F.col("cost") <= cost)
    before = left.select(F.col("node_id").alias("src"), F.col("cost").alias("total"), "hops")
    after = left.select(F.col("node_id").alias("dst"), F.col("cost").alias("rest"), (F.col("hops") + 1).alias("hops"))
    onward = (
        edges.join(shuffled(before), "src")
        .join(shuffled(after), ["dst", "hops"])
        .where(F.col("total") == F.col("cost") + F.col("rest"))
        .groupBy(F.col("src").alias("node_id"))
        .agg(F.min("dst").alias("next"))
    )
    return cost, hops, _followed(onward, source, hops)


def _followed(onward: DataFrame, start: int, steps: int) -> DataFrame:
    """One row ``(node_ids)``: ``start`` and the ``steps`` nodes after it, where ``onward`` holds one ``(node_id, next)`` a node."""
    jumps = [materialize(onward)]
    while 2 ** len(jumps) <= steps:
        last = jumps[-1]
        twice = last.withColumnRenamed("next", "via").join(shuffled(last.select(F.col("node_id").alias("via"), "next")), "via")
        jumps.append(materialize(twice.select("node_id", "next")))
    stops = onward.sparkSession.createDataFrame([(0, start)], "position int, node_id long")
    for i in reversed(range(len(jumps))):
        both = F.array(F.struct("position", "node_id"), F.struct((F.col("position") + 2**i).alias("position"), F.col("next").alias("node_id")))
        # Each stop so far, and the one that lies 2**i steps after it.
        stops = stops.join(shuffled(jumps[i]), "node_id", "left").select(F.inline(both)).where("node_id IS NOT NULL")
    return stops.agg(F.transform(F.sort_array(F.collect_list(F.struct("position", "node_id"))), lambda s: s["node_id"]).alias("node_ids"))


def shortest_path(
    nodes: DataFrame,
    edges: DataFrame,
    source: int,
    target: int,
    *,
    max_rounds: int = 100_000,
    max_hops: int = 2,
) -> DataFrame:
    """One row (source_id, target_id, total_cost, node_ids) when ``target`` is reachable, else none.

    ``nodes``: (node_id); ``edges``: (src, dst), directed, each costing 1.
    Ties go to the lexicographically smallest id sequence. ``max_hops`` is how far
    nodes look for the region that they join; it changes the time only.
    """
    spark = nodes.sparkSession
    ids = nodes.select(F.col("node_id").cast("long").alias("node_id"))
    present = ids.where(F.col("node_id").isin(source, target)).distinct().count()
    if present < (1 if source == target else 2):
        return spark.createDataFrame([], _EMPTY_PATHS)
    if source == target:
        return spark.createDataFrame([(source, target, 0.0, [source])], _EMPTY_PATHS)
    route = _route(_prepare(edges).withColumn("cost", F.lit(1).cast("long")), source, target, max_rounds, max_hops)
    if route is None:
        return spark.createDataFrame([], _EMPTY_PATHS)
    return route[2].select(
        F.lit(source).cast("long").alias("source_id"), F.lit(target).cast("long").alias("target_id"),
        F.lit(float(route[1])).alias("total_cost"), "node_ids",
    )


def cheapest_path(
    nodes: DataFrame, edges: DataFrame, source: int, target: int, *, max_rounds: int = 100_000
) -> DataFrame:
    """One row (source_id, target_id, total_cost, node_ids) when ``target`` is reachable, else none.

    ``edges``: (src, dst, cost) with costs of zero or more. Fewer edges win among
    equal costs, then the lexicographically smallest id sequence.
    """
    spark = nodes.sparkSession
    empty = "source_id long, target_id long, total_cost long, node_ids array<long>"
    found = nodes.where(F.col("node_id").isin(source, target)).select("node_id").distinct().count()
    if found < (1 if source == target else 2):
        return spark.createDataFrame([], empty)
    if source == target:
        return spark.createDataFrame([(source, target, 0, [source])], empty)
    steps = materialize(
        edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.min("cost").cast("long").alias("cost"))
    )
    route = _route(steps, source, target, max_rounds, 2)
    if route is None:
        return spark.createDataFrame([], empty)
    return route[2].select(
        F.lit(source).cast("long").alias("source_id"), F.lit(target).cast("long").alias("target_id"),
        F.lit(route[0]).cast("long").alias("total_cost"), "node_ids",
    )


def hop_distances(
    nodes: DataFrame, edges: DataFrame, source: int, *, max_rounds: int = 100_000, max_hops: int = 2
) -> DataFrame:
    """(node_id, hops) for every node reachable from ``source``, the source at 0."""
    spark = nodes.sparkSession
    if nodes.where(F.col("node_id") == source).isEmpty():
        return spark.createDataFrame([], "node_id long, hops int")
    roads = _prepare(edges).withColumn("cost", F.lit(1).cast("long"))
    return _distances(roads, _start(roads, source), max_rounds=max_rounds, reach=max_hops)[0].select("node_id", F.col("hops").cast("int").alias("hops"))


def hops_with_closures(edges: DataFrame, route: DataFrame, *, max_rounds: int = 100_000, max_hops: int = 2) -> DataFrame:
    """``(closed_id, hops)``: fewest hops between the ends of ``route`` with one of its inner stops closed.

    ``route``: one row with the ``node_ids`` of a path of fewest hops. Stops that cut the
    ends apart have no row.
    """
    roads = _prepare(edges).withColumn("cost", F.lit(1).cast("long"))
    stops = materialize(route.select(F.posexplode("node_ids").alias("position", "node_id"), (F.size("node_ids") - 1).alias("length")))
    on = lambda end: shuffled(stops.select(F.col("node_id").alias(end), F.col("position").cast("long").alias("origin")))
    # A way around never uses the route itself between leaving it and coming back.
    away = write_and_read(roads.join(on("src"), "src", "left_anti"))
    starts = roads.join(on("src"), "src").join(on("dst"), "dst", "left_anti").select(
        F.col("dst").alias("node_id"), "origin", (F.col("origin") + 1).alias("cost"), (F.col("origin") + 1).alias("hops")
    )
    found, _ = _distances(away, starts, max_rounds=max_rounds, reach=max_hops)
    around = (
        found.join(shuffled(stops), "node_id").where("origin + 1 < position")
        .select((F.col("hops") + F.col("length") - F.col("position")).alias("hops"), F.explode(F.sequence(F.col("origin") + 1, F.col("position") - F.lit(1).cast("long"))).alias("position"))
        .groupBy("position").agg(F.min("hops").cast("int").alias("hops"))
    )
    return stops.join(shuffled(around), "position").select(F.col("node_id").alias("closed_id"), "hops")
