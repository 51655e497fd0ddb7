"""Transit routing over stations and track links.

The network's nodes are stations and its edges the distinct directed track
links between two stations (self-loops ignored), each costing one hop.
Routes are fewest-hop paths with the lexicographically smallest id
sequence among equals, so every answer is unique and reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.columns import trimmed
from edgewise.graph import Graph
from edgewise.operators import paths
from edgewise.operators.iterate import materialize, shuffled
from edgewise.operators.weak_points import weak_points


class UnknownStation(ValueError):
    """A station name matched no station, or several."""


def network(stations: DataFrame, links: DataFrame) -> Graph:
    nodes = stations.select(F.col("station_id").alias("node_id"), trimmed("station_name").alias("station_name"))
    ids = stations.select("station_id")
    edges = (
        links.select(F.col("source_station_id").alias("src"), F.col("target_station_id").alias("dst"))
        .join(shuffled(ids.withColumnRenamed("station_id", "src")), "src", "left_semi")
        .join(shuffled(ids.withColumnRenamed("station_id", "dst")), "dst", "left_semi")
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .withColumn("rel_type", F.lit("GOES_TO"))
    )
    return Graph(nodes.withColumn("labels", F.array(F.lit("Station"))), edges)


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Every link plus its reverse, duplicates and self-loops kept."""
    swap = {"source_station_id": "target_station_id", "target_station_id": "source_station_id"}
    rev = links.select(*[F.col(swap.get(c, c)).alias(c) for c in links.columns])
    return links.unionByName(rev)


def exclude_nodes(stations: DataFrame, links: DataFrame, ids: DataFrame | list[int]) -> tuple[DataFrame, DataFrame]:
    """(stations, links) without the given stations and every link touching them."""
    if isinstance(ids, DataFrame):
        drop = ids.select(F.col(ids.columns[0]).cast("long").alias("_x")).distinct()
        st = stations.join(drop, stations["station_id"] == drop["_x"], "left_anti")
        lk = links.join(drop, links["source_station_id"] == drop["_x"], "left_anti")
        lk = lk.join(drop, lk["target_station_id"] == drop["_x"], "left_anti")
        return st, lk
    keep = [int(x) for x in ids]
    return (
        stations.where(~F.col("station_id").isin(keep)),
        links.where(~F.col("source_station_id").isin(keep) & ~F.col("target_station_id").isin(keep)),
    )


def station_id(stations: DataFrame, name: str) -> int:
    """The one station whose trimmed name equals the trimmed ``name`` (case kept)."""
    rows = stations.where(trimmed("station_name") == trimmed(F.lit(name))).select("station_id").distinct().limit(2).collect()
    if len(rows) != 1:
        raise UnknownStation(f"{name!r} matches {'no' if not rows else 'more than one'} station")
    return int(rows[0]["station_id"])


def shortest_path(stations: DataFrame, links: DataFrame, source_id: int, target_id: int) -> DataFrame:
    g = network(stations, links)
    return paths.shortest_path(g.nodes, g.edges, source_id, target_id)


def hop_distances(stations: DataFrame, links: DataFrame, source_id: int) -> DataFrame:
    g = network(stations, links)
    return paths.hop_distances(g.nodes, g.edges, source_id).select(
        F.col("node_id").alias("station_id"), F.col("hops").cast("int").alias("hops")
    )


def decode_path(stations: DataFrame, path: DataFrame) -> DataFrame:
    """Rows (position, station_id, station_name) for a path given as one ``node_ids`` array.

    Names are trimmed; an id that is not a station gets a null name.
    """
    names = stations.select("station_id", trimmed("station_name").alias("station_name"))
    stops = path.select(F.posexplode("node_ids").alias("position", "station_id"))
    return (
        stops.join(shuffled(names), "station_id", "left")
        .select(F.col("position").cast("int").alias("position"), "station_id", "station_name")
        .orderBy("position")
    )


def path_of_ids(spark, ids: list[int]) -> DataFrame:
    return spark.createDataFrame([([int(x) for x in ids],)], "node_ids array<long>")


def named_route(stations: DataFrame, links: DataFrame, source_name: str, target_name: str) -> DataFrame:
    src = station_id(stations, source_name)
    dst = station_id(stations, target_name)
    return decode_path(stations, shortest_path(stations, links, src, dst))


def reroute_after_closure(
    stations: DataFrame, links: DataFrame, source_name: str, target_name: str, closed_id: int
) -> DataFrame:
    """The route before and after closing one station, with hops and names."""
    src = station_id(stations, source_name)
    dst = station_id(stations, target_name)
    names = stations.select("station_id", trimmed("station_name").alias("station_name"))
    base = shortest_path(stations, links, src, dst).withColumn("scenario", F.lit("baseline"))
    st2, lk2 = exclude_nodes(stations, links, [closed_id])
    closed = shortest_path(st2, lk2, src, dst).withColumn("scenario", F.lit("closed"))
    both = base.unionByName(closed)
    stops = both.select("scenario", F.posexplode("node_ids").alias("pos", "station_id")).join(shuffled(names), "station_id", "left")
    named = stops.groupBy("scenario").agg(
        F.sort_array(F.collect_list(F.struct("pos", "station_name"))).alias("s")
    )
    return both.join(named, "scenario").select(
        "scenario",
        F.col("total_cost").cast("int").alias("hops"),
        "node_ids",
        F.transform("s", lambda x: x["station_name"]).alias("station_names"),
    )


def closure_sensitivity(stations: DataFrame, links: DataFrame, source_id: int, target_id: int) -> DataFrame:
    """For each inner stop of the route, the route length once that stop closes."""
    g = network(stations, links)
    edges = materialize(g.edges)
    base = materialize(paths.shortest_path(g.nodes, edges, source_id, target_id))
    inner = base.select(
        F.col("total_cost").cast("int").alias("baseline_hops"),
        F.explode(F.slice("node_ids", 2, F.greatest(F.size("node_ids") - 2, F.lit(0)))).alias("closed_station_id"),
    )
    hops = paths.hops_with_closures(edges, base).withColumnRenamed("closed_id", "closed_station_id")
    return (
        inner.join(shuffled(hops), "closed_station_id", "left")
        .select(
            "closed_station_id",
            "baseline_hops",
            F.col("hops").cast("int").alias("closed_hops"),
            (F.col("hops") - F.col("baseline_hops")).cast("int").alias("delta"),
        )
    )


def weighted_route(stations: DataFrame, links: DataFrame, source_id: int, target_id: int) -> DataFrame:
    """The route of least travel time; links without a usable time can't be travelled."""
    ids = stations.select("station_id")
    timed = (
        links.where(F.col("travel_seconds") >= 0)
        .select(F.col("source_station_id").alias("src"), F.col("target_station_id").alias("dst"), F.col("travel_seconds").alias("cost"))
        .join(shuffled(ids.withColumnRenamed("station_id", "src")), "src", "left_semi")
        .join(shuffled(ids.withColumnRenamed("station_id", "dst")), "dst", "left_semi")
    )
    route = paths.cheapest_path(ids.withColumnRenamed("station_id", "node_id"), timed, source_id, target_id)
    return route.withColumnRenamed("total_cost", "total_seconds")


# -- default route ----------------------------------------------------------------
def _named_alone(stations: DataFrame) -> DataFrame:
    """Stations whose trimmed name no other station has."""
    return stations.groupBy(trimmed("station_name").alias("station_name")).agg(
        F.min("station_id").alias("station_id"), F.count_distinct("station_id").alias("n")
    ).where(F.col("n") == 1).drop("n")


def default_ends(stations: DataFrame, links: DataFrame) -> tuple[int, int] | None:
    """(source, target) of the route that jobs use when the caller names none.

    The source is the smallest uniquely named station that reaches another one
    in two hops or more, the target the farthest of those. None if there is none.
    """
    g = network(stations, links)
    unique = _named_alone(stations)
    # Whoever reaches a station in two hops or more has one exactly two hops away.
    edges = materialize(g.edges)
    a = edges.select(F.col("src").alias("station_id"), F.col("dst").alias("via"))
    b = edges.select(F.col("src").alias("via"), F.col("dst").alias("end"))
    two = a.join(shuffled(b), "via").where(F.col("station_id") != F.col("end")).select("station_id", "end")
    far = two.join(shuffled(a.withColumnRenamed("via", "end")), ["station_id", "end"], "left_anti")
    starts = materialize(unique.join(shuffled(far), "station_id", "left_semi").select("station_id"))
    row = starts.agg(F.min("station_id").alias("source")).first()
    while row["source"] is not None:
        source = int(row["source"])
        reached = paths.hop_distances(g.nodes, edges, source).where(F.col("hops") >= 2).withColumnRenamed("node_id", "station_id")
        end = reached.join(shuffled(unique), "station_id").orderBy(F.col("hops").desc(), "station_id").first()
        if end is not None:
            return source, int(end["station_id"])
        row = starts.where(F.col("station_id") > source).agg(F.min("station_id").alias("source")).first()
    return None


def default_closure(stations: DataFrame, links: DataFrame, route: list[int]) -> int:
    """The inner stop nearest the target that can close without cutting the route, else the last one."""
    inner = route[1:-1]
    for stop in reversed(inner):
        if not shortest_path(*exclude_nodes(stations, links, [stop]), route[0], route[-1]).isEmpty():
            return stop
    return inner[-1]


def network_weak_points(stations: DataFrame, links: DataFrame) -> DataFrame:
    """Stations and links whose closure cuts the network apart, with the number of stations each cuts off."""
    graph = network(stations, links)
    return weak_points(graph.nodes, graph.edges).select(
        F.when(F.col("other_id").isNull(), "station").otherwise("link").alias("kind"),
        F.col("node_id").alias("station_id"), F.col("other_id").alias("other_station_id"), "cut_off_count",
    )
