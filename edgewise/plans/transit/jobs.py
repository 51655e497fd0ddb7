"""Transit jobs that read stations and track links from a folder.

Route parameters (station names or ids) are arguments; ``job(spark,
source_dir, ...)``. Without them a job uses those of ``route_parameters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.columns import trimmed
from edgewise.plans.transit import core
from edgewise.sources.store import TableStore
from edgewise.sources.tables import read_table


def _tables(spark: SparkSession, source_dir: str):
    stations = read_table(spark, source_dir, "stations")
    links = read_table(spark, source_dir, "track_links")
    return stations, links


def symmetrize_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.symmetrize_links(read_table(spark, source_dir, "track_links"))


def _ends(stations: DataFrame, links: DataFrame, source_id: int | None, target_id: int | None) -> tuple[int, int]:
    if source_id is None or target_id is None:
        ends = core.default_ends(stations, links)
        if ends is None:
            raise core.UnknownStation("no station reaches another in two hops or more; name the ends of the route")
        source_id, target_id = (ends[0] if source_id is None else source_id), (ends[1] if target_id is None else target_id)
    return source_id, target_id


def _names(
    stations: DataFrame, links: DataFrame, source_name: str | None, target_name: str | None, ids: tuple[int, int] | None = None
) -> tuple[str, str]:
    if source_name is None or target_name is None:
        ids = ids or _ends(stations, links, None, None)
        rows = stations.where(F.col("station_id").isin(*ids)).select("station_id", "station_name").collect()
        names = {r["station_id"]: r["station_name"] for r in rows}
        source_name, target_name = source_name or names[ids[0]], target_name or names[ids[1]]
    return source_name, target_name


def _route(stations: DataFrame, links: DataFrame, ids: tuple[int, int] | None = None) -> list[int]:
    return list(core.shortest_path(stations, links, *(ids or _ends(stations, links, None, None))).first()["node_ids"])


def route_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ends and the closed station that the other jobs use by default; no row without a route."""
    stations, links = _tables(spark, source_dir)
    schema = "source_id long, target_id long, closed_station_id long"
    rows = []
    ends = core.default_ends(stations, links)
    if ends is not None:
        route = _route(stations, links, ends)
        rows = [(route[0], route[-1], core.default_closure(stations, links, route))]
    names = stations.select("station_id", trimmed("station_name").alias("name"))
    return (
        spark.createDataFrame(rows, schema)
        .join(names.withColumnsRenamed({"station_id": "source_id", "name": "source_name"}), "source_id")
        .join(names.withColumnsRenamed({"station_id": "target_id", "name": "target_name"}), "target_id")
        .select("source_id", "source_name", "target_id", "target_name", "closed_station_id")
    )


def exclude_nodes(spark: SparkSession, source_dir: str, station_ids: list[int] | None = None) -> DataFrame:
    """Links that touch none of the stations, by default the one that ``route_parameters`` closes."""
    stations, links = _tables(spark, source_dir)
    if station_ids is None:
        station_ids = [core.default_closure(stations, links, _route(stations, links))]
    return core.exclude_nodes(stations, links, station_ids)[1]


def shortest_path(
    spark: SparkSession, source_dir: str, source_id: int | None = None, target_id: int | None = None
) -> DataFrame:
    stations, links = _tables(spark, source_dir)
    return core.shortest_path(stations, links, *_ends(stations, links, source_id, target_id))


def weighted_route(
    spark: SparkSession, source_dir: str, source_id: int | None = None, target_id: int | None = None
) -> DataFrame:
    stations, links = _tables(spark, source_dir)
    return core.weighted_route(stations, links, *_ends(stations, links, source_id, target_id))


def hop_distances_from_station(spark: SparkSession, source_dir: str, source_id: int | None = None) -> DataFrame:
    stations, links = _tables(spark, source_dir)
    if source_id is None:
        source_id, _ = _ends(stations, links, None, None)
    return core.hop_distances(stations, links, source_id)


def named_route(
    spark: SparkSession, source_dir: str, source_name: str | None = None, target_name: str | None = None
) -> DataFrame:
    stations, links = _tables(spark, source_dir)
    return core.named_route(stations, links, *_names(stations, links, source_name, target_name))


def decode_path(spark: SparkSession, source_dir: str, station_ids: list[int] | None = None) -> DataFrame:
    stations, links = _tables(spark, source_dir)
    return core.decode_path(stations, core.path_of_ids(spark, station_ids or _route(stations, links)))


def reroute_after_closure(
    spark: SparkSession,
    source_dir: str,
    source_name: str | None = None,
    target_name: str | None = None,
    closed_id: int | None = None,
) -> DataFrame:
    stations, links = _tables(spark, source_dir)
    ends = _ends(stations, links, None, None) if None in (source_name, target_name, closed_id) else None
    names = _names(stations, links, source_name, target_name, ends)
    if closed_id is None:
        closed_id = core.default_closure(stations, links, _route(stations, links, ends))
    return core.reroute_after_closure(stations, links, *names, closed_id)


def closure_sensitivity(
    spark: SparkSession, source_dir: str, source_id: int | None = None, target_id: int | None = None
) -> DataFrame:
    stations, links = _tables(spark, source_dir)
    return core.closure_sensitivity(stations, links, *_ends(stations, links, source_id, target_id))


def transit_route_job(
    spark: SparkSession,
    source_dir: str,
    source_name: str | None = None,
    target_name: str | None = None,
    network_name: str = "transit",
    store: TableStore | None = None,
) -> DataFrame:
    """Build the network once, store it under a name, and return the named route.

    Values are trimmed on read; links whose ends are not stations are stored
    as a report. The stored node and edge tables replace any earlier graph
    of the same name atomically.
    """
    store = store or TableStore(spark)
    stations, links = _tables(spark, source_dir)
    source_name, target_name = _names(stations, links, source_name, target_name)
    for name in (source_name, target_name):
        core.station_id(stations, name)  # an unknown name leaves the stored network as it is
    stations = stations.select(
        "station_id", trimmed("station_name").alias("station_name"), trimmed("area_code").alias("area_code")
    )
    links = links.select(
        "source_station_id", "target_station_id",
        trimmed("relationship_type").alias("relationship_type"), trimmed("line_name").alias("line_name"),
        "travel_seconds",
    )
    ids = stations.select("station_id")
    dangling = links.join(
        ids.withColumnRenamed("station_id", "source_station_id"), "source_station_id", "left_anti"
    ).unionByName(links.join(ids.withColumnRenamed("station_id", "target_station_id"), "target_station_id", "left_anti"))
    store.write(f"graphs/{network_name}/dangling_links", dangling.distinct())
    g = core.network(stations, links)
    nodes = store.write(f"graphs/{network_name}/nodes", g.nodes)
    edges = store.write(f"graphs/{network_name}/edges", g.edges)
    stored_stations = nodes.select(F.col("node_id").alias("station_id"), "station_name")
    stored_links = edges.select(F.col("src").alias("source_station_id"), F.col("dst").alias("target_station_id"))
    return core.named_route(stored_stations, stored_links, source_name, target_name)


def network_weak_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.network_weak_points(*_tables(spark, source_dir))
