"""The property graph: one DataFrame of nodes and one of edges.

Nodes carry ``node_id LONG`` and ``labels ARRAY<STRING>`` plus any properties.
Edges carry ``src LONG``, ``dst LONG`` and ``rel_type STRING`` plus any
properties; parallel edges are repeated rows. A graph is immutable: every
reshaping step returns a new ``Graph`` whose DataFrames are lazy plans, so
Catalyst prunes columns and pushes filters through the whole chain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    nodes: DataFrame
    edges: DataFrame

    # -- construction -----------------------------------------------------
    @staticmethod
    def construct(
        nodes: DataFrame,
        edges: DataFrame,
        *,
        node_id: str = "node_id",
        src: str = "src",
        dst: str = "dst",
        rel_type: str | Column | None = None,
        labels: str | Column | None = None,
    ) -> "Graph":
        """Build a graph from arbitrary node and edge tables.

        Key columns are renamed to the graph's names and cast to LONG;
        other columns are kept as properties. A missing relationship type
        becomes ``'REL'`` and missing labels an empty array.
        """
        n = nodes.withColumnRenamed(node_id, "node_id").withColumn(
            "node_id", F.col("node_id").cast("long")
        )
        if labels is not None:
            lab = F.col(labels) if isinstance(labels, str) else labels
            n = n.withColumn("labels", lab)
        elif "labels" not in n.columns:
            n = n.withColumn("labels", F.array().cast("array<string>"))
        e = (
            edges.withColumnRenamed(src, "src")
            .withColumnRenamed(dst, "dst")
            .withColumn("src", F.col("src").cast("long"))
            .withColumn("dst", F.col("dst").cast("long"))
        )
        if rel_type is not None:
            rt = F.col(rel_type) if isinstance(rel_type, str) else rel_type
            e = e.withColumn("rel_type", rt)
        elif "rel_type" not in e.columns:
            e = e.withColumn("rel_type", F.lit("REL"))
        return Graph(n, e)

    # -- checks -------------------------------------------------------------
    def validation_findings(self) -> DataFrame:
        """Repeated node ids and edge ends that are not nodes, one row per finding.

        Columns: ``check``, ``entity_id``, ``row_count``. Dangling ends are
        found with anti joins, so neither table is collected.
        """
        dup = (
            self.nodes.groupBy("node_id")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit("duplicate_node_id").alias("check"), F.col("node_id").alias("entity_id"), "row_count")
        )
        ids = self.nodes.select("node_id").distinct()

        def dangling(side: str, check: str) -> DataFrame:
            return (
                self.edges.groupBy(F.col(side).alias("entity_id"))
                .agg(F.count(F.lit(1)).alias("row_count"))
                .join(ids, F.col("entity_id") == ids["node_id"], "left_anti")
                .select(F.lit(check).alias("check"), "entity_id", "row_count")
            )

        return dup.unionByName(dangling("src", "dangling_source")).unionByName(
            dangling("dst", "dangling_target")
        )

    # -- reshaping ----------------------------------------------------------
    def symmetrize(self) -> "Graph":
        """Append every edge reversed, keeping duplicates and self-loops."""
        swap = {"src": "dst", "dst": "src"}
        rev = self.edges.select(*[F.col(swap.get(c, c)).alias(c) for c in self.edges.columns])
        return Graph(self.nodes, self.edges.unionByName(rev))

    def exclude_nodes(self, ids: DataFrame | list[int]) -> "Graph":
        """Remove nodes and every edge touching them.

        ``ids`` is a list of ids or a one-column DataFrame of them; a table of
        ids is applied with anti joins rather than collected.
        """
        if isinstance(ids, DataFrame):
            drop = ids.select(F.col(ids.columns[0]).alias("_x")).distinct()
            nodes = self.nodes.join(drop, self.nodes["node_id"] == drop["_x"], "left_anti")
            edges = self.edges.join(drop, self.edges["src"] == drop["_x"], "left_anti")
            edges = edges.join(drop, edges["dst"] == drop["_x"], "left_anti")
            return Graph(nodes, edges)
        keep_n = ~F.col("node_id").isin(list(ids))
        keep_e = ~F.col("src").isin(list(ids)) & ~F.col("dst").isin(list(ids))
        return Graph(self.nodes.where(keep_n), self.edges.where(keep_e))

    def with_edge_types(self, *types: str) -> "Graph":
        return Graph(self.nodes, self.edges.where(F.col("rel_type").isin(list(types))))

    def with_label(self, label: str) -> "Graph":
        """Nodes carrying ``label`` and the edges between them."""
        nodes = self.nodes.where(F.array_contains("labels", label))
        ids = nodes.select("node_id")
        edges = self.edges.join(ids.withColumnRenamed("node_id", "src"), "src", "left_semi")
        edges = edges.join(ids.withColumnRenamed("node_id", "dst"), "dst", "left_semi")
        return Graph(nodes, edges)

    def with_property(self, column: str) -> "Graph":
        """Nodes that have ``column`` (not null), carrying it, and the edges among them."""
        nodes = self.nodes.where(F.col(column).isNotNull()).select("node_id", "labels", column)
        ids = nodes.select("node_id")
        edges = self.edges.join(ids.withColumnRenamed("node_id", "src"), "src", "left_semi")
        edges = edges.join(ids.withColumnRenamed("node_id", "dst"), "dst", "left_semi")
        return Graph(nodes, edges)

    def endpoints_only(self) -> "Graph":
        """Drop nodes that no edge touches (the projection of a stored graph)."""
        ends = (
            self.edges.select(F.col("src").alias("node_id"))
            .unionByName(self.edges.select(F.col("dst").alias("node_id")))
            .distinct()
        )
        return Graph(self.nodes.join(ends, "node_id", "left_semi"), self.edges)

    def sql(self, query: str, **params) -> DataFrame:
        """Run a parameterized Spark SQL query over this graph's ``nodes`` and ``edges``.

        The query names the tables as ``{nodes}`` and ``{edges}``; values are
        bound as named parameters (``:name``), never pasted into the text.
        """
        spark = self.nodes.sparkSession
        return spark.sql(query, args=params or None, nodes=self.nodes, edges=self.edges)

    def write_node_property(self, result: DataFrame, column: str, *, key: str = "node_id") -> "Graph":
        """Store an algorithm result as a node property.

        ``result`` holds ``key`` and ``column``; nodes outside it keep their
        previous value of the property (null when they had none).
        """
        res = result.select(F.col(key).alias("node_id"), F.col(column).alias("_new"))
        if column in self.nodes.columns:
            joined = self.nodes.join(res, "node_id", "left")
            nodes = joined.withColumn(column, F.coalesce(F.col("_new"), F.col(column))).drop("_new")
        else:
            nodes = self.nodes.join(res, "node_id", "left").withColumnRenamed("_new", column)
        return Graph(nodes, self.edges)

    def add_label(self, label: str, when) -> "Graph":
        """Add ``label`` to nodes matching ``when`` (a Column); labels stay distinct and sorted."""
        extra = F.when(when, F.array(F.lit(label))).otherwise(F.array().cast("array<string>"))
        labels = F.array_sort(F.array_distinct(F.concat(F.coalesce("labels", F.array().cast("array<string>")), extra)))
        return Graph(self.nodes.withColumn("labels", labels), self.edges)

    def label_counts(self) -> DataFrame:
        """Nodes per label; a node counts once under each of its distinct labels."""
        return (
            self.nodes.select("node_id", F.explode(F.array_distinct("labels")).alias("node_label"))
            .groupBy("node_label")
            .agg(F.count(F.lit(1)).alias("node_count"))
        )

    def relationship_type_counts(self) -> DataFrame:
        return self.edges.groupBy(F.col("rel_type").alias("relationship_type")).agg(
            F.count(F.lit(1)).alias("relationship_count")
        )
