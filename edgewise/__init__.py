"""Distributed property-graph analytics on Spark DataFrames.

A graph is two DataFrames, one of nodes and one of edges. The package
builds graphs from ordinary tables, matches patterns with joins and runs
graph algorithms (connected components, PageRank, shortest paths, Jaccard
similarity, Louvain, FastRP, nearest neighbours) as Spark jobs.

Layout:

- ``sources``   declared schemas, table readers and versioned table storage
- ``functions`` column expressions shared by the jobs
- ``operators`` graph construction and the graph algorithms
- ``plans``     the analytic jobs of the four workloads
- ``streaming`` incremental and streaming variants of those jobs
"""

from edgewise.graph import Graph

__all__ = ["Graph"]
