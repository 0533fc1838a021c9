"""Jobs over the station graph built from the cleaned trips of a data folder.

The edge table is materialised once per job; every graph algorithm then
works on station pairs, not on trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import graph
from dockflow.plans.trip_reports import cleaned
from dockflow.session import checkpoint_root, scratch_dir
from dockflow.sources.sinks import write_table


def edges_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted station edges, checkpointed."""
    checkpoint_root(spark)
    return graph.station_edges(cleaned(spark, data_dir)).checkpoint(eager=True)


def station_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.station_edges(cleaned(spark, data_dir))


def station_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.station_vertices(graph.station_edges(cleaned(spark, data_dir)))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.in_degrees(graph.station_edges(cleaned(spark, data_dir)))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.out_degrees(graph.station_edges(cleaned(spark, data_dir)))


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degrees(graph.station_edges(cleaned(spark, data_dir)))


def edges_without_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edges_without_loops(graph.station_edges(cleaned(spark, data_dir)))


def station_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the edge and vertex tables, and return every vertex's degrees."""
    out = out_dir or scratch_dir(spark, "station_graph")
    write_table(graph.station_edges(cleaned(spark, data_dir)), f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    write_table(graph.station_vertices(edges), f"{out}/vertices")
    return graph.vertex_degrees(edges)


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.strong_components(edges_of(spark, data_dir))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.component_sizes(graph.strong_components(edges_of(spark, data_dir)))


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.weak_components(edges_of(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.triangle_counts(edges_of(spark, data_dir))


def hub_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = edges_of(spark, data_dir)
    hub = graph.busiest_origin(edges)
    if hub is None:
        return graph.station_vertices(edges).selectExpr("id", "CAST(NULL AS INT) AS hops")
    return graph.hop_distances(edges, hub)


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pagerank(edges_of(spark, data_dir))
