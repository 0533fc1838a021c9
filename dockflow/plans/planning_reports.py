"""Planning jobs: where bikes and docks are needed, how the city is ridden, and where stations are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import change_points, clusters, communities, planning, profiles, routes
from dockflow.plans.graph_reports import edges_of
from dockflow.plans.station_reports import load_station_dimension, near_pairs
from dockflow.plans.trip_reports import cleaned
from dockflow.sources.tables import read_point_layer, table_path


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.rebalancing_plan(cleaned(spark, data_dir), load_station_dimension(spark, data_dir))


def station_stock_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.station_stock_needs(cleaned(spark, data_dir))


def bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.bikes_in_use(cleaned(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return communities.station_communities(edges_of(spark, data_dir))


def link_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.link_travel_times(cleaned(spark, data_dir))


def demand_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_points.demand_change_points(cleaned(spark, data_dir))


def poi_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.poi_clusters(read_point_layer(spark, table_path(data_dir, "pois")))


def new_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.new_station_sites(read_point_layer(spark, table_path(data_dir, "pois")),
                                      load_station_dimension(spark, data_dir))


def poi_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.poi_demand_correlation(near_pairs(spark, data_dir), cleaned(spark, data_dir),
                                           load_station_dimension(spark, data_dir))
