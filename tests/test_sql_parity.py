"""Every job that has a DuckDB statement returns the same rows as that statement.

Runs on the smallest scale and on the deliberately messy copy of the tables
(nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from tests.frames import compare_with_sql
from dockflow.operators import cleaning, demand, fleet, graph, layers, planning, profiles, quality, spatial, stats
from dockflow.plans import graph_reports, planning_reports, station_reports, trip_reports, trip_upsert

CASES = {
    "clean_trips": (trip_reports.clean_trips, cleaning.CLEAN_TRIPS_TABLE_SQL),
    "clean_trips_corrected": (trip_reports.clean_trips_corrected, cleaning.CLEAN_TRIPS_CORRECTED_TABLE_SQL),
    "trip_quarantine": (trip_reports.trip_quarantine, cleaning.TRIP_QUARANTINE_SQL),
    "trip_null_counts": (trip_reports.trip_null_counts, cleaning.TRIP_NULL_COUNTS_SQL),
    "duplicate_rental_lines": (trip_reports.duplicate_rental_lines, cleaning.DUPLICATE_RENTAL_LINES_SQL),
    "late_lines_by_extract": (trip_reports.late_lines_by_extract, cleaning.LATE_LINES_BY_EXTRACT_SQL),
    "distinct_rental_ids": (trip_reports.distinct_rental_ids, cleaning.DISTINCT_RENTAL_IDS_SQL),
    "top_links": (trip_reports.top_links, demand.TOP_LINKS_SQL),
    "top_stations_start": (trip_reports.top_stations_start, demand.TOP_STATIONS_START_SQL),
    "top_stations_end": (trip_reports.top_stations_end, demand.TOP_STATIONS_END_SQL),
    "time_of_day_frequency_start": (trip_reports.time_of_day_frequency_start,
                                    demand.TIME_OF_DAY_FREQUENCY_START_SQL),
    "time_of_day_frequency_end": (trip_reports.time_of_day_frequency_end, demand.TIME_OF_DAY_FREQUENCY_END_SQL),
    "weekday_frequency": (trip_reports.weekday_frequency, demand.WEEKDAY_FREQUENCY_SQL),
    "month_frequency": (trip_reports.month_frequency, demand.MONTH_FREQUENCY_SQL),
    "daily_trip_counts": (trip_reports.daily_trip_counts, demand.DAILY_TRIP_COUNTS_SQL),
    "monthly_mean_duration": (trip_reports.monthly_mean_duration, demand.MONTHLY_MEAN_DURATION_SQL),
    "monthly_mean_duration_corrected": (trip_reports.monthly_mean_duration_corrected,
                                        demand.MONTHLY_MEAN_DURATION_CORRECTED_SQL),
    "station_net_flow_daily": (trip_reports.station_net_flow_daily, demand.STATION_NET_FLOW_DAILY_SQL),
    "year_month_counts": (trip_reports.year_month_counts, demand.YEAR_MONTH_COUNTS_SQL),
    "top_links_per_month": (trip_reports.top_links_per_month, demand.TOP_LINKS_PER_MONTH_SQL),
    "weekday_hour_counts": (trip_reports.weekday_hour_counts, demand.WEEKDAY_HOUR_COUNTS_SQL),
    "daily_counts_filled": (trip_reports.daily_counts_filled, demand.DAILY_COUNTS_FILLED_SQL),
    "rolling_7day_counts": (trip_reports.rolling_7day_counts, demand.ROLLING_7DAY_COUNTS_SQL),
    "round_trip_share": (trip_reports.round_trip_share, demand.ROUND_TRIP_SHARE_SQL),
    "station_hour_profile": (trip_reports.station_hour_profile, demand.STATION_HOUR_PROFILE_SQL),
    "trip_statistics": (trip_reports.trip_statistics, stats.TRIP_STATISTICS_SQL),
    "duration_variance": (trip_reports.duration_variance, stats.DURATION_VARIANCE_SQL),
    "trip_correlations": (trip_reports.trip_correlations, stats.TRIP_CORRELATIONS_SQL),
    "median_duration": (trip_reports.median_duration, stats.MEDIAN_DURATION_SQL),
    "trips_above_median": (trip_reports.trips_above_median, stats.TRIPS_ABOVE_MEDIAN_SQL),
    "trips_above_median_corrected": (trip_reports.trips_above_median_corrected,
                                     stats.TRIPS_ABOVE_MEDIAN_CORRECTED_SQL),
    "link_duration_stats": (trip_reports.link_duration_stats, stats.LINK_DURATION_STATS_SQL),
    "duration_histogram": (trip_reports.duration_histogram, stats.DURATION_HISTOGRAM_SQL),
    "duration_hour_fit": (trip_reports.duration_hour_fit, stats.DURATION_HOUR_FIT_SQL),
    "bike_usage": (trip_reports.bike_usage, fleet.BIKE_USAGE_SQL),
    "bike_relocations": (trip_reports.bike_relocations, fleet.BIKE_RELOCATIONS_SQL),
    "station_stock_needs": (planning_reports.station_stock_needs, planning.STATION_STOCK_NEEDS_SQL),
    "bikes_in_use": (planning_reports.bikes_in_use, planning.BIKES_IN_USE_SQL),
    "undocked_rentals": (trip_reports.undocked_rentals, fleet.UNDOCKED_RENTALS_SQL),
    "trip_upsert": (trip_reports.trip_upsert, trip_upsert.TRIP_UPSERT_SQL),
    "station_null_columns": (station_reports.station_null_columns, layers.STATION_NULL_COLUMNS_SQL),
    "station_uniqueness": (station_reports.station_uniqueness, layers.STATION_UNIQUENESS_SQL),
    "station_duplicate_coordinates": (station_reports.station_duplicate_coordinates,
                                      layers.STATION_DUPLICATE_COORDINATES_SQL),
    "station_dimension": (station_reports.station_dimension, layers.STATION_DIMENSION_SQL),
    "poi_categories": (station_reports.poi_categories, layers.POI_CATEGORIES_SQL),
    "poi_layer": (station_reports.poi_layer, layers.POI_LAYER_SQL),
    "poi_class_values": (station_reports.poi_class_values, layers.POI_CLASS_VALUES_SQL),
    "pois_near_stations": (station_reports.pois_near_stations, spatial.POIS_NEAR_STATIONS_SQL),
    "pois_within_radius_circle": (station_reports.pois_within_radius_circle, spatial.POIS_WITHIN_RADIUS_CIRCLE_SQL),
    "station_category_counts": (station_reports.station_category_counts, spatial.STATION_CATEGORY_COUNTS_SQL),
    "station_class_counts": (station_reports.station_class_counts, spatial.STATION_CLASS_COUNTS_SQL),
    "station_poi_volume": (station_reports.station_poi_volume, spatial.STATION_POI_VOLUME_SQL),
    "nearest_rail_station": (station_reports.nearest_rail_station, spatial.NEAREST_RAIL_STATION_SQL),
    "link_distance_speed": (station_reports.link_distance_speed, spatial.LINK_DISTANCE_SPEED_SQL),
    "trip_speed_outliers": (station_reports.trip_speed_outliers, spatial.TRIP_SPEED_OUTLIERS_SQL),
    "unknown_station_ids": (station_reports.unknown_station_ids, quality.UNKNOWN_STATION_IDS_SQL),
    "stations_without_trips": (station_reports.stations_without_trips, spatial.STATIONS_WITHOUT_TRIPS_SQL),
    "station_name_history": (station_reports.station_name_history, quality.STATION_NAME_HISTORY_SQL),
    "modal_time_of_day_start": (station_reports.modal_time_of_day_start, profiles.MODAL_TIME_OF_DAY_START_SQL),
    "modal_time_of_day_end": (station_reports.modal_time_of_day_end, profiles.MODAL_TIME_OF_DAY_END_SQL),
    "station_period_counts_start": (station_reports.station_period_counts_start,
                                    profiles.STATION_PERIOD_COUNTS_START_SQL),
    "station_period_counts_end": (station_reports.station_period_counts_end, profiles.STATION_PERIOD_COUNTS_END_SQL),
    "station_modal_period_start": (station_reports.station_modal_period_start,
                                   profiles.STATION_MODAL_PERIOD_START_SQL),
    "station_modal_period_end": (station_reports.station_modal_period_end, profiles.STATION_MODAL_PERIOD_END_SQL),
    "station_period_volume_start": (station_reports.station_period_volume_start,
                                    profiles.STATION_PERIOD_VOLUME_START_SQL),
    "station_period_volume_end": (station_reports.station_period_volume_end,
                                  profiles.STATION_PERIOD_VOLUME_END_SQL),
    "station_buffers": (station_reports.station_buffers, layers.STATION_BUFFERS_SQL),
    "building_footprints": (station_reports.building_footprints, layers.BUILDING_FOOTPRINTS_SQL),
    "layer_extent": (station_reports.layer_extent, layers.LAYER_EXTENT_SQL),
    "buildings_near_stations": (station_reports.buildings_near_stations, spatial.BUILDINGS_NEAR_STATIONS_SQL),
    "station_poi_profile_start": (station_reports.station_poi_profile_start, spatial.STATION_POI_PROFILE_START_SQL),
    "station_poi_profile_end": (station_reports.station_poi_profile_end, spatial.STATION_POI_PROFILE_END_SQL),
    "station_edges": (graph_reports.station_edges, graph.STATION_EDGES_SQL),
    "station_vertices": (graph_reports.station_vertices, graph.STATION_VERTICES_SQL),
    "in_degrees": (graph_reports.in_degrees, graph.IN_DEGREES_SQL),
    "out_degrees": (graph_reports.out_degrees, graph.OUT_DEGREES_SQL),
    "degrees": (graph_reports.degrees, graph.DEGREES_SQL),
    "edges_without_loops": (graph_reports.edges_without_loops, graph.EDGES_WITHOUT_LOOPS_SQL),
    "station_graph": (graph_reports.station_graph, graph.STATION_GRAPH_SQL),
    "strong_components": (graph_reports.strong_components, graph.STRONG_COMPONENTS_SQL),
    "component_sizes": (graph_reports.component_sizes, graph.COMPONENT_SIZES_SQL),
    "weak_components": (graph_reports.weak_components, graph.WEAK_COMPONENTS_SQL),
    "triangle_counts": (graph_reports.triangle_counts, graph.TRIANGLE_COUNTS_SQL),
    "hub_hop_distances": (graph_reports.hub_hop_distances, graph.HUB_HOP_DISTANCES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    problems = compare_with_sql(job(spark, data_dir), sql, data_dir)
    assert not problems, problems
