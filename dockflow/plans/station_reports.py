"""Jobs over the station file, the map layers and their joins with the trips.

The projected layers are stored once per job and the spatial joins read
the stored columns, so the projection runs once per point rather than once
per candidate pair or pushed-down filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import layers, profiles, quality, spatial
from dockflow.plans.trip_reports import cleaned
from dockflow.session import checkpoint_root, scratch_dir
from dockflow.sources.sinks import write_geo_table, write_table
from dockflow.sources.tables import read_buildings, read_point_layer, read_stations, table_path


def stations_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stations(spark, table_path(data_dir, "stations"))


def materialise(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small derived table by checkpointing it to the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def build_station_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit the station file, then write and return the deduplicated, projected station table.

    The audits (columns with missing values, per-column uniqueness, repeated
    coordinates) run on the file as delivered and are written beside the
    dimension table.
    """
    out = out_dir or scratch_dir(spark, "station_dimension")
    stations = stations_raw(spark, data_dir)
    write_table(layers.station_null_columns(stations), f"{out}/audit_null_columns")
    write_table(layers.station_uniqueness(stations), f"{out}/audit_uniqueness")
    write_table(layers.station_duplicate_coordinates(stations), f"{out}/audit_duplicate_coordinates")
    write_table(layers.station_dimension(stations), f"{out}/station_dimension")
    return spark.read.parquet(f"{out}/station_dimension")


def build_poi_layer(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    crs: str = "EPSG:4326") -> DataFrame:
    """Write and return the projected, categorised POI layer."""
    out = out_dir or scratch_dir(spark, "poi_layer")
    pois = read_point_layer(spark, table_path(data_dir, "pois"), crs)
    write_table(layers.poi_layer(pois, crs), out)
    return spark.read.parquet(out)


def load_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The projected station dimension, checkpointed for use in joins (no audits, no report)."""
    return materialise(layers.station_dimension(stations_raw(spark, data_dir)))


def load_poi_layer(spark: SparkSession, data_dir: str, crs: str = "EPSG:4326") -> DataFrame:
    """The projected POI layer, checkpointed for use in joins."""
    return materialise(layers.poi_layer(read_point_layer(spark, table_path(data_dir, "pois"), crs), crs))


def build_rail_layer(spark: SparkSession, data_dir: str, crs: str = "EPSG:4326") -> DataFrame:
    rails = read_point_layer(spark, table_path(data_dir, "rail_stations"), crs)
    return materialise(layers.project_point_layer(rails, crs))


def build_building_footprints(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              crs: str = "EPSG:4326") -> DataFrame:
    """Write and return the projected footprint layer."""
    out = out_dir or scratch_dir(spark, "building_footprints")
    buildings = read_buildings(spark, table_path(data_dir, "buildings"), crs)
    write_table(layers.building_footprints(buildings, crs), out)
    return spark.read.parquet(out)


def station_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.station_null_columns(stations_raw(spark, data_dir))


def station_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.station_uniqueness(stations_raw(spark, data_dir))


def station_duplicate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.station_duplicate_coordinates(stations_raw(spark, data_dir))


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_station_dimension(spark, data_dir)


def poi_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.poi_categories(read_point_layer(spark, table_path(data_dir, "pois")))


def poi_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_poi_layer(spark, data_dir)


def poi_class_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.poi_class_values(read_point_layer(spark, table_path(data_dir, "pois")))


def station_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.station_buffers(load_station_dimension(spark, data_dir))


def building_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_building_footprints(spark, data_dir)


def layer_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.layer_extent(load_station_dimension(spark, data_dir), load_poi_layer(spark, data_dir),
                               build_building_footprints(spark, data_dir), build_rail_layer(spark, data_dir))


def near_pairs(spark: SparkSession, data_dir: str, quad_segs: int | None = 5) -> DataFrame:
    """Station-POI pairs from the stored dimension and POI layer."""
    return spatial.pois_near_stations(load_poi_layer(spark, data_dir), load_station_dimension(spark, data_dir),
                                      quad_segs=quad_segs)


def pois_near_stations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the station-POI pair table (station point as WKT) and return the pairs."""
    out = out_dir or scratch_dir(spark, "pois_near_stations")
    dimension = load_station_dimension(spark, data_dir)
    pairs = spatial.pois_near_stations(load_poi_layer(spark, data_dir), dimension)
    write_table(pairs, f"{out}/pairs")
    stored = spark.read.parquet(f"{out}/pairs")
    points = dimension.select("station_id", "x", "y")
    write_geo_table(stored.join(points, "station_id"), f"{out}/pairs_wkt")
    return stored


def pois_within_radius_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_pairs(spark, data_dir, quad_segs=None)


def station_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.station_category_counts(near_pairs(spark, data_dir))


def station_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.station_class_counts(near_pairs(spark, data_dir))


def station_poi_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    dimension = load_station_dimension(spark, data_dir)
    pairs = spatial.pois_near_stations(load_poi_layer(spark, data_dir), dimension)
    return profiles.station_poi_volume(pairs, dimension)


def buildings_near_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.buildings_near_stations(build_building_footprints(spark, data_dir),
                                           load_station_dimension(spark, data_dir))


def nearest_rail_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.nearest_rail_station(load_station_dimension(spark, data_dir), build_rail_layer(spark, data_dir))


def link_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.link_distance_speed(cleaned(spark, data_dir), load_station_dimension(spark, data_dir))


def unknown_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_station_ids(cleaned(spark, data_dir), stations_raw(spark, data_dir))


def stations_without_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stations_without_trips(cleaned(spark, data_dir), load_station_dimension(spark, data_dir))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.station_name_history(cleaned(spark, data_dir))


def modal_time_of_day_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.modal_time_of_day(cleaned(spark, data_dir), "start")


def modal_time_of_day_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.modal_time_of_day(cleaned(spark, data_dir), "end")


def station_period_counts_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.station_period_counts(cleaned(spark, data_dir), "start")


def station_period_counts_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.station_period_counts(cleaned(spark, data_dir), "end")


def _map_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a map table (geometry as WKT text) and return it read back."""
    out = scratch_dir(spark, name)
    write_table(df, out)
    return spark.read.parquet(out)


def station_modal_period_start(spark: SparkSession, data_dir: str) -> DataFrame:
    df = profiles.station_modal_period(cleaned(spark, data_dir), load_station_dimension(spark, data_dir), "start")
    return _map_table(spark, df, "station_modal_period_start")


def station_modal_period_end(spark: SparkSession, data_dir: str) -> DataFrame:
    df = profiles.station_modal_period(cleaned(spark, data_dir), load_station_dimension(spark, data_dir), "end")
    return _map_table(spark, df, "station_modal_period_end")


def station_period_volume_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.station_period_volume(cleaned(spark, data_dir), load_station_dimension(spark, data_dir), "start")


def station_period_volume_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.station_period_volume(cleaned(spark, data_dir), load_station_dimension(spark, data_dir), "end")


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from dockflow.operators import learning

    return learning.daily_demand_forecast(cleaned(spark, data_dir))


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from dockflow.operators import learning

    return learning.station_profile_clusters(cleaned(spark, data_dir), near_pairs(spark, data_dir))


def station_poi_profile_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.station_poi_profile(near_pairs(spark, data_dir), cleaned(spark, data_dir), "start")


def station_poi_profile_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.station_poi_profile(near_pairs(spark, data_dir), cleaned(spark, data_dir), "end")


def trip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.trip_speed_outliers(cleaned(spark, data_dir), load_station_dimension(spark, data_dir))
