"""Reports over a few made-up rows, with the expected results written out."""

from __future__ import annotations

import pytest

from dockflow.operators import cleaning, layers, spatial, stats


@pytest.fixture(scope="module")
def link_trips(spark):
    rows = [(1, 7, 1, 2, 600.0), (2, 7, 1, 2, 600.0), (3, 8, 1, 2, 1200.0), (4, 8, 1, 2, 60.0),
            (5, 9, 2, 1, 0.0), (6, 9, 1, 1, 0.0), (7, 9, 1, 99, 30.0)]
    return spark.createDataFrame(rows, "rental_id int, bike_id int, start_station_id int, end_station_id int, duration double"
                                 ).selectExpr("*", "TIMESTAMP_NTZ'2023-01-02 08:00:00' AS start_rental_date_time")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_link_durations_weigh_repeated_values(link_trips):
    got = {row[:2]: row[2:] for row in rows_of(stats.link_duration_stats(link_trips))}
    assert got[(1, 2)] == (4, 10.25, 10.0, 60.0, 1200.0)
    assert got[(1, 99)] == (1, 0.5, 0.5, 30.0, 30.0)


def test_speed_outliers_need_two_listed_stations_apart(spark, link_trips):
    stations = spark.createDataFrame([(1, 0.0, 0.0), (2, 2700.0, 3600.0)], "station_id int, x double, y double")
    got = spatial.trip_speed_outliers(link_trips, stations).select("rental_id", "distance_m", "speed_kmh")
    assert rows_of(got) == [(4, 4500.0, 270.0), (5, 4500.0, None)]


def test_duplicate_lines_count_versions_and_files(spark):
    def line(rental, duration, file):
        return tuple({"rental_id": rental, "duration": duration, "source_file": file}.get(c)
                     for c in [*cleaning.TRIP_COLUMNS, "source_file"])

    lines = [line("1", "60", "a"), line("1", "60", "b"), line("2", "60", "a"), line("3", "60", "a"),
             line("3", "90", "a"), line("3", "90", "a"), line(None, "5", "a"), line(None, None, "a")]
    raw = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in [*cleaning.TRIP_COLUMNS, "source_file"]))
    got = cleaning.duplicate_rental_lines(raw).select("rental_id", "n_lines", "n_versions", "n_files")
    assert rows_of(got) == [("1", 2, 1, 2), ("3", 3, 2, 1), (None, 2, 2, 1)]


def test_duration_histogram_bins(link_trips):
    assert rows_of(stats.duration_histogram(link_trips)) == [(0, 0, 4), (2, 600, 2), (4, 1200, 1)]


def test_layer_lines_that_repeat_a_building_stay_apart(spark):
    ring = [(0.0, 51.5), (0.001, 51.5), (0.001, 51.501), (0.0, 51.5)]
    outline = [{"lon": lon, "lat": lat} for lon, lat in ring]
    buildings = spark.createDataFrame([("1", "house", outline), ("1", "house", outline), ("2", None, None)],
                                      "osm_id string, type string, outline array<struct<lon:double,lat:double>>")
    got = layers.building_footprints(buildings).select("osm_id", "valid", "ring").collect()
    assert sorted((r.osm_id, r.valid, len(r.ring)) for r in got) == [("1", True, 4), ("1", True, 4), ("2", False, 0)]
