"""Station profiles and station-file rules on hand-built tables."""

from __future__ import annotations

from dockflow.functions.geo import with_bng
from dockflow.operators import layers, profiles, spatial
from dockflow.operators.cleaning import clean_trips
from dockflow.plans.station_reports import modal_time_of_day_start
from dockflow.plans.trip_reports import cleaned
from tests.frames import compare_with_sql
from tests.helpers import raw_lines


def _dimension(spark, rows):
    stations = spark.createDataFrame(rows, "station_id long, station_name string, longitude double, latitude double, "
                                           "line_no long")
    return layers.station_dimension(stations)


def test_profile_of_a_station_with_pois_but_no_trips(spark):
    dimension = _dimension(spark, [(1, "Dock A", -0.12, 51.5, 1), (2, "Dock B", -0.10, 51.52, 2)])
    point = dimension.filter("station_id = 1").select("x", "y").first()
    # One made-up cafe 10 m east of dock 1.
    pois = spark.createDataFrame([("p1", "cafe", "bar and restaurants", point.x + 10, point.y)],
                                 "osm_id string, fclass string, building_category string, x double, y double")
    pairs = spatial.pois_near_stations(pois, dimension)
    trips = clean_trips(raw_lines(spark, [{"start_station_id": "2", "end_station_id": "2"}]))
    profile = profiles.station_poi_profile(pairs, trips, "start").collect()
    assert len(profile) == 1
    row = profile[0].asDict()
    assert row["station_id"] == 1 and row["bar and restaurants"] == 1 and row["mode_start_time_of_day"] is None
    assert all(row[c] is None for c in ("shop", "culture", "Other"))
    modal = {r.station_id for r in profiles.station_modal_period(trips, dimension, "start").collect()}
    assert modal == {2}
    volume = {r.station_id for r in profiles.station_poi_volume(pairs, dimension).collect()}
    assert volume == {1}


def test_first_line_wins_and_later_copies_of_a_point_are_reported(spark):
    stations = spark.createDataFrame(
        [(1, "A", -0.12, 51.5, 1), (1, "B", -0.11, 51.5, 2), (2, "C", -0.12, 51.5, 3)],
        "station_id long, station_name string, longitude double, latitude double, line_no long")
    duplicates = [r.line_no for r in layers.station_duplicate_coordinates(stations).collect()]
    assert duplicates == [3]
    kept = {r.station_id: r.station_name for r in layers.dedupe_stations(stations).collect()}
    assert kept == {1: "A", 2: "C"}


def test_missing_coordinates_project_to_null(spark):
    df = spark.createDataFrame([(None, None)], "longitude double, latitude double")
    row = with_bng(df).first()
    assert row.x is None and row.y is None


def test_modal_ties_at_larger_scale(spark, data_root):
    folder = f"{data_root}/sf0.1"
    from dockflow.operators.profiles import MODAL_TIME_OF_DAY_START_SQL

    assert compare_with_sql(modal_time_of_day_start(spark, folder), MODAL_TIME_OF_DAY_START_SQL, folder) == []


def test_renamed_dock_is_one_mode_but_two_volume_rows(spark):
    rows = [{"rental_id": "1", "start_station_name": "Old name"}, {"rental_id": "2", "start_station_name": "New name"}]
    trips = clean_trips(raw_lines(spark, rows))
    assert profiles.modal_time_of_day(trips, "start").count() == 1
    assert profiles.station_period_counts(trips, "start").count() == 2
    assert cleaned is not None
