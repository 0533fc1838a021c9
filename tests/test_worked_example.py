"""One small set of made-up rentals, and what each report says about it, worked out by hand."""

from __future__ import annotations

import datetime
import statistics

import numpy as np
import pytest

from dockflow.operators import cleaning, demand, fleet, graph, quality, stats
from tests.helpers import raw_lines


@pytest.fixture(scope="module")
def trips(spark):
    line = lambda rental, bike, start, end, a, b, names, seconds: {
        "rental_id": rental, "bike_id": bike, "start_rental_date_time": start, "end_rental_date_time": end,
        "start_station_id": a, "end_station_id": b, "start_station_name": names[0], "end_station_name": names[1],
        "duration": seconds}
    first = line("1", "7", "2017-03-01 08:00:00", "2017-03-01 08:10:00", "1", "2", ("A", "B"), "600")
    return cleaning.clean_trips(raw_lines(spark, [
        first, first,
        line("2", "7", "2017-03-01 09:00:00", "2017-03-01 09:30:00", "2", "1", ("B", "A"), "1800"),
        line("3", "8", "2017-04-03 08:00:00", "2017-04-03 09:00:00", "1", "1", ("A", "A"), "3600"),
        line("4", "8", "2018-03-05 12:00:00", "2018-03-05 12:20:00", "1", "3", ("New A", "C"), "1200")])).cache()


def rows_of(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=repr)


def test_trip_and_rental_numbers(trips):
    assert rows_of(cleaning.distinct_rental_ids(trips)) == [(5, 4)]


def test_months_of_different_years_stay_apart(trips):
    assert rows_of(demand.year_month_counts(trips)) == [(2017, 3, 3, 1, pytest.approx(50 / 3)), (2017, 4, 1, 1, 60.0), (2018, 3, 1, 1, 20.0)]
    assert rows_of(demand.top_links_per_month(trips, n=1)) == [(2017, 3, 1, 1, 2, 2), (2017, 4, 1, 1, 1, 1), (2018, 3, 1, 1, 3, 1)]


def test_mean_durations_in_rounded_and_exact_hours(trips):
    assert list(map(tuple, demand.monthly_mean_duration(trips).collect())) == [("April", 1.0), ("March", 0.25)]
    assert list(map(tuple, demand.monthly_mean_duration(trips, corrected=True).collect())) == [
        ("April", 1.0), ("March", pytest.approx(7 / 24))]
    counted = demand.counted(trips, "start_month", "duration_hour")
    assert list(map(tuple, demand.monthly_mean_duration(counted).collect())) == [("April", 1.0), ("March", 0.25)]
    exact = statistics.variance([1 / 6, 1 / 6, 1 / 2, 1, 1 / 3])
    assert rows_of(stats.duration_variance(trips)) == [(pytest.approx(0.3), pytest.approx(exact))]


def test_round_trips_by_origin(trips):
    assert rows_of(demand.round_trip_share(trips)) == [(1, 4, 1, 0.25), (2, 1, 0, 0.0)]


def test_hourly_profile_divides_by_the_days_of_its_type(trips):
    weekdays = np.busday_count("2017-03-01", "2018-03-06")
    profile = {tuple(row)[:3]: tuple(row)[3:] for row in demand.station_hour_profile(trips).collect()}
    assert profile[1, "weekday", 8] == pytest.approx((3 / weekdays, 0, -3 / weekdays))
    assert profile[1, "weekday", 9] == pytest.approx((0, 2 / weekdays, 2 / weekdays))


def test_bikes_count_repeated_lines_once(trips):
    at = datetime.datetime
    assert rows_of(fleet.bike_usage(trips)) == [
        (7, 2, pytest.approx(2 / 3), 2, at(2017, 3, 1, 8), at(2017, 3, 1, 9)),
        (8, 2, pytest.approx(4 / 3), 2, at(2017, 4, 3, 8), at(2018, 3, 5, 12))]


def test_stations_on_one_side_only(spark, trips):
    stations = spark.createDataFrame([(1, "A"), (2, "B"), (9, "Z")], "station_id long, station_name string")
    day = datetime.date(2018, 3, 5)
    assert rows_of(quality.unknown_station_ids(trips, stations)) == [(3, 0, 1, day, day)]
    assert rows_of(quality.stations_without_trips(trips, stations)) == [(9, "Z")]


def test_names_of_a_renamed_station(trips):
    assert rows_of(quality.station_name_history(trips), "station_id", "station_name", "n_uses") == [
        (1, "A", 5), (1, "New A", 1), (2, "B", 3), (3, "C", 1)]


def test_late_lines_of_an_extract(spark):
    late = {"source_file": "trips_week_20170306.csv"}
    raw = raw_lines(spark, [{}, late, {**late, "start_rental_date_time": "unreadable"}])
    assert rows_of(cleaning.late_lines_by_extract(raw)) == [
        ("trips_week_20170227.csv", datetime.date(2017, 2, 27), 1, 0, 0, None),
        ("trips_week_20170306.csv", datetime.date(2017, 3, 6), 2, 1, 1, 5)]


def test_links_between_different_stations(spark, trips):
    edges = graph.station_edges(trips)
    assert rows_of(graph.edges_without_loops(edges)) == [(1, 2, 2), (1, 3, 1), (2, 1, 1)]
    assert rows_of(graph.component_sizes(graph.strong_components(edges))) == [(1, 2), (3, 1)]


def test_undocked_rentals_and_where_the_bike_turned_up(spark):
    line = lambda rental, start, a, b, bike="7": {"rental_id": rental, "bike_id": bike, "start_station_id": a,
                                                  "end_station_id": b, "start_rental_date_time": f"2017-03-{start}:00"}
    raw = raw_lines(spark, [
        line("1", "01 08:00", "1", None), line("1.0", "01 08:00", "1", "?"),  # one rental on two lines
        line("2", "01 08:00", "4", "5"),  # starts at the same time, so the bike isn't found there
        line("3", "03 09:30", "6", None), line("4", "03 09:30", "5", "1"), line("5", "03 10:00", "2", None),
        line("6", "01 08:00", "1", None, bike="8"), line("6", "01 08:00", "1", "3", bike="8")])  # a later line docks it
    assert rows_of(fleet.undocked_rentals(raw), "rental_id", "found_station_id", "hours_missing") == [
        (1, 5, 49.5), (3, 2, 0.5), (5, None, None)]
