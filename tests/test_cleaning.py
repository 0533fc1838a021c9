"""Cleaning rules of raw trip lines, case by case."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dockflow.operators import cleaning
from dockflow.operators.cleaning import CLEAN_COLUMNS, clean_trips, trip_null_counts, trip_quarantine
from dockflow.plans.trip_reports import raw_rentals
from tests.helpers import raw_lines


def test_day_parts_of_start_hours(spark):
    hours = [5, 6, 11, 12, 14, 15, 18, 19, 22, 23]
    rows = [{"rental_id": str(i), "start_rental_date_time": f"2017-03-01 {h:02d}:30:00",
             "end_rental_date_time": f"2017-03-01 {h:02d}:40:00"} for i, h in enumerate(hours)]
    got = clean_trips(raw_lines(spark, rows)).orderBy("rental_id").select("start_time_of_day").collect()
    assert [r[0] for r in got] == ["night", "morning", "morning", "lunch", "lunch", "afternoon", "afternoon",
                                   "dinner", "dinner", "night"]


def test_midnight_crossing_ends_unassigned_unless_corrected(spark):
    rows = [{"start_rental_date_time": "2017-01-31 23:50:00", "end_rental_date_time": "2017-02-01 00:10:00"},
            {"rental_id": "2", "start_rental_date_time": "2017-01-31 02:00:00",
             "end_rental_date_time": "2017-01-31 02:20:00"},
            {"rental_id": "3", "start_rental_date_time": "2017-01-31 22:50:00",
             "end_rental_date_time": "2017-01-31 23:10:00"}]
    raw = raw_lines(spark, rows)
    plain = {r.rental_id: r for r in clean_trips(raw).collect()}
    fixed = {r.rental_id: r for r in clean_trips(raw, corrected=True).collect()}
    assert (plain[1].end_month, plain[1].end_time_of_day) == ("January", "n.a.")
    assert (fixed[1].end_month, fixed[1].end_time_of_day) == ("February", "night")
    assert plain[2].end_time_of_day == "night" and plain[3].end_time_of_day == "night"


def test_duration_units_round_half_away_from_zero(spark):
    rows = [{"rental_id": str(i), "duration": d} for i, d in enumerate(["1799", "1800", "9000", "0", "-60", "-90"])]
    got = clean_trips(raw_lines(spark, rows)).orderBy("rental_id").collect()
    assert [r.duration_hour for r in got[:3]] == [0.0, 1.0, 3.0]
    assert [r.duration for r in got[3:5]] == [0.0, -60.0]
    assert got[5].duration_min == -2.0


def test_ids_cast_through_double(spark):
    rows = [{"rental_id": "1", "bike_id": "12"}, {"rental_id": "2", "bike_id": "12.0"},
            {"rental_id": "3", "bike_id": "12.7"}]
    assert {r.bike_id for r in clean_trips(raw_lines(spark, rows)).collect()} == {12}


def test_unusable_lines_are_dropped_without_error(spark):
    # Deliberately broken values, made up for the test.
    rows = [{"rental_id": "x"}, {"rental_id": "3000000000"}, {"duration": "NaN"}, {"duration": "n/a"},
            {"bike_id": None}, {"start_rental_date_time": "01/02/2017 10:00"},
            {"end_rental_date_time": "2017-02-30 10:00:00"}, {"end_station_id": None}]
    raw = raw_lines(spark, rows)
    assert clean_trips(raw).count() == 0
    reasons = [r.reason for r in trip_quarantine(raw).collect()]
    assert sorted(reasons) == sorted(["rental_id", "rental_id", "duration", "duration", "bike_id",
                                      "start_rental_date_time", "end_rental_date_time", "end_station_id"])


def test_names_lose_outer_spaces_but_keep_tabs(spark):
    rows = [{"start_station_name": "  Dock A  ", "end_station_name": "Dock B\t"}]
    got = clean_trips(raw_lines(spark, rows)).first()
    assert got.start_station_name == "Dock A" and got.end_station_name == "Dock B\t"


def test_results_do_not_depend_on_session_time_zone(spark):
    rows = [{"start_rental_date_time": "2017-03-26 01:30:00", "end_rental_date_time": "2017-03-26 02:10:00"}]
    raw = raw_lines(spark, rows)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        london = clean_trips(raw).first()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        new_york = clean_trips(raw).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert london.start_hour == new_york.start_hour == 1
    assert london.start_rental_date_time == dt.datetime(2017, 3, 26, 1, 30)


def test_schema_and_column_order(spark, small):
    cleaned = clean_trips(raw_rentals(spark, small))
    assert cleaned.columns == CLEAN_COLUMNS
    types = dict(cleaned.dtypes)
    assert types["rental_id"] == "int" and types["start_rental_date_time"] == "timestamp_ntz"
    assert types["start_day"] == "date" and types["duration_hour"] == "double"


def test_cleaned_and_quarantined_lines_add_up(spark, odd):
    raw = raw_rentals(spark, odd)
    assert clean_trips(raw).count() + trip_quarantine(raw).count() == raw.count()


def test_null_counts_cover_every_column(spark, odd):
    raw = raw_rentals(spark, odd)
    counts = trip_null_counts(raw).collect()
    assert len(counts) == 9
    assert all(r.n_lines == raw.count() for r in counts)
    by_name = {r.column_name: r for r in counts}
    assert by_name["end_station_id"].n_null == raw.filter(F.col("end_station_id").isNull()).count()


def test_empty_input(spark):
    raw = raw_lines(spark, [])
    assert clean_trips(raw).count() == 0 and trip_quarantine(raw).count() == 0


def test_duplicate_rental_lines_move_each_line_once_and_tell_nulls_apart(spark):
    rows = [{"rental_id": "1", "end_station_id": None, "end_station_name": "x", "source_file": "a.csv"},
            {"rental_id": "1", "end_station_id": "x", "end_station_name": None, "source_file": "b.csv"},
            {"rental_id": "1", "end_station_id": "x", "end_station_name": None, "source_file": "b.csv"},
            {"rental_id": "2", "source_file": "a.csv"}]
    got = cleaning.duplicate_rental_lines(raw_lines(spark, rows))
    assert [tuple(row) for row in got.collect()] == [("1", 3, 2, 2)]
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Expand" not in plan
