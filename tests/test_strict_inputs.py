"""Inputs that a lenient reader would take the wrong way."""

from __future__ import annotations

import csv
import datetime
import math
import os

import pytest
from pyspark.errors import StreamingQueryException

from dockflow.operators import cleaning, graph, layers, learning
from dockflow.sources.sinks import write_report
from dockflow.sources.tables import RENTALS_SCHEMA, TRIP_COLUMNS, read_rentals
from dockflow.streaming import extracts
from tests.helpers import raw_lines


@pytest.mark.parametrize("bad", [
    {"duration": "12d"}, {"duration": "0x10p0"}, {"duration": "NaN"}, {"bike_id": "Infinity"}, {"bike_id": "1e999"},
    {"bike_id": "1f"}, {"start_rental_date_time": "2017-03-01 10:00:00\n"}])
def test_near_numbers_and_near_times_are_quarantined(spark, bad):
    lines = raw_lines(spark, [bad, {"duration": "1.5e2", "bike_id": " 7 "}])
    assert cleaning.clean_trips(lines).count() == 1
    assert cleaning.trip_quarantine(lines).count() == 1


def test_infinite_durations_are_kept(spark):
    lines = raw_lines(spark, [{"duration": text} for text in ("Infinity", "-Infinity", "+inf", "1e999")])
    assert [row.duration for row in cleaning.clean_trips(lines).collect()] == [math.inf, -math.inf, math.inf, math.inf]
    assert cleaning.trip_quarantine(lines).count() == 0


def csv_folder(tmp_path, files: dict[str, tuple[list[str], list[dict]]]) -> str:
    """A folder of CSV files, written by Python's own CSV writer: (columns, rows) by file name."""
    folder = tmp_path / "extracts.csv"
    folder.mkdir(exist_ok=True)
    for name, (columns, rows) in files.items():
        with open(folder / name, "w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(file, columns, lineterminator="\n")
            writer.writeheader()
            writer.writerows(rows)
    return str(folder)


ODD_NAMES = ['The "Old" Dock, East', ' "quoted"', "back\\slash\\", "tab\t", "  two spaces  ", "caf\u00e9 \u00a0", "#5", "'", "n/a", "123.0"]


def test_csv_intake_keeps_every_value_at_once_and_as_a_stream(spark, tmp_path):
    rows = [{c: ODD_NAMES[(i + k) % len(ODD_NAMES)] for k, c in enumerate(TRIP_COLUMNS)} for i in range(len(ODD_NAMES))]
    orders = [TRIP_COLUMNS, TRIP_COLUMNS[::-1], ["more", *TRIP_COLUMNS]]
    folder = csv_folder(tmp_path, {f"week {k}.csv": (order, rows) for k, order in enumerate(orders)})
    want = sorted([*row.values(), f"week {k}.csv"] for row in rows for k in range(3))
    assert sorted(map(list, read_rentals(spark, folder).select(*TRIP_COLUMNS, "source_file").collect())) == want

    table, progress = str(tmp_path / "table"), str(tmp_path / "progress")
    extracts.run_csv_intake_stream(spark, folder, table, progress, files_per_batch=2)
    assert sorted(map(list, extracts.read_batches(spark, table).select(*TRIP_COLUMNS, "source_file").collect())) == want
    csv_folder(tmp_path, {"bad.csv": (TRIP_COLUMNS[:-1], [])})
    with pytest.raises(ValueError, match="start_station_name"):
        read_rentals(spark, folder)
    with pytest.raises(StreamingQueryException, match="start_station_name"):
        extracts.run_csv_intake_stream(spark, folder, table, progress)


def test_lines_with_too_few_fields_fail(spark, tmp_path):
    folder = csv_folder(tmp_path, {"a.csv": (TRIP_COLUMNS, [])})
    with open(f"{folder}/a.csv", "a") as file:
        file.write("1,2,3\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_rentals(spark, folder).collect()


def test_reports_are_read_back_unchanged_by_other_csv_tools(spark, tmp_path):
    write_report(spark.createDataFrame([(name, 1) for name in ODD_NAMES], "name string, n int"), str(tmp_path / "report"), True)
    (file,) = (tmp_path / "report").glob("*.csv")
    with open(file, encoding="utf-8", newline="") as lines:
        assert [row["name"] for row in csv.DictReader(lines)] == ODD_NAMES


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_watermark_is_a_wall_clock_time_in_any_zone(spark, tmp_path, zone):
    starts = ["2017-03-20 12:00:00", "2017-03-06 12:00:00", "2017-03-06 11:59:59"]  # the second is exactly 14 days older
    for at, group in enumerate([starts[:1], starts[1:]]):
        lines = [{"start_rental_date_time": start} for start in group]
        raw_lines(spark, lines).coalesce(1).write.parquet(str(tmp_path / "landing" / f"part={at}"))
        for file in (tmp_path / "landing" / f"part={at}").glob("*.parquet"):
            os.utime(file, (1_700_000_000 + at, 1_700_000_000 + at))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        extracts.run_daily_counts_watermark_stream(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
        rows = extracts.daily_counts_table(spark, str(tmp_path / "out")).orderBy("start_day").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(row.n_trips, row.n_dropped) for row in rows] == [(1, 1), (1, 0)]


def test_bike_positions_whatever_the_order_of_arrival(spark, tmp_path):
    line = lambda bike, start, end, to, at="1": {  # made-up rentals
        "bike_id": bike, "start_rental_date_time": start, "end_rental_date_time": end, "end_station_id": to, "start_station_id": at}
    lines = [line("1", "2017-03-01 10:00:00", "2017-03-01 10:10:00", "5"), line("1.0", "2017-03-02 10:00:00", None, None, "5"),
             line("2", "2017-03-02 10:00:00", "unreadable", "6"), line("2", "2017-03-01 10:00:00", "2017-03-09 10:00:00", "7"),
             line("3", "2017-03-01 10:00:00", None, None), line("3", "2017-03-01 10:00:00", "2017-03-01 11:00:00", "8"),
             line(None, "2017-03-05 10:00:00", None, "9"), line("4", "05/03/2017 10:00", None, "9")]
    results = []
    for name, order in (("there", lines), ("back", lines[::-1] + lines[:2])):
        for at, row in enumerate(order):
            raw_lines(spark, [row]).coalesce(1).write.parquet(str(tmp_path / name / "landing" / f"part={at}"))
            if at == 4:  # the job stops and goes on later
                extracts.run_bike_positions_stream(spark, *[str(tmp_path / name / d) for d in ("landing", "out", "ckpt")])
        extracts.run_bike_positions_stream(spark, *[str(tmp_path / name / d) for d in ("landing", "out", "ckpt")], files_per_batch=2)
        table = extracts.bike_positions_table(spark, str(tmp_path / name / "out")).orderBy("bike_id")
        results.append([(r.bike_id, r.status, r.station_id, r.since and str(r.since)) for r in table.collect()])
    assert results[0] == results[1] == [(1, "out", 5, "2017-03-02 10:00:00"), (2, "docked", 6, None),
                                        (3, "docked", 8, "2017-03-01 11:00:00")]


def test_csv_extracts_with_columns_in_any_order(spark, tmp_path):
    names = [name for name in RENTALS_SCHEMA.fieldNames() if name != "source_file"]
    folder = tmp_path / "extracts.csv"
    folder.mkdir()
    for file, order in (("a.csv", names), ("b.csv", names[::-1]), ("c.csv", names)):
        (folder / file).write_text(",".join(order) + "\n" + ",".join(f"{file}:{name}" for name in order) + "\n")
    rows = read_rentals(spark, str(folder)).collect()
    assert sorted(row["source_file"] for row in rows) == ["a.csv", "b.csv", "c.csv"]
    assert all(row[name] == f"{row['source_file']}:{name}" for row in rows for name in names)


def test_old_extract_that_lands_after_a_restart_is_loaded(spark, tmp_path):
    landing, table = tmp_path / "landing", tmp_path / "table"
    for at, age_days in enumerate((0, 200)):
        raw_lines(spark, [{"rental_id": str(10 * at + i)} for i in range(3)]).coalesce(1).write.parquet(
            str(landing / f"part={at}"))
        for file in (landing / f"part={at}").glob("*.parquet"):
            then = datetime.datetime(2024, 1, 1).timestamp() - 86400 * age_days
            os.utime(file, (then, then))
        extracts.run_clean_trips_stream(spark, str(landing), str(table), str(tmp_path / "bad"), str(tmp_path / "ckpt"))
    assert extracts.read_batches(spark, str(table)).count() == 6


def test_zero_and_minus_zero_are_the_same_coordinate(spark):
    rows = [(i, "x", lon, 51.0, i) for i, lon in enumerate([0.0, -0.0, 0.0, None, None], 1)]
    stations = spark.createDataFrame(rows, "station_id long, station_name string, longitude double, latitude double, line_no long")
    assert [r.line_no for r in layers.station_duplicate_coordinates(stations).orderBy("line_no").collect()] == [2, 3, 5]


def test_forecast_from_one_month_of_trips(spark):
    lines = [{"rental_id": str(i), "start_rental_date_time": f"2017-01-{i % 31 + 1:02d} 10:00:00",
              "end_rental_date_time": f"2017-01-{i % 31 + 1:02d} 10:10:00"} for i in range(90)]
    assert learning.daily_demand_forecast(cleaning.clean_trips(raw_lines(spark, lines))).count() > 0


def test_pagerank_fails_rather_than_return_unfinished_ranks(spark):
    edges = spark.createDataFrame([(1, 2, 3), (2, 3, 1), (3, 1, 2), (3, 2, 1)], "src long, dst long, weight long")
    with pytest.raises(graph.RanksNotConverged):
        graph.pagerank(edges, max_iter=1)
