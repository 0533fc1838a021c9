"""Readers and writers round-trip through files in a temporary folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from dockflow.functions.geo import wkt_point
from dockflow.plans.trip_reports import raw_rentals
from dockflow.sources.sinks import write_geo_table, write_report, write_table
from dockflow.sources.tables import CSV_OPTIONS, RENTALS_SCHEMA, read_rentals, read_stations, table_path
from tests.frames import compare_frames


def test_csv_extracts_read_by_name_whatever_the_column_order(spark, odd):
    raw = raw_rentals(spark, odd)
    folder = tempfile.mkdtemp(prefix="extracts-")
    shuffled = list(reversed(RENTALS_SCHEMA.fieldNames()))
    # Keep the outer blanks of names when writing the test files (the CSV writer trims by default).
    raw.select(*shuffled).coalesce(1).write.options(**CSV_OPTIONS).csv(folder, mode="overwrite")
    got = read_rentals(spark, os.path.join(folder, "*.csv"))
    assert got.columns == RENTALS_SCHEMA.fieldNames()
    assert compare_frames(got.toPandas(), raw.toPandas()) == []


def test_csv_extracts_without_source_column_take_the_file_name(spark, small):
    raw = raw_rentals(spark, small).drop("source_file").limit(50)
    folder = tempfile.mkdtemp(prefix="extracts-")
    raw.coalesce(1).write.option("header", True).csv(folder, mode="overwrite")
    got = read_rentals(spark, os.path.join(folder, "*.csv"))
    names = {r.source_file for r in got.select("source_file").distinct().collect()}
    assert len(names) == 1 and next(iter(names)).endswith(".csv")


def test_station_csv_keeps_file_order(spark, small):
    stations = spark.read.parquet(table_path(small, "stations")).orderBy("line_no")
    path = os.path.join(tempfile.mkdtemp(prefix="stations-"), "stations.csv")
    stations.drop("line_no").coalesce(1).write.option("header", True).csv(path)
    got = read_stations(spark, os.path.join(path, "*.csv")).orderBy("line_no")
    assert [r.station_id for r in got.collect()] == [r.station_id for r in stations.collect()]


def test_reports_and_geo_tables_round_trip(spark):
    df = spark.createDataFrame([(1, "Dock A", 530591.1655, 179571.0664)], "station_id long, station_name string, "
                                                                           "x double, y double")
    out = tempfile.mkdtemp(prefix="reports-")
    write_report(df, f"{out}/plain", single_file=True)
    write_geo_table(df, f"{out}/geo")
    write_table(df, f"{out}/table")
    assert spark.read.option("header", True).csv(f"{out}/plain").first().station_name == "Dock A"
    assert spark.read.option("header", True).csv(f"{out}/geo").first().geometry == "POINT (530591.166 179571.066)"
    assert spark.read.parquet(f"{out}/table").count() == 1
    assert df.select(wkt_point(F.lit(None).cast("double"), F.col("y"))).first()[0] is None


def test_reports_keep_outer_tabs_of_names(spark):
    df = spark.createDataFrame([("Dock B\t",)], "name string")
    out = tempfile.mkdtemp(prefix="reports-")
    write_report(df, f"{out}/names", single_file=True)
    assert spark.read.option("header", True).csv(f"{out}/names").first().name == "Dock B\t"
