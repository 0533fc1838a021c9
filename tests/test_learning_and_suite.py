"""The forecast, the station clusters and the full report run."""

from __future__ import annotations

import tempfile

from dockflow.operators import learning
from dockflow.plans import report_suite, station_reports
from dockflow.plans.trip_reports import cleaned


def test_forecast_covers_history_and_horizon(spark, small):
    trips = cleaned(spark, small)
    got = learning.daily_demand_forecast(trips, horizon_days=14)
    rows = got.collect()
    future = [r for r in rows if r.is_forecast]
    assert len(future) == 14 and all(r.n_trips is None and r.predicted is not None for r in future)
    history = [r for r in rows if not r.is_forecast]
    assert sum(r.n_trips for r in history) == trips.count()


def test_clusters_label_every_origin_station(spark, small):
    trips = cleaned(spark, small)
    pairs = station_reports.near_pairs(spark, small)
    got = learning.station_profile_clusters(trips, pairs, k=3)
    origins = trips.select("start_station_id").distinct().count()
    assert got.count() == origins
    assert {r.cluster for r in got.collect()} <= {0, 1, 2}


def test_report_suite_writes_sixteen_reports(spark, small):
    out = tempfile.mkdtemp(prefix="reports-")
    got = {r.report: r.n_rows for r in report_suite.report_suite(spark, small, out).collect()}
    assert len(got) == 16
    assert got["top_links"] == 30 and got["time_of_day_frequency_start"] == 5


def test_forecast_beats_the_mean_on_held_out_days(spark, data_root):
    trips = cleaned(spark, f"{data_root}/sf0.01")
    got = learning.forecast_backtest(trips, holdout_days=56).first()
    assert got.n_days == 56
    assert got.mae_model < got.mae_naive_mean


def test_clusters_separate_better_than_one_group(spark, small):
    import numpy as np

    trips = cleaned(spark, small)
    got = learning.station_profile_clusters(trips, station_reports.near_pairs(spark, small), k=3).toPandas()
    shares = got[[c for c in got.columns if c.startswith(("part_", "day_", "poi_"))]].to_numpy()
    scaled = (shares - shares.mean(axis=0)) / np.where(shares.std(axis=0) > 0, shares.std(axis=0), 1)
    total = ((scaled - scaled.mean(axis=0)) ** 2).sum()
    within = sum(((scaled[got.cluster == c] - scaled[got.cluster == c].mean(axis=0)) ** 2).sum()
                 for c in got.cluster.unique())
    assert within < total


def test_approximate_bike_counts_are_within_five_percent(spark, data_root):
    from pyspark.sql import functions as F

    from dockflow.operators import fleet

    trips = cleaned(spark, f"{data_root}/sf0.01")
    approx = fleet.approx_distinct_bikes_per_month(trips)
    exact = trips.groupBy(F.year("start_day").alias("year"), F.month("start_day").alias("month")).agg(
        F.count_distinct("bike_id").alias("exact"))
    for row in approx.join(exact, ["year", "month"]).collect():
        assert abs(row.approx_bikes - row.exact) <= 0.05 * row.exact


def test_report_files_hold_the_job_results(spark, small):
    from dockflow.operators import demand
    from tests.frames import compare_frames

    out = tempfile.mkdtemp(prefix="reports-")
    written = {r.report: r.path for r in report_suite.report_suite(spark, small, out).collect()}
    trips = cleaned(spark, small)
    for name, job in [("top_links", demand.top_links), ("daily_trip_counts", demand.daily_trip_counts),
                      ("monthly_mean_duration", demand.monthly_mean_duration), ("month_frequency", demand.month_frequency),
                      ("top_stations_end", lambda rows: demand.top_stations(rows, "end"))]:
        expected = job(trips)
        got = spark.read.option("header", True).schema(expected.schema).csv(written[name])
        assert compare_frames(got.toPandas(), expected.toPandas(), ordered=True) == []
