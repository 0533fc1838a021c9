"""Ranking, share and statistics reports on hand-built trips."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from dockflow.operators import demand, stats
from dockflow.operators.cleaning import clean_trips
from dockflow.operators.profiles import modal_time_of_day
from dockflow.plans.trip_reports import cleaned
from tests.helpers import raw_lines


def test_top_links_break_ties_on_numeric_ids(spark):
    rows = [{"rental_id": "1", "start_station_id": "10", "end_station_id": "1"},
            {"rental_id": "2", "start_station_id": "2", "end_station_id": "1"}]
    got = demand.top_links(clean_trips(raw_lines(spark, rows)), n=1).collect()
    assert [(r.link_cnt, r.link) for r in got] == [(1, "2-1")]


def test_modal_day_part_ties_go_to_lowest_label(spark):
    rows = [{"rental_id": str(i), "start_rental_date_time": f"2017-03-01 {h:02d}:00:00",
             "end_rental_date_time": f"2017-03-01 {h:02d}:30:00"} for i, h in enumerate([2, 13, 8])]
    got = modal_time_of_day(clean_trips(raw_lines(spark, rows)), "start").first()
    assert got.mode_start_time_of_day == "lunch"


def test_renamed_station_splits_by_name_not_by_id(spark):
    rows = [{"rental_id": "1", "start_station_name": "Old"}, {"rental_id": "2", "start_station_name": "New"}]
    trips = clean_trips(raw_lines(spark, rows))
    assert demand.top_stations(trips, "start").count() == 2
    assert modal_time_of_day(trips, "start").count() == 1


def test_months_pool_years(spark):
    rows = [{"rental_id": "1", "start_rental_date_time": "2017-01-05 10:00:00"},
            {"rental_id": "2", "start_rental_date_time": "2018-01-05 10:00:00"}]
    got = demand.month_frequency(clean_trips(raw_lines(spark, rows))).collect()
    assert [(r.start_month, r["count"], r.frequency_month) for r in got] == [("January", 2, 1.0)]


def test_median_and_trips_above_it(spark):
    rows = [{"rental_id": str(i), "duration": str(60 * m)} for i, m in enumerate([1, 2, 3, 4])]
    trips = clean_trips(raw_lines(spark, rows))
    assert stats.median_duration(trips).first()[0] == 2.5
    assert stats.trips_above_median(trips).count() == 0
    assert stats.trips_above_median(trips, corrected=True).count() == 2


def test_constant_column_correlation_is_null(spark):
    rows = [{"rental_id": str(i), "start_station_id": "5", "end_station_id": str(i)} for i in range(4)]
    got = {r.pair: r for r in stats.trip_correlations(clean_trips(raw_lines(spark, rows))).collect()}
    assert got["start_station_id~end_station_id"].r is None


def test_single_row_statistics_are_null(spark):
    one = clean_trips(raw_lines(spark, [{}]))
    row = stats.trip_statistics(one).first()
    assert row.n_trips == 1 and row.var_duration_hour is None and row.corr_start_end_station is None


def test_shares_sum_to_one(spark, small):
    trips = cleaned(spark, small)
    for df, share in [(demand.time_of_day_frequency(trips, "end"), "frequency_time"),
                      (demand.weekday_frequency(trips), "frequency_day"),
                      (demand.weekday_hour_counts(trips), "share")]:
        assert math.isclose(df.agg(F.sum(share)).first()[0], 1.0, rel_tol=1e-12)


def test_summary_quartiles_are_values_near_the_exact_rank(spark, small):
    trips = cleaned(spark, small)
    summary = {(r.column_name, r.statistic): r.value for r in stats.trip_summary(trips).collect()}
    values = sorted(r[0] for r in trips.select("duration").collect())
    n = len(values)
    for q, label in [(0.25, "25%"), (0.5, "50%"), (0.75, "75%")]:
        got = float(summary[("duration", label)])
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.0001 * n)
    assert summary[("start_station_name", "mean")] is None
    assert summary[("duration", "count")] == str(n)


def test_approx_quantiles_are_values_near_the_exact_rank(spark, small):
    trips = cleaned(spark, small)
    got = stats.approx_duration_quantiles(trips).collect()
    for row in got:
        values = sorted(r[0] for r in trips.filter(F.col("start_time_of_day") == row.start_time_of_day)
                        .select("duration_min").collect())
        n = len(values)
        assert n == row.n
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.001 * n)


def test_rolling_average_counts_zero_days(spark):
    rows = [{"rental_id": "1", "start_rental_date_time": "2017-03-01 10:00:00"},
            {"rental_id": "2", "start_rental_date_time": "2017-03-03 10:00:00"}]
    got = demand.rolling_7day_counts(clean_trips(raw_lines(spark, rows))).collect()
    assert [(r.n_trips, r.avg_7d) for r in got] == [(1, 1.0), (0, 0.5), (1, 2 / 3)]


def test_net_flow_balances(spark, small):
    trips = cleaned(spark, small)
    flows = demand.station_net_flow_daily(trips).agg(F.sum("departures"), F.sum("arrivals"), F.sum("net")).first()
    n = trips.count()
    assert tuple(flows) == (n, n, 0)


def test_fit_recovers_a_line(spark):
    rows = [{"rental_id": str(i), "start_rental_date_time": f"2017-03-01 {h:02d}:00:00",
             "end_rental_date_time": f"2017-03-01 {h:02d}:59:00", "duration": str(60 * (10 + 2 * h))}
            for i, h in enumerate(range(6, 12))]
    got = stats.duration_hour_fit(clean_trips(raw_lines(spark, rows))).first()
    assert got.n == 6 and math.isclose(got.slope, 2.0) and math.isclose(got.intercept, 10.0)
    assert math.isclose(got.r2, 1.0)


def test_trip_view_serves_sql(spark, small):
    from dockflow.sources.tables import register_trips_view

    trips = register_trips_view(cleaned(spark, small), "trips_under_test")
    got = spark.sql("SELECT count(*) AS n FROM trips_under_test WHERE duration_hour >= 0").first().n
    assert got == trips.filter(F.col("duration_hour") >= 0).count()


def test_generic_audits_on_raw_lines(spark, odd):
    from dockflow.operators.layers import column_uniqueness, distinct_values, null_columns
    from dockflow.plans.trip_reports import raw_rentals

    raw = raw_rentals(spark, odd)
    missing = {r.column_name: r.n_missing for r in null_columns(raw, ["bike_id", "source_file"]).collect()}
    assert "source_file" not in missing and missing["bike_id"] == raw.filter(F.col("bike_id").isNull()).count()
    unique = {r.column_name: r for r in column_uniqueness(raw, ["rental_id"]).collect()}
    assert not unique["rental_id"].is_unique
    assert distinct_values(raw, "source_file").agg(F.sum("n_rows")).first()[0] == raw.count()


def test_points_keep_longitude_first(spark):
    from dockflow.functions.geo import make_point

    got = spark.createDataFrame([(-0.12, 51.5)], "lon double, lat double").select(
        make_point(F.col("lon"), F.col("lat")).alias("p")).first().p
    assert (got.x, got.y) == (-0.12, 51.5)


def test_bike_idle_times_against_a_brute_force_walk(spark, small):
    import pandas as pd

    from dockflow.operators import fleet

    trips = cleaned(spark, small)
    got = {r.bike_id: r for r in fleet.bike_idle_times(trips).collect()}
    rows = trips.select("bike_id", "rental_id", "start_rental_date_time", "end_rental_date_time",
                        "start_station_id", "end_station_id", "duration", "start_station_name",
                        "end_station_name").distinct().toPandas()
    rows = rows.sort_values(["bike_id", "start_rental_date_time", "end_rental_date_time", "rental_id"])
    for bike, group in rows.groupby("bike_id"):
        gaps = (group["start_rental_date_time"].iloc[1:].to_numpy()
                - group["end_rental_date_time"].iloc[:-1].to_numpy()) / pd.Timedelta(hours=1)
        moved = (group["start_station_id"].iloc[1:].to_numpy() != group["end_station_id"].iloc[:-1].to_numpy()).sum()
        if len(gaps) == 0:
            assert bike not in got
            continue
        row = got[bike]
        assert row.n_gaps == len(gaps) and row.n_relocations == moved
        assert abs(row.mean_idle_hours - gaps.mean()) < 1e-9 and abs(row.max_idle_hours - gaps.max()) < 1e-9
        assert row.median_idle_hours in set(gaps.tolist())
