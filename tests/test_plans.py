"""Physical plan properties that matter at scale."""

from __future__ import annotations

import tempfile

from dockflow.operators import demand, graph
from dockflow.operators.cleaning import clean_trips
from dockflow.plans.trip_reports import raw_rentals
from dockflow.sources.sinks import write_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_on_stored_trips_read_only_their_columns(spark, small):
    path = tempfile.mkdtemp(prefix="trips-") + "/clean"
    write_table(clean_trips(raw_rentals(spark, small)), path)
    trips = spark.read.parquet(path)
    plan = _plan(demand.top_links(trips))
    assert "ReadSchema: struct<start_station_id:int,end_station_id:int>" in plan
    plan = _plan(demand.daily_trip_counts(trips.filter("start_day >= DATE'2018-01-01'")))
    assert "PushedFilters: [IsNotNull(start_day), GreaterThanOrEqual(start_day,2018-01-01)]" in plan


def test_cleaning_stays_in_the_jvm_and_aggregates_partially(spark, small):
    plan = _plan(demand.station_net_flow_daily(clean_trips(raw_rentals(spark, small))))
    assert "Python" not in plan
    assert plan.count("HashAggregate") >= 2


def test_degree_rankings_use_bounded_top_k(spark, small):
    edges = graph.station_edges(clean_trips(raw_rentals(spark, small)))
    plan = _plan(graph.degrees(edges))
    assert "TakeOrderedAndProject" in plan


def test_projection_stays_linear_when_filters_are_pushed_into_it(spark):
    from pyspark.sql import functions as F

    from dockflow.functions.geo import with_bng

    df = with_bng(spark.createDataFrame([(-0.12, 51.5)], "longitude double, latitude double"))
    plain = len(df._jdf.queryExecution().optimizedPlan().toString())
    filtered = len(df.filter(F.col("x").isNotNull() & (F.floor(F.col("y") / 200) > 0))
                   ._jdf.queryExecution().optimizedPlan().toString())
    assert filtered < 4 * plain


def test_spatial_join_composes_with_unstored_layers(spark, small):
    from dockflow.operators import layers, spatial
    from dockflow.plans import station_reports
    from dockflow.sources.tables import read_point_layer, table_path

    pois = layers.poi_layer(read_point_layer(spark, table_path(small, "pois")))
    dimension = layers.station_dimension(station_reports.stations_raw(spark, small))
    inline = spatial.pois_near_stations(pois, dimension).count()
    stored = spatial.pois_near_stations(station_reports.load_poi_layer(spark, small),
                                        station_reports.load_station_dimension(spark, small)).count()
    assert inline == stored
