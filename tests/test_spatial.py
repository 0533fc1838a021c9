"""Projection, buffers and grid joins against control points and brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dockflow.functions.geo import in_regular_polygon, with_bng
from dockflow.operators import layers, spatial
from dockflow.plans import station_reports


def _dms(d, m, s):
    return d + m / 60 + s / 3600


def test_projection_control_points(spark):
    rows = [(-_dms(1, 39, 51.9920), _dms(53, 36, 43.1653)), (-0.12, 51.5), (None, 51.5)]
    got = with_bng(spark.createDataFrame(rows, "longitude double, latitude double")).collect()
    # Published example (height 0 moves it by about 6 mm) and a regression value of our own.
    assert abs(got[0].x - 422297.792) < 0.02 and abs(got[0].y - 412878.741) < 0.02
    assert abs(got[1].x - 530591.166) < 0.02 and abs(got[1].y - 179571.066) < 0.02
    assert got[2].x is None and got[2].y is None


@pytest.mark.parametrize("point, polygon, circle", [
    ((0.0, 0.0), True, True),
    ((200.0, 0.0), True, True),
    ((-199.0, 0.0), True, True),
    ((194.57, 30.82), True, True),
    ((196.55, 31.13), False, True),
    ((201.0, 0.0), False, False),
])
def test_buffer_membership(spark, point, polygon, circle):
    df = spark.createDataFrame([point], "dx double, dy double")
    got = df.select(in_regular_polygon(F.col("dx"), F.col("dy")).alias("p"),
                    in_regular_polygon(F.col("dx"), F.col("dy"), quad_segs=None).alias("c")).first()
    assert (got.p, got.c) == (polygon, circle)


def test_buffer_ring_is_closed_and_counter_clockwise(spark, small):
    dimension = station_reports.load_station_dimension(spark, small)
    ring = layers.station_buffers(dimension).first().ring
    assert len(ring) == 21 and ring[0] == ring[-1]
    area = sum(a.x * b.y - b.x * a.y for a, b in zip(ring, ring[1:])) / 2
    assert area > 0 and math.isclose(area, 0.5 * 20 * 200 ** 2 * math.sin(2 * math.pi / 20), rel_tol=1e-9)


def _brute_pairs(pois, dimension, quad_segs):
    stations = dimension.filter(F.col("x").isNotNull()).select("station_id", F.col("x").alias("sx"),
                                                               F.col("y").alias("sy")).collect()
    out = set()
    for p in pois.filter(F.col("x").isNotNull()).select("osm_id", "x", "y").collect():
        for s in stations:
            dx, dy = p.x - s.sx, p.y - s.sy
            d = math.hypot(dx, dy)
            if quad_segs is None:
                inside = d <= 200 + 1e-9
            else:
                sector = 2 * math.pi / 20
                t = math.atan2(dy, dx) % sector
                inside = d * math.cos(t - sector / 2) <= 200 * math.cos(math.pi / 20) + 1e-9
            if inside:
                out.add((p.osm_id, s.station_id))
    return out


@pytest.mark.parametrize("quad_segs", [5, None])
def test_grid_join_equals_brute_force(spark, data_root, quad_segs):
    data = f"{data_root}/sf0.01"
    pois = station_reports.load_poi_layer(spark, data)
    dimension = station_reports.load_station_dimension(spark, data)
    got = spatial.pois_near_stations(pois, dimension, quad_segs=quad_segs)
    pairs = {(r.osm_id, r.station_id) for r in got.collect()}
    assert got.count() == len(pairs)
    assert pairs == _brute_pairs(pois, dimension, quad_segs)


def test_grid_join_plan_has_no_nested_loop(spark, small):
    pois = station_reports.load_poi_layer(spark, small)
    dimension = station_reports.load_station_dimension(spark, small)
    plan = spatial.pois_near_stations(pois, dimension)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_nearest_rail_station_equals_brute_force(spark, small):
    dimension = station_reports.load_station_dimension(spark, small)
    rails = station_reports.build_rail_layer(spark, small)
    got = {r.station_id: (r.rail_osm_id, r.distance_m) for r in spatial.nearest_rail_station(dimension, rails).collect()}
    rail_rows = rails.collect()
    for s in dimension.filter(F.col("x").isNotNull()).collect():
        best = min((math.hypot(r.x - s.x, r.y - s.y), r.osm_id) for r in rail_rows)
        assert got[s.station_id][0] == best[1] and math.isclose(got[s.station_id][1], best[0])


def test_nearest_rail_search_reaches_far_layers(spark):
    stations = spark.createDataFrame([(1, 0.0, 0.0), (2, 100000.0, 0.0)], "station_id long, x double, y double")
    rails = spark.createDataFrame([("b", "Far", 250000.0, 0.0), ("a", "Near", 1000.0, 0.0)],
                                  "osm_id string, name string, x double, y double")
    got = {r.station_id: (r.rail_osm_id, r.distance_m) for r in spatial.nearest_rail_station(stations, rails).collect()}
    assert got == {1: ("a", 1000.0), 2: ("a", 99000.0)}


def test_footprints_close_rings_and_measure_area(spark):
    # A 0.001 degree square near the grid origin meridian, one left unclosed, one degenerate.
    square = [(0.0, 51.5), (0.001, 51.5), (0.001, 51.501), (0.0, 51.501)]
    rows = [("1", "house", [{"lon": a, "lat": b} for a, b in square + [square[0]]]),
            ("2", None, [{"lon": a, "lat": b} for a, b in square]),
            ("3", None, [{"lon": 0.0, "lat": 51.5}, {"lon": 0.001, "lat": 51.5}])]
    df = spark.createDataFrame(rows, "osm_id string, type string, outline array<struct<lon:double,lat:double>>")
    got = {r.osm_id: r for r in layers.building_footprints(df).collect()}
    assert len(got["1"].ring) == 5 and len(got["2"].ring) == 5 and len(got["3"].ring) == 3
    assert got["1"].valid and got["2"].valid and not got["3"].valid
    assert math.isclose(got["1"].area_m2, got["2"].area_m2, rel_tol=1e-12)
    assert 7000 < got["1"].area_m2 < 8000 and got["3"].area_m2 == 0.0


def test_layer_crs_is_checked(spark, small):
    from dockflow.sources.tables import read_point_layer, table_path
    with pytest.raises(ValueError):
        read_point_layer(spark, table_path(small, "pois"), crs="EPSG:3857")
