"""Properties that must hold whatever the data or the session layout."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.functions.geo import in_regular_polygon
from dockflow.operators import demand, graph
from dockflow.plans.trip_reports import cleaned
from tests.frames import compare_frames


def _inside_by_half_planes(dx: float, dy: float, radius: float = 200.0, sides: int = 20) -> float:
    """Largest signed distance outside the polygon's edge lines (<= 0 means inside)."""
    worst = -math.inf
    for k in range(sides):
        ax, ay = radius * math.cos(2 * math.pi * k / sides), radius * math.sin(2 * math.pi * k / sides)
        bx, by = radius * math.cos(2 * math.pi * (k + 1) / sides), radius * math.sin(2 * math.pi * (k + 1) / sides)
        nx, ny = by - ay, ax - bx
        length = math.hypot(nx, ny)
        worst = max(worst, ((dx - ax) * nx + (dy - ay) * ny) / length)
    return worst


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.floats(-260, 260), st.floats(-260, 260)), min_size=200, max_size=200))
def test_polygon_test_matches_half_planes(spark, points):
    df = spark.createDataFrame(points, "dx double, dy double")
    got = df.select("dx", "dy", in_regular_polygon(F.col("dx"), F.col("dy")).alias("inside")).collect()
    for row in got:
        margin = _inside_by_half_planes(row.dx, row.dy)
        if abs(margin) > 1e-6:
            assert row.inside == (margin < 0)


def test_results_do_not_depend_on_shuffle_partitions(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            trips = cleaned(spark, small)
            results.append([demand.top_links(trips).toPandas(), demand.station_net_flow_daily(trips).toPandas(),
                            graph.vertex_degrees(graph.station_edges(trips)).toPandas()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for first, second in zip(*results):
        assert compare_frames(first, second) == []


def test_edge_weights_sum_to_trips(spark, small):
    trips = cleaned(spark, small)
    edges = graph.station_edges(trips)
    assert edges.agg(F.sum("weight")).first()[0] == trips.count()
    degrees = graph.vertex_degrees(edges).agg(F.sum("degree")).first()[0]
    assert degrees == 2 * edges.count()
