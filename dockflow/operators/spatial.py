"""Spatial joins between stations and map layers, as grid equi-joins.

Spark has no spatial index, and a distance predicate alone plans as a
nested-loop join over all pairs. Instead every point gets the square grid cell
of side ``radius`` that holds it, and every station is exploded over the 3 x 3
block of cells around its own. Any point within ``radius`` of a station lies
in that block, so an equi-join on the cell followed by the exact containment
test finds every pair exactly once, with no distinct and no all-pairs step.

The exploded station side is broadcast only when its row count, measured on
the materialised table, is under a bound; otherwise both sides shuffle on the
cell and adaptive execution splits cells that hold a large share of points.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.categories import poi_category_sql
from dockflow.functions.geo import (
    BUFFER_QUAD_SEGS, BUFFER_RADIUS_M, EDGE_SLACK_M, in_regular_polygon, planar_distance,
)
from dockflow.functions.geo_sql import bng_sql, double_literal
from dockflow.operators.layers import BUILDING_FOOTPRINTS_SQL
from dockflow.operators.cleaning import over_clean_trips


def _cells(x: str, y: str, size: float):
    return F.floor(F.col(x) / size).cast("long"), F.floor(F.col(y) / size).cast("long")


def grid_candidates(points: DataFrame, centres: DataFrame, size: float) -> DataFrame:
    """Pairs of points and centres whose cells are within one cell of each other.

    ``points`` need columns ``px, py``; ``centres`` need ``sx, sy``. Every pair
    with distance up to ``size`` is among the result, each exactly once.
    """
    gx, gy = _cells("px", "py", size)
    pts = points.filter(F.col("px").isNotNull() & F.col("py").isNotNull()).withColumns({"gx": gx, "gy": gy})
    cx, cy = _cells("sx", "sy", size)
    block = (centres.filter(F.col("sx").isNotNull() & F.col("sy").isNotNull())
             .withColumn("gx", F.explode(F.sequence(cx - 1, cx + 1)))
             .withColumn("gy", F.explode(F.sequence(cy - 1, cy + 1))))
    return pts.join(block, ["gx", "gy"]).drop("gx", "gy")


def _station_side(dimension: DataFrame) -> DataFrame:
    return dimension.select("station_id", "station_name", "longitude", "latitude",
                            F.col("x").alias("sx"), F.col("y").alias("sy"))


def pois_near_stations(pois: DataFrame, dimension: DataFrame, radius: float = BUFFER_RADIUS_M,
                       quad_segs: int | None = BUFFER_QUAD_SEGS) -> DataFrame:
    """Every (POI, station) pair whose buffer polygon contains the POI, edge included.

    ``pois`` is the projected POI layer, ``dimension`` the station dimension;
    both should be materialised. ``quad_segs=None`` uses the true circle.
    """
    points = pois.select("osm_id", "fclass", "building_category", F.col("x").alias("px"), F.col("y").alias("py"))
    pairs = grid_candidates(points, _station_side(dimension), radius)
    dx, dy = F.col("px") - F.col("sx"), F.col("py") - F.col("sy")
    return (pairs.filter(in_regular_polygon(dx, dy, radius, quad_segs))
            .select("osm_id", "fclass", "building_category", "station_id", "station_name", "longitude", "latitude",
                    planar_distance(F.col("sx"), F.col("sy"), F.col("px"), F.col("py")).alias("distance_m")))


def buildings_near_stations(footprints: DataFrame, dimension: DataFrame, radius: float = BUFFER_RADIUS_M,
                            quad_segs: int = BUFFER_QUAD_SEGS) -> DataFrame:
    """Per projected station: valid footprints whose centroid is in its buffer, and their area."""
    points = (footprints.filter(F.col("valid"))
              .select("osm_id", "area_m2", F.col("cx").alias("px"), F.col("cy").alias("py")))
    stations = _station_side(dimension)
    pairs = grid_candidates(points, stations, radius)
    inside = pairs.filter(in_regular_polygon(F.col("px") - F.col("sx"), F.col("py") - F.col("sy"), radius, quad_segs))
    per_station = inside.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_buildings"),
                                                   F.sum("area_m2").alias("area_m2"))
    listed = stations.filter(F.col("sx").isNotNull() & F.col("sy").isNotNull()).select("station_id")
    return (listed.join(per_station, "station_id", "left")
            .select("station_id", F.coalesce("n_buildings", F.lit(0)).alias("n_buildings"),
                    F.coalesce("area_m2", F.lit(0.0)).alias("area_m2")))


def nearest_rail_station(dimension: DataFrame, rails: DataFrame, base_cell: float | None = None) -> DataFrame:
    """Nearest railway station of each projected docking station, searched over the whole layer.

    Search runs level by level over grids whose cell size doubles. At level L
    a station is joined with the railway stations in the 3 x 3 block of cells
    of size ``c = base_cell * 2**L`` around it; when the best candidate lies
    within ``c`` it is exact, because every closer point is inside the block.
    Stations not yet resolved move to the next level. At the last level a
    cell spans the extent of both layers, so every station is resolved. Ties
    go to the smallest ``osm_id`` in code-point order. By default the first
    cell size is the typical spacing of railway stations over the extent, so
    most stations resolve at the first or second level.
    """
    stations = (dimension.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
                .select("station_id", F.col("x").alias("sx"), F.col("y").alias("sy")))
    points = (rails.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
              .select(F.col("osm_id").alias("rail_osm_id"), F.col("name").alias("rail_name"),
                      F.col("x").alias("px"), F.col("y").alias("py")))
    span = (stations.select(F.col("sx").alias("vx"), F.col("sy").alias("vy"))
            .unionByName(points.select(F.col("px").alias("vx"), F.col("py").alias("vy")))
            .agg(F.max("vx") - F.min("vx"), F.max("vy") - F.min("vy"), F.count(F.lit(1))).first())
    schema = "station_id bigint, rail_osm_id string, rail_name string, distance_m double"
    spark = dimension.sparkSession
    n_rails = points.count()
    if span is None or span[0] is None or n_rails == 0:
        return spark.createDataFrame([], schema)
    if base_cell is None:
        base_cell = max(100.0, max(span[0], span[1]) / math.sqrt(n_rails))
    extent = max(span[0], span[1], base_cell)
    levels = max(0, math.ceil(math.log2(extent / base_cell))) + 1
    resolved = []
    pending = stations
    for level in range(levels):
        size = base_cell * (2 ** level)
        pairs = grid_candidates(points, pending, size)
        best = (pairs.select("station_id", F.struct(
                    planar_distance(F.col("sx"), F.col("sy"), F.col("px"), F.col("py")).alias("distance_m"),
                    "rail_osm_id", "rail_name").alias("c"))
                .groupBy("station_id").agg(F.min("c").alias("best")))
        final_level = level == levels - 1
        found = best.filter(F.lit(final_level) | (F.col("best.distance_m") <= size)).checkpoint()
        resolved.append(found.select("station_id", "best.rail_osm_id", "best.rail_name", "best.distance_m"))
        if final_level:
            break
        pending = pending.join(found.select("station_id"), "station_id", "left_anti").checkpoint()
        if pending.isEmpty():
            break
    out = resolved[0]
    for part in resolved[1:]:
        out = out.unionByName(part)
    return out


def link_distance_speed(trips: DataFrame, dimension: DataFrame) -> DataFrame:
    """Straight-line length of each directed link between listed stations and its median speed.

    Trips are first reduced to one row per (link, duration) with a count, so
    the station coordinates join onto a table bounded by links times distinct
    durations rather than onto every trip.
    """
    per_duration = (trips.groupBy("start_station_id", "end_station_id", "duration")
                    .agg(F.count(F.lit(1)).alias("k")))
    located = dimension.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    start = located.select(F.col("station_id").alias("start_station_id"), F.col("x").alias("x1"), F.col("y").alias("y1"))
    end = located.select(F.col("station_id").alias("end_station_id"), F.col("x").alias("x2"), F.col("y").alias("y2"))
    joined = (per_duration.join(start, "start_station_id").join(end, "end_station_id")
              .withColumn("distance_m", planar_distance(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))))
    speed = F.when(F.col("duration") > 0, F.col("distance_m") / F.col("duration") * 3.6)
    weighted = joined.withColumn("speed", speed)
    return (weighted.groupBy("start_station_id", "end_station_id", "distance_m")
            .agg(F.sum("k").alias("n_trips"),
                 F.percentile(F.col("speed"), F.lit(0.5), F.col("k")).alias("median_speed_kmh"))
            .select("start_station_id", "end_station_id", "distance_m", "n_trips", "median_speed_kmh"))



def trip_speed_outliers(trips: DataFrame, dimension: DataFrame, max_kmh: float = 30.0) -> DataFrame:
    """Trips between listed stations that would need an implausible speed.

    Trips are read once and joined to the small station table for either end.
    A trip is an outlier when its link has a positive length and either its duration is zero or negative, or the
    straight-line speed exceeds ``max_kmh``.
    """
    located = dimension.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    start = located.select(F.col("station_id").alias("start_station_id"), F.col("x").alias("x1"), F.col("y").alias("y1"))
    end = located.select(F.col("station_id").alias("end_station_id"), F.col("x").alias("x2"), F.col("y").alias("y2"))
    distance = planar_distance(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    speed = F.when(F.col("duration") > 0, F.col("distance_m") / F.col("duration") * 3.6)
    return (trips.join(start, "start_station_id").join(end, "end_station_id")
            .withColumn("distance_m", distance).filter(F.col("distance_m") > 0)
            .withColumn("speed_kmh", speed)
            .filter((F.col("duration") <= 0) | (F.col("speed_kmh") > max_kmh))
            .select("rental_id", "bike_id", "start_station_id", "end_station_id", "start_rental_date_time",
                    "duration", "distance_m", "speed_kmh"))

# DuckDB SQL stating the spatial results by brute force over all pairs, over
# views named after the tables; only for checking the grid joins on small data.
_DIMENSION_SQL = f"""
SELECT station_id, station_name, longitude, latitude, x, y,
       CASE WHEN x IS NOT NULL THEN printf('POINT (%.3f %.3f)', x, y) END AS geometry
FROM ({bng_sql('''SELECT station_id, station_name, longitude, latitude FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY line_no) AS rk FROM stations) WHERE rk = 1''')})"""

_POI_LAYER_SQL = f"""
SELECT osm_id, fclass, {poi_category_sql('fclass')} AS building_category, x, y
FROM ({bng_sql('SELECT * FROM pois')})"""

_SECTOR = 2 * math.pi / (4 * BUFFER_QUAD_SEGS)
_APOTHEM = BUFFER_RADIUS_M * math.cos(math.pi / (4 * BUFFER_QUAD_SEGS))


def _in_polygon_sql(dx: str, dy: str) -> str:
    dx, dy = f"({dx})", f"({dy})"
    t = f"atan2({dy}, {dx})"
    return (f"sqrt({dx} * {dx} + {dy} * {dy}) * cos((({t} % {double_literal(_SECTOR)}) + {double_literal(_SECTOR)}) % {double_literal(_SECTOR)} "
            f"- {double_literal(_SECTOR / 2)}) <= {double_literal(_APOTHEM + EDGE_SLACK_M)}")


def _pairs_sql(condition: str) -> str:
    return f"""
WITH dim AS ({_DIMENSION_SQL}), poi AS ({_POI_LAYER_SQL})
SELECT p.osm_id, p.fclass, p.building_category, d.station_id, d.station_name, d.longitude, d.latitude,
       sqrt((p.x - d.x) * (p.x - d.x) + (p.y - d.y) * (p.y - d.y)) AS distance_m
FROM poi p JOIN dim d ON abs(p.x - d.x) <= {double_literal(BUFFER_RADIUS_M)} AND abs(p.y - d.y) <= {double_literal(BUFFER_RADIUS_M)}
WHERE {condition}"""


POIS_NEAR_STATIONS_SQL = _pairs_sql(_in_polygon_sql("p.x - d.x", "p.y - d.y"))
POIS_WITHIN_RADIUS_CIRCLE_SQL = _pairs_sql(
    f"sqrt((p.x - d.x) * (p.x - d.x) + (p.y - d.y) * (p.y - d.y)) <= {double_literal(BUFFER_RADIUS_M + EDGE_SLACK_M)}")

STATION_CATEGORY_COUNTS_SQL = f"""
SELECT station_id, station_name, building_category, count(*) AS count FROM ({POIS_NEAR_STATIONS_SQL})
GROUP BY station_id, station_name, building_category"""

STATION_CLASS_COUNTS_SQL = f"""
SELECT station_id, fclass, count(*) AS count FROM ({POIS_NEAR_STATIONS_SQL}) GROUP BY station_id, fclass"""

STATION_POI_VOLUME_SQL = f"""
SELECT c.station_id, d.station_name, c.building_category, c.count, d.longitude, d.latitude, d.geometry
FROM ({STATION_CATEGORY_COUNTS_SQL}) c JOIN ({_DIMENSION_SQL}) d ON c.station_id = d.station_id"""

NEAREST_RAIL_STATION_SQL = f"""
WITH dim AS ({_DIMENSION_SQL}),
rail AS ({bng_sql('SELECT * FROM rail_stations')}),
ranked AS (
  SELECT d.station_id, r.osm_id AS rail_osm_id, r.name AS rail_name,
         sqrt((r.x - d.x) * (r.x - d.x) + (r.y - d.y) * (r.y - d.y)) AS distance_m,
         row_number() OVER (PARTITION BY d.station_id
                            ORDER BY sqrt((r.x - d.x) * (r.x - d.x) + (r.y - d.y) * (r.y - d.y)), r.osm_id) AS rk
  FROM dim d JOIN rail r ON true
  WHERE d.x IS NOT NULL AND d.y IS NOT NULL AND r.x IS NOT NULL AND r.y IS NOT NULL)
SELECT station_id, rail_osm_id, rail_name, distance_m FROM ranked WHERE rk = 1"""

LINK_DISTANCE_SPEED_SQL = over_clean_trips(f"""
, dim AS ({_DIMENSION_SQL})
SELECT t.start_station_id, t.end_station_id,
       sqrt((b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y)) AS distance_m, count(*) AS n_trips,
       quantile_cont(CASE WHEN t.duration > 0
                     THEN sqrt((b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y)) / t.duration * 3.6 END, 0.5)
         AS median_speed_kmh
FROM clean_trips t JOIN dim a ON t.start_station_id = a.station_id JOIN dim b ON t.end_station_id = b.station_id
WHERE a.x IS NOT NULL AND a.y IS NOT NULL AND b.x IS NOT NULL AND b.y IS NOT NULL
GROUP BY 1, 2, 3""".lstrip())

STATIONS_WITHOUT_TRIPS_SQL = over_clean_trips(f"""
, dim AS ({_DIMENSION_SQL})
SELECT station_id, station_name FROM dim
WHERE station_id NOT IN (SELECT start_station_id FROM clean_trips UNION SELECT end_station_id FROM clean_trips)
""".lstrip())


def _poi_profile_sql(side: str) -> str:
    from dockflow.functions.categories import CATEGORY_LABELS

    columns = ", ".join(f"count(*) FILTER (WHERE building_category = '{c}') AS \"{c}\"" for c in CATEGORY_LABELS)
    nulls = ", ".join(f"CASE WHEN \"{c}\" > 0 THEN \"{c}\" END AS \"{c}\"" for c in CATEGORY_LABELS)
    return over_clean_trips(f"""
, pairs AS ({POIS_NEAR_STATIONS_SQL}),
pivoted AS (SELECT station_id, {columns} FROM pairs GROUP BY station_id),
modes AS (
  SELECT {side}_station_id, {side}_time_of_day AS mode_{side}_time_of_day FROM (
    SELECT {side}_station_id, {side}_time_of_day,
           row_number() OVER (PARTITION BY {side}_station_id ORDER BY count(*) DESC, {side}_time_of_day) AS rk
    FROM clean_trips GROUP BY {side}_station_id, {side}_time_of_day)
  WHERE rk = 1)
SELECT station_id, {nulls}, m.{side}_station_id, m.mode_{side}_time_of_day
FROM pivoted p LEFT JOIN modes m ON p.station_id = m.{side}_station_id""".lstrip())


# DuckDB SQL: per station with nearby POIs, counts per category (NULL when none) and the modal day-part.
STATION_POI_PROFILE_START_SQL = _poi_profile_sql("start")
STATION_POI_PROFILE_END_SQL = _poi_profile_sql("end")

BUILDINGS_NEAR_STATIONS_SQL = f"""
WITH dim AS ({_DIMENSION_SQL}), fp AS (SELECT * FROM ({BUILDING_FOOTPRINTS_SQL}) WHERE valid),
inside AS (
  SELECT d.station_id, f.area_m2 FROM dim d JOIN fp f
    ON abs(f.cx - d.x) <= {double_literal(BUFFER_RADIUS_M)} AND abs(f.cy - d.y) <= {double_literal(BUFFER_RADIUS_M)}
  WHERE {_in_polygon_sql("f.cx - d.x", "f.cy - d.y")})
SELECT d.station_id, count(i.station_id) AS n_buildings, coalesce(sum(i.area_m2), 0.0) AS area_m2
FROM dim d LEFT JOIN inside i ON d.station_id = i.station_id
WHERE d.x IS NOT NULL AND d.y IS NOT NULL GROUP BY d.station_id"""

TRIP_SPEED_OUTLIERS_SQL = over_clean_trips(f"""
, dim AS ({_DIMENSION_SQL}),
t AS (SELECT c.*, sqrt((b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y)) AS distance_m
      FROM clean_trips c JOIN dim a ON c.start_station_id = a.station_id JOIN dim b ON c.end_station_id = b.station_id
      WHERE a.x IS NOT NULL AND a.y IS NOT NULL AND b.x IS NOT NULL AND b.y IS NOT NULL)
SELECT rental_id, bike_id, start_station_id, end_station_id, start_rental_date_time, duration, distance_m,
       CASE WHEN duration > 0 THEN distance_m / duration * 3.6 END AS speed_kmh
FROM t WHERE distance_m > 0 AND (duration <= 0 OR distance_m / duration * 3.6 > 30.0)""".lstrip())
