"""Station file audits and the projected spatial layers.

The station list, points of interest, railway stations and building
footprints are small next to the trips, but they are still handled as
distributed tables: deduplication is an aggregate (partial on every task),
projection is a column expression, and footprints are rebuilt per building
after a shuffle of their vertices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.categories import poi_category, poi_category_sql
from dockflow.functions.geo import BUFFER_QUAD_SEGS, BUFFER_RADIUS_M, bng_point, buffer_ring, with_bng, wkt_point
from dockflow.functions.geo_sql import bng_sql, double_literal
from dockflow.sources.tables import check_crs

STATION_DATA_COLUMNS = ["station_id", "station_name", "longitude", "latitude"]


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    is_double = dict(df.dtypes)[name] in ("double", "float")
    return c.isNull() | F.isnan(c) if is_double else c.isNull()


def null_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Columns holding any NULL (or NaN for floating columns), with how many rows miss them."""
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in columns])
    rows = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing"))
                              for c in columns]))
    return counts.select(rows).filter(F.col("n_missing") > 0)


def column_uniqueness(df: DataFrame, columns: list[str]) -> DataFrame:
    """Whether each column is unique, NULL counting as one value; one aggregation for all columns."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        # A one-field struct is never NULL itself, so NULL values count as one distinct value.
        aggs.append(F.count_distinct(F.struct(F.col(c))).alias(c))
    counts = df.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), (F.col(c) == F.col("n_rows")).alias("is_unique"),
                 F.col("n_rows"), F.col(c).alias("n_distinct"))
        for c in columns
    ]))
    return counts.select(rows)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column with their row counts."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def station_null_columns(stations: DataFrame) -> DataFrame:
    """Station-file columns holding any NULL (or NaN), with how many rows miss them."""
    return null_columns(stations, STATION_DATA_COLUMNS)


def station_uniqueness(stations: DataFrame) -> DataFrame:
    """Whether each station column is unique, NULL counting as one value."""
    return column_uniqueness(stations, STATION_DATA_COLUMNS)


def station_duplicate_coordinates(stations: DataFrame) -> DataFrame:
    """Lines whose exact (longitude, latitude) pair occurred on an earlier line.

    NULL coordinates form one pair. The window partitions by coordinate pair,
    which holds only the few lines sharing a point.
    """
    order = Window.partitionBy("longitude", "latitude").orderBy("line_no")
    return (stations.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") > 1)
            .select("station_id", "station_name", "longitude", "latitude", "line_no"))


def dedupe_stations(stations: DataFrame) -> DataFrame:
    """Keep the first line (smallest ``line_no``) of each station id.

    Expressed as a ``min`` over a struct led by ``line_no``, which aggregates
    partially on every task instead of sorting whole partitions.
    """
    first = F.min(F.struct("line_no", "station_name", "longitude", "latitude")).alias("first")
    return (stations.groupBy("station_id").agg(first)
            .select("station_id", "first.station_name", "first.longitude", "first.latitude"))


def station_dimension(stations: DataFrame) -> DataFrame:
    """First line per station id with National Grid ``x, y`` and a WKT ``geometry``."""
    projected = with_bng(dedupe_stations(stations))
    return projected.withColumn("geometry", wkt_point(F.col("x"), F.col("y")))


def project_point_layer(layer: DataFrame, crs: str = "EPSG:4326") -> DataFrame:
    """Add National Grid ``x, y`` to a point layer given in WGS84 or already in metres."""
    if check_crs(crs) == "EPSG:27700":
        return layer.withColumns({"x": F.col("longitude"), "y": F.col("latitude")})
    return with_bng(layer)


def poi_categories(pois: DataFrame) -> DataFrame:
    """Each point of interest with its report category."""
    return pois.select("osm_id", "fclass", poi_category(F.col("fclass")).alias("building_category"))


def poi_layer(pois: DataFrame, crs: str = "EPSG:4326") -> DataFrame:
    """Points of interest with National Grid coordinates and report category."""
    projected = project_point_layer(pois, crs)
    return projected.withColumn("building_category", poi_category(F.col("fclass"))).select(
        "osm_id", "code", "fclass", "name", "longitude", "latitude", "x", "y", "building_category")


def poi_class_values(pois: DataFrame) -> DataFrame:
    """Distinct map classes with their report category and frequency."""
    return (pois.groupBy("fclass", poi_category(F.col("fclass")).alias("building_category"))
            .agg(F.count(F.lit(1)).alias("n_pois")))


def station_buffers(dimension: DataFrame, radius: float = BUFFER_RADIUS_M,
                    quad_segs: int = BUFFER_QUAD_SEGS) -> DataFrame:
    """The closed buffer ring of every projected station."""
    return (dimension.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
            .select("station_id", buffer_ring(F.col("x"), F.col("y"), radius, quad_segs).alias("ring")))


def building_footprints(buildings: DataFrame, crs: str = "EPSG:4326") -> DataFrame:
    """Footprints with projected closed rings, validity, area and vertex centroid.

    Vertices are projected inside their array, so nothing is shuffled and
    lines that repeat a building stay apart. An unclosed ring gets its first
    vertex appended; a ring is valid with at least four points once closed. Area is the absolute shoelace area,
    computed relative to the first vertex for precision; the centroid is the
    mean of the distinct points (all but the closing one).
    """
    closed = (F.size("outline") >= 1) & (F.get(F.col("outline"), 0) == F.try_element_at(F.col("outline"), F.lit(-1)))
    if check_crs(crs) == "EPSG:27700":
        points = F.transform("outline", lambda p: F.struct(p["lon"].alias("x"), p["lat"].alias("y")))
    else:
        points = F.transform("outline", lambda p: bng_point(p["lon"], p["lat"]))
    rings = buildings.select("osm_id", "type", F.coalesce(closed, F.lit(False)).alias("closed"),
                             F.coalesce(points, F.array()).alias("raw"))
    ring = F.when(F.col("closed") | (F.size("raw") == 0), F.col("raw")).otherwise(
        F.concat(F.col("raw"), F.array(F.get(F.col("raw"), 0))))
    with_ring = rings.withColumn("ring", ring).withColumn("n", F.size("ring"))

    def coord(i, axis):
        return F.get(F.col("ring"), i)[axis]

    x0, y0 = coord(F.lit(0), "x"), coord(F.lit(0), "y")
    twice_area = F.aggregate(
        F.sequence(F.lit(0), F.greatest(F.col("n") - 2, F.lit(0))),
        F.lit(0.0),
        lambda acc, i: acc + F.coalesce(
            (coord(i, "x") - x0) * (coord(i + 1, "y") - y0) - (coord(i + 1, "x") - x0) * (coord(i, "y") - y0),
            F.lit(0.0)),
    )
    distinct_pts = F.slice(F.col("ring"), 1, F.greatest(F.col("n") - 1, F.lit(1)))
    valid = F.col("n") >= 4
    return with_ring.select(
        "osm_id", "type", "ring", valid.alias("valid"),
        F.when(valid, F.abs(twice_area) / 2).otherwise(F.lit(0.0)).alias("area_m2"),
        F.try_divide(F.aggregate(distinct_pts, F.lit(0.0), lambda acc, p: acc + p["x"]), F.size(distinct_pts))
        .alias("cx"),
        F.try_divide(F.aggregate(distinct_pts, F.lit(0.0), lambda acc, p: acc + p["y"]), F.size(distinct_pts))
        .alias("cy"),
    )


def _extent(points: DataFrame, layer: str, feature: Column) -> DataFrame:
    usable = points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return usable.agg(
        F.min("x").alias("minx"), F.min("y").alias("miny"), F.max("x").alias("maxx"), F.max("y").alias("maxy"),
        F.count_distinct(feature).alias("n_features"),
    ).select(F.lit(layer).alias("layer"), "minx", "miny", "maxx", "maxy", "n_features")


def layer_extent(dimension: DataFrame, pois_projected: DataFrame, footprints: DataFrame,
                 rails_projected: DataFrame) -> DataFrame:
    """Bounding box in metres and usable feature count of each spatial layer."""
    vertices = footprints.select("osm_id", F.explode("ring").alias("p")).select(
        "osm_id", F.col("p.x").alias("x"), F.col("p.y").alias("y"))
    return (_extent(dimension, "stations", F.col("station_id"))
            .unionByName(_extent(pois_projected, "pois", F.col("osm_id")))
            .unionByName(_extent(vertices, "buildings", F.col("osm_id")))
            .unionByName(_extent(rails_projected, "rail_stations", F.col("osm_id"))))


# DuckDB SQL for the station audits and layers, over views named after the tables.
STATION_NULL_COLUMNS_SQL = """
SELECT * FROM (
  SELECT 'station_id' AS column_name, count(*) FILTER (WHERE station_id IS NULL) AS n_missing FROM stations
  UNION ALL SELECT 'station_name', count(*) FILTER (WHERE station_name IS NULL) FROM stations
  UNION ALL SELECT 'longitude', count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) FROM stations
  UNION ALL SELECT 'latitude', count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) FROM stations)
WHERE n_missing > 0"""

STATION_UNIQUENESS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) = count(DISTINCT struct_pack(v := {c})) AS is_unique, "
    f"count(*) AS n_rows, count(DISTINCT struct_pack(v := {c})) AS n_distinct FROM stations"
    for c in STATION_DATA_COLUMNS)

STATION_DUPLICATE_COORDINATES_SQL = """
SELECT station_id, station_name, longitude, latitude, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY longitude, latitude ORDER BY line_no) AS rk FROM stations)
WHERE rk > 1"""

_DEDUPED_STATIONS_SQL = """
SELECT station_id, station_name, longitude, latitude FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY line_no) AS rk FROM stations) WHERE rk = 1"""

STATION_DIMENSION_SQL = f"""
SELECT station_id, station_name, longitude, latitude, x, y,
       CASE WHEN x IS NOT NULL THEN printf('POINT (%.3f %.3f)', x, y) END AS geometry
FROM ({bng_sql(_DEDUPED_STATIONS_SQL)})"""

POI_CATEGORIES_SQL = f"SELECT osm_id, fclass, {poi_category_sql('fclass')} AS building_category FROM pois"

POI_LAYER_SQL = f"""
SELECT osm_id, code, fclass, name, longitude, latitude, x, y, {poi_category_sql('fclass')} AS building_category
FROM ({bng_sql('SELECT * FROM pois')})"""

POI_CLASS_VALUES_SQL = f"""
SELECT fclass, {poi_category_sql('fclass')} AS building_category, count(*) AS n_pois FROM pois GROUP BY fclass"""

STATION_BUFFERS_SQL = f"""
SELECT station_id,
       list_transform(range(0, 21), lambda k: {{'x': x + 200.0 * cos((k % 20) * {double_literal(2 * math.pi / 20)}),
                                           'y': y + 200.0 * sin((k % 20) * {double_literal(2 * math.pi / 20)})}})
         AS ring
FROM ({STATION_DIMENSION_SQL}) WHERE x IS NOT NULL AND y IS NOT NULL"""

_VERTICES_SQL = """
SELECT osm_id, pos, pt.lon AS longitude, pt.lat AS latitude
FROM (SELECT osm_id, generate_subscripts(outline, 1) AS pos, unnest(outline) AS pt FROM buildings)"""

BUILDING_FOOTPRINTS_SQL = f"""
WITH proj AS ({bng_sql(_VERTICES_SQL)}),
rings AS (SELECT osm_id, list({{'x': x, 'y': y}} ORDER BY pos) AS raw FROM proj GROUP BY osm_id),
b AS (SELECT b.osm_id, b.type, coalesce(len(b.outline) >= 1 AND b.outline[1] = b.outline[-1], false) AS closed,
             coalesce(r.raw, []) AS raw
      FROM buildings b LEFT JOIN rings r ON b.osm_id = r.osm_id),
c AS (SELECT osm_id, type, CASE WHEN closed OR len(raw) = 0 THEN raw ELSE list_append(raw, raw[1]) END AS ring FROM b)
SELECT osm_id, type, ring, len(ring) >= 4 AS valid,
       CASE WHEN len(ring) >= 4 THEN abs(list_sum(list_transform(range(1, len(ring)),
            lambda i: (ring[i].x - ring[1].x) * (ring[i + 1].y - ring[1].y)
                 - (ring[i + 1].x - ring[1].x) * (ring[i].y - ring[1].y)))) / 2 ELSE 0.0 END AS area_m2,
       list_avg(list_transform(ring[1:greatest(len(ring) - 1, 1)], lambda p: p.x)) AS cx,
       list_avg(list_transform(ring[1:greatest(len(ring) - 1, 1)], lambda p: p.y)) AS cy
FROM c"""

LAYER_EXTENT_SQL = f"""
WITH s AS ({STATION_DIMENSION_SQL}), p AS ({bng_sql('SELECT * FROM pois')}),
v AS ({bng_sql(_VERTICES_SQL)}), r AS ({bng_sql('SELECT * FROM rail_stations')})
SELECT 'stations' AS layer, min(x) AS minx, min(y) AS miny, max(x) AS maxx, max(y) AS maxy,
       count(DISTINCT station_id) AS n_features FROM s WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL SELECT 'pois', min(x), min(y), max(x), max(y), count(DISTINCT osm_id) FROM p
  WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL SELECT 'buildings', min(x), min(y), max(x), max(y), count(DISTINCT osm_id) FROM v
  WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL SELECT 'rail_stations', min(x), min(y), max(x), max(y), count(DISTINCT osm_id) FROM r
  WHERE x IS NOT NULL AND y IS NOT NULL"""
