"""Station profiles: modal day-parts, per-station volumes and nearby POI mixes.

Trip-side results are aggregated to one row per station (or per station,
name and day-part) before they meet the station dimension, so every join
here is between tables bounded by the number of stations, never the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.calendar import DAY_PART_LABELS
from dockflow.functions.categories import CATEGORY_LABELS
from dockflow.operators.cleaning import over_clean_trips
from dockflow.operators.demand import trip_count
from dockflow.operators.stats import pearson
from dockflow.functions.geo_sql import bng_sql

DIMENSION_COLUMNS = ["station_id", "station_name", "longitude", "latitude", "geometry"]


def modal_time_of_day(trips: DataFrame, side: str) -> DataFrame:
    """Most frequent day-part per start or end station id; ties go to the lowest label.

    Trips are counted by station and day-part first, which leaves a few rows per
    station, so one with a large share of trips is no harder than others.
    """
    sid, period = f"{side}_station_id", f"{side}_time_of_day"
    counts = trips.groupBy(sid, period).agg(trip_count(trips).alias("n"))
    return counts.groupBy(sid).agg(F.min_by(period, F.struct(-F.col("n"), period)).alias(f"mode_{period}"))


def station_period_counts(trips: DataFrame, side: str) -> DataFrame:
    """Trips per station id, printed name and day-part."""
    keys = [f"{side}_station_id", f"{side}_station_name", f"{side}_time_of_day"]
    return trips.groupBy(*keys).agg(trip_count(trips).alias("count"))


def station_modal_period(trips: DataFrame, dimension: DataFrame, side: str) -> DataFrame:
    """Listed stations with their point and most frequent day-part (inner join)."""
    modes = modal_time_of_day(trips, side)
    sid = f"{side}_station_id"
    return (dimension.join(modes, dimension["station_id"] == modes[sid].cast("long"))
            .select(*DIMENSION_COLUMNS, f"mode_{side}_time_of_day"))


def station_period_volume(trips: DataFrame, dimension: DataFrame, side: str) -> DataFrame:
    """Per (station id, printed name, day-part) trip counts with the listed name and point."""
    counts = station_period_counts(trips, side)
    sid = f"{side}_station_id"
    dim = dimension.select(*DIMENSION_COLUMNS)
    return (counts.join(dim, counts[sid].cast("long") == dim["station_id"])
            .select(sid, f"{side}_station_name", f"{side}_time_of_day", "count",
                    "station_name", "longitude", "latitude", "geometry"))


def station_category_counts(pairs: DataFrame) -> DataFrame:
    """Nearby POIs per station and report category."""
    return (pairs.groupBy("station_id", "station_name", "building_category")
            .agg(F.count(F.lit(1)).alias("count")))


def station_class_counts(pairs: DataFrame) -> DataFrame:
    """Nearby POIs per station and raw map class (NULL class is its own group)."""
    return pairs.groupBy("station_id", "fclass").agg(F.count(F.lit(1)).alias("count"))


def station_poi_volume(pairs: DataFrame, dimension: DataFrame) -> DataFrame:
    """Nearby POI counts per station and category with the station's point."""
    counts = station_category_counts(pairs).drop("station_name")
    dim = dimension.select("station_id", "station_name", "longitude", "latitude", "geometry")
    return (counts.join(dim, "station_id")
            .select("station_id", "station_name", "building_category", "count", "longitude", "latitude",
                    "geometry"))


def station_poi_profile(pairs: DataFrame, trips: DataFrame, side: str) -> DataFrame:
    """One row per station with nearby POIs: a count column per category and the modal day-part.

    The pivot values are the fixed category labels, so no extra job looks
    them up and the schema is stable; categories without POIs are NULL.
    Stations with POIs but no trips get a NULL day-part.
    """
    pivoted = pairs.groupBy("station_id").pivot("building_category", CATEGORY_LABELS).count()
    modes = modal_time_of_day(trips, side)
    sid = f"{side}_station_id"
    return pivoted.join(modes, pivoted["station_id"] == modes[sid].cast("long"), "left")


def poi_demand_correlation(pairs: DataFrame, trips: DataFrame, dimension: DataFrame) -> DataFrame:
    """How the number of nearby POIs of each category goes with the share of departures in each day-part.

    Pearson's correlation over the listed stations where trips start, each weighing the same; NULL when either side is
    the same at all of them. Every category and day-part has a row, also those that the data lack.
    """
    nearby = pairs.groupBy("station_id").pivot("building_category", CATEGORY_LABELS).count()
    starts = (trips.groupBy(F.col("start_station_id").cast("long").alias("station_id"))
              .pivot("start_time_of_day", DAY_PART_LABELS).count())
    departures = sum((F.coalesce(F.col(part), F.lit(0)) for part in DAY_PART_LABELS), F.lit(0))
    stations = (dimension.filter("x IS NOT NULL AND y IS NOT NULL").select("station_id")
                .join(starts, "station_id").join(nearby, "station_id", "left").na.fill(0)
                .withColumns({part: F.col(part) / departures for part in DAY_PART_LABELS}))

    def correlation(category: str, part: str):
        varies = [F.min(F.col(c)) < F.max(F.col(c)) for c in (category, part)]
        return F.when(varies[0] & varies[1], pearson(F.col(category), F.col(part)))

    rows = [F.struct(F.lit(category).alias("building_category"), F.lit(part).alias("start_time_of_day"),
                     correlation(category, part).alias("correlation"), F.count(F.lit(1)).alias("n_stations"))
            for category in CATEGORY_LABELS for part in DAY_PART_LABELS]
    return stations.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


# DuckDB SQL for the trip-side profiles, over a view named ``rentals``.
def _mode_sql(side: str) -> str:
    return over_clean_trips(f"""
SELECT {side}_station_id, {side}_time_of_day AS mode_{side}_time_of_day FROM (
  SELECT {side}_station_id, {side}_time_of_day,
         row_number() OVER (PARTITION BY {side}_station_id ORDER BY count(*) DESC, {side}_time_of_day) AS rk
  FROM clean_trips GROUP BY {side}_station_id, {side}_time_of_day)
WHERE rk = 1""")


MODAL_TIME_OF_DAY_START_SQL = _mode_sql("start")
MODAL_TIME_OF_DAY_END_SQL = _mode_sql("end")


def _period_counts_sql(side: str) -> str:
    return over_clean_trips(f"""
SELECT {side}_station_id, {side}_station_name, {side}_time_of_day, count(*) AS count FROM clean_trips
GROUP BY {side}_station_id, {side}_station_name, {side}_time_of_day""")


STATION_PERIOD_COUNTS_START_SQL = _period_counts_sql("start")
STATION_PERIOD_COUNTS_END_SQL = _period_counts_sql("end")

_DIMENSION_SQL = f"""
SELECT station_id, station_name, longitude, latitude, x, y,
       CASE WHEN x IS NOT NULL THEN printf('POINT (%.3f %.3f)', x, y) END AS geometry
FROM ({bng_sql('''SELECT station_id, station_name, longitude, latitude FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY line_no) AS rk FROM stations) WHERE rk = 1''')})"""


def _modal_period_sql(side: str) -> str:
    return over_clean_trips(f"""
, modes AS (
  SELECT {side}_station_id, {side}_time_of_day AS mode_{side}_time_of_day FROM (
    SELECT {side}_station_id, {side}_time_of_day,
           row_number() OVER (PARTITION BY {side}_station_id ORDER BY count(*) DESC, {side}_time_of_day) AS rk
    FROM clean_trips GROUP BY {side}_station_id, {side}_time_of_day)
  WHERE rk = 1),
dim AS ({_DIMENSION_SQL})
SELECT d.station_id, d.station_name, d.longitude, d.latitude, d.geometry, m.mode_{side}_time_of_day
FROM dim d JOIN modes m ON d.station_id = m.{side}_station_id""".lstrip())


STATION_MODAL_PERIOD_START_SQL = _modal_period_sql("start")
STATION_MODAL_PERIOD_END_SQL = _modal_period_sql("end")


def _period_volume_sql(side: str) -> str:
    return over_clean_trips(f"""
, counts AS (
  SELECT {side}_station_id, {side}_station_name, {side}_time_of_day, count(*) AS count FROM clean_trips
  GROUP BY {side}_station_id, {side}_station_name, {side}_time_of_day),
dim AS ({_DIMENSION_SQL})
SELECT c.{side}_station_id, c.{side}_station_name, c.{side}_time_of_day, c.count,
       d.station_name, d.longitude, d.latitude, d.geometry
FROM counts c JOIN dim d ON c.{side}_station_id = d.station_id""".lstrip())


STATION_PERIOD_VOLUME_START_SQL = _period_volume_sql("start")
STATION_PERIOD_VOLUME_END_SQL = _period_volume_sql("end")
