"""Consistency checks between the cleaned trips and the station file.

Trips are first reduced to one row per station id (or per station id and
name), with partial aggregation on every task, so the comparison with the
station list joins two tables bounded by the number of stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.cleaning import over_clean_trips


def _endpoints(trips: DataFrame) -> DataFrame:
    """One row per trip end: station id, whether it is the start, and the trip's start day."""
    return trips.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("is_start"),
                 F.lit(0).alias("is_end"), F.col("start_day").alias("day")),
        F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("is_start"),
                 F.lit(1).alias("is_end"), F.col("start_day").alias("day")),
    )).alias("e")).select("e.*")


def trip_station_ids(trips: DataFrame) -> DataFrame:
    """Distinct station ids used at either end of a trip."""
    return _endpoints(trips).select("station_id").distinct()


def unknown_station_ids(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids on cleaned trips that the station file lacks, with their usage."""
    usage = (_endpoints(trips).groupBy("station_id")
             .agg(F.sum("is_start").cast("long").alias("n_starts"), F.sum("is_end").cast("long").alias("n_ends"),
                  F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    listed = stations.select(F.col("station_id").alias("listed_id")).distinct()
    return (usage.join(listed, usage["station_id"].cast("long") == listed["listed_id"], "left_anti")
            .select("station_id", "n_starts", "n_ends", "first_day", "last_day"))


def stations_without_trips(trips: DataFrame, dimension: DataFrame) -> DataFrame:
    """Listed stations at which no cleaned trip starts or ends."""
    used = trip_station_ids(trips).select(F.col("station_id").cast("long").alias("used_id"))
    return (dimension.join(used, dimension["station_id"] == used["used_id"], "left_anti")
            .select("station_id", "station_name"))


def station_name_history(trips: DataFrame) -> DataFrame:
    """Each (station id, printed name) with the period it was used and how often.

    Both trip ends contribute, each dated by the trip's start time. The
    per-id name count is a window over the aggregated rows, which hold one
    row per name, not per trip.
    """
    uses = trips.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("station_name"),
                 F.col("start_rental_date_time").alias("t")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_station_name").alias("station_name"),
                 F.col("start_rental_date_time").alias("t")),
    )).alias("u")).select("u.*")
    names = (uses.groupBy("station_id", "station_name")
             .agg(F.min("t").alias("valid_from"), F.max("t").alias("valid_to"), F.count(F.lit(1)).alias("n_uses")))
    return names.withColumn("n_names", F.count(F.lit(1)).over(Window.partitionBy("station_id")))


# DuckDB SQL for the checks above, over views named ``rentals`` and ``stations``.
UNKNOWN_STATION_IDS_SQL = over_clean_trips("""
, ends AS (
  SELECT start_station_id AS station_id, 1 AS s, 0 AS e, start_day AS day FROM clean_trips
  UNION ALL SELECT end_station_id, 0, 1, start_day FROM clean_trips)
SELECT station_id, CAST(sum(s) AS BIGINT) AS n_starts, CAST(sum(e) AS BIGINT) AS n_ends,
       min(day) AS first_day, max(day) AS last_day
FROM ends WHERE station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY station_id""".lstrip())

STATION_NAME_HISTORY_SQL = over_clean_trips("""
, uses AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name, start_rental_date_time AS t
  FROM clean_trips
  UNION ALL SELECT end_station_id, end_station_name, start_rental_date_time FROM clean_trips)
SELECT station_id, station_name, min(t) AS valid_from, max(t) AS valid_to, count(*) AS n_uses,
       count(*) OVER (PARTITION BY station_id) AS n_names
FROM uses GROUP BY station_id, station_name""".lstrip())
