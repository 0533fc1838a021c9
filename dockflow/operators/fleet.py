"""Fleet reports: per-bike usage, relocations between rentals, monthly active bikes.

A popular bike can hold a large share of all trips, so no job here keeps a
whole bike's history in one task: usage is an aggregate with partial
aggregation, and relocation pairs are found inside (bike, day) slices plus
one pass over each bike's daily first and last trips, which has one row per
bike and active day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.calendar import utc_instant
from dockflow.operators.cleaning import over_clean_trips, typed_value

ORDER_KEYS = ["start_rental_date_time", "end_rental_date_time", "rental_id"]

# The typed extract columns; every other cleaned column is derived from them.
SOURCE_COLUMNS = [
    "rental_id", "duration", "bike_id", "start_rental_date_time", "end_rental_date_time",
    "start_station_id", "end_station_id", "start_station_name", "end_station_name",
]


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Cleaned trips with exact repeated rows counted once.

    Every cleaned column is a function of the nine typed extract columns,
    so deduplicating on those nine equals deduplicating on the whole row
    while shuffling less than half the data.
    """
    return trips.dropDuplicates(SOURCE_COLUMNS)


def undocked_rentals(raw: DataFrame) -> DataFrame:
    """Rentals that were never docked, with the place and time at which the bike was next taken.

    Lines count as one rental if rental, bike, start station and start time are equal after casting, all four readable;
    other faults don't matter. The bike's next start is looked up within the day first and then among the first starts
    of its later days, so no task holds a bike's whole history. The last three columns are NULL if it never came back.
    """
    keys = ["rental_id", "bike_id", "start_station_id", "start_rental_date_time"]
    lines = raw.select(*[typed_value(name).alias(name) for name in [*keys, "end_station_id"]]).dropna(subset=keys)
    rentals = lines.groupBy(*keys).agg(F.max("end_station_id").isNotNull().alias("docked"))
    taken = F.struct(F.col("start_rental_date_time").alias("at"), F.col("station_id").alias("station"))
    starts = (rentals.groupBy("bike_id", "start_rental_date_time").agg(F.min("start_station_id").alias("station_id"))
              .select("bike_id", F.to_date("start_rental_date_time").alias("day"), taken.alias("taken")))
    later = starts.withColumn("later", F.lead("taken").over(Window.partitionBy("bike_id", "day").orderBy("taken")))
    days = (starts.groupBy("bike_id", "day").agg(F.min("taken").alias("first"))
            .select("bike_id", "day", F.lead("first").over(Window.partitionBy("bike_id").orderBy("day")).alias("next_day")))
    found = later.join(days, ["bike_id", "day"]).select(
        "bike_id", F.col("taken.at").alias("start_rental_date_time"), F.coalesce("later", "next_day").alias("found"))
    seconds = F.unix_seconds(utc_instant(F.col("found.at"))) - F.unix_seconds(utc_instant(F.col("start_rental_date_time")))
    return (rentals.filter("NOT docked").join(found, ["bike_id", "start_rental_date_time"])
            .select(*keys, F.col("found.station").alias("found_station_id"), F.col("found.at").alias("found_at"),
                    (seconds / 3600).alias("hours_missing")))


def bike_usage(trips: DataFrame) -> DataFrame:
    """Per bike over distinct trip rows: trips, hours, stations visited, first and last start.

    Each distinct trip is exploded into its start and end station, and one
    aggregation per bike counts the start records as trips and the distinct
    stations over both.
    """
    ends = distinct_trips(trips).select(
        "bike_id", "duration", "start_rental_date_time",
        F.posexplode(F.array("start_station_id", "end_station_id")).alias("end", "station_id"))
    first = F.col("end") == 0
    return (ends.groupBy("bike_id")
            .agg(F.count_if(first).alias("n_trips"),
                 F.sum(F.when(first, F.col("duration") / 3600)).alias("hours"),
                 F.count_distinct("station_id").alias("n_stations"),
                 F.min("start_rental_date_time").alias("first_start"),
                 F.max("start_rental_date_time").alias("last_start")))


def consecutive_trips(trips: DataFrame) -> DataFrame:
    """Every pair of consecutive trips of a bike, over distinct trip rows.

    Trips are ordered per bike by start time, end time and rental id. Pairs
    inside one start day come from a window over (bike, day); pairs that
    cross days join each day's last trip to the first trip of the bike's next
    active day, found from per-day aggregates. A slice is bounded by how many
    rentals one bike can make in a day, however long the history.
    """
    rows = (distinct_trips(trips).select("bike_id", "rental_id", "start_rental_date_time", "end_rental_date_time",
                                         "start_station_id", "end_station_id")
            .withColumn("slice", F.to_date(F.col("start_rental_date_time"))))
    order = Window.partitionBy("bike_id", "slice").orderBy(*ORDER_KEYS)
    inside = (rows.withColumn("prev", F.lag(F.struct(*rows.columns)).over(order))
              .filter(F.col("prev").isNotNull())
              .select("bike_id", F.col("prev.end_station_id").alias("from_station_id"),
                      F.col("start_station_id").alias("to_station_id"),
                      F.col("prev.rental_id").alias("prev_rental_id"), F.col("rental_id").alias("next_rental_id"),
                      F.col("prev.end_rental_date_time").alias("idle_from"),
                      F.col("start_rental_date_time").alias("idle_to")))
    trip = F.struct(*ORDER_KEYS, "start_station_id", "end_station_id")
    ends = rows.groupBy("bike_id", "slice").agg(F.min(trip).alias("first"), F.max(trip).alias("last"))
    across_order = Window.partitionBy("bike_id").orderBy("slice")
    across = (ends.withColumn("prev_last", F.lag("last").over(across_order))
              .filter(F.col("prev_last").isNotNull())
              .select("bike_id", F.col("prev_last.end_station_id").alias("from_station_id"),
                      F.col("first.start_station_id").alias("to_station_id"),
                      F.col("prev_last.rental_id").alias("prev_rental_id"),
                      F.col("first.rental_id").alias("next_rental_id"),
                      F.col("prev_last.end_rental_date_time").alias("idle_from"),
                      F.col("first.start_rental_date_time").alias("idle_to")))
    return inside.unionByName(across)


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Consecutive trips of a bike where the next starts elsewhere than the previous ended."""
    return consecutive_trips(trips).filter(F.col("to_station_id") != F.col("from_station_id"))


def bike_idle_times(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per bike: gaps between consecutive rentals, their mean, median and longest idle hours, relocations.

    Idle time runs from the previous trip's end to the next trip's start and
    may be negative when rentals overlap. The median is Spark's mergeable
    quantile sketch, so a bike with a very long history costs a bounded
    buffer.
    """
    idle = F.unix_micros(utc_instant(F.col("idle_to"))) - F.unix_micros(utc_instant(F.col("idle_from")))
    pairs = consecutive_trips(trips).withColumn("idle_hours", idle / 3.6e9)
    return (pairs.groupBy("bike_id")
            .agg(F.count(F.lit(1)).alias("n_gaps"),
                 F.avg("idle_hours").alias("mean_idle_hours"),
                 F.percentile_approx("idle_hours", 0.5, accuracy).alias("median_idle_hours"),
                 F.max("idle_hours").alias("max_idle_hours"),
                 F.count_if(F.col("to_station_id") != F.col("from_station_id")).alias("n_relocations")))


def approx_distinct_bikes_per_month(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Trips and an approximate distinct bike count (HyperLogLog++) per calendar month."""
    return (trips.groupBy(F.year("start_day").alias("year"), F.month("start_day").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_trips"), F.approx_count_distinct("bike_id", rsd).alias("approx_bikes")))


# DuckDB SQL for the fleet reports, over a view named ``rentals``.
BIKE_USAGE_SQL = over_clean_trips("""
, d AS (SELECT DISTINCT rental_id, duration, bike_id, start_rental_date_time, end_rental_date_time,
               start_station_id, end_station_id, start_station_name, end_station_name, start_day,
               start_day_of_week, start_month, start_hour, start_minute, end_day, end_day_of_week, end_month,
               end_hour, end_minute, duration_min, duration_hour, duration_day, start_time_of_day, end_time_of_day
        FROM clean_trips)
SELECT bike_id, count(*) AS n_trips, sum(duration / 3600) AS hours,
       (SELECT count(DISTINCT s) FROM (SELECT start_station_id AS s FROM d d2 WHERE d2.bike_id = d.bike_id
                                       UNION ALL SELECT end_station_id FROM d d3 WHERE d3.bike_id = d.bike_id))
         AS n_stations,
       min(start_rental_date_time) AS first_start, max(start_rental_date_time) AS last_start
FROM d GROUP BY bike_id""".lstrip())

BIKE_RELOCATIONS_SQL = over_clean_trips("""
, d AS (SELECT bike_id, rental_id, start_rental_date_time, end_rental_date_time, start_station_id,
               end_station_id FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM clean_trips)),
o AS (SELECT *, lag(end_station_id) OVER w AS p_end, lag(rental_id) OVER w AS p_id,
             lag(end_rental_date_time) OVER w AS p_time
      FROM d WINDOW w AS (PARTITION BY bike_id ORDER BY start_rental_date_time, end_rental_date_time, rental_id))
SELECT bike_id, p_end AS from_station_id, start_station_id AS to_station_id, p_id AS prev_rental_id,
       rental_id AS next_rental_id, p_time AS idle_from, start_rental_date_time AS idle_to
FROM o WHERE p_id IS NOT NULL AND start_station_id <> p_end""".lstrip())

UNDOCKED_RENTALS_SQL = """
WITH typed AS (
  SELECT CASE WHEN abs(trunc(try_cast(rental_id AS DOUBLE))) < 2147483648 THEN CAST(trunc(try_cast(rental_id AS DOUBLE)) AS INT) END AS rental_id,
         CASE WHEN abs(trunc(try_cast(bike_id AS DOUBLE))) < 2147483648 THEN CAST(trunc(try_cast(bike_id AS DOUBLE)) AS INT) END AS bike_id,
         CASE WHEN abs(trunc(try_cast(start_station_id AS DOUBLE))) < 2147483648
              THEN CAST(trunc(try_cast(start_station_id AS DOUBLE)) AS INT) END AS start_station_id,
         CASE WHEN regexp_full_match(start_rental_date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_cast(start_rental_date_time AS TIMESTAMP) END AS start_rental_date_time,
         abs(trunc(try_cast(end_station_id AS DOUBLE))) < 2147483648 AS docked
  FROM rentals),
rented AS (
  SELECT * EXCLUDE (docked), coalesce(bool_or(docked), false) AS docked FROM typed
  WHERE rental_id IS NOT NULL AND bike_id IS NOT NULL AND start_station_id IS NOT NULL AND start_rental_date_time IS NOT NULL
  GROUP BY ALL),
later AS (
  SELECT a.rental_id, a.bike_id, a.start_station_id, a.start_rental_date_time,
         min(struct_pack(t := b.start_rental_date_time, s := b.start_station_id)) AS found
  FROM rented a LEFT JOIN rented b ON b.bike_id = a.bike_id AND b.start_rental_date_time > a.start_rental_date_time
  WHERE NOT a.docked GROUP BY ALL)
SELECT rental_id, bike_id, start_station_id, start_rental_date_time, found.s AS found_station_id, found.t AS found_at,
       (epoch(found.t) - epoch(start_rental_date_time)) / 3600 AS hours_missing FROM later"""
