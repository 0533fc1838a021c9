"""Fleet planning: nightly moves of bikes, the stock stations need, and bikes in use.

All jobs first reduce the trips to counts whose number depends on stations and
time alone. What is then ordered within one task is bounded: the seconds of a
day or an hour, or the stations of one day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.calendar import utc_instant
from dockflow.functions.geo import on_sphere, EARTH_RADIUS_M
from dockflow.operators.cleaning import over_clean_trips
from dockflow.operators.demand import station_net_flow_daily
from dockflow.operators.fleet import distinct_trips

MOVES_SCHEMA = "day date, from_station_id int, to_station_id int, n_bikes long, distance_m long"


def _day_moves(stations: pd.DataFrame) -> pd.DataFrame:
    """One day's moves from its stations' ``net``, ``station_id`` and place on the sphere.

    The rule is to serve the nearest pair first, again and again. A pair that is the nearest for both of its stations
    is served before any other pair that could take its bikes, so all such pairs are served at once.
    """
    stations = stations.sort_values("station_id")
    give, need = stations[stations.net > 0], stations[stations.net < 0]
    bikes, wanted = give.net.to_numpy(), -need.net.to_numpy()
    chord = np.sqrt(sum(np.subtract.outer(give[axis].to_numpy(), need[axis].to_numpy()) ** 2 for axis in "xyz"))
    metres = np.rint(2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chord / (2 * EARTH_RADIUS_M), 1))).astype(np.int64)
    # Stations are in the order of their ids, so these numbers rank pairs by distance, then by the ids.
    rank = metres * metres.size + np.arange(metres.size).reshape(metres.shape)
    givers, takers = np.arange(len(give)), np.arange(len(need))
    moves = [np.zeros((3, 0), dtype=np.int64)]
    while len(givers) and len(takers):
        left = rank[np.ix_(givers, takers)]
        nearest = left.argmin(axis=1)
        mutual = left.argmin(axis=0)[nearest] == np.arange(len(givers))
        giver, taker = givers[mutual], takers[nearest[mutual]]
        moved = np.minimum(bikes[giver], wanted[taker])
        bikes[giver] -= moved
        wanted[taker] -= moved
        moves.append(np.array([giver, taker, moved]))
        givers, takers = givers[bikes[givers] > 0], takers[wanted[takers] > 0]
    giver, taker, moved = np.concatenate(moves, axis=1)
    return pd.DataFrame({"day": stations["day"].iloc[0], "from_station_id": give.station_id.to_numpy()[giver],
                         "to_station_id": need.station_id.to_numpy()[taker], "n_bikes": moved,
                         "distance_m": metres[giver, taker]})


def rebalancing_plan(trips: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per day, the bikes to move at night from stations that gained some to nearby stations that lost some.

    Of all pairs of a station with bikes to give and one in need, the nearest is served first (ties: the smaller ids)
    with as many bikes as both allow, until one side is used up. Stations without coordinates take no part. Days are
    planned side by side; one day takes memory for its pairs of stations.
    """
    places = (dimension.filter("longitude IS NOT NULL AND latitude IS NOT NULL")
              .select("station_id", on_sphere(F.col("longitude"), F.col("latitude")).alias("at")).select("station_id", "at.*"))
    flow = station_net_flow_daily(trips).filter("net <> 0").select(F.col("station_id").cast("long"), "day", "net")
    return flow.join(places, "station_id").groupBy("day").applyInPandas(_day_moves, MOVES_SCHEMA)


def station_stock_needs(trips: DataFrame) -> DataFrame:
    """Per station and day, the bikes and free docks it needs at midnight to never run empty or full.

    Each departure takes a bike and each arrival brings one, exact repeats of a trip counting once and events of the
    same instant together. The balance since midnight is at its lowest ``-bikes_needed`` and at its highest
    ``docks_needed``. A station's day has at most one count per second.
    """
    event = lambda side, change: F.struct(F.col(f"{side}_station_id").alias("station_id"), F.lit(change).alias("change"),
                                          F.col(f"{side}_rental_date_time").alias("at"))
    events = distinct_trips(trips).select(F.inline(F.array(event("start", -1), event("end", 1))))
    changes = (events.groupBy("station_id", F.to_date("at").alias("day"), "at").agg(F.sum("change").alias("change")))
    balance = F.sum("change").over(Window.partitionBy("station_id", "day").orderBy("at"))
    return (changes.withColumn("balance", balance).groupBy("station_id", "day")
            .agg(F.greatest(-F.min("balance"), F.lit(0)).alias("bikes_needed"),
                 F.greatest(F.max("balance"), F.lit(0)).alias("docks_needed")))


def _hour_time(hour: Column) -> Column:
    """The first instant of an hour counted from the start of 1970."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour.cast("int"))


def bikes_in_use(trips: DataFrame) -> DataFrame:
    """Per clock hour, the most rentals under way at once and their mean number.

    Rentals count from their start to just before their end, exact repeats once; those that don't end after their start
    are left out. Starts and ends are added up per second, swept within each hour, and the number under way at an
    hour's end is carried into the next hours, also those in which none starts or ends.
    """
    start, end = [F.unix_seconds(utc_instant(F.col(f"{side}_rental_date_time"))) for side in ("start", "end")]
    used = distinct_trips(trips).filter(F.col("end_rental_date_time") > F.col("start_rental_date_time"))
    seconds = (used.select(F.inline(F.array(F.struct(start.alias("at"), F.lit(1).alias("change")),
                                            F.struct(end.alias("at"), F.lit(-1).alias("change")))))
               .groupBy("at").agg(F.sum("change").alias("change"))
               .select(F.floor(F.col("at") / 3600).alias("hour"), F.pmod("at", F.lit(3600)).alias("second"), "change"))
    level = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    hours = (seconds.withColumn("level", level).groupBy("hour")
             .agg(F.sum("change").alias("change"), F.max("level").alias("rise"), F.min("second").alias("first"),
                  F.sum(F.col("change") * (3600 - F.col("second"))).alias("gained")))
    # One row per hour with events, however many trips there are.
    by_hour = Window.orderBy("hour")
    carried = (hours.withColumn("after", F.sum("change").over(by_hour)).withColumn("next", F.lead("hour").over(by_hour))
               .withColumn("before", F.col("after") - F.col("change")))
    # The level before the first event belongs to the hour unless that event is at its first instant.
    peak = F.col("before") + F.when(F.col("first") > 0, F.greatest("rise", F.lit(0))).otherwise(F.col("rise"))
    busy = carried.select("hour", peak.alias("peak_in_use"),
                          (F.col("before") + F.col("gained") / 3600).alias("mean_in_use"))
    # By day first: a rental may last for years.
    gaps = (carried.filter("after > 0 AND next > hour + 1")
            .select("after", (F.col("hour") + 1).alias("from"), (F.col("next") - 1).alias("to"))
            .withColumn("day", F.explode(F.sequence(F.floor(F.col("from") / 24), F.floor(F.col("to") / 24))))
            .withColumn("hour", F.explode(F.sequence(F.greatest("from", F.col("day") * 24),
                                                     F.least("to", F.col("day") * 24 + 23)))))
    quiet = gaps.select("hour", F.col("after").alias("peak_in_use"), F.col("after").cast("double").alias("mean_in_use"))
    return (busy.unionByName(quiet).filter("peak_in_use > 0")
            .select(_hour_time(F.col("hour")).alias("hour"), "peak_in_use", "mean_in_use"))


_DISTINCT_EVENTS = """
distinct_trips AS (SELECT DISTINCT * EXCLUDE (source_file) FROM clean_trips)"""

STATION_STOCK_NEEDS_SQL = over_clean_trips(f"""
, {_DISTINCT_EVENTS},
changes AS (
  SELECT station_id, instant, sum(change) AS change FROM (
    SELECT start_station_id AS station_id, start_rental_date_time AS instant, -1 AS change FROM distinct_trips
    UNION ALL SELECT end_station_id, end_rental_date_time, 1 FROM distinct_trips) GROUP BY ALL),
balances AS (
  SELECT station_id, CAST(instant AS DATE) AS day,
         sum(change) OVER (PARTITION BY station_id, CAST(instant AS DATE) ORDER BY instant) AS balance FROM changes)
SELECT station_id, day, CAST(greatest(-min(balance), 0) AS BIGINT) AS bikes_needed,
       CAST(greatest(max(balance), 0) AS BIGINT) AS docks_needed
FROM balances GROUP BY ALL""")

BIKES_IN_USE_SQL = over_clean_trips(f"""
, {_DISTINCT_EVENTS},
used AS (SELECT start_rental_date_time AS s, end_rental_date_time AS e FROM distinct_trips
         WHERE end_rental_date_time > start_rental_date_time),
parts AS (  -- each rental cut at the full hours
  SELECT hour, greatest(s, hour) AS s, least(e, hour + INTERVAL 1 HOUR) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour FROM used)),
levels AS (
  SELECT hour, sum(change) OVER (PARTITION BY hour ORDER BY instant) AS level
  FROM (SELECT hour, s AS instant, 1 AS change FROM parts UNION ALL SELECT hour, e, -1 FROM parts)),
peaks AS (SELECT hour, max(level) AS peak FROM levels GROUP BY hour)
SELECT hour, CAST(any_value(peak) AS BIGINT) AS peak_in_use, sum(epoch(e) - epoch(s)) / 3600 AS mean_in_use
FROM parts JOIN peaks USING (hour) GROUP BY hour""")
