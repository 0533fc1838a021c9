"""Demand reports over cleaned trips: rankings, shares and daily series.

Every report is one aggregation over the trip table, or over a smaller table of
trips counted by the columns it needs (see :func:`counted`). Aggregations run with
map-side partial aggregation, so even a station holding a large share of all
trips leaves only one partial row per task before the shuffle. Shares divide
by a window total taken over the few grouped rows, not by a second pass over
the trips. Top-k reports sort with explicit tie-break keys and use Spark's
bounded per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.cleaning import over_clean_trips


def counted(trips: DataFrame, *columns: str) -> DataFrame:
    """Trips counted by some of their columns; reports over these columns read it as they read the trips."""
    return trips.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_trips"))


def trip_count(trips: DataFrame) -> Column:
    """The number of trips in a group of trips or of counted trips."""
    return F.sum("n_trips") if "n_trips" in trips.columns else F.count(F.lit(1))


def top_links(trips: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` busiest directed station pairs, labelled '<start>-<end>'.

    Round trips count as links. Ties break by ascending start id, then end
    id, compared as numbers rather than as the label.
    """
    counts = trips.groupBy("start_station_id", "end_station_id").agg(trip_count(trips).alias("link_cnt"))
    top = counts.orderBy(F.desc("link_cnt"), "start_station_id", "end_station_id").limit(n)
    return top.select(
        "link_cnt",
        F.concat_ws("-", F.col("start_station_id").cast("string"), F.col("end_station_id").cast("string")).alias("link"),
    )


def top_stations(trips: DataFrame, side: str, n: int = 30) -> DataFrame:
    """The ``n`` busiest origin or destination names (side 'start' or 'end').

    Grouping is by the trimmed name as printed on the trips, so a renamed
    station counts under each name. Ties break by name.
    """
    name = f"{side}_station_name"
    cnt = f"{side}_station_cnt"
    return (trips.groupBy(name).agg(trip_count(trips).alias(cnt))
            .orderBy(F.desc(cnt), name).limit(n).select(cnt, name))


def share_of_trips(trips: DataFrame, column: str, share_name: str) -> DataFrame:
    """Trip count and share of all trips per value of ``column``, largest first."""
    counts = trips.groupBy(column).agg(trip_count(trips).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return (counts.withColumn(share_name, F.col("count") / total)
            .orderBy(F.desc(share_name), column))


def time_of_day_frequency(trips: DataFrame, side: str) -> DataFrame:
    """Count and share of trips per start or end day-part."""
    return share_of_trips(trips, f"{side}_time_of_day", "frequency_time")


def weekday_frequency(trips: DataFrame) -> DataFrame:
    """Count and share of trips per start weekday."""
    return share_of_trips(trips, "start_day_of_week", "frequency_day")


def month_frequency(trips: DataFrame) -> DataFrame:
    """Count and share of trips per start month name, years pooled."""
    return share_of_trips(trips, "start_month", "frequency_month")


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per start date, oldest first; days without trips are absent."""
    return (trips.groupBy("start_day").agg(trip_count(trips).alias("start_day_cnt"))
            .orderBy("start_day").select("start_day_cnt", "start_day"))


def monthly_mean_duration(trips: DataFrame, corrected: bool = False) -> DataFrame:
    """Mean trip duration in hours per start month name, largest first.

    By default the mean is over the whole-hour rounded ``duration_hour``, so
    trips under half an hour count as zero; ``corrected=True`` averages the
    exact ``duration / 3600``.
    """
    hours = F.col("duration") / 3600 if corrected else F.col("duration_hour")
    mean = F.sum(hours * F.col("n_trips")) / F.sum("n_trips") if "n_trips" in trips.columns else F.avg(hours)
    return (trips.groupBy("start_month").agg(mean.alias("mean_month_duration_hour"))
            .orderBy(F.desc("mean_month_duration_hour"), "start_month"))


def station_net_flow_daily(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net gain per station and day.

    Each trip emits one departure and one arrival record, both aggregated in a
    single shuffle keyed by (station, day).
    """
    moves = trips.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_day").alias("day"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_day").alias("day"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )).alias("m")).select("m.*")
    return (moves.groupBy("station_id", "day")
            .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
            .withColumn("net", F.col("arrivals") - F.col("departures")))


def year_month_counts(trips: DataFrame) -> DataFrame:
    """Trips, distinct bikes and mean minutes per calendar month, years apart."""
    return (trips.groupBy(F.year("start_day").alias("year"), F.month("start_day").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.count_distinct("bike_id").alias("n_bikes"),
                 F.avg(F.col("duration") / 60).alias("mean_duration_min"))
            .orderBy("year", "month"))


def top_links_per_month(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest directed links in each calendar month.

    Links are counted first, so the per-month ranking window sees one row per
    link and month, never the raw trips.
    """
    counts = (trips.groupBy(F.year("start_day").alias("year"), F.month("start_day").alias("month"),
                            "start_station_id", "end_station_id")
              .agg(F.count(F.lit(1)).alias("n_trips")))
    order = Window.partitionBy("year", "month").orderBy(F.desc("n_trips"), "start_station_id", "end_station_id")
    return (counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
            .select("year", "month", "rank", "start_station_id", "end_station_id", "n_trips"))


def weekday_hour_counts(trips: DataFrame) -> DataFrame:
    """Trips and share of all trips per (start weekday, start hour)."""
    counts = trips.groupBy("start_day_of_week", "start_hour").agg(F.count(F.lit(1)).alias("n_trips"))
    return counts.withColumn("share", F.col("n_trips") / F.sum("n_trips").over(Window.partitionBy()))


def daily_counts_filled(trips: DataFrame) -> DataFrame:
    """Trips per day for every date between the first and last, zeros filled.

    Each day with trips is followed by the empty days up to the next day
    with trips, found with ``lead`` over the per-day counts; the window runs
    over one row per calendar day, and the trips are aggregated once.
    """
    counts = trips.groupBy(F.col("start_day").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    following = F.lead("day").over(Window.orderBy("day"))
    gaps = counts.withColumn("last", F.coalesce(F.date_sub(following, 1), F.col("day")))
    return (gaps.select(F.posexplode(F.sequence("day", "last")).alias("k", "day"), F.col("n"))
            .select("day", F.when(F.col("k") == 0, F.col("n")).otherwise(F.lit(0)).cast("long").alias("n_trips"))
            .orderBy("day"))


def rolling_7day_counts(trips: DataFrame) -> DataFrame:
    """Daily trips with the mean over the trailing seven days of the series.

    The series has one row per calendar day, so the ordered window over it
    is bounded by the length of the calendar, not by the number of trips.
    """
    trailing = Window.orderBy("day").rowsBetween(-6, 0)
    return (daily_counts_filled(trips).withColumn("avg_7d", F.avg("n_trips").over(trailing))
            .select("day", "n_trips", "avg_7d").orderBy("day"))


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Per origin station: trips, round trips and their share."""
    return (trips.groupBy("start_station_id")
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.count_if(F.col("end_station_id") == F.col("start_station_id")).alias("n_round"))
            .withColumn("share", F.col("n_round") / F.col("n_trips")))


# DuckDB SQL for the reports above, over a view named ``rentals``.
TOP_LINKS_SQL = over_clean_trips("""
SELECT count(*) AS link_cnt, CAST(start_station_id AS VARCHAR) || '-' || CAST(end_station_id AS VARCHAR) AS link
FROM clean_trips GROUP BY start_station_id, end_station_id
ORDER BY link_cnt DESC, start_station_id, end_station_id LIMIT 30""")

TOP_STATIONS_START_SQL = over_clean_trips("""
SELECT count(*) AS start_station_cnt, start_station_name FROM clean_trips GROUP BY start_station_name
ORDER BY start_station_cnt DESC, start_station_name LIMIT 30""")

TOP_STATIONS_END_SQL = over_clean_trips("""
SELECT count(*) AS end_station_cnt, end_station_name FROM clean_trips GROUP BY end_station_name
ORDER BY end_station_cnt DESC, end_station_name LIMIT 30""")


def _share_sql(column: str, share: str) -> str:
    return over_clean_trips(f"""
SELECT {column}, count(*) AS count, count(*) / sum(count(*)) OVER () AS {share}
FROM clean_trips GROUP BY {column} ORDER BY {share} DESC, {column}""")


TIME_OF_DAY_FREQUENCY_START_SQL = _share_sql("start_time_of_day", "frequency_time")
TIME_OF_DAY_FREQUENCY_END_SQL = _share_sql("end_time_of_day", "frequency_time")
WEEKDAY_FREQUENCY_SQL = _share_sql("start_day_of_week", "frequency_day")
MONTH_FREQUENCY_SQL = _share_sql("start_month", "frequency_month")

DAILY_TRIP_COUNTS_SQL = over_clean_trips("""
SELECT count(*) AS start_day_cnt, start_day FROM clean_trips GROUP BY start_day ORDER BY start_day""")

MONTHLY_MEAN_DURATION_SQL = over_clean_trips("""
SELECT start_month, avg(duration_hour) AS mean_month_duration_hour FROM clean_trips GROUP BY start_month
ORDER BY mean_month_duration_hour DESC, start_month""")

MONTHLY_MEAN_DURATION_CORRECTED_SQL = over_clean_trips("""
SELECT start_month, avg(duration / 3600) AS mean_month_duration_hour FROM clean_trips GROUP BY start_month
ORDER BY mean_month_duration_hour DESC, start_month""")

STATION_NET_FLOW_DAILY_SQL = over_clean_trips("""
SELECT station_id, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM (SELECT start_station_id AS station_id, start_day AS day, 1 AS dep, 0 AS arr FROM clean_trips
      UNION ALL SELECT end_station_id, end_day, 0, 1 FROM clean_trips)
GROUP BY station_id, day""")

YEAR_MONTH_COUNTS_SQL = over_clean_trips("""
SELECT CAST(year(start_day) AS INTEGER) AS year, CAST(month(start_day) AS INTEGER) AS month,
       count(*) AS n_trips, count(DISTINCT bike_id) AS n_bikes, avg(duration / 60) AS mean_duration_min
FROM clean_trips GROUP BY 1, 2 ORDER BY 1, 2""")

TOP_LINKS_PER_MONTH_SQL = over_clean_trips("""
SELECT year, month, CAST(rank AS INTEGER) AS rank, start_station_id, end_station_id, n_trips FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month
                               ORDER BY n_trips DESC, start_station_id, end_station_id) AS rank
  FROM (SELECT CAST(year(start_day) AS INTEGER) AS year, CAST(month(start_day) AS INTEGER) AS month,
               start_station_id, end_station_id, count(*) AS n_trips
        FROM clean_trips GROUP BY 1, 2, 3, 4))
WHERE rank <= 10""")

WEEKDAY_HOUR_COUNTS_SQL = over_clean_trips("""
SELECT start_day_of_week, start_hour, count(*) AS n_trips, count(*) / sum(count(*)) OVER () AS share
FROM clean_trips GROUP BY start_day_of_week, start_hour""")

DAILY_COUNTS_FILLED_SQL = over_clean_trips("""
SELECT CAST(d.day AS DATE) AS day, coalesce(c.n_trips, 0) AS n_trips
FROM (SELECT unnest(generate_series(min(start_day), max(start_day), INTERVAL 1 DAY)) AS day
      FROM clean_trips HAVING count(*) > 0) d
LEFT JOIN (SELECT start_day, count(*) AS n_trips FROM clean_trips GROUP BY start_day) c
  ON CAST(d.day AS DATE) = c.start_day
ORDER BY 1""")

ROLLING_7DAY_COUNTS_SQL = over_clean_trips("""
SELECT day, n_trips, avg(n_trips) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
         AS avg_7d
FROM (SELECT CAST(d.day AS DATE) AS day, coalesce(c.n_trips, 0) AS n_trips
      FROM (SELECT unnest(generate_series(min(start_day), max(start_day), INTERVAL 1 DAY)) AS day
            FROM clean_trips HAVING count(*) > 0) d
      LEFT JOIN (SELECT start_day, count(*) AS n_trips FROM clean_trips GROUP BY start_day) c
        ON CAST(d.day AS DATE) = c.start_day)
ORDER BY day""")

ROUND_TRIP_SHARE_SQL = over_clean_trips("""
SELECT start_station_id, count(*) AS n_trips,
       count(*) FILTER (WHERE end_station_id = start_station_id) AS n_round,
       count(*) FILTER (WHERE end_station_id = start_station_id) / count(*) AS share
FROM clean_trips GROUP BY start_station_id""")


def station_hour_profile(trips: DataFrame) -> DataFrame:
    """Mean departures, arrivals and net gain per station, day type and hour of day.

    The rebalancing view of demand: for each station, weekday or weekend, and
    hour, the trips of that hour summed over the history and divided by the
    number of calendar days of that type between the first and last start
    day (days without trips count as zeros). Departures use the start side,
    arrivals the end side.
    """
    def day_type(day):
        return F.when(F.dayofweek(day).isin(1, 7), "weekend").otherwise("weekday")

    moves = trips.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), day_type(F.col("start_day")).alias("day_type"),
                 F.col("start_hour").alias("hour"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), day_type(F.col("end_day")).alias("day_type"),
                 F.col("end_hour").alias("hour"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )).alias("m")).select("m.*")
    totals = moves.groupBy("station_id", "day_type", "hour").agg(F.sum("dep").alias("dep"), F.sum("arr").alias("arr"))
    calendar = (trips.agg(F.min("start_day").alias("lo"), F.max("start_day").alias("hi"))
                .filter(F.col("lo").isNotNull())
                .select(F.explode(F.sequence("lo", "hi")).alias("day"))
                .groupBy(day_type(F.col("day")).alias("day_type")).agg(F.count(F.lit(1)).alias("n_days")))
    return (totals.join(calendar, "day_type")
            .select("station_id", "day_type", "hour",
                    (F.col("dep") / F.col("n_days")).alias("mean_departures"),
                    (F.col("arr") / F.col("n_days")).alias("mean_arrivals"),
                    ((F.col("arr") - F.col("dep")) / F.col("n_days")).alias("mean_net")))


# DuckDB SQL: mean hourly departures, arrivals and net gain per station and day type.
STATION_HOUR_PROFILE_SQL = over_clean_trips("""
, moves AS (
  SELECT start_station_id AS station_id, CASE WHEN dayofweek(start_day) IN (0, 6) THEN 'weekend' ELSE 'weekday' END
           AS day_type, start_hour AS hour, 1 AS dep, 0 AS arr FROM clean_trips
  UNION ALL
  SELECT end_station_id, CASE WHEN dayofweek(end_day) IN (0, 6) THEN 'weekend' ELSE 'weekday' END, end_hour, 0, 1
  FROM clean_trips),
cal AS (
  SELECT CASE WHEN dayofweek(d) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type, count(*) AS n_days
  FROM (SELECT unnest(generate_series(min(start_day), max(start_day), INTERVAL 1 DAY)) AS d FROM clean_trips
        HAVING count(*) > 0)
  GROUP BY 1)
SELECT m.station_id, m.day_type, m.hour, sum(dep) / any_value(n_days) AS mean_departures,
       sum(arr) / any_value(n_days) AS mean_arrivals, (sum(arr) - sum(dep)) / any_value(n_days) AS mean_net
FROM moves m JOIN cal c ON m.day_type = c.day_type GROUP BY 1, 2, 3""".lstrip())
