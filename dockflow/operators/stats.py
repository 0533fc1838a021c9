"""Statistics of cleaned trips: summaries, variance, correlations, medians, fits.

Global statistics are single aggregations with partial aggregation on every
task. Exact medians use Spark's ``percentile``/``median`` aggregates, which
keep one counter per distinct value rather than every row; duration values
are whole seconds or minutes, so their distinct count stays small however
many trips there are. Where a statistic feeds a filter (trips above the
median) it enters the plan as a scalar subquery, computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.operators.cleaning import over_clean_trips

# The four column pairs whose Pearson correlation the analysis reports.
CORRELATION_PAIRS = [
    ("start_station_id", "end_station_id"),
    ("start_hour", "duration_hour"),
    ("start_hour", "start_station_id"),
    ("end_hour", "end_station_id"),
]


def pearson(a: Column, b: Column) -> Column:
    """Sample Pearson correlation; NULL (not an error) for a constant column or under two rows."""
    return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))


def duration_variance(trips: DataFrame) -> DataFrame:
    """Sample variance of duration in rounded hours and in exact hours."""
    return trips.agg(F.var_samp("duration_hour").alias("var_duration_hour"),
                     F.var_samp(F.col("duration") / 3600).alias("var_duration_hour_exact"))


def trip_correlations(trips: DataFrame) -> DataFrame:
    """Pearson r of the four reported column pairs, with rounded and exact hours."""
    exact_hours = F.col("duration") / 3600

    def exact(c: str) -> Column:
        return exact_hours if c == "duration_hour" else F.col(c)

    aggs = []
    for i, (a, b) in enumerate(CORRELATION_PAIRS):
        aggs.append(pearson(F.col(a), F.col(b)).alias(f"r{i}"))
        aggs.append(pearson(exact(a), exact(b)).alias(f"x{i}"))
    one = trips.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(f"{a}~{b}").alias("pair"), F.col(f"r{i}").alias("r"), F.col(f"x{i}").alias("r_exact"))
        for i, (a, b) in enumerate(CORRELATION_PAIRS)
    ]))
    return one.select(rows)


def median_duration(trips: DataFrame) -> DataFrame:
    """Exact median of duration in whole minutes; the mean of the middle two for even counts."""
    return trips.agg(F.median("duration_min").cast("double").alias("median_duration_min"))


def trips_above_median(trips: DataFrame, corrected: bool = False) -> DataFrame:
    """Station pairs of every trip whose duration exceeds the median minutes.

    As the analysis states it, rounded hours are compared with the median in
    minutes; ``corrected=True`` compares minutes with minutes. All qualifying
    rows are returned.
    """
    median = median_duration(trips).scalar()
    measure = F.col("duration_min") if corrected else F.col("duration_hour")
    return trips.filter(measure > median).select("start_station_id", "end_station_id")


def trip_statistics(trips: DataFrame) -> DataFrame:
    """One row: count, rounded-hour variance, four correlations, median minutes, trips above it."""
    median = median_duration(trips).scalar()
    stats = trips.agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.var_samp("duration_hour").alias("var_duration_hour"),
        pearson(F.col("start_station_id"), F.col("end_station_id")).alias("corr_start_end_station"),
        pearson(F.col("start_hour"), F.col("duration_hour")).alias("corr_start_hour_duration_hour"),
        pearson(F.col("start_hour"), F.col("start_station_id")).alias("corr_start_hour_start_station"),
        pearson(F.col("end_hour"), F.col("end_station_id")).alias("corr_end_hour_end_station"),
        F.count_if(F.col("duration_hour") > median).alias("above_median_trips"),
    )
    return stats.select("n_trips", "var_duration_hour", "corr_start_end_station", "corr_start_hour_duration_hour",
                        "corr_start_hour_start_station", "corr_end_hour_end_station",
                        median.alias("median_duration_min"), "above_median_trips")


def trip_summary(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Count, mean, stddev, min, quartiles and max of each number and text column, as text.

    One aggregation computes every statistic; quartiles come from Spark's
    approximate percentile, whose value is an actual column value ranked
    within 1/accuracy of the exact rank. Text columns get count, min and max
    only. Dates and timestamps are skipped.
    """
    numeric = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)
    columns = [(f.name, isinstance(f.dataType, numeric)) for f in trips.schema.fields
               if isinstance(f.dataType, numeric + (T.StringType,))]
    stats = ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"]
    aggs = []
    for i, (name, is_number) in enumerate(columns):
        c = F.col(name)
        aggs.append(F.count(c).cast("string").alias(f"c{i}_count"))
        aggs.append(F.min(c).cast("string").alias(f"c{i}_min"))
        aggs.append(F.max(c).cast("string").alias(f"c{i}_max"))
        if is_number:
            aggs.append(F.avg(c).cast("string").alias(f"c{i}_mean"))
            aggs.append(F.stddev_samp(c).cast("string").alias(f"c{i}_stddev"))
            quartiles = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
            aggs.append(quartiles.alias(f"c{i}_q"))
    one = trips.agg(*aggs)
    entries = []
    for i, (name, is_number) in enumerate(columns):
        for stat in stats:
            if stat in ("count", "min", "max"):
                value = F.col(f"c{i}_{stat}")
            elif not is_number:
                value = F.lit(None).cast("string")
            elif stat in ("mean", "stddev"):
                value = F.col(f"c{i}_{stat}")
            else:
                value = F.col(f"c{i}_q")[["25%", "50%", "75%"].index(stat)].cast("string")
            entries.append(F.struct(F.lit(name).alias("column_name"), F.lit(stat).alias("statistic"),
                                    value.alias("value")))
    return one.select(F.inline(F.array(*entries)))


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile minutes per start day-part.

    Uses Spark's mergeable quantile sketch, so the cost is one pass with a
    bounded sketch per group however large the history is.
    """
    q = F.percentile_approx("duration_min", [0.5, 0.9, 0.99], accuracy)
    return (trips.groupBy("start_time_of_day")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("start_time_of_day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def link_duration_stats(trips: DataFrame) -> DataFrame:
    """Per directed link: trips and exact duration statistics in minutes and seconds.

    Trips are first counted by link and duration, which leaves few rows for the median.
    """
    minutes = F.col("duration") / 60
    counted = trips.groupBy("start_station_id", "end_station_id", "duration").agg(F.count(F.lit(1)).alias("k"))
    return (counted.groupBy("start_station_id", "end_station_id")
            .agg(F.sum("k").alias("n_trips"),
                 (F.sum(minutes * F.col("k")) / F.sum("k")).alias("mean_duration_min"),
                 F.percentile(minutes, F.lit(0.5), F.col("k")).alias("median_duration_min"),
                 F.min("duration").alias("min_duration_s"),
                 F.max("duration").alias("max_duration_s")))


def duration_histogram(trips: DataFrame, bin_seconds: int = 300, cap_seconds: int = 86400) -> DataFrame:
    """Trips per five-minute duration bin; bin -1 holds negatives, the last bin a day or more."""
    top_bin = cap_seconds // bin_seconds
    d = F.col("duration")
    bin_col = (F.when(d < 0, F.lit(-1))
               .when(d >= cap_seconds, F.lit(top_bin))
               .otherwise(F.floor(d / bin_seconds).cast("int")))
    return (trips.groupBy(bin_col.alias("bin")).agg(F.count(F.lit(1)).alias("n_trips"))
            .select("bin", F.when(F.col("bin") >= 0, F.col("bin").cast("long") * bin_seconds).alias("lower_s"),
                    "n_trips"))


def duration_hour_fit(trips: DataFrame) -> DataFrame:
    """Ordinary least-squares line of duration minutes against start hour.

    Fitted from sufficient statistics in one aggregation: trips with
    0 < duration < one day, label minutes, feature start hour.
    """
    train = trips.filter((F.col("duration") > 0) & (F.col("duration") < 86400))
    x, y = F.col("start_hour").cast("double"), F.col("duration") / 60
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
                      F.covar_samp(x, y).alias("cxy"), F.var_samp(x).alias("vx"), F.var_samp(y).alias("vy"))
    slope = F.try_divide(F.col("cxy"), F.when(F.col("vx") > 0, F.col("vx")))
    return stats.select(
        "n",
        (F.col("my") - F.coalesce(slope, F.lit(0.0)) * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        F.when(F.col("vx") > 0, F.try_divide(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy"))).alias("r2"),
    )


def _pearson_sql(a: str, b: str) -> str:
    return (f"CASE WHEN count(*) < 2 OR stddev_samp({a}) = 0 OR stddev_samp({b}) = 0 THEN NULL "
            f"ELSE covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END")


# DuckDB SQL for the statistics above, over a view named ``rentals``.
DURATION_VARIANCE_SQL = over_clean_trips("""
SELECT var_samp(duration_hour) AS var_duration_hour, var_samp(duration / 3600) AS var_duration_hour_exact
FROM clean_trips""")

TRIP_CORRELATIONS_SQL = over_clean_trips(" UNION ALL ".join(
    f"SELECT '{a}~{b}' AS pair, {_pearson_sql(a, b)} AS r, "
    f"{_pearson_sql(a.replace('duration_hour', '(duration / 3600)'), b.replace('duration_hour', '(duration / 3600)'))}"
    f" AS r_exact FROM clean_trips"
    for a, b in CORRELATION_PAIRS))

MEDIAN_DURATION_SQL = over_clean_trips(
    "SELECT CAST(quantile_cont(duration_min, 0.5) AS DOUBLE) AS median_duration_min FROM clean_trips")

TRIPS_ABOVE_MEDIAN_SQL = over_clean_trips("""
SELECT start_station_id, end_station_id FROM clean_trips
WHERE duration_hour > (SELECT quantile_cont(duration_min, 0.5) FROM clean_trips)""")

TRIPS_ABOVE_MEDIAN_CORRECTED_SQL = over_clean_trips("""
SELECT start_station_id, end_station_id FROM clean_trips
WHERE duration_min > (SELECT quantile_cont(duration_min, 0.5) FROM clean_trips)""")

TRIP_STATISTICS_SQL = over_clean_trips(f"""
SELECT count(*) AS n_trips, var_samp(duration_hour) AS var_duration_hour,
       {_pearson_sql('start_station_id', 'end_station_id')} AS corr_start_end_station,
       {_pearson_sql('start_hour', 'duration_hour')} AS corr_start_hour_duration_hour,
       {_pearson_sql('start_hour', 'start_station_id')} AS corr_start_hour_start_station,
       {_pearson_sql('end_hour', 'end_station_id')} AS corr_end_hour_end_station,
       CAST((SELECT quantile_cont(duration_min, 0.5) FROM clean_trips) AS DOUBLE) AS median_duration_min,
       count(*) FILTER (WHERE duration_hour > (SELECT quantile_cont(duration_min, 0.5) FROM clean_trips))
         AS above_median_trips
FROM clean_trips""")

LINK_DURATION_STATS_SQL = over_clean_trips("""
SELECT start_station_id, end_station_id, count(*) AS n_trips, avg(duration / 60) AS mean_duration_min,
       quantile_cont(duration / 60, 0.5) AS median_duration_min, min(duration) AS min_duration_s,
       max(duration) AS max_duration_s
FROM clean_trips GROUP BY start_station_id, end_station_id""")

DURATION_HISTOGRAM_SQL = over_clean_trips("""
SELECT bin, CASE WHEN bin >= 0 THEN CAST(bin AS BIGINT) * 300 END AS lower_s, count(*) AS n_trips
FROM (SELECT CAST(CASE WHEN duration < 0 THEN -1 WHEN duration >= 86400 THEN 288
                       ELSE floor(duration / 300) END AS INTEGER) AS bin FROM clean_trips)
GROUP BY bin""")

DURATION_HOUR_FIT_SQL = over_clean_trips("""
SELECT count(*) AS n,
       avg(duration / 60) - coalesce(CASE WHEN var_samp(start_hour) > 0
           THEN covar_samp(start_hour, duration / 60) / var_samp(start_hour) END, 0) * avg(start_hour) AS intercept,
       CASE WHEN var_samp(start_hour) > 0 THEN covar_samp(start_hour, duration / 60) / var_samp(start_hour) END
         AS slope,
       CASE WHEN var_samp(start_hour) > 0 AND var_samp(duration / 60) > 0
            THEN covar_samp(start_hour, duration / 60) ^ 2 / (var_samp(start_hour) * var_samp(duration / 60)) END
         AS r2
FROM clean_trips WHERE duration > 0 AND duration < 86400""")
