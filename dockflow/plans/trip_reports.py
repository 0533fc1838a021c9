"""Jobs that read the trip extracts from a data folder and return one report.

Each job takes a session and the folder holding the Parquet tables and
returns a lazy DataFrame. The trip extracts are cleaned inside the same plan,
so a report costs one scan of the two or three columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import cleaning, demand, fleet, stats
from dockflow.sources.sinks import write_table
from dockflow.session import scratch_dir
from dockflow.sources.tables import read_rentals, table_path


def raw_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip extract lines of a data folder."""
    return read_rentals(spark, table_path(data_dir, "rentals"))


def cleaned(spark: SparkSession, data_dir: str, corrected: bool = False) -> DataFrame:
    """The cleaned trip table of a data folder, as a lazy plan."""
    return cleaning.clean_trips(raw_rentals(spark, data_dir), corrected=corrected)


def clean_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the trip extracts, store the cleaned table, and return it."""
    path = out_dir or scratch_dir(spark, "clean_trips")
    write_table(cleaned(spark, data_dir), path)
    return spark.read.parquet(path)


def clean_trips_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir, corrected=True)


def trip_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the rejected lines with their reason in their own table and return it."""
    path = out_dir or scratch_dir(spark, "trip_quarantine")
    write_table(cleaning.trip_quarantine(raw_rentals(spark, data_dir)), path)
    return spark.read.parquet(path)


def trip_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.trip_null_counts(raw_rentals(spark, data_dir))


def duplicate_rental_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_rental_lines(raw_rentals(spark, data_dir))


def late_lines_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.late_lines_by_extract(raw_rentals(spark, data_dir))


def distinct_rental_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.distinct_rental_ids(cleaned(spark, data_dir))


def top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.top_links(cleaned(spark, data_dir))


def top_stations_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.top_stations(cleaned(spark, data_dir), "start")


def top_stations_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.top_stations(cleaned(spark, data_dir), "end")


def time_of_day_frequency_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.time_of_day_frequency(cleaned(spark, data_dir), "start")


def time_of_day_frequency_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.time_of_day_frequency(cleaned(spark, data_dir), "end")


def weekday_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weekday_frequency(cleaned(spark, data_dir))


def month_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.month_frequency(cleaned(spark, data_dir))


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.daily_trip_counts(cleaned(spark, data_dir))


def monthly_mean_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.monthly_mean_duration(cleaned(spark, data_dir))


def monthly_mean_duration_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.monthly_mean_duration(cleaned(spark, data_dir), corrected=True)


def station_net_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.station_net_flow_daily(cleaned(spark, data_dir))


def year_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.year_month_counts(cleaned(spark, data_dir))


def top_links_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.top_links_per_month(cleaned(spark, data_dir))


def weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weekday_hour_counts(cleaned(spark, data_dir))


def daily_counts_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.daily_counts_filled(cleaned(spark, data_dir))


def rolling_7day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.rolling_7day_counts(cleaned(spark, data_dir))


def round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.round_trip_share(cleaned(spark, data_dir))


def trip_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.trip_statistics(cleaned(spark, data_dir))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.trip_summary(cleaned(spark, data_dir))


def duration_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.duration_variance(cleaned(spark, data_dir))


def trip_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.trip_correlations(cleaned(spark, data_dir))


def median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.median_duration(cleaned(spark, data_dir))


def trips_above_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.trips_above_median(cleaned(spark, data_dir))


def trips_above_median_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.trips_above_median(cleaned(spark, data_dir), corrected=True)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_duration_quantiles(cleaned(spark, data_dir))


def link_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.link_duration_stats(cleaned(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.duration_histogram(cleaned(spark, data_dir))


def duration_hour_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.duration_hour_fit(cleaned(spark, data_dir))


def undocked_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.undocked_rentals(raw_rentals(spark, data_dir))


def bike_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.bike_usage(cleaned(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.bike_relocations(cleaned(spark, data_dir))


def bike_idle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.bike_idle_times(cleaned(spark, data_dir))


def approx_distinct_bikes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.approx_distinct_bikes_per_month(cleaned(spark, data_dir))


def trip_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load every extract of the data folder into a keyed trip table and return the table."""
    from dockflow.plans.trip_upsert import upsert_extracts

    return upsert_extracts(spark, raw_rentals(spark, data_dir), table_dir or scratch_dir(spark, "trip_upsert"))


def station_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.station_hour_profile(cleaned(spark, data_dir))
