"""The full report run: cleaned trips, station and POI layers, and sixteen report tables.

Raw extracts are scanned once: the cleaned table is written as Parquet. Four
small tables of trips counted by link, start, end and day are taken from it, and
every trip report is derived from one of them. The station
dimension, the POI layer and the station-POI pairs are also written once and
shared by the map tables. Reports are written as CSV with a header; small
ordered reports go to a single file.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import cleaning, demand, layers, profiles, spatial
from dockflow.session import scratch_dir
from dockflow.sources.sinks import write_report, write_table
from dockflow.plans.trip_reports import raw_rentals
from dockflow.sources.tables import read_point_layer, read_stations, table_path


#: Columns by which the trips are counted for the reports.
COUNTED_BY = {
    "links": ["start_station_id", "end_station_id"],
    "start": ["start_station_id", "start_station_name", "start_time_of_day"],
    "end": ["end_station_id", "end_station_name", "end_time_of_day"],
    "days": ["start_day", "start_day_of_week", "start_month", "duration_hour"],
}


def build_reports(counts: dict[str, DataFrame], dimension: DataFrame,
                  pairs: DataFrame) -> dict[str, tuple[DataFrame, bool]]:
    """Every report of the analysis as (DataFrame, single_file) by report name.

    ``counts`` holds the trips for each name of ``COUNTED_BY``, counted by its columns.
    """
    days = counts["days"]
    reports: dict[str, tuple[DataFrame, bool]] = {
        "top_links": (demand.top_links(counts["links"]), True),
        "weekday_frequency": (demand.weekday_frequency(days), True),
        "month_frequency": (demand.month_frequency(days), True),
        "daily_trip_counts": (demand.daily_trip_counts(days), True),
        "monthly_mean_duration": (demand.monthly_mean_duration(days), True),
    }
    for side in ("start", "end"):
        trips = counts[side]
        reports[f"top_stations_{side}"] = (demand.top_stations(trips, side), True)
        reports[f"time_of_day_frequency_{side}"] = (demand.time_of_day_frequency(trips, side), True)
        reports[f"station_modal_period_{side}"] = (profiles.station_modal_period(trips, dimension, side), False)
        reports[f"station_period_volume_{side}"] = (profiles.station_period_volume(trips, dimension, side), False)
        reports[f"station_poi_profile_{side}"] = (profiles.station_poi_profile(pairs, trips, side), False)
    reports["station_poi_volume"] = (profiles.station_poi_volume(pairs, dimension), False)
    return reports


def report_suite(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 parallel_jobs: int = 4) -> DataFrame:
    """Run the whole analysis from a data folder and write every table; returns (report, rows, path)."""
    out = out_dir or scratch_dir(spark, "reports")

    def store_trips() -> None:
        write_table(cleaning.clean_trips(raw_rentals(spark, data_dir)), f"{out}/clean_trips")

    def store_layers() -> None:
        stations = read_stations(spark, table_path(data_dir, "stations"))
        write_table(layers.station_dimension(stations), f"{out}/station_dimension")
        write_table(layers.poi_layer(read_point_layer(spark, table_path(data_dir, "pois"))), f"{out}/poi_layer")
        write_table(spatial.pois_near_stations(spark.read.parquet(f"{out}/poi_layer"),
                                               spark.read.parquet(f"{out}/station_dimension")),
                    f"{out}/pois_near_stations")

    # The trip table and the spatial layers do not depend on each other.
    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(store_trips), pool.submit(store_layers)]:
            done.result()
    trips = spark.read.parquet(f"{out}/clean_trips")
    dimension = spark.read.parquet(f"{out}/station_dimension")
    pairs = spark.read.parquet(f"{out}/pois_near_stations")

    def store_counts(name: str) -> tuple[str, DataFrame]:
        path = f"{out}/counts/{name}"
        write_table(demand.counted(trips, *COUNTED_BY[name]), path)
        return name, spark.read.parquet(path)

    def write_one(name: str) -> tuple[str, int, str]:
        df, single = reports[name]
        path, written = f"{out}/reports/{name}", Observation()
        write_report(df.observe(written, F.count(F.lit(1)).alias("rows")), path, single_file=single)
        return name, written.get["rows"], path

    # The reports are independent jobs over stored tables; submitting several
    # at once keeps every core busy while each small job waits on its stages.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        reports = build_reports(dict(pool.map(store_counts, COUNTED_BY)), dimension, pairs)
        written = list(pool.map(write_one, reports))
    return spark.createDataFrame(written, "report string, n_rows bigint, path string")
