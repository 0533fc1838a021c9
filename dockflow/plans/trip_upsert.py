"""Incremental load of weekly extracts into a cleaned trip table keyed by rental id.

Layout under ``table_dir``:

* ``data/version=N/`` holds the whole table as of commit N (copy-on-write);
* ``loaded/`` is an append-only log of (source_file, version) rows.

A commit writes the new version first and appends its log rows last, so a
job that stops half-way leaves an unlisted version that the next run simply
overwrites. Extracts already in the log are skipped, so rerunning a loaded
extract changes nothing.

One job commits at a time (a single writer per table), as for any
copy-on-write table without a transaction log.

The kept version of a rental is the largest of (source_file, start time,
end time, duration, bike id, start id, end id, start name, end name). That
choice is a maximum, so merging extracts one at a time or all at once gives
the same table, and it is computed as an aggregate keyed by rental id. Only the
columns that it compares are moved; the derived ones are computed afterwards.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.cleaning import CLEAN_COLUMNS, clean_trips, derive_columns, over_clean_trips, typed_trips
from dockflow.sources.tables import RENTALS_SCHEMA

# Tie-break order of versions of one rental, after the extract name.
VERSION_ORDER = [
    "source_file", "start_rental_date_time", "end_rental_date_time", "duration", "bike_id",
    "start_station_id", "end_station_id", "start_station_name", "end_station_name",
]
TABLE_COLUMNS = CLEAN_COLUMNS + ["source_file"]


LOG_SCHEMA = "source_file string, version bigint"


def loaded_extracts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The log of loaded extracts: source_file and the version that took it in."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{table_dir}/loaded")
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def current_version(spark: SparkSession, table_dir: str):
    """The version of the last complete commit, or None before the first."""
    row = loaded_extracts(spark, table_dir).agg(F.max("version")).first()
    return None if row is None else row[0]


def read_trip_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as of the last complete commit (empty before the first)."""
    version = current_version(spark, table_dir)
    if version is None:
        empty = clean_trips(spark.createDataFrame([], RENTALS_SCHEMA), keep_source=True)
        return empty.select(*TABLE_COLUMNS)
    return spark.read.parquet(f"{table_dir}/data/version={version}").select(*TABLE_COLUMNS)


def upsert_extracts(spark: SparkSession, lines: DataFrame, table_dir: str) -> DataFrame:
    """Merge the extract lines of not-yet-loaded extracts into the table and return the table.

    ``lines`` are raw extract lines with ``source_file``. Lines that cleaning
    drops are ignored. Returns the table after the commit (or unchanged when
    every extract in ``lines`` is already loaded).
    """
    log = loaded_extracts(spark, table_dir)
    # The log has one short row for each extract.
    fresh = lines.join(F.broadcast(log.select("source_file").distinct()), "source_file", "left_anti")
    if fresh.isEmpty():
        return read_trip_table(spark, table_dir)
    version = (current_version(spark, table_dir) or 0) + 1
    incoming = typed_trips(fresh).select("rental_id", *VERSION_ORDER)
    merged = read_trip_table(spark, table_dir).select("rental_id", *VERSION_ORDER).unionByName(incoming)
    # Few rentals come twice, so lines are dealt out before they are compared, and derived columns follow after.
    best = merged.repartition("rental_id").groupBy("rental_id").agg(F.max(F.struct(*VERSION_ORDER)).alias("v"))
    table = derive_columns(best.select("rental_id", "v.*")).select(*TABLE_COLUMNS)
    table.write.mode("overwrite").parquet(f"{table_dir}/data/version={version}")
    entries = fresh.select("source_file").distinct().withColumn("version", F.lit(version).cast("long"))
    entries.coalesce(1).write.mode("append").parquet(f"{table_dir}/loaded")
    return read_trip_table(spark, table_dir)


# DuckDB SQL: the table after loading every extract of ``rentals``.
TRIP_UPSERT_SQL = over_clean_trips("""
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY source_file DESC, start_rental_date_time DESC,
         end_rental_date_time DESC, duration DESC, bike_id DESC, start_station_id DESC, end_station_id DESC,
         start_station_name DESC, end_station_name DESC) AS rk
  FROM clean_trips)
WHERE rk = 1""")
