"""Structured Streaming jobs over trip extracts landing in a folder.

Each extract file that lands is one micro-batch (``maxFilesPerTrigger=1``,
files taken in arrival order). Progress and state live in the query's
checkpoint folder, so a stopped job resumes after the last committed batch.
Sinks are written per micro-batch under a ``batch_id=N`` folder that a rerun
of the same batch overwrites, which makes every sink exactly-once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.calendar import utc_instant
from dockflow.operators.cleaning import clean_trips, trip_quarantine, typed_value
from dockflow.sources.tables import RENTALS_SCHEMA, read_csv_extracts


# What Spark's file listing source gives for each file; the content is read only if a query asks for it.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def extract_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw extract lines as a stream, one landed file per micro-batch by default.

    Files count whatever their age: by default Spark skips those a week older than the newest it has seen.
    """
    return (spark.readStream.schema(RENTALS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d")
            .parquet(landing_dir))


def run_csv_intake_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                          available_now: bool = True, files_per_batch: int = 64):
    """Land CSV extracts, each with its columns in any order, in one raw trip table (see :func:`read_batches`).

    The stream carries only the names of new files. Each batch then reads its files by their own headers, so a file
    that lacks a trip column stops the stream and is tried again after a restart.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        files = [row.path for row in batch.collect()]  # at most files_per_batch names
        read_csv_extracts(batch.sparkSession, files).write.mode("overwrite").parquet(_batch_path(table_dir, batch_id))

    arrivals = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
                .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d")
                .load(landing_dir).select("path"))
    return _run(arrivals.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir), available_now)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _run(writer, available_now: bool):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def run_clean_trips_stream(spark: SparkSession, landing_dir: str, table_dir: str, quarantine_dir: str,
                           checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1):
    """Clean extracts as they land: cleaned rows (with source file) and quarantined lines.

    Both tables receive each micro-batch under its batch id, so a batch
    replayed after a failure replaces its own earlier output and nothing is
    duplicated or lost.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The files are read twice: that costs less than keeping all lines of a batch.
        clean_trips(batch, keep_source=True).write.mode("overwrite").parquet(_batch_path(table_dir, batch_id))
        trip_quarantine(batch).write.mode("overwrite").parquet(_batch_path(quarantine_dir, batch_id))

    writer = (extract_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every row written by a per-batch sink, without the batch id."""
    return spark.read.parquet(table_dir).drop("batch_id")


def run_hourly_departures_stream(spark: SparkSession, landing_dir: str, changes_dir: str, checkpoint_dir: str,
                                 available_now: bool = True, files_per_batch: int = 1,
                                 watermark_delay: str | None = None):
    """Departures per station and hour, updated as extracts land; late lines update their hour.

    The running counts are Spark's streaming aggregation state. Each batch's
    updated (station, hour) rows are written under its batch id; the current
    table is the latest written row per key (see :func:`latest_rows`). By
    default no watermark is set, because lines may arrive months late and
    none may be dropped; the state then keeps every (station, hour) seen.
    ``watermark_delay`` (for example ``"180 days"``) bounds that state: hours
    older than the newest start time minus the delay are finalised and
    evicted, and lines arriving later than that are dropped.
    """
    cleaned = clean_trips(extract_stream(spark, landing_dir, files_per_batch))
    hour = hour_start(F.col("start_rental_date_time")).alias("window_start")
    if watermark_delay is None:
        counts = cleaned.groupBy("start_station_id", hour).agg(F.count(F.lit(1)).alias("n_departures"))
    else:
        events = (cleaned.withColumn("event_time", event_time_utc(F.col("start_rental_date_time")))
                  .withWatermark("event_time", watermark_delay))
        # The event-time window is the same hour as window_start; it lets Spark evict finished hours.
        counts = (events.groupBy("start_station_id", hour, F.window("event_time", "1 hour"))
                  .agg(F.count(F.lit(1)).alias("n_departures")).drop("window"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(changes_dir, batch_id))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)


def hour_start(ts: Column) -> Column:
    """A zone-less timestamp truncated to its hour, still zone-less."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


BIKE_LINE = ["start_rental_date_time", "end_rental_date_time", "end_station_id", "start_station_id"]


def bike_positions(latest: DataFrame) -> DataFrame:
    """Where each bike is, from its latest rental line (bike_id and ``BIKE_LINE``).

    A docked bike stands at the line's end station since its end time, which is NULL if it wasn't readable. A bike that
    was never docked is out since the start time, last seen at the start station.
    """
    docked = F.col("end_station_id").isNotNull()
    return latest.select("bike_id", F.when(docked, "docked").otherwise("out").alias("status"),
                         F.coalesce("end_station_id", "start_station_id").alias("station_id"),
                         F.when(docked, F.col("end_rental_date_time")).otherwise(F.col("start_rental_date_time")).alias("since"))


def run_bike_positions_stream(spark: SparkSession, landing_dir: str, changes_dir: str, checkpoint_dir: str,
                              available_now: bool = True, files_per_batch: int = 1):
    """Keep every bike's latest rental line as extracts arrive; :func:`bike_positions_table` reads the result.

    The state holds one line per bike: the one with the latest start time, then the latest end time, the greatest end
    station and the greatest start station, NULL being lowest. A maximum doesn't depend on the order of arrival, so
    late and repeated lines do no harm.
    """
    lines = extract_stream(spark, landing_dir, files_per_batch).select(
        *[typed_value(name).alias(name) for name in ["bike_id", *BIKE_LINE]])
    usable = lines.dropna(subset=["bike_id", "start_station_id", "start_rental_date_time"])
    latest = usable.groupBy("bike_id").agg(F.max(F.struct(*BIKE_LINE)).alias("line")).select("bike_id", "line.*")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(changes_dir, batch_id))

    writer = (latest.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)


def bike_positions_table(spark: SparkSession, changes_dir: str) -> DataFrame:
    """Every bike's latest known place: bike_id, status ('docked' or 'out'), station_id and since."""
    return bike_positions(latest_rows(spark, changes_dir, ["bike_id"]))


def event_time_utc(ts: Column) -> Column:
    """Spark's event-time type for a zone-less timestamp (its wall clock read as UTC).

    Watermarks need TIMESTAMP; building it in UTC keeps the 14-day rule a
    plain wall-clock difference whatever the session time zone.
    """
    return utc_instant(ts)


def latest_rows(spark: SparkSession, changes_dir: str, keys: list[str]) -> DataFrame:
    """Current table of an update-mode changelog: the row from the latest batch per key."""
    changes = spark.read.parquet(changes_dir)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = F.max(F.struct("batch_id", *values)).alias("v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


DAILY_SCHEMA = "start_day date, n_trips long, n_dropped long, newest timestamp_ntz"


def run_daily_counts_watermark_stream(spark: SparkSession, landing_dir: str, changes_dir: str,
                                      checkpoint_dir: str, delay: str = "14 days", available_now: bool = True,
                                      files_per_batch: int = 1):
    """Daily trip counts that drop lines more than ``delay`` behind the newest start time seen.

    The watermark of an extract is the greatest start time of the earlier ones
    minus ``delay``; extracts that share a batch are taken in the order of their names.
    Each batch writes its counts of admitted and dropped lines by day, and in a row
    without a day the greatest start time so far, so it needs to read only the batch
    before it. A batch replayed after a failure replaces its own rows.
    """
    cleaned = clean_trips(extract_stream(spark, landing_dir, files_per_batch), keep_source=True).select(
        "source_file", "start_rental_date_time")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        start, newest = F.col("start_rental_date_time"), None
        if batch_id > 0:
            before = batch.sparkSession.read.schema(DAILY_SCHEMA).parquet(_batch_path(changes_dir, batch_id - 1))
            # As text: a Python time would pass through the session's time zone.
            newest = before.agg(F.max("newest").cast("string")).first()[0]
        so_far = F.lit(newest).cast("timestamp_ntz")
        earlier = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each extract
        marks = batch.groupBy("source_file").agg(F.max(start).alias("own")).select(
            F.col("source_file").alias("extract"), F.greatest(so_far, F.max("own").over(earlier)).alias("seen"))
        late = F.coalesce(start < F.col("seen") - F.expr(f"INTERVAL {delay}"), F.lit(False))
        counts = (batch.join(F.broadcast(marks), F.col("source_file").eqNullSafe(F.col("extract")))
                  .groupBy(F.to_date(start).alias("start_day"))
                  .agg(F.count_if(~late).alias("n_trips"), F.count_if(late).alias("n_dropped"), F.max(start).alias("newest")))
        mark = batch.sparkSession.range(1).select(F.lit(None).cast("date"), F.lit(0).cast("long"), F.lit(0).cast("long"), so_far)
        counts.union(mark).coalesce(1).write.mode("overwrite").parquet(_batch_path(changes_dir, batch_id))

    writer = cleaned.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def daily_counts_table(spark: SparkSession, changes_dir: str) -> DataFrame:
    """Daily admitted and dropped counts over all batches of the watermark job."""
    return (spark.read.schema(DAILY_SCHEMA).parquet(changes_dir).filter("start_day IS NOT NULL").groupBy("start_day")
            .agg(F.sum("n_trips").alias("n_trips"), F.sum("n_dropped").alias("n_dropped")))


def hourly_departures_table(spark: SparkSession, changes_dir: str) -> DataFrame:
    """Current per-station hourly departures from the changelog."""
    return (latest_rows(spark, changes_dir, ["start_station_id", "window_start"])
            .select("start_station_id", "window_start", "n_departures"))


def ordered_daily_watermark_counts(cleaned_with_source: DataFrame, delay_days: int = 14) -> DataFrame:
    """Batch statement of the watermark rule, for checking the streaming job.

    Extracts are taken in name order; the watermark before an extract is the
    greatest start time of all earlier extracts minus ``delay_days``.
    """
    per_file = cleaned_with_source.groupBy("source_file").agg(F.max("start_rental_date_time").alias("mx"))
    order = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_file.withColumn("watermark", F.max("mx").over(order) - F.expr(f"INTERVAL {delay_days} DAYS"))
    tagged = cleaned_with_source.join(marks.select("source_file", "watermark"), "source_file")
    late = F.col("watermark").isNotNull() & (F.col("start_rental_date_time") < F.col("watermark"))
    return (tagged.groupBy("start_day")
            .agg(F.count_if(~late).alias("n_trips"), F.count_if(late).alias("n_dropped")))
