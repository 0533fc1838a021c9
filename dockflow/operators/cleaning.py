"""Cleaning of raw trip extract lines into the typed trip table.

The cleaned table is the input of every trip report. Cleaning is a pure
projection and filter over the extract lines: no shuffle and no action, so
Spark fuses it into the scan stage of whatever report consumes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.calendar import day_part, end_day_part, month_name, weekday_name
from dockflow.functions.casting import to_double, to_int_id, to_timestamp_ntz
from dockflow.sources.tables import TRIP_COLUMNS

ID_COLUMNS = ["rental_id", "bike_id", "start_station_id", "end_station_id"]
TIME_COLUMNS = ["start_rental_date_time", "end_rental_date_time"]
NAME_COLUMNS = ["start_station_name", "end_station_name"]

# Column order of the cleaned trip table.
CLEAN_COLUMNS = [
    "rental_id", "duration", "bike_id", "start_rental_date_time", "end_rental_date_time",
    "start_station_id", "end_station_id", "start_station_name", "end_station_name",
    "start_day", "start_day_of_week", "start_month", "start_hour", "start_minute",
    "end_day", "end_day_of_week", "end_month", "end_hour", "end_minute",
    "duration_min", "duration_hour", "duration_day", "start_time_of_day", "end_time_of_day",
]

# Order in which a rejected line's first failing column is reported.
CHECK_ORDER = [
    "rental_id", "duration", "bike_id", "start_station_id", "end_station_id",
    "start_rental_date_time", "end_rental_date_time", "start_station_name", "end_station_name",
]


def typed_value(name: str, raw: Column | None = None) -> Column:
    """The cleaning cast of one raw trip column."""
    c = F.col(name) if raw is None else raw
    if name in ID_COLUMNS:
        return to_int_id(c)
    if name == "duration":
        return to_double(c)
    if name in TIME_COLUMNS:
        return to_timestamp_ntz(c)
    return c


def usable(name: str) -> Column:
    """True when a raw trip column survives its cleaning cast."""
    value = typed_value(name)
    if name == "duration":
        return value.isNotNull() & ~F.isnan(value)
    return value.isNotNull()


def trim_spaces(c: Column) -> Column:
    """Strip U+0020 spaces from both ends; tabs and other blanks stay."""
    return F.trim(c)


def cast_numeric(df: DataFrame) -> DataFrame:
    """Duration to double and the four ids to 32-bit int through double."""
    return df.withColumns({c: typed_value(c) for c in ["duration"] + ID_COLUMNS})


def parse_timestamps(df: DataFrame) -> DataFrame:
    """Start and end times to zone-less timestamps; other text becomes NULL."""
    return df.withColumns({c: typed_value(c) for c in TIME_COLUMNS})


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop a row with NULL in any typed column or NaN in the duration."""
    keep = F.lit(True)
    for c in CHECK_ORDER:
        col = F.col(c)
        keep = keep & (col.isNotNull() & ~F.isnan(col) if c == "duration" else col.isNotNull())
    return df.filter(keep)


def trim_names(df: DataFrame) -> DataFrame:
    """Strip outer U+0020 spaces from both station names."""
    return df.withColumns({c: trim_spaces(F.col(c)) for c in NAME_COLUMNS})


def calendar_parts(df: DataFrame, side: str, corrected: bool = False) -> DataFrame:
    """Date, weekday name and month name of one side's time.

    As the analysis defines it, the month of both sides comes from the start
    date; ``corrected=True`` takes the end month from the end date.
    """
    ts = F.col(f"{side}_rental_date_time")
    day = F.to_date(ts)
    month_source = day if (side == "start" or corrected) else F.to_date(F.col("start_rental_date_time"))
    return df.withColumns({
        f"{side}_day": day,
        f"{side}_day_of_week": weekday_name(day),
        f"{side}_month": month_name(month_source),
    })


def clock_parts(df: DataFrame, side: str) -> DataFrame:
    """Hour and minute of one side's time."""
    ts = F.col(f"{side}_rental_date_time")
    return df.withColumns({f"{side}_hour": F.hour(ts), f"{side}_minute": F.minute(ts)})


def duration_units(df: DataFrame) -> DataFrame:
    """Duration in whole minutes, hours and days, halves rounded away from zero."""
    return df.withColumns({
        "duration_min": F.round(F.col("duration") / 60),
        "duration_hour": F.round(F.col("duration") / 3600),
        "duration_day": F.round(F.col("duration") / 86400),
    })


def time_of_day(df: DataFrame, side: str, corrected: bool = False) -> DataFrame:
    """Day-part of one side's hour (the end side may give 'n.a.', see ``end_day_part``)."""
    if side == "start":
        return df.withColumn("start_time_of_day", day_part(F.col("start_hour")))
    return df.withColumn("end_time_of_day", end_day_part(F.col("end_hour"), F.col("start_hour"), corrected))


def clean_trips(raw: DataFrame, corrected: bool = False, keep_source: bool = False) -> DataFrame:
    """Cast, filter and enrich raw trip lines into the cleaned trip table.

    The steps run in the analysis' order: casts, timestamp parsing, the drop
    of rows with any missing or NaN typed column, then name trimming and the
    derived calendar, clock, duration and day-part columns. Derived columns
    are missing exactly when their source is, so dropping before deriving
    keeps the same rows. Repeated lines and reused rental ids stay.
    ``corrected=True`` takes the end month from the end date and makes every
    end hour of 0-5 night. ``keep_source`` carries ``source_file`` last.
    """
    extra = ["source_file"] if keep_source else []
    return typed_trips(raw.select(*TRIP_COLUMNS, *extra)).transform(derive_columns, corrected).select(*CLEAN_COLUMNS, *extra)


def typed_trips(raw: DataFrame) -> DataFrame:
    """The usable lines with their trip columns typed and names trimmed, without derived columns."""
    return (raw.transform(cast_numeric).transform(parse_timestamps)
            .transform(drop_incomplete).transform(trim_names))


def derive_columns(typed: DataFrame, corrected: bool = False) -> DataFrame:
    """Add the calendar, clock, duration and day-part columns of the cleaned trip table."""
    return (typed.transform(calendar_parts, "start").transform(calendar_parts, "end", corrected)
            .transform(clock_parts, "start").transform(clock_parts, "end")
            .transform(duration_units)
            .transform(time_of_day, "start").transform(time_of_day, "end", corrected))


def trip_quarantine(raw: DataFrame) -> DataFrame:
    """Raw lines that cleaning drops, with the first column that fails.

    The failing test is the same one ``clean_trips`` applies, so the cleaned
    rows and the quarantined lines together are exactly the input lines.
    """
    reason = None
    for c in CHECK_ORDER:
        bad = ~usable(c)
        reason = F.when(bad, c) if reason is None else reason.when(bad, c)
    columns = TRIP_COLUMNS + ["source_file"]
    return (raw.select(*columns, reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def trip_null_counts(raw: DataFrame) -> DataFrame:
    """Per raw trip column: missing lines, lines unusable after casting, all lines.

    One aggregate over the lines (a single scan with map-side partial
    aggregation), reshaped into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    for c in CHECK_ORDER:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~usable(c)).alias(f"{c}__unusable"))
    totals = raw.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"),
                 F.col(f"{c}__unusable").alias("n_unusable"))
        for c in CHECK_ORDER
    ]))
    return totals.select(rows, "n_lines").select("column_name", "n_null", "n_unusable", "n_lines")


def duplicate_rental_lines(raw: DataFrame) -> DataFrame:
    """Rental ids delivered on two or more lines, and whether the copies agree.

    ``n_versions`` counts distinct versions of the nine trip columns, NULL
    equal to NULL and the source file ignored; ``n_versions = 1`` means the
    extra lines are pure re-deliveries. Of each line only the id, a hash of the trip
    columns and the file are moved, once. Hashes are compared within one id.
    """
    # The hash passes over NULLs, so it also takes in which columns have them.
    version = F.xxhash64(*TRIP_COLUMNS, *[F.col(c).isNull() for c in TRIP_COLUMNS])
    lines = raw.select("rental_id", version.alias("version"), "source_file").repartition("rental_id")
    return (lines.groupBy("rental_id", "version", "source_file").agg(F.count(F.lit(1)).alias("lines"))
            .groupBy("rental_id")
            .agg(F.sum("lines").alias("n_lines"),
                 F.size(F.collect_set("version")).cast("long").alias("n_versions"),
                 F.size(F.collect_set("source_file")).cast("long").alias("n_files"))
            .filter("n_lines >= 2"))


def extract_week_start(source_file: Column) -> Column:
    """The Monday in an extract file name 'trips_week_YYYYMMDD.csv'."""
    return F.to_date(F.regexp_extract(source_file, r"([0-9]{8})", 1), "yyyyMMdd")


def late_lines_by_extract(raw: DataFrame) -> DataFrame:
    """Per extract file: lines, unparsed start times, and lines from earlier weeks."""
    start = to_timestamp_ntz(F.col("start_rental_date_time"))
    week = extract_week_start(F.col("source_file"))
    lines = raw.select("source_file", week.alias("week_start"), F.to_date(start).alias("start_day"))
    late = F.col("start_day") < F.col("week_start")
    return (lines.groupBy("source_file", "week_start")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("start_day").isNull()).alias("n_unparsed"),
                 F.count_if(late).alias("n_late"),
                 F.max(F.when(late, F.datediff("week_start", "start_day"))).alias("max_late_days")))


def distinct_rental_ids(trips: DataFrame) -> DataFrame:
    """Cleaned rows and distinct rental ids, to check rental id uniqueness."""
    return trips.agg(F.count(F.lit(1)).alias("n_trips"),
                     F.count_distinct("rental_id").alias("n_distinct_rental_ids"))


def _clean_trips_sql(corrected: bool) -> str:
    def as_int(c: str) -> str:
        d = f"trunc(try_cast({c} AS DOUBLE))"
        return f"CAST(CASE WHEN {d} BETWEEN -2147483648 AND 2147483647 THEN {d} END AS INTEGER) AS {c}"

    def as_ts(c: str) -> str:
        pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
        return f"CASE WHEN regexp_full_match({c}, '{pattern}') THEN try_cast({c} AS TIMESTAMP) END AS {c}"

    def part(h: str) -> str:
        return (f"WHEN {h} BETWEEN 6 AND 11 THEN 'morning' WHEN {h} BETWEEN 12 AND 14 THEN 'lunch' "
                f"WHEN {h} BETWEEN 15 AND 18 THEN 'afternoon' WHEN {h} BETWEEN 19 AND 22 THEN 'dinner'")

    end_month = "monthname(end_rental_date_time)" if corrected else "monthname(start_rental_date_time)"
    end_tail = "ELSE 'night'" if corrected else (
        "WHEN hour(end_rental_date_time) = 23 THEN 'night' "
        "WHEN hour(start_rental_date_time) BETWEEN 0 AND 5 THEN 'night' ELSE 'n.a.'")
    return f"""
WITH typed AS (
  SELECT {as_int('rental_id')}, try_cast(duration AS DOUBLE) AS duration, {as_int('bike_id')},
         {as_ts('start_rental_date_time')}, {as_ts('end_rental_date_time')},
         {as_int('start_station_id')}, {as_int('end_station_id')},
         start_station_name, end_station_name, source_file
  FROM rentals),
kept AS (
  SELECT * FROM typed
  WHERE rental_id IS NOT NULL AND duration IS NOT NULL AND NOT isnan(duration) AND bike_id IS NOT NULL
    AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    AND start_rental_date_time IS NOT NULL AND end_rental_date_time IS NOT NULL
    AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL)
SELECT rental_id, duration, bike_id, start_rental_date_time, end_rental_date_time,
       start_station_id, end_station_id,
       trim(start_station_name, ' ') AS start_station_name, trim(end_station_name, ' ') AS end_station_name,
       CAST(start_rental_date_time AS DATE) AS start_day, dayname(start_rental_date_time) AS start_day_of_week,
       monthname(start_rental_date_time) AS start_month,
       CAST(hour(start_rental_date_time) AS INTEGER) AS start_hour,
       CAST(minute(start_rental_date_time) AS INTEGER) AS start_minute,
       CAST(end_rental_date_time AS DATE) AS end_day, dayname(end_rental_date_time) AS end_day_of_week,
       {end_month} AS end_month,
       CAST(hour(end_rental_date_time) AS INTEGER) AS end_hour,
       CAST(minute(end_rental_date_time) AS INTEGER) AS end_minute,
       round(duration / 60) AS duration_min, round(duration / 3600) AS duration_hour,
       round(duration / 86400) AS duration_day,
       CASE {part('hour(start_rental_date_time)')} ELSE 'night' END AS start_time_of_day,
       CASE {part('hour(end_rental_date_time)')} {end_tail} END AS end_time_of_day,
       source_file
FROM kept
"""


# DuckDB SQL of the cleaned trip table over a view named ``rentals``; it
# carries source_file as a last column, which the trip reports ignore.
CLEAN_TRIPS_SQL = _clean_trips_sql(corrected=False)
CLEAN_TRIPS_CORRECTED_SQL = _clean_trips_sql(corrected=True)

_CLEAN_SELECT = ", ".join(CLEAN_COLUMNS)


def over_clean_trips(body: str, corrected: bool = False) -> str:
    """Wrap a DuckDB query so it can read the cleaned trips as ``clean_trips``."""
    source = CLEAN_TRIPS_CORRECTED_SQL if corrected else CLEAN_TRIPS_SQL
    return f"WITH clean_trips AS ({source}) {body}"


# DuckDB SQL: the cleaned trip table without its source file column.
CLEAN_TRIPS_TABLE_SQL = over_clean_trips(f"SELECT {_CLEAN_SELECT} FROM clean_trips")
CLEAN_TRIPS_CORRECTED_TABLE_SQL = over_clean_trips(f"SELECT {_CLEAN_SELECT} FROM clean_trips", corrected=True)

# DuckDB SQL: raw lines that cleaning drops, with the first failing column.
TRIP_QUARANTINE_SQL = """
WITH t AS (
  SELECT *,
    CASE WHEN trunc(try_cast(rental_id AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN 1 END AS ok_rental_id,
    CASE WHEN NOT isnan(try_cast(duration AS DOUBLE)) THEN 1 END AS ok_duration,
    CASE WHEN trunc(try_cast(bike_id AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN 1 END AS ok_bike_id,
    CASE WHEN trunc(try_cast(start_station_id AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN 1 END AS ok_start_id,
    CASE WHEN trunc(try_cast(end_station_id AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN 1 END AS ok_end_id,
    CASE WHEN regexp_full_match(start_rental_date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_cast(start_rental_date_time AS TIMESTAMP) IS NOT NULL THEN 1 END AS ok_start_ts,
    CASE WHEN regexp_full_match(end_rental_date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_cast(end_rental_date_time AS TIMESTAMP) IS NOT NULL THEN 1 END AS ok_end_ts
  FROM rentals)
SELECT rental_id, duration, bike_id, end_rental_date_time, end_station_id, end_station_name,
       start_rental_date_time, start_station_id, start_station_name, source_file,
       CASE WHEN ok_rental_id IS NULL THEN 'rental_id' WHEN ok_duration IS NULL THEN 'duration'
            WHEN ok_bike_id IS NULL THEN 'bike_id' WHEN ok_start_id IS NULL THEN 'start_station_id'
            WHEN ok_end_id IS NULL THEN 'end_station_id' WHEN ok_start_ts IS NULL THEN 'start_rental_date_time'
            WHEN ok_end_ts IS NULL THEN 'end_rental_date_time'
            WHEN start_station_name IS NULL THEN 'start_station_name'
            WHEN end_station_name IS NULL THEN 'end_station_name' END AS reason
FROM t
WHERE ok_rental_id IS NULL OR ok_duration IS NULL OR ok_bike_id IS NULL OR ok_start_id IS NULL
   OR ok_end_id IS NULL OR ok_start_ts IS NULL OR ok_end_ts IS NULL
   OR start_station_name IS NULL OR end_station_name IS NULL
"""

# DuckDB SQL: per extract file, lines from earlier weeks and how late they are.
LATE_LINES_BY_EXTRACT_SQL = """
WITH l AS (
  SELECT source_file,
         CAST(strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS week_start,
         CAST(CASE WHEN regexp_full_match(start_rental_date_time,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_cast(start_rental_date_time AS TIMESTAMP) END AS DATE) AS start_day
  FROM rentals)
SELECT source_file, week_start, count(*) AS n_lines,
       count(*) FILTER (WHERE start_day IS NULL) AS n_unparsed,
       count(*) FILTER (WHERE start_day < week_start) AS n_late,
       CAST(max(CASE WHEN start_day < week_start THEN week_start - start_day END) AS INTEGER) AS max_late_days
FROM l GROUP BY source_file, week_start
"""

# DuckDB SQL: cleaned rows and distinct rental ids.
DISTINCT_RENTAL_IDS_SQL = over_clean_trips(
    "SELECT count(*) AS n_trips, count(DISTINCT rental_id) AS n_distinct_rental_ids FROM clean_trips")

# DuckDB SQL: per raw column, missing and unusable lines.
TRIP_NULL_COUNTS_SQL = """
WITH t AS (
  SELECT *,
    trunc(try_cast(rental_id AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 AS ok_rental_id,
    NOT isnan(try_cast(duration AS DOUBLE)) AS ok_duration,
    trunc(try_cast(bike_id AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 AS ok_bike_id,
    trunc(try_cast(start_station_id AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 AS ok_start_station_id,
    trunc(try_cast(end_station_id AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 AS ok_end_station_id,
    regexp_full_match(start_rental_date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_cast(start_rental_date_time AS TIMESTAMP) IS NOT NULL AS ok_start_rental_date_time,
    regexp_full_match(end_rental_date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_cast(end_rental_date_time AS TIMESTAMP) IS NOT NULL AS ok_end_rental_date_time
  FROM rentals),
c AS (
  SELECT 'rental_id' AS column_name, rental_id IS NULL AS is_null, rental_id IS NOT NULL AND ok_rental_id IS NOT TRUE AS bad FROM t
  UNION ALL SELECT 'duration', duration IS NULL, duration IS NOT NULL AND ok_duration IS NOT TRUE FROM t
  UNION ALL SELECT 'bike_id', bike_id IS NULL, bike_id IS NOT NULL AND ok_bike_id IS NOT TRUE FROM t
  UNION ALL SELECT 'start_station_id', start_station_id IS NULL,
                   start_station_id IS NOT NULL AND ok_start_station_id IS NOT TRUE FROM t
  UNION ALL SELECT 'end_station_id', end_station_id IS NULL,
                   end_station_id IS NOT NULL AND ok_end_station_id IS NOT TRUE FROM t
  UNION ALL SELECT 'start_rental_date_time', start_rental_date_time IS NULL,
                   start_rental_date_time IS NOT NULL AND ok_start_rental_date_time IS NOT TRUE FROM t
  UNION ALL SELECT 'end_rental_date_time', end_rental_date_time IS NULL,
                   end_rental_date_time IS NOT NULL AND ok_end_rental_date_time IS NOT TRUE FROM t
  UNION ALL SELECT 'start_station_name', start_station_name IS NULL, false FROM t
  UNION ALL SELECT 'end_station_name', end_station_name IS NULL, false FROM t)
SELECT column_name, count(*) FILTER (WHERE is_null) AS n_null, count(*) FILTER (WHERE bad) AS n_unusable,
       count(*) AS n_lines
FROM c GROUP BY column_name
"""

# DuckDB SQL: rental ids on two or more lines and how many versions they have.
DUPLICATE_RENTAL_LINES_SQL = """
SELECT rental_id, count(*) AS n_lines,
       count(DISTINCT struct_pack(duration := duration, bike_id := bike_id, e := end_rental_date_time,
             es := end_station_id, en := end_station_name, s := start_rental_date_time,
             ss := start_station_id, sn := start_station_name)) AS n_versions,
       count(DISTINCT source_file) AS n_files
FROM rentals GROUP BY rental_id HAVING count(*) >= 2
"""
