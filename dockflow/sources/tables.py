"""Readers for the trip extracts, the station file and the map layers.

Every reader selects columns by name, so extra or reordered columns in the
files do not matter, and declares the types it expects instead of inferring
them from the data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine text columns of a trip extract line, as the extract files name them.
TRIP_COLUMNS = [
    "rental_id", "duration", "bike_id", "end_rental_date_time", "end_station_id",
    "end_station_name", "start_rental_date_time", "start_station_id", "start_station_name",
]

RENTALS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in TRIP_COLUMNS]
    + [T.StructField("source_file", T.StringType(), True)]
)

STATIONS_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType(), True),
    T.StructField("station_name", T.StringType(), True),
    T.StructField("longitude", T.DoubleType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("line_no", T.LongType(), True),
])

POINT_LAYER_SCHEMA = T.StructType([
    T.StructField("osm_id", T.StringType(), True),
    T.StructField("code", T.IntegerType(), True),
    T.StructField("fclass", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("longitude", T.DoubleType(), True),
    T.StructField("latitude", T.DoubleType(), True),
])

BUILDINGS_SCHEMA = T.StructType([
    T.StructField("osm_id", T.StringType(), True),
    T.StructField("code", T.IntegerType(), True),
    T.StructField("fclass", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("type", T.StringType(), True),
    T.StructField("outline", T.ArrayType(T.StructType([
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("lat", T.DoubleType(), True),
    ])), True),
])

# Quotes within a value are doubled, as other CSV tools write and read them, and outer blanks of names are kept.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Coordinate systems a layer may arrive in: WGS84 degrees or British National Grid metres.
ACCEPTED_CRS = {"EPSG:4326", "EPSG:27700"}


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv") or "*.csv" in path


def csv_files(spark: SparkSession, path: str) -> list[str]:
    """The files of a path, found without reading them."""
    return sorted(row.path for row in spark.read.format("binaryFile").load(path).select("path").collect())


def csv_layouts(spark: SparkSession, files: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files grouped by their column names in order.

    Spark's CSV source reads only a file's first line to learn its columns; several files are asked at once.
    """
    def columns(file: str) -> tuple[str, ...]:
        return tuple(spark.read.options(**CSV_OPTIONS).csv(file).columns)

    layouts: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(max_workers=16) as pool:
        for file, names in zip(files, pool.map(columns, files)):
            layouts.setdefault(names, []).append(file)
    return layouts


def read_csv_extracts(spark: SparkSession, files: list[str]) -> DataFrame:
    """Raw trip extract lines of CSV files whose columns may stand in any order.

    Every column is matched by each file's own header and stays text. A file that lacks one of the nine trip columns,
    and a line that doesn't have as many fields as its header, raise an error instead of losing or shifting values.
    """
    scans = []
    for names, group in sorted(csv_layouts(spark, files).items()):
        missing = [name for name in TRIP_COLUMNS if name not in names]
        if missing:
            raise ValueError(f"extract {group[0]} lacks the column(s) {', '.join(missing)}")
        schema = T.StructType([T.StructField(name, T.StringType(), True) for name in names])
        lines = spark.read.schema(schema).options(mode="FAILFAST", **CSV_OPTIONS).csv(group)
        if "source_file" not in names:
            # Spark names files as in a URL, where '+' stands for itself.
            lines = lines.withColumn("source_file", F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))))
        scans.append(lines.select(*RENTALS_SCHEMA.fieldNames()))
    return reduce(DataFrame.unionByName, scans) if scans else spark.createDataFrame([], RENTALS_SCHEMA)


def read_rentals(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip extract lines, every column as text.

    Parquet is read with the explicit all-text schema, which selects the
    columns by name. CSV extracts are one file, a pattern, or a folder whose name
    ends in ``.csv``; see :func:`read_csv_extracts`. ``source_file`` is the name of
    the file that delivered the line when the files lack that column.
    """
    if _is_csv(path):
        return read_csv_extracts(spark, csv_files(spark, path))
    return spark.read.schema(RENTALS_SCHEMA).parquet(path)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """The docking-station list; ``line_no`` keeps the file order."""
    if _is_csv(path):
        raw = spark.read.options(**CSV_OPTIONS).csv(path)
        if "line_no" not in raw.columns:
            # File order captured at the scan, before any shuffle.
            raw = raw.withColumn("line_no", F.monotonically_increasing_id() + 1)
        return raw.select(
            F.col("station_id").try_cast("double").try_cast("long").alias("station_id"),
            F.col("station_name").cast("string"),
            F.col("longitude").try_cast("double"),
            F.col("latitude").try_cast("double"),
            F.col("line_no").cast("long"),
        )
    return spark.read.schema(STATIONS_SCHEMA).parquet(path)


def check_crs(crs: str) -> str:
    """Reject a layer whose coordinate system the projection cannot take."""
    normalized = crs.strip().upper()
    if normalized not in ACCEPTED_CRS:
        raise ValueError(f"unsupported coordinate system {crs!r}; expected one of {sorted(ACCEPTED_CRS)}")
    return normalized


def read_point_layer(spark: SparkSession, path: str, crs: str = "EPSG:4326") -> DataFrame:
    """A point layer (points of interest, railway stations) in WGS84 degrees."""
    check_crs(crs)
    return spark.read.schema(POINT_LAYER_SCHEMA).parquet(path)


def read_buildings(spark: SparkSession, path: str, crs: str = "EPSG:4326") -> DataFrame:
    """Building footprints: one outer ring of (lon, lat) vertices per row."""
    check_crs(crs)
    return spark.read.schema(BUILDINGS_SCHEMA).parquet(path)


def register_trips_view(df: DataFrame, name: str = "trips") -> DataFrame:
    """Expose a (cleaned) trip table to SQL under ``name``; returns the same DataFrame."""
    df.createOrReplaceTempView(name)
    return df
