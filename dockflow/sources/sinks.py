"""Writers for cleaned tables and report files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.geo import wkt_point
from dockflow.sources.tables import CSV_OPTIONS


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write a DataFrame as a Parquet table and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_report(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a report as CSV with a header.

    ``single_file`` gathers a small, ordered report into one file; large
    reports keep one file per partition. It is meant for results that end in
    a sort or a top-k: the merge then happens above the sort, keeps the
    order, and leaves the aggregation below it fully parallel.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def write_geo_table(df: DataFrame, path: str, x: str = "x", y: str = "y", single_file: bool = False) -> str:
    """Write a table with its projected point as a WKT ``geometry`` column."""
    with_geometry = df if "geometry" in df.columns else df.withColumn("geometry", wkt_point(F.col(x), F.col(y)))
    return write_report(with_geometry, path, single_file=single_file)
