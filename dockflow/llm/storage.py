"""Intermediate tables on the shared checkpoint storage, and joins of tables that grow with the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dockflow.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    This cuts the lineage, so a lost executor costs a re-read and not a
    recomputation, and values that depend on row order stay fixed.
    """
    path = f"{scratch_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merged(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that sorts and merges, so that it never passes whole through the driver.

    Spark judges a table by its files. Texts that repeat compress to a small part of their size,
    and Spark would copy them to every executor by way of the driver.
    """
    return df.hint("merge")
