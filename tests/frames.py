"""Compare a job's result with a DuckDB query over the same Parquet tables (test helper).

A data team uses this to keep a second, independent statement of what a
report returns: the SQL runs on DuckDB over the tables of a data folder,
registered as views under their file names, and the two results must hold
the same rows (as multisets) with numeric tolerance.
"""

from __future__ import annotations

import glob
import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    """Run DuckDB SQL over every Parquet table of a data folder."""
    import duckdb

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _time_text(value) -> str:
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return text[:10] if text.endswith(" 00:00:00") else text


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.floating, float)):
        return float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (pd.Timestamp, np.datetime64)):
        return _time_text(pd.Timestamp(value).to_pydatetime().replace(tzinfo=None))
    if isinstance(value, np.ndarray):
        return tuple(_normal(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, _normal(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _normal(v)) for k, v in value.asDict().items())
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return _time_text(value)
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return str(a) == str(b)


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def compare_frames(spark_pdf: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                   abs_tol: float = 1e-9, ordered: bool = False) -> list[str]:
    """Differences between two results, empty when they hold the same rows."""
    problems = []
    if list(spark_pdf.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(spark_pdf.columns)} vs {list(expected.columns)}")
        common = [c for c in spark_pdf.columns if c in expected.columns]
        spark_pdf, expected = spark_pdf[common], expected[common]
    got, want = rows_of(spark_pdf), rows_of(expected)
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    bad = 0
    for g, w in zip(got, want):
        if not _close(g, w, rel, abs_tol):
            bad += 1
            if bad <= 5:
                problems.append(f"row differs: {g} vs {w}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems


def compare_with_sql(df: DataFrame, sql: str, data_dir: str, **kwargs) -> list[str]:
    """Differences between a Spark result and DuckDB SQL over the same folder."""
    return compare_frames(df.toPandas(), duckdb_result(sql, data_dir), **kwargs)
