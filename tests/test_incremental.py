"""Incremental loads and streaming jobs: restarts neither lose nor duplicate lines."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.frames import compare_frames
from dockflow.operators.cleaning import clean_trips
from dockflow.plans.trip_reports import raw_rentals
from dockflow.plans import trip_upsert
from dockflow.plans.trip_upsert import read_trip_table, upsert_extracts
from dockflow.streaming import extracts
from tests.helpers import raw_lines


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_in_parts_equals_upsert_at_once(spark, odd):
    raw = raw_rentals(spark, odd)
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    first, second = files[: len(files) // 2], files[len(files) // 2:]
    at_once = upsert_extracts(spark, raw, tempfile.mkdtemp(prefix="upsert-a-"))
    table = tempfile.mkdtemp(prefix="upsert-b-")
    upsert_extracts(spark, raw.filter(F.col("source_file").isin(first)), table)
    upsert_extracts(spark, raw.filter(F.col("source_file").isin(second)), table)
    in_parts = read_trip_table(spark, table)
    assert _sorted_rows(at_once) == _sorted_rows(in_parts)
    assert in_parts.select("rental_id").distinct().count() == in_parts.count()
    again = upsert_extracts(spark, raw.filter(F.col("source_file").isin(second)), table)
    assert _sorted_rows(again) == _sorted_rows(in_parts)


def test_upsert_keeps_the_latest_extract(spark):
    rows = [{"rental_id": "5", "duration": "60", "source_file": "trips_week_20170102.csv"},
            {"rental_id": "5", "duration": "120", "source_file": "trips_week_20170109.csv"},
            {"rental_id": "5", "duration": "999", "source_file": "trips_week_20170102.csv"}]
    table = upsert_extracts(spark, raw_lines(spark, rows), tempfile.mkdtemp(prefix="upsert-c-"))
    got = table.collect()
    assert len(got) == 1 and got[0].duration == 120.0 and got[0].source_file == "trips_week_20170109.csv"


def test_upsert_moves_no_derived_columns(spark, monkeypatch):
    moved, derive = [], trip_upsert.derive_columns
    monkeypatch.setattr(trip_upsert, "derive_columns", lambda df: moved.append(df.columns) or derive(df))
    upsert_extracts(spark, raw_lines(spark, [{"rental_id": "5", "source_file": "a.csv"}]), tempfile.mkdtemp(prefix="upsert-d-"))
    assert moved == [["rental_id", *trip_upsert.VERSION_ORDER]]


def _land(spark, raw, landing, name, mtime):
    folder = os.path.join(landing, f"source_file={name}")
    raw.filter(F.col("source_file") == name).drop("source_file").coalesce(1).write.parquet(folder)
    for part in os.listdir(folder):
        os.utime(os.path.join(folder, part), (mtime, mtime))


def test_clean_stream_survives_restart(spark, odd):
    raw = raw_rentals(spark, odd)
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())[:6]
    subset = raw.filter(F.col("source_file").isin(files))
    landing, table, quarantine, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "tab-", "quar-", "ck-"))
    for i, name in enumerate(files[:3]):
        _land(spark, subset, landing, name, 1_600_000_000 + i)
    extracts.run_clean_trips_stream(spark, landing, table, quarantine, ckpt)
    for i, name in enumerate(files[3:], start=3):
        _land(spark, subset, landing, name, 1_600_000_000 + i)
    extracts.run_clean_trips_stream(spark, landing, table, quarantine, ckpt)
    got = extracts.read_batches(spark, table)
    want = clean_trips(subset, keep_source=True)
    assert compare_frames(got.toPandas(), want.toPandas()) == []
    assert extracts.read_batches(spark, quarantine).count() + got.count() == subset.count()


def test_watermark_stream_drops_only_late_lines(spark):
    # Three made-up weekly extracts; the last holds one line far behind the newest start seen.
    rows = [{"rental_id": "1", "start_rental_date_time": "2017-03-01 10:00:00", "source_file": "a.csv"},
            {"rental_id": "2", "start_rental_date_time": "2017-03-20 10:00:00", "source_file": "b.csv"},
            {"rental_id": "3", "start_rental_date_time": "2017-03-02 10:00:00", "source_file": "c.csv"},
            {"rental_id": "4", "start_rental_date_time": "2017-03-10 10:00:00", "source_file": "c.csv"}]
    raw = raw_lines(spark, [{**r, "end_rental_date_time": r["start_rental_date_time"][:11] + "11:00:00"}
                            for r in rows])
    landing, changes, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "chg-", "ck-"))
    for i, name in enumerate(["a.csv", "b.csv", "c.csv"]):
        _land(spark, raw, landing, name, 1_600_000_000 + i)
    extracts.run_daily_counts_watermark_stream(spark, landing, changes, ckpt)
    got = {str(r.start_day): (r.n_trips, r.n_dropped) for r in extracts.daily_counts_table(spark, changes).collect()}
    assert got == {"2017-03-01": (1, 0), "2017-03-20": (1, 0), "2017-03-02": (0, 1), "2017-03-10": (1, 0)}
    batch = extracts.ordered_daily_watermark_counts(clean_trips(raw, keep_source=True))
    assert {str(r.start_day): (r.n_trips, r.n_dropped) for r in batch.collect()} == got


def test_hourly_stream_counts_late_lines(spark, odd):
    raw = raw_rentals(spark, odd)
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())[:4]
    subset = raw.filter(F.col("source_file").isin(files))
    landing, changes, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "chg-", "ck-"))
    for i, name in enumerate(files):
        _land(spark, subset, landing, name, 1_600_000_000 + i)
    extracts.run_hourly_departures_stream(spark, landing, changes, ckpt, files_per_batch=2)
    got = extracts.hourly_departures_table(spark, changes)
    want = (clean_trips(subset).groupBy("start_station_id",
                                        extracts.hour_start(F.col("start_rental_date_time")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_departures")))
    assert compare_frames(got.toPandas(), want.toPandas()) == []


def test_watermark_stream_keeps_state_across_restart(spark, odd):
    raw = raw_rentals(spark, odd)
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())[:8]
    subset = raw.filter(F.col("source_file").isin(files))
    landing, changes, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "chg-", "ck-"))
    for i, name in enumerate(files[:5]):
        _land(spark, subset, landing, name, 1_600_000_000 + i)
    extracts.run_daily_counts_watermark_stream(spark, landing, changes, ckpt)
    for i, name in enumerate(files[5:], start=5):
        _land(spark, subset, landing, name, 1_600_000_000 + i)
    extracts.run_daily_counts_watermark_stream(spark, landing, changes, ckpt)
    got = extracts.daily_counts_table(spark, changes)
    want = extracts.ordered_daily_watermark_counts(clean_trips(subset, keep_source=True))
    assert compare_frames(got.toPandas(), want.select("start_day", "n_trips", "n_dropped").toPandas()) == []
    assert got.agg(F.sum("n_trips") + F.sum("n_dropped")).first()[0] == clean_trips(subset).count()


def test_hourly_stream_with_a_generous_watermark_matches_the_batch_count(spark, odd):
    raw = raw_rentals(spark, odd)
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())[:4]
    subset = raw.filter(F.col("source_file").isin(files))
    landing, changes, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "chg-", "ck-"))
    for i, name in enumerate(files):
        _land(spark, subset, landing, name, 1_600_000_000 + i)
    extracts.run_hourly_departures_stream(spark, landing, changes, ckpt, watermark_delay="3650 days")
    got = extracts.hourly_departures_table(spark, changes)
    want = (clean_trips(subset).groupBy("start_station_id",
                                        extracts.hour_start(F.col("start_rental_date_time")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_departures")))
    assert compare_frames(got.toPandas(), want.toPandas()) == []


def test_watermark_stream_gives_the_same_counts_with_several_extracts_a_batch(spark, odd):
    raw = raw_rentals(spark, odd)
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())[:8]
    subset = raw.filter(F.col("source_file").isin(files))
    landing, changes, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "chg-", "ck-"))
    for i, name in enumerate(files):
        _land(spark, subset, landing, name, 1_600_000_000 + i)
    extracts.run_daily_counts_watermark_stream(spark, landing, changes, ckpt, files_per_batch=3)
    got = extracts.daily_counts_table(spark, changes)
    want = extracts.ordered_daily_watermark_counts(clean_trips(subset, keep_source=True))
    assert compare_frames(got.toPandas(), want.select("start_day", "n_trips", "n_dropped").toPandas()) == []
