"""Builders of small raw trip tables for hand-written cases."""

from __future__ import annotations

from dockflow.sources.tables import RENTALS_SCHEMA


def raw_lines(spark, rows):
    """Raw extract lines from dicts; missing keys are NULL, every value is text."""
    names = RENTALS_SCHEMA.fieldNames()
    defaults = {
        "rental_id": "1", "duration": "600", "bike_id": "7", "end_rental_date_time": "2017-03-01 10:10:00",
        "end_station_id": "2", "end_station_name": "B", "start_rental_date_time": "2017-03-01 10:00:00",
        "start_station_id": "1", "start_station_name": "A", "source_file": "trips_week_20170227.csv",
    }
    data = []
    for row in rows:
        merged = {**defaults, **row}
        data.append(tuple(merged.get(n) for n in names))
    return spark.createDataFrame(data, RENTALS_SCHEMA)
