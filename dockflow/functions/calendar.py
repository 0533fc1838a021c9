"""Calendar, clock and day-part columns derived from trip timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-parts by hour of day, hours inclusive: (first hour, last hour, label).
DAY_PARTS = [
    (6, 11, "morning"),
    (12, 14, "lunch"),
    (15, 18, "afternoon"),
    (19, 22, "dinner"),
    (23, 23, "night"),
    (0, 5, "night"),
]

# Label for an end hour of 0-5 when the trip started outside 0-5.
UNASSIGNED_PART = "n.a."

# Day-part labels in code-point order.
DAY_PART_LABELS = ["afternoon", "dinner", "lunch", "morning", "night"]


def day_part(hour: Column) -> Column:
    """The day-part label of an hour of day (0-23)."""
    expr = None
    for first, last, label in DAY_PARTS:
        cond = hour.between(first, last)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(UNASSIGNED_PART)


def end_day_part(end_hour: Column, start_hour: Column, corrected: bool = False) -> Column:
    """Day-part of the end hour.

    As the analysis defines it, an end hour of 0-5 counts as night only when
    the start hour is also 0-5; otherwise it is 'n.a.'. ``corrected=True``
    gives night for every end hour of 0-5.
    """
    if corrected:
        return day_part(end_hour)
    early_end = end_hour.between(0, 5)
    return (
        F.when(early_end & start_hour.between(0, 5), "night")
        .when(early_end, UNASSIGNED_PART)
        .otherwise(day_part(end_hour))
    )


def weekday_name(day: Column) -> Column:
    """English weekday name, 'Monday' .. 'Sunday'."""
    return F.date_format(day, "EEEE")


def month_name(day: Column) -> Column:
    """English month name, 'January' .. 'December'."""
    return F.date_format(day, "MMMM")


def utc_instant(ts: Column) -> Column:
    """A zone-less timestamp's wall clock read as UTC, as a TIMESTAMP instant.

    Differences between such instants are plain wall-clock differences, and
    event-time operations that need TIMESTAMP get the same answer whatever
    the session time zone.
    """
    return F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts),
                            F.lit("UTC"))
