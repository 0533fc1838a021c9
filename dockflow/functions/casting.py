"""Lenient casts for the text columns of trip extracts.

All casts are the ``try_`` forms, so a bad value becomes NULL instead of
failing the job under ANSI mode. Timestamps are zone-less (TIMESTAMP_NTZ), so
results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted timestamp text: 'yyyy-MM-dd HH:mm:ss'.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Decimal numbers and infinity: a plain cast also takes type suffixes (12d) and hexadecimal text.
NUMBER_TEXT_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?|(?i:inf(inity)?)) *\z"


def to_int_id(c: Column) -> Column:
    """Id text to a 32-bit int through double: '12', '12.0' and '12.7' give 12.

    Values outside the int range, infinity included, and text that is not a number give NULL.
    """
    return to_double(c).try_cast("int")


def to_double(c: Column) -> Column:
    """Decimal number text, or 'Infinity', to a double; anything else is NULL."""
    return F.when(c.rlike(NUMBER_TEXT_PATTERN), c.try_cast("double"))


def to_timestamp_ntz(c: Column) -> Column:
    """Parse only 'yyyy-MM-dd HH:mm:ss' into a zone-less timestamp, else NULL.

    The pattern guard rejects other layouts (for example day-first text) that
    a plain cast would otherwise accept; the cast then rejects impossible
    dates and clock values.
    """
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), c.try_cast("timestamp_ntz"))
