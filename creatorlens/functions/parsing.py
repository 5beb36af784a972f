"""Parsing of raw text into typed values.

Landed data carries timestamps and counts as text.  Bad text must become NULL
rather than fail the job, so every conversion here is a ``try_`` form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants in UTC as the platform writes them: seconds precision with
# an optional fraction of up to six digits and a literal 'Z'.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$"
_ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

MICROS_PER_DAY = 86_400_000_000


def parse_utc(text: Column) -> Column:
    """ISO-8601 text ending in 'Z' to a timestamp; anything else (empty,
    'unknown', impossible dates such as Feb 30) gives NULL.

    The offset is parsed from the text, so the result does not depend on the
    session time zone."""
    return F.when(
        text.rlike(ISO_UTC_PATTERN),
        F.try_to_timestamp(text, F.lit(_ISO_UTC_FORMAT)),
    )


def count_from_text(text: Column) -> Column:
    """Decimal text to a bigint count, truncating a fraction ('12.0' -> 12).

    Empty, 'N/A' or out-of-range text gives NULL."""
    return text.try_cast("double").try_cast("bigint")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days of elapsed time from ``start`` to ``end``, floored."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_DAY)))


def utc_literal(iso_text: str) -> Column:
    """A timestamp literal from ISO text, independent of the session zone."""
    return F.try_to_timestamp(F.lit(iso_text), F.lit(_ISO_UTC_FORMAT))

