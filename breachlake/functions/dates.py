"""Strict date parsing and date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    rpad,
    unix_micros,
    when,
)

from breachlake.functions.columns import ColumnOrName
from breachlake.functions.text import matches_fully

# Accepted formats: yyyy-MM-dd and yyyy-MM-ddTHH:mm:ssZ. Year 0000 is rejected.
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:T\d\d:\d\d:\d\dZ)?"
_MIDNIGHT_SUFFIX = "T00:00:00Z"
_ISO_TIMESTAMP_LENGTH = 20
_MICROS_PER_DAY = 86_400_000_000


def parsed_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp or date (as midnight UTC). Invalid input returns null instead of raising."""
    return when(
        matches_fully(text, _ISO_DATE_PATTERN),
        rpad(text, _ISO_TIMESTAMP_LENGTH, _MIDNIGHT_SUFFIX).try_cast("timestamp"),
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(_micros_to_days(unix_micros(timestamp)))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count 24-hour days from ``start`` to ``end``, rounded down: 23:00 to 01:00 is 0, and minus one hour is -1."""
    return _micros_to_days(unix_micros(end) - unix_micros(start))


def weekday_name(date: ColumnOrName) -> Column:
    """Return the English weekday name, such as 'Monday'."""
    return date_format(date, "EEEE")


def _micros_to_days(micros: Column) -> Column:
    return floor(micros / _MICROS_PER_DAY).cast("int")
