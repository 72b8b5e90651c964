"""Date parsers that return null on invalid input, and date helpers independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_extract,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from claimloom.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Spark's cast would parse "202401" as a year, and accepts signed years and year zero.
_YEAR_PREFIX_PATTERN = r"^\s*(?!0000)\d{4}(?!\d)"
_ISO_TIME = r"(?:[01]\d|2[0-3])(?::?[0-5]\d(?::?[0-5]\d(?:[.,]\d+)?)?)?"
_ISO_ZONE = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
_ISO_DATE_OR_TIMESTAMP = (
    rf"^\s*(\d{{4}}-\d\d-\d\d)(?:[T ]{_ISO_TIME}(?:{_ISO_ZONE})?)?\s*\z"
)


def parse_date(text: ColumnOrName) -> Column:
    """Parse `yyyy[-M[-d]]`, ignoring padding and any time after the day. Return null for other input."""
    text = as_column(text)
    return when(text.rlike(_YEAR_PREFIX_PATTERN), text).try_cast("date")


def written_iso_date(text: ColumnOrName) -> Column:
    """Extract `yyyy-MM-dd` from an ISO date or timestamp without time zone conversion, or null if invalid."""
    return parse_date(regexp_extract(text, _ISO_DATE_OR_TIMESTAMP, 1)).cast("string")


def truncate_to_month(date: ColumnOrName) -> Column:
    """Return the first day of the date's month."""
    return trunc(date, "month")


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
