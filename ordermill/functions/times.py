"""UTC timestamp parsing, arithmetic and truncation, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring_index,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from ordermill.functions.text import trim_ascii

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# JSON and CSV writer options for full-precision ISO 8601 timestamps with a UTC offset.
ISO_INSTANT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}

ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?+"
_WITH_OFFSET = rf"\A\s*+{ISO_DATE}{_TIME}(?:Z|[+-]\d\d:\d\d)\s*+\z"
_WITHOUT_OFFSET = rf"\A\s*+{ISO_DATE}{_TIME}\s*+\z"
_DATE_ONLY = rf"\A\s*+{ISO_DATE}\s*+\z"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset; return null if invalid."""
    return (
        when(text.rlike(_WITH_OFFSET), text)
        .when(text.rlike(_WITHOUT_OFFSET), concat(trim_ascii(text), lit("Z")))
        .when(text.rlike(_DATE_ONLY), concat(trim_ascii(text), lit("T00:00:00Z")))
        .try_cast("timestamp")
    )


def timestamp_literal(micros: int) -> Column:
    """Convert epoch microseconds to a timestamp literal that supports predicate pushdown."""
    return timestamp_micros(lit(micros))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add `micros` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def truncate_timestamp(timestamp: Column | str, interval_micros: int) -> Column:
    """Truncate a timestamp to the start of its UTC interval, such as HOUR."""
    return add_micros(timestamp, -pmod(unix_micros(timestamp), lit(interval_micros)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def month_label(date: Column) -> Column:
    """Format a date as 'yyyy-MM'."""
    return substring_index(date.cast("string"), "-", 2)


def end_of_day(date: Column | str) -> Column:
    """Return midnight UTC at the start of the following day."""
    return timestamp_micros((unix_date(date) + 1) * lit(DAY))
