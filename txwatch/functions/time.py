"""UTC timestamp and date helpers. All expressions are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_OFFSET_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_ISO_8601_PATTERN = r"\d{4}(?:-\d\d(?:-\d\d(?:[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?)?)?"
_LOCAL_AND_OFFSET_PATTERN = (
    rf"^\s*(?={_ISO_8601_PATTERN}\s*\z)([\d-]+(?:[T ][\d:.]+)?)(\S*)"
)
# Input is overlaid on this template to complete partial timestamps. Invalid input leaves it unparseable.
_TIMESTAMP_PADDING = "????-01-01T00:00:00"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, returning null if it is invalid.

    A missing offset defaults to UTC, and a partial value such as a date resolves to the start of its period.
    Spark's built-in cast would use the session time zone and give a time-only value today's date.
    """
    local, offset = (
        F.regexp_extract(text, _LOCAL_AND_OFFSET_PATTERN, group) for group in (1, 2)
    )
    padded = F.concat(
        F.overlay(F.lit(_TIMESTAMP_PADDING), local, 1), F.overlay(F.lit("Z"), offset, 1)
    )
    return (
        F.when(text.rlike(_OFFSET_TIMESTAMP_PATTERN), text)
        .otherwise(padded)
        .try_cast("timestamp_ltz")
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)


def utc_hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(F.floor(F.unix_seconds(timestamp) / 3_600), F.lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / 1e6


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for watermarks and windows."""
    return f"{to_micros(duration)} microseconds"


def micros_since_epoch(value: date | datetime) -> int:
    """Return microseconds since the Unix epoch, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return to_micros(value.replace(tzinfo=value.tzinfo or UTC) - _EPOCH)


def timestamp_literal(value: date | datetime) -> Column:
    return F.timestamp_micros(F.lit(micros_since_epoch(value)))


def next_period_boundary(timestamp: Column | str, period: timedelta) -> Column:
    """Return the first epoch-aligned period boundary strictly after ``timestamp``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros
        - F.pmod(epoch_micros, F.lit(to_micros(period)))
        + to_micros(period)
    )
