"""Strict parsing and UTC calendar arithmetic, independent of the session's time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# The only accepted formats are yyyy-MM-dd and yyyy-MM-dd HH:mm:ss. A regex check followed by a cast
# accepts the same strings as a format-based parser in about half the time.
DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def is_valid_timestamp(text: Column) -> Column:
    """Check whether a string is a valid timestamp in the accepted format. False for null."""
    return text.try_cast("timestamp_ntz").isNotNull() & text.rlike(TIMESTAMP_PATTERN)


def parse_validated_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp from a string that has already passed ``is_valid_timestamp``."""
    # A timestamp_ntz is treated as UTC when converted to epoch seconds, regardless of the session time zone.
    return F.timestamp_seconds(F.unix_timestamp(text.try_cast("timestamp_ntz")))


def parse_timestamp(text: Column) -> Column:
    """Strictly parse a string as a UTC timestamp, returning null if it is invalid."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), parse_validated_timestamp(text))


def parse_date(text: Column) -> Column:
    """Strictly parse a string as a date, returning null if it is invalid."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on ``day`` as a literal, which allows predicate pushdown to the file scan."""
    return F.lit(datetime(day.year, day.month, day.day, tzinfo=UTC).isoformat()).cast(
        "timestamp"
    )


def month_index(day: Column) -> Column:
    """Return the number of months since year 0, so consecutive months have consecutive indices."""
    return F.year(day) * 12 + F.month(day) - 1


def add_seconds(timestamp: Column, seconds: float) -> Column:
    """Add elapsed seconds to a timestamp. Unlike a calendar interval, this is unaffected by daylight saving."""
    return F.timestamp_micros(F.unix_micros(timestamp) + round(seconds * 1_000_000))
