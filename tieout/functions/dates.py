"""Reporting date expressions. None raises on malformed input or depends on the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_date,
    date_add,
    dayofmonth,
    last_day,
    least,
    lit,
    substring,
    timestamp_micros,
    when,
)

# YYYY-MM-DD in ASCII digits. Unlike "$", "\z" rejects a trailing newline.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Requested dates on or after this day of the month are treated as the month end.
FIRST_MONTH_END_DAY = 28


def date_literal(value: date) -> Column:
    """Return a date literal, cast from a string so dates before 1583 stay proleptic Gregorian."""
    return lit(value.isoformat()).cast("date")


def epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch, treating naive values as UTC."""
    aware_timestamp = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return (aware_timestamp - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )


def timestamp_literal(micros: int) -> Column:
    """Return a timestamp literal from microseconds since the Unix epoch."""
    return timestamp_micros(lit(micros))


def reporting_date(today: date | None = None) -> Column:
    """Return the given date, defaulting to the date on which the query runs."""
    return current_date() if today is None else date_literal(today)


def has_date_shape(text: Column) -> Column:
    """Return whether the string matches YYYY-MM-DD, without checking that it is a valid date."""
    return text.rlike(DATE_PATTERN)


def has_year_zero(text: Column) -> Column:
    """Return whether the date string has year 0000, which Spark accepts but is not a valid year."""
    return text.startswith("0000")


def strict_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string as a date, returning null if it is invalid."""
    return when(has_date_shape(text) & ~has_year_zero(text), text.try_cast("date"))


def clamped_date(text: Column) -> Column:
    """Parse like :func:`strict_date`, but clamp a day past the end of the month to the last day."""
    month_start = substring(text, 1, 7).try_cast("date")
    day = substring(text, 9, 2).try_cast("int")
    return when(
        has_date_shape(text) & ~has_year_zero(text) & (day > 0),
        least(date_add(month_start, day - 1), last_day(month_start)),
    )


def snap_month_end(date_col: Column) -> Column:
    """Snap dates on or after ``FIRST_MONTH_END_DAY`` to the month end, leaving others unchanged."""
    return when(
        dayofmonth(date_col) >= FIRST_MONTH_END_DAY, last_day(date_col)
    ).otherwise(date_col)


def is_month_end(date_col: Column) -> Column:
    """Return whether the date is the last day of its month."""
    return date_col == last_day(date_col)


def period_text(date_col: Column) -> Column:
    """Format the date as YYYY-MM-DD."""
    return date_col.cast("string")
