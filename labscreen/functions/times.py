"""Arithmetic on TIMESTAMP_NTZ that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_format,
    lit,
    pmod,
    to_date,
    trunc,
)

UNDATED = "undated"


def timestamp_literal(text: str) -> Column:
    """Build a TIMESTAMP_NTZ literal from a string such as '2025-07-01' or '2025-07-01 08:30:00'."""
    return lit(text).cast("timestamp_ntz")


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a timestamp column to microseconds since 1970-01-01 00:00."""
    since_epoch = col(timestamp_col) - timestamp_literal("1970-01-01")
    return call_function("div", since_epoch, lit(timedelta(microseconds=1)))


def time_bucket_index(timestamp_col: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    micros = epoch_micros(timestamp_col)
    width_micros = lit(duration_micros(width))
    return call_function("div", micros - pmod(micros, width_micros), width_micros)


def period_start(timestamp_col: str, unit: str) -> Column:
    """Return the first day of the timestamp's 'week' (Monday), 'month', 'quarter' or 'year'."""
    return trunc(to_date(timestamp_col), unit)


def month_label(timestamp_col: str) -> Column:
    """Format the timestamp as year and month, such as '2025-03', or 'undated' if null."""
    return coalesce(date_format(to_date(timestamp_col), "yyyy-MM"), lit(UNDATED))
