"""Exact arithmetic on counts and timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return integer_divide(micros_between(start, end), 1_000_000)


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add `hours` to a timestamp. Adding an interval would be affected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + hours * 3_600_000_000)


def epoch_hours(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch, for use as a coarse, order-preserving bucket."""
    return integer_divide(unix_seconds(timestamp), 3600)
