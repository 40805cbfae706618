"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def utc_midnight(iso_date: str) -> Column:
    """Return the timestamp for midnight UTC on a date such as `2024-09-01`."""
    return lit(f"{iso_date}T00:00:00Z").cast("timestamp")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        _floor_divide(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in whole seconds, rounded toward negative infinity."""
    return _floor_divide(unix_micros(end) - unix_micros(start), MICROS_PER_SECOND)
