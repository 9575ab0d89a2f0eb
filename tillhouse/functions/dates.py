"""Date and timestamp expressions, evaluated in the session time zone, which the library pins to UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    expr,
    lit,
    month,
    months_between,
    pmod,
    sequence,
    trunc,
    unix_micros,
    when,
    year,
)


def date_key(timestamp: Column | str) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    return year(timestamp) * 10_000 + month(timestamp) * 100 + dayofmonth(timestamp)


def month_start(timestamp: Column | str) -> Column:
    return trunc(timestamp, "month")


def calendar_months_between(
    start_month: Column | str, end_month: Column | str
) -> Column:
    """Return the number of calendar months between two month-start dates."""
    return months_between(end_month, start_month).cast("int")


def month_range(start_month: Column, end_month: Column) -> Column:
    """Return the month-start dates in the inclusive range, or null if the range is empty."""
    return when(
        start_month <= end_month,
        sequence(start_month, end_month, expr("INTERVAL 1 MONTH")),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, rounded down."""
    microseconds = unix_micros(end) - unix_micros(start)
    return call_function(
        "div", microseconds - pmod(microseconds, 1_000_000), lit(1_000_000)
    )
