"""Date and time arithmetic on ``timestamp_ntz`` columns.

Stations report local time without a time zone. ``date_trunc`` and ``timestamp_diff`` are avoided
because they convert through the session time zone, which shifts timestamps that fall in a DST gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def add_hours(timestamp: Column, hours: Column) -> Column:
    return timestamp + make_dt_interval(hours=hours)


def start_of_day(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz")


def start_of_hour(timestamp: Column) -> Column:
    return add_hours(start_of_day(timestamp), hour(timestamp))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("decimal(20, 6)").cast("double") / 3600


def wall_clock_seconds(timestamp: Column) -> Column:
    """Return the whole seconds since 1970-01-01 00:00 in wall-clock time."""
    return (timestamp - timestamp_ntz_literal(datetime(1970, 1, 1))).cast("bigint")
