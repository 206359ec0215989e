"""Derive hours, day periods and timestamps from a transaction's offset in seconds.

Timestamps use TIMESTAMP_NTZ, so results do not depend on the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

from txnsentry.functions import sql
from txnsentry.schema import TIME

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# The periods of the day, six hours each.
DAY_PERIODS = ("Night", "Morning", "Afternoon", "Evening")
HOURS_PER_PERIOD = 6

# Offsets beyond this limit (about 31 years) are treated as corrupt and are not valid event times.
MAX_OFFSET_SECONDS = 1e9

# Time between offset zero and the start of a run: two days of history plus one day of live traffic.
ANCHOR_LEAD = timedelta(days=3)

_MICROSECOND = "INTERVAL '0.000001' SECOND"


def hour_of_day(seconds: str = TIME) -> Column:
    """Return the hour of day relative to the first transaction. Negative offsets give negative hours."""
    return (
        expr(sql.finite_or_null(seconds)) % SECONDS_PER_DAY / SECONDS_PER_HOUR
    ).cast("int")


def day_period(hour: Column) -> Column:
    """Map an hour to its period of the day. Negative and null hours default to the last period."""
    *earlier_periods, last_period = DAY_PERIODS
    period = lit(last_period)
    for index, label in enumerate(earlier_periods):
        start = index * HOURS_PER_PERIOD
        period = when(
            hour.between(start, start + HOURS_PER_PERIOD - 1), label
        ).otherwise(period)
    return period


def anchor_for_run(start_time: datetime | None = None) -> datetime:
    """Return the timestamp of offset zero for a run starting at ``start_time`` (default: now)."""
    return to_naive_utc(start_time or datetime.now(timezone.utc)) - ANCHOR_LEAD


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to a naive UTC datetime. Naive inputs are returned unchanged."""
    return (
        timestamp
        if timestamp.tzinfo is None
        else timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    )


def event_time(anchor: datetime, seconds: str = TIME) -> Column:
    """Return ``anchor`` plus the offset, rounded to the nearest microsecond."""
    offset = sql.name(seconds)
    microseconds = f"bigint({offset} * 1e6 + signum({offset}) / 2)"
    return expr(f"{_timestamp_literal(anchor)} + {_MICROSECOND} * {microseconds}")


def hour_start(anchor: datetime, seconds: str = TIME) -> Column:
    """Return the start of the hourly window containing the offset, with windows aligned to ``anchor``."""
    return expr(
        f"{_timestamp_literal(anchor)} + INTERVAL 1 HOUR * floor({sql.name(seconds)} / {SECONDS_PER_HOUR})"
    )


def unix_microseconds(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ column, interpreted as UTC, to microseconds since the Unix epoch."""
    return expr(
        f"({sql.name(timestamp)} - {_timestamp_literal(datetime(1970, 1, 1))}) DIV {_MICROSECOND}"
    )


def _timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{to_naive_utc(timestamp).isoformat(sep=' ')}'"
