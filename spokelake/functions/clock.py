"""UTC calendar arithmetic on timestamps.

Days and hours are counted from the epoch, so the session's time zone cannot move a trip into
another partition.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
)

from spokelake.days import group_consecutive_days

MINUTE_SECONDS = 60
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
SECOND_MICROS = 1_000_000
MINUTE_MICROS = MINUTE_SECONDS * SECOND_MICROS
HOUR_MICROS = HOUR_SECONDS * SECOND_MICROS

_EPOCH = date(1970, 1, 1)


def epoch_day(day: date) -> int:
    """Return the number of days from the epoch to ``day``."""
    return (day - _EPOCH).days


def midnight(day: date) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return timestamp_seconds(lit(epoch_day(day) * DAY_SECONDS))


def epoch_period(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods from the epoch to ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of a period, given its index from `epoch_period`."""
    return timestamp_seconds(period_index * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_period(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(epoch_period(timestamp, HOUR_SECONDS), lit(24)).cast("int")


def add_minutes(timestamp: Column | str, minutes: Column) -> Column:
    """Add elapsed minutes to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + minutes.cast("long") * MINUTE_MICROS
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(day, "month").alias("month_start")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def is_within_days(time_column: str, days: Iterable[date]) -> Column:
    """Check whether a timestamp falls on one of the given UTC days.

    Each run of consecutive days becomes one half-open range on the raw column, which allows
    predicate pushdown to file readers and database connectors.
    """
    predicates = [
        f"`{time_column}` >= timestamp_seconds({epoch_day(day_range.first) * DAY_SECONDS})"
        f" AND `{time_column}` < timestamp_seconds({(epoch_day(day_range.last) + 1) * DAY_SECONDS})"
        for day_range in group_consecutive_days(days)
    ]
    return expr(" OR ".join(predicates) or "false")
