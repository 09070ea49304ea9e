"""Completeness checks for missing and late-arriving trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff, explode, lit

from spokelake.days import DayRange
from spokelake.functions.clock import (
    HOUR_SECONDS,
    epoch_day,
    epoch_period,
    period_start,
    utc_date,
)
from spokelake.operators.quantiles import cumulative_share
from spokelake.operators.sequences import find_missing_ranges
from spokelake.operators.trips import cast_ids, filter_by_start_date, filter_not_null


def empty_hours(trips: DataFrame, days: DayRange) -> DataFrame:
    """Return the hour ranges within ``days`` with no trip starts. Accepts raw or published trips."""
    trip_hours = filter_by_start_date(trips, days).select(
        epoch_period("start_time", HOUR_SECONDS).alias("hour")
    )
    # Add sentinel hours just outside the range so that leading and trailing gaps are detected.
    sentinel_hours = [epoch_day(days.first) * 24 - 1, (epoch_day(days.last) + 1) * 24]
    sentinel_rows = trips.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(sentinel_hours))
    )
    return find_missing_ranges(trip_hours.union(sentinel_rows), "hour").select(
        period_start(col("first"), HOUR_SECONDS).alias("first_hour"),
        period_start(col("last"), HOUR_SECONDS).alias("last_hour"),
        col("size").alias("hour_count"),
    )


def find_trip_id_gaps(raw_trips: DataFrame) -> DataFrame:
    """Return each range of missing trip ids between two observed ids."""
    gaps = find_missing_ranges(cast_ids(raw_trips, columns=["trip_id"]), "trip_id")
    return gaps.toDF("first_missing_id", "last_missing_id", "missing_count")


def compute_arrival_delays(feed: DataFrame) -> DataFrame:
    """Return the count and cumulative share of each start date's deliveries by delay in days."""
    start_date = utc_date("start_time")
    days_late = datediff(utc_date("received_at"), start_date)
    return (
        filter_not_null(feed, "start_time")
        .groupBy(start_date.alias("start_date"), days_late.alias("days_late"))
        .agg(count("*").alias("delivery_count"))
        .withColumn(
            "share_received",
            cumulative_share("delivery_count", "start_date", "days_late"),
        )
    )
