"""Built-in demand queries that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from spokelake.days import HISTORY
from spokelake.demand import riding_time, trends
from spokelake.sources.tables import read_published_trips


def daily_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts with moving average, week-over-week change and month-to-date total.

    Days without trips are zero-filled, so the seven-day average and the week-over-week change
    remove weekly seasonality and show the trend.
    """
    return trends.daily_trend(read_published_trips(spark, data_dir), HISTORY)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand for each of the 168 hours of the week.

    Used for shift planning. Hours without trips count as zero, so demand in quiet hours is not
    overstated.
    """
    return trends.week_profile(read_published_trips(spark, data_dir), HISTORY)


def monthly_rider_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trip counts by rider type and bike type, with subtotals.

    Used for pricing and fleet purchasing. Types are trimmed and lowercased; missing types become
    ``unknown``, and null marks a subtotal.
    """
    return trends.rider_mix(read_published_trips(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of durations for round trips and one-way trips.

    The cumulative share shows how many trips a given free-ride allowance would cover. Bins are
    five minutes wide, with one for all negative durations and one for two hours or more.
    """
    return riding_time.duration_bins(read_published_trips(spark, data_dir))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day.

    This is a lower bound on fleet size. Includes trips of 1 to 1,440 minutes, even those spanning
    midnight. A trip that ends exactly when another starts does not overlap it.
    """
    return riding_time.daily_peaks(read_published_trips(spark, data_dir))


def riding_minutes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return riding minutes per hour, splitting each trip across the hours it spans.

    Attributing a whole trip to its start hour would shift fleet utilization too early. Includes
    trips of 1 to 1,440 minutes and preserves their total duration.
    """
    return riding_time.minutes_per_hour(read_published_trips(spark, data_dir))
