"""Built-in approximate queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spokelake.sketches import estimates
from spokelake.sketches.route_sketches import RouteSketches
from spokelake.sources.scratch import new_scratch_path
from spokelake.sources.tables import read_published_trips


def approx_bikes_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct bikes per start station and month.

    Many rides on few bikes indicate a station whose bikes rarely mix with the rest of the fleet.
    The standard error is under 1%, and lists of bike ids are never shuffled.
    """
    return estimates.bikes_per_station(read_published_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of trip duration per day.

    These complement the daily mean, which a few lost bikes can distort. The rank error is at most
    0.1% of the day's row count.
    """
    return estimates.daily_duration_quantiles(read_published_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.1% of all trips.

    This identifies the main corridors without counting every route. The error of each estimate is
    at most 1/8,000 of the total trip count.
    """
    return estimates.frequent_routes(read_published_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily route sketches and use them to estimate distinct routes per day, week and month.

    The distinct route count shows how much of the network is used. Distinct counts are not additive
    across days, but sketches are mergeable, so no period requires rescanning the trips.
    """
    sketches = RouteSketches(spark, new_scratch_path(spark, "route-sketches"))
    sketches.refresh(read_published_trips(spark, data_dir))
    return sketches.per_period()
