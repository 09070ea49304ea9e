"""Entry points that run the graph jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spokelake.network import grouping, importance, paths, rebalancing
from spokelake.sources.tables import read_published_trips


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank over the observed trips.

    The score is the fraction of time a bike would spend at the station if only riders moved it, so
    it shows where bikes accumulate. Scores sum to 1 and are accurate to within 1%.
    """
    return importance.page_rank(read_published_trips(spark, data_dir))


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the station networks (connected components), which have no trips between them.

    Each network keeps its own bikes and can be operated independently. It is identified by its
    lowest station id.
    """
    return grouping.networks(read_published_trips(spark, data_dir))


def quickest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest typical ride time from the busiest station to each reachable station.

    This shows how far the service reaches in a given time. Each leg is weighted by its route's
    median duration, and a path may use intermediate stations if that is faster.
    """
    return paths.times_from_hub(read_published_trips(spark, data_dir))


def station_service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into service zones so that most trips stay within one zone.

    Few bikes cross a zone's boundary, so one crew can rebalance it. Returns each station's zone and
    the fraction of its trips that stay within that zone.
    """
    return grouping.service_zones(read_published_trips(spark, data_dir))


def overnight_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the moves within each service zone that offset each day's net flow of bikes.

    This is the nightly work order for the vans: the number of bikes to move between each pair of
    stations. A zone's net surplus goes to the depot, and a net deficit is supplied from it.
    """
    return rebalancing.moves_within_service_zones(read_published_trips(spark, data_dir))
