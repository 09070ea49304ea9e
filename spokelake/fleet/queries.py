"""Entry points for running the fleet analyses on a directory of tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spokelake.days import HISTORY
from spokelake.fleet import movements, usage
from spokelake.operators.trips import filter_date_range
from spokelake.sources.tables import read_published_trips


def bike_monthly_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and lifetime usage per bike.

    Wear increases with riding time, so this helps prioritise inspections. Only trips of 1 to 1,440
    minutes are included.
    """
    return usage.monthly_use(read_published_trips(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staff relocations of bikes between stations.

    Moves are not recorded, so they are inferred when a bike starts at a different station from where
    its previous trip ended. Returns the move count and distinct bike count per station pair.
    """
    return movements.relocations(read_published_trips(spark, data_dir))


def bike_ride_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chains of trips separated by at most five minutes at a dock.

    Riders dock briefly to stay within a free period, which makes one journey look like several
    trips. Only chains of two or more trips are returned.
    """
    return movements.ride_chains(read_published_trips(spark, data_dir))


def station_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of bike dwell time between rides for each station.

    Long dwell times show where surplus bikes can be removed.
    """
    return movements.dwell_times(read_published_trips(spark, data_dir))


def bike_service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each bike completes another 1,000 minutes of riding.

    A bike is due for service on each of these dates, so they indicate the maintenance workload.
    """
    return usage.service_dates(read_published_trips(spark, data_dir))


def missing_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bikes unused for two weeks or more at the end of the history, with their last trip.

    Staff can use the last trip to decide whether to look for the bike at a dock or to write it
    off.
    """
    return usage.unused_bikes(
        read_published_trips(spark, data_dir), HISTORY.last + timedelta(1)
    )


def bike_type_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare riding times across bike types on the same routes, per month.

    This shows how much time electric bikes save riders. A rising ratio may indicate worn batteries.
    """
    return usage.pace_by_type(read_published_trips(spark, data_dir))


def station_midnight_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate end-of-day bike inventory per station from trips.

    Docks do not report occupancy, so this serves as a proxy. A bike counts from its arrival until
    its next trip starts. Compared with the next day's ``station_stock_need``, it shows where bikes
    would run out without rebalancing. Trips dated before the first day of service come from reset
    clocks and are excluded.
    """
    return movements.midnight_stock(
        filter_date_range(read_published_trips(spark, data_dir), HISTORY), HISTORY
    )
