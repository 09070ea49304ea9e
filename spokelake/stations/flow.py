"""Departures and arrivals per station, and the bikes and docks required to serve them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, stack

from spokelake.functions.clock import HOUR_SECONDS, epoch_period, period_start, utc_date
from spokelake.operators.sequences import (
    compute_step_extremes,
    process_in_time_order,
    net_changes,
)
from spokelake.operators.trips import rides, filter_not_null


def build_dock_events(trips: DataFrame) -> DataFrame:
    """Unpivot rides to departure (``change`` -1) and arrival (+1) events, dropping null stations."""
    endpoints = stack(
        lit(2),
        *("start_station_id", "start_time", lit(-1)),
        *("end_station_id", "end_time", lit(1)),
    )
    events = rides(trips).select(endpoints.alias("station_id", "instant", "change"))
    return filter_not_null(events, "station_id")


def hourly_flow(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per station and clock hour."""
    hour_start = period_start(epoch_period("instant", HOUR_SECONDS), HOUR_SECONDS)
    return (
        build_dock_events(trips)
        .groupBy("station_id", hour_start.alias("hour_start"))
        .agg(
            count_if(col("change") < 0).alias("departures"),
            count_if(col("change") > 0).alias("arrivals"),
            F.sum("change").alias("net_flow"),
        )
    )


def stock_need(trips: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needed at midnight to meet the day's demand."""
    events = build_dock_events(trips).withColumn("date", utc_date("instant"))
    group_keys = ["station_id", "date"]

    def compute_extremes(steps: DataFrame, block: Column | None) -> DataFrame:
        return compute_step_extremes(steps, group_keys, block)

    return process_in_time_order(
        events, group_keys, "instant", net_changes, compute_extremes
    ).select(
        *group_keys,
        greatest(-col("lowest"), lit(0)).alias("bikes_needed"),
        greatest("highest", lit(0)).alias("docks_needed"),
        col("closing").alias("net_change"),
    )
