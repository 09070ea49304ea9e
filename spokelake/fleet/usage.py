"""Bike usage and pace metrics for maintenance and purchase planning."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    datediff,
    dayofmonth,
    floor,
    lit,
    struct,
    try_divide,
)

from spokelake.functions.clock import month_start
from spokelake.functions.text import clean_label
from spokelake.operators.tallies import sum_columns
from spokelake.operators.trips import before, rides, filter_not_null
from spokelake.schema import PARTITION_DATE, ROUTE


def monthly_use(trips: DataFrame) -> DataFrame:
    """Return rides, active days, start stations, minutes and lifetime minutes per bike and month.

    Active days are tracked in a bitmask, which avoids the row expansion that two distinct counts
    would require.
    """
    day_bit = call_function("shiftleft", lit(1), dayofmonth(PARTITION_DATE) - 1)
    cumulative_window = Window.partitionBy("bike_id").orderBy("month_start")
    return (
        rides(filter_not_null(trips, "bike_id"))
        .groupBy("bike_id", month_start(PARTITION_DATE), "start_station_id")
        .agg(
            count("*").alias("ride_count"),
            bit_or(day_bit).alias("days"),
            F.sum("duration_minutes").alias("riding_minutes"),
        )
        .groupBy("bike_id", "month_start")
        .agg(
            *sum_columns("ride_count"),
            bit_count(bit_or("days")).cast("long").alias("active_days"),
            count("start_station_id").alias("station_count"),
            *sum_columns("riding_minutes"),
        )
        .withColumn("lifetime_minutes", F.sum("riding_minutes").over(cumulative_window))
    )


def service_dates(trips: DataFrame, interval_minutes: int = 1_000) -> DataFrame:
    """Return the dates when a bike's cumulative riding time completes another service interval.

    ``services_due`` counts the intervals completed by the end of that day.
    """
    cumulative_window = Window.partitionBy("bike_id").orderBy("due_date")
    lifetime_minutes = col("lifetime_minutes")
    return (
        rides(filter_not_null(trips, "bike_id"))
        .groupBy("bike_id", col(PARTITION_DATE).alias("due_date"))
        .agg(F.sum("duration_minutes").alias("minutes"))
        .withColumn("lifetime_minutes", F.sum("minutes").over(cumulative_window))
        .withColumn("services_due", floor(lifetime_minutes / interval_minutes))
        .filter(
            col("services_due") * interval_minutes > lifetime_minutes - col("minutes")
        )
        .drop("minutes")
    )


def unused_bikes(trips: DataFrame, today: date, min_days: int = 14) -> DataFrame:
    """Return bikes whose last trip before ``today`` started at least ``min_days`` days earlier.

    The last trip's end station and duration distinguish docked bikes from unreturned ones. Ties on
    start time are broken by longest duration, then highest station id.
    """
    last_trip = F.max(struct("start_time", "duration_minutes", "end_station_id"))
    return (
        filter_not_null(before(trips, today), "bike_id")
        .groupBy("bike_id")
        .agg(
            datediff(lit(today), F.max(PARTITION_DATE)).alias("days_unused"),
            last_trip["start_time"].alias("last_start_time"),
            last_trip["duration_minutes"].alias("last_duration_minutes"),
            last_trip["end_station_id"].alias("last_station_id"),
            count("*").alias("row_count"),
        )
        .filter(col("days_unused") >= min_days)
    )


def pace_by_type(trips: DataFrame) -> DataFrame:
    """Compare each bike type's riding time with that of all types on the same routes, per month.

    Raw averages are biased because riders choose the type based on distance. A ``time_ratio`` of 0.9
    means the type takes 10% less time. Round trips are excluded because they have no fixed distance.
    Routes ridden by only one type in the month are also excluded.
    """
    start_station, end_station = map(col, ROUTE)
    route_window = Window.partitionBy("month_start", *ROUTE)
    total_rides = F.sum("ride_count")
    total_minutes = F.sum("minutes")
    one_way_rides = (
        rides(trips)
        .filter(start_station != end_station)
        .withColumn("bike_type", clean_label("bike_type"))
    )
    return (
        filter_not_null(one_way_rides, "bike_type")
        .groupBy(month_start(PARTITION_DATE), *ROUTE, "bike_type")
        .agg(count("*").alias("ride_count"), F.sum("duration_minutes").alias("minutes"))
        .withColumns(
            {
                "route_rides": total_rides.over(route_window),
                "route_minutes": total_minutes.over(route_window),
            }
        )
        .filter(col("ride_count") < col("route_rides"))
        .withColumn(
            "expected", col("ride_count") * try_divide("route_minutes", "route_rides")
        )
        .groupBy("month_start", "bike_type")
        .agg(
            total_rides.alias("ride_count"),
            (total_minutes / total_rides).alias("average_minutes"),
            (F.sum("expected") / total_rides).alias("expected_minutes"),
            (total_minutes / F.sum("expected")).alias("time_ratio"),
        )
    )
