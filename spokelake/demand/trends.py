"""Trip volume by day, hour of the week, rider type and bike type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    date_add,
    explode,
    lag,
    lit,
    trunc,
    try_divide,
    when,
)

from spokelake.days import DayRange
from spokelake.functions.clock import iso_weekday, month_start
from spokelake.functions.text import clean_label
from spokelake.operators.calendar import calendar_days, calendar_hours
from spokelake.operators.tallies import (
    mean_minutes,
    subtotals,
    sum_columns,
    with_trip_measures,
)
from spokelake.operators.trips import filter_date_range
from spokelake.schema import PARTITION_DATE, PARTITION_HOUR


def daily_trend(trips: DataFrame, days: DayRange) -> DataFrame:
    """Return each day's trip count, 7-day moving average, weekly change and month-to-date total.

    The window is partitioned by month, and each partition includes a 7-day lookback.
    """
    trip_counts = with_trip_measures(filter_date_range(trips, days)).select(
        col(PARTITION_DATE).alias("date"), "trip_count"
    )
    date_spine = calendar_days(trips.sparkSession, days).withColumn(
        "trip_count", lit(0)
    )
    daily_counts = (
        trip_counts.unionByName(date_spine)
        .groupBy("date")
        .agg(*sum_columns("trip_count"))
    )

    current_month = trunc("date", "month")
    next_week_month = trunc(date_add("date", 7), "month")
    is_current_month = col("month") == current_month
    trip_count = col("trip_count")
    month_window = Window.partitionBy("month").orderBy("date")
    return (
        daily_counts.withColumn(
            "month", explode(array_distinct(array(current_month, next_week_month)))
        )
        .withColumns(
            {
                "moving_average": avg(trip_count).over(month_window.rowsBetween(-6, 0)),
                "weekly_change": trip_count - lag(trip_count, 7).over(month_window),
                "month_to_date": F.sum(when(is_current_month, trip_count)).over(
                    month_window
                ),
            }
        )
        .filter(is_current_month)
        .drop("month")
    )


def week_profile(trips: DataFrame, days: DayRange) -> DataFrame:
    """Return the average trip count per hour of the week; hours without trips count as zero."""
    trip_counts = with_trip_measures(filter_date_range(trips, days)).select(
        iso_weekday(PARTITION_DATE).alias("weekday"),
        col(PARTITION_HOUR).alias("hour_of_the_day"),
        "trip_count",
        lit(0).alias("day_count"),
    )
    hour_spine = calendar_hours(trips.sparkSession, days).select(
        iso_weekday("date").alias("weekday"),
        col("hour").alias("hour_of_the_day"),
        lit(0).alias("trip_count"),
        lit(1).alias("day_count"),
    )
    return (
        trip_counts.unionByName(hour_spine)
        .groupBy("weekday", "hour_of_the_day")
        .agg(*sum_columns("trip_count", "day_count"))
        .withColumn("average_trip_count", col("trip_count") / col("day_count"))
    )


def rider_mix(trips: DataFrame) -> DataFrame:
    """Aggregate trips by month, rider type and bike type, with subtotals and a monthly total.

    Missing types become ``unknown``; null marks a rolled-up dimension. Trips are pre-aggregated so
    that label normalisation and grouping sets do not run per trip.
    """
    month_col = "month_start"
    rider_col = "subscriber_type"
    bike_col = "bike_type"
    by_raw_label = with_trip_measures(trips).groupBy(
        month_start(PARTITION_DATE), rider_col, bike_col
    )
    normalised = by_raw_label.agg(*subtotals()).withColumns(
        {
            name: coalesce(clean_label(name), lit("unknown"))
            for name in (rider_col, bike_col)
        }
    )
    grouping_sets = [
        (month_col, rider_col, bike_col),
        (month_col, rider_col),
        (month_col, bike_col),
        (month_col,),
    ]
    month_total = F.max("trip_count").over(Window.partitionBy(month_col))
    return (
        normalised.groupingSets(grouping_sets, month_col, rider_col, bike_col)
        .agg(*sum_columns("trip_count"), mean_minutes().alias("average_duration"))
        .withColumn("share_of_month", try_divide("trip_count", month_total))
    )
