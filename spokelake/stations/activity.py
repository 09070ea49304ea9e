"""Usage metrics per start station.

All window functions here run over daily or hourly aggregates, so high-volume stations do not skew
the window partitions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    when,
)

from spokelake.days import DayRange
from spokelake.functions.clock import is_weekend, month_start
from spokelake.operators.calendar import count_with_prior_weeks
from spokelake.operators.quantiles import exact_percentiles
from spokelake.operators.ranking import rank_distinct_values
from spokelake.operators.trips import filter_not_null, filter_date_range
from spokelake.schema import PARTITION_DATE, PARTITION_HOUR
from spokelake.sources.scratch import materialize

_STATION = "start_station_id"


def monthly_ranking(trips: DataFrame, places: int = 5) -> DataFrame:
    """Rank each month's busiest stations, including ties, and add their previous month's rank."""
    counts = materialize(
        filter_not_null(trips, _STATION)
        .groupBy(month_start(PARTITION_DATE), _STATION)
        .agg(count("trip_id").alias("trip_count"))
    )
    ranks = rank_distinct_values(counts, ["month_start"], "trip_count")
    month_count_keys = ["month_start", "trip_count"]
    month_station_keys = ["month_start", _STATION]

    top_stations = counts.join(ranks.filter(col("ranking") <= places), month_count_keys)
    previous_month_stations = top_stations.select(
        add_months("month_start", -1).alias("month_start"), _STATION
    )
    previous_ranks = (
        counts.join(previous_month_stations, month_station_keys, "left_semi")
        .join(ranks, month_count_keys)
        .select(
            add_months("month_start", 1).alias("month_start"),
            _STATION,
            col("ranking").alias("previous_ranking"),
        )
    )
    return top_stations.join(previous_ranks, month_station_keys, "left").select(
        *month_station_keys, "trip_count", "ranking", "previous_ranking"
    )


def peak_hours(trips: DataFrame) -> DataFrame:
    """Return each station's peak hour on weekdays and on weekends, including ties."""
    day_type = (
        when(is_weekend(PARTITION_DATE), "weekend")
        .otherwise("weekday")
        .alias("day_type")
    )
    day_type_window = Window.partitionBy(_STATION, "day_type")
    trip_count = col("trip_count")
    return (
        filter_not_null(trips, _STATION, "trip_id")
        .groupBy(_STATION, day_type, col(PARTITION_HOUR).alias("hour_of_the_day"))
        .agg(count("*").alias("trip_count"))
        .withColumns(
            {
                "peak_share": trip_count / F.sum(trip_count).over(day_type_window),
                "peak": F.max(trip_count).over(day_type_window),
            }
        )
        .filter(trip_count == col("peak"))
        .drop("peak")
    )


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of each station's trip durations."""
    percents = {"p50_minutes": 50, "p90_minutes": 90, "p99_minutes": 99}
    percentiles = exact_percentiles(trips, [_STATION], "duration_minutes", percents)
    return percentiles.withColumnRenamed("value_count", "duration_count")


def demand_anomalies(
    trips: DataFrame, history: DayRange, weeks: int = 4, deviations: float = 3.0
) -> DataFrame:
    """Flag days on which a station's start count is an outlier against its mean for that weekday.

    The mean covers the preceding ``weeks``, so the first weeks of the history are excluded. Counts
    are modelled as Poisson, with 1 added to the variance to limit false positives at low-volume
    stations. Days with zero starts can also be flagged.
    """
    starts = filter_not_null(filter_date_range(trips, history), _STATION)
    residual = col("start_count") - col("expected_count")
    return (
        count_with_prior_weeks(starts, [_STATION], weeks)
        .filter(
            col("date").between(history.first + timedelta(weeks=weeks), history.last)
        )
        .select(
            _STATION,
            "date",
            col("count").alias("start_count"),
            (col("earlier_count") / weeks).alias("expected_count"),
        )
        .filter(residual * residual > deviations**2 * (col("expected_count") + 1))
        .withColumn("direction", when(residual > 0, "high").otherwise("low"))
    )


def idle_spells(trips: DataFrame, history: DayRange, min_days: int = 7) -> DataFrame:
    """Find periods of at least ``min_days`` consecutive days in which a station had no starts.

    Covers the range from each station's first active day to the end of ``history``.
    """
    active_days = (
        filter_not_null(filter_date_range(trips, history), _STATION)
        .select(col(_STATION).alias("station_id"), PARTITION_DATE)
        .distinct()
    )
    station_window = Window.partitionBy("station_id").orderBy(PARTITION_DATE)
    day_before_next_start = date_sub(lead(PARTITION_DATE).over(station_window), 1)
    return (
        active_days.select(
            "station_id",
            date_add(PARTITION_DATE, 1).alias("first_idle_date"),
            coalesce(day_before_next_start, lit(history.last)).alias("last_idle_date"),
        )
        .withColumn("idle_days", datediff("last_idle_date", "first_idle_date") + 1)
        .withColumn("still_idle", col("last_idle_date") == history.last)
        .filter(col("idle_days") >= min_days)
    )
