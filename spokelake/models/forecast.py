"""Week-ahead forecast of daily trip starts per station."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    datediff,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from spokelake.operators.trips import before, filter_not_null
from spokelake.schema import PARTITION_DATE

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.7
# Pseudo-count of starts added to every day of the week to smooth a station's weekly seasonality.
PRIOR_STARTS = 5


def forecast_week(trips: DataFrame, start_date: date) -> DataFrame:
    """Forecast the seven days from ``start_date`` for every station with earlier trip starts.

    The forecast is the station's weekly level times its day-of-week share. The level is an
    exponentially weighted mean over the days since the station opened. Starts on or after
    ``start_date`` only contribute to ``actual_starts``, which is included for evaluation.
    """
    return _compute_forecasts(trips, [start_date]).drop(
        "first_day", "starts_a_week_before"
    )


def coming_week(trips: DataFrame, today: date) -> DataFrame:
    """Run `forecast_week` for the upcoming week, which has no actual starts yet."""
    return forecast_week(trips, today).drop("actual_starts")


def backtest(trips: DataFrame, today: date, weeks: int = 12) -> DataFrame:
    """Forecast and evaluate each of the ``weeks`` before ``today``, using only earlier data.

    Each week's ``mean_error`` is reported with that of a seasonal naive baseline, which repeats the
    previous week. A positive ``bias`` means the forecast was too high. All weeks are computed in
    one pass over the trips.
    """
    if weeks < 1:
        raise ValueError("a backtest needs at least one week")
    actual = col("actual_starts")
    predicted = col("predicted_starts")
    return (
        _compute_forecasts(
            trips, [today - timedelta(weeks=offset + 1) for offset in range(weeks)]
        )
        .groupBy("first_day")
        .agg(
            F.count("*").alias("station_days"),
            avg(F.abs(predicted - actual)).alias("mean_error"),
            avg(F.abs(col("starts_a_week_before") - actual)).alias("mean_repeat_error"),
            avg(predicted - actual).alias("bias"),
        )
    )


def _compute_forecasts(trips: DataFrame, start_dates: Sequence[date]) -> DataFrame:
    """Forecast one week per station and start date. ``age`` is in days before the start date."""
    count, age = col("count"), col("age")
    is_past = age > 0

    def count_starts(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    def tail_weight(days: Column) -> Column:
        return F.pow(WEEKLY_DECAY, days / 7)

    # The weights of days 1 to n before the forecast sum to 1 - tail_weight(n).
    weighted_sum = F.sum(
        when(is_past, count * (tail_weight(age - 1) - tail_weight(age)))
    )
    weekly_level = 7 * weighted_sum / (1 - tail_weight(F.max(when(is_past, age))))

    def forecast_day(days_ahead: int) -> Column:
        weekday_starts = count_starts(is_past & (pmod(-age, 7) == days_ahead))
        weekday_share = (weekday_starts + PRIOR_STARTS) / (
            count_starts(is_past) + 7 * PRIOR_STARTS
        )
        return struct(
            date_add("first_day", days_ahead).alias("date"),
            count_starts(age == -days_ahead).alias("actual_starts"),
            (weekly_level * weekday_share).alias("predicted_starts"),
            count_starts(age == 7 - days_ahead).alias("starts_a_week_before"),
        )

    return (
        filter_not_null(
            before(trips, max(start_dates) + timedelta(7)), "start_station_id"
        )
        .groupBy("start_station_id", PARTITION_DATE)
        .count()
        .withColumn("first_day", explode(lit(list(start_dates))))
        .withColumn("age", datediff("first_day", PARTITION_DATE))
        .groupBy("start_station_id", "first_day")
        .agg(
            F.max(is_past).alias("has_past"),
            array(*map(forecast_day, range(7))).alias("week"),
        )
        .filter("has_past")
        .select("start_station_id", "first_day", inline("week"))
    )
