"""Trip duration and concurrency metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from spokelake.functions.clock import (
    DAY_SECONDS,
    HOUR_MICROS,
    HOUR_SECONDS,
    MINUTE_MICROS,
    epoch_period,
    period_start,
)
from spokelake.operators.lookups import materialize_lookup
from spokelake.operators.quantiles import cumulative_share
from spokelake.operators.sequences import compute_balance_extremes, time_block
from spokelake.operators.trips import rides, filter_not_null


def duration_bins(trips: DataFrame, width: int = 5, last_bin: int = 120) -> DataFrame:
    """Count round trips and one-way trips in duration bins of ``width`` minutes.

    Negative durations share one bin below zero, and the last bin is open-ended.
    """
    start = col("start_station_id")
    end = col("end_station_id")
    kind = (
        when(start == end, "round_trip")
        .when(start != end, "one_way")
        .otherwise("unknown")
    )
    minutes = least(greatest("duration_minutes", lit(-1)), lit(last_bin)).cast("int")
    return (
        filter_not_null(trips, "duration_minutes")
        .groupBy(
            kind.alias("trip_kind"), (minutes - pmod(minutes, width)).alias("bin_start")
        )
        .agg(count("*").alias("row_count"))
        .withColumn(
            "cumulative_share", cumulative_share("row_count", "trip_kind", "bin_start")
        )
    )


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent rides and the time it is first reached.

    Per-minute aggregates narrow each day's peak to a few candidate minutes. Only the events in
    those minutes are shuffled and sorted.
    """
    events = _build_ride_events(trips).withColumn("minute", time_block("instant"))
    candidates = events.join(
        materialize_lookup(_find_candidate_peak_minutes(events)), ["day", "minute"]
    )
    concurrent_rides = col("under_way_before") + col("highest")
    return (
        compute_balance_extremes(
            candidates, ["day", "minute", "under_way_before"], block=None
        )
        .groupBy(date_from_unix_date(col("day").cast("int")).alias("date"))
        .agg(
            F.max(concurrent_rides).alias("peak_count"),
            min_by("highest_at", struct(-concurrent_rides, "highest_at")).alias(
                "peak_time"
            ),
        )
    )


def minutes_per_hour(trips: DataFrame) -> DataFrame:
    """Allocate each ride's duration to the hours it spans and count active rides per hour."""
    hour_start = col("hour") * HOUR_MICROS
    overlap_end = least(unix_micros("end_time"), hour_start + HOUR_MICROS)
    overlap_micros = overlap_end - greatest(unix_micros("start_time"), hour_start)
    return (
        rides(trips)
        .withColumn("hour", _explode_ride_periods(HOUR_SECONDS))
        .groupBy(timestamp_micros(hour_start).alias("hour_start"))
        .agg(
            count("*").alias("active_trips"),
            # Sum as double: the microseconds of a few billion rides would overflow a bigint.
            (F.sum(overlap_micros.cast("double")) / MINUTE_MICROS).alias(
                "riding_minutes"
            ),
        )
    )


def _build_ride_events(trips: DataFrame) -> DataFrame:
    """Emit a start event (``change`` = +1) and an end event (-1) per ride and ``day``.

    Rides are split at midnight, so each day's count starts from zero and days are independent.
    """
    midnight = period_start(col("day"), DAY_SECONDS)
    next_midnight = period_start(col("day") + 1, DAY_SECONDS)
    boundary_events = stack(
        lit(2),
        *(greatest("start_time", midnight), lit(1)),
        *(least("end_time", next_midnight), lit(-1)),
    )
    rides_by_day = rides(trips).withColumn("day", _explode_ride_periods(DAY_SECONDS))
    return rides_by_day.select("day", boundary_events.alias("instant", "change"))


def _find_candidate_peak_minutes(events: DataFrame) -> DataFrame:
    """Return each day's candidate peak minutes with their opening count, ``under_way_before``.

    A minute is pruned if its upper bound (assuming all starts precede all ends) is below the
    closing count of another minute on the same day.
    """
    day_window = Window.partitionBy("day")
    return (
        events.groupBy("day", "minute")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
        .withColumn("closing", F.sum("change").over(day_window.orderBy("minute")))
        .withColumn("under_way_before", col("closing") - col("change"))
        .withColumn("highest_closing", F.max("closing").over(day_window))
        .filter(col("under_way_before") + col("starts") >= col("highest_closing"))
        .select("day", "minute", "under_way_before")
    )


def _explode_ride_periods(seconds: int) -> Column:
    """Explode a ride into one row per period it overlaps, treating ``end_time`` as exclusive."""
    inclusive_end = timestamp_micros(unix_micros("end_time") - 1)
    first = epoch_period("start_time", seconds)
    last = epoch_period(inclusive_end, seconds)
    return explode(sequence(first, last))
