"""Bike movements inferred from each bike's sequence of trips.

A placeholder id can cover a large part of the fleet and cause skew, so bikes with very many trips
are processed separately in time buckets.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    stack,
    struct,
    when,
)

from spokelake.days import DayRange
from spokelake.functions.clock import (
    MINUTE_MICROS,
    SECOND_MICROS,
    micros_between,
    add_minutes,
    utc_date,
)
from spokelake.operators.quantiles import exact_percentiles
from spokelake.operators.sequences import (
    Aggregator,
    process_in_time_order,
    filter_with_previous_row,
)
from spokelake.operators.trips import rides, filter_not_null
from spokelake.schema import PARTITION_DATE, ROUTE

# The source system writes off an unreturned bike and closes its trip after 30 days.
WRITE_OFF_MINUTES = 43_200


def relocations(trips: DataFrame) -> DataFrame:
    """Count relocations per station pair: a bike ends at one station and next starts at the other.

    Trips are deduplicated by bike and start time, keeping the minimum station ids.
    """
    moves = _filter_by_previous_trip(
        filter_not_null(trips, "bike_id"),
        _get_min_station_ids,
        ["end_station_id"],
        ~_starts_at_previous_end_station(),
        per_bike=_count_moves,
    )
    return moves.groupBy("from_station_id", "to_station_id").agg(
        F.sum("move_count").alias("move_count"), count("*").alias("bike_count")
    )


def ride_chains(trips: DataFrame, longest_pause_seconds: int = 300) -> DataFrame:
    """Sessionise each bike's rides into chains linked by short pauses at the same station.

    Only rides that continue a previous ride enter the window. Rides last at least a minute, so each
    bike contributes at most one row per minute.
    """
    continuations = _filter_by_previous_trip(
        rides(filter_not_null(trips, "bike_id", *ROUTE)),
        _get_shortest_ride,
        ["start_time", "end_time", "duration_minutes", *ROUTE],
        _starts_at_previous_end_station()
        & _idle_micros().between(0, longest_pause_seconds * SECOND_MICROS),
    )
    bike_window = Window.partitionBy("bike_id").orderBy("start_time")
    extends_chain = col("previous.start_time") == lag("start_time").over(bike_window)

    def get_first_leg_value(name: str) -> Column:
        return min_by(f"previous.{name}", "start_time")

    return (
        continuations.withColumn("opens_chain", when(extends_chain, 0).otherwise(1))
        .withColumn("chain", F.sum("opens_chain").over(bike_window))
        .groupBy("bike_id", "chain")
        .agg(
            get_first_leg_value("start_time").alias("chain_start"),
            F.max("end_time").alias("chain_end"),
            get_first_leg_value("start_station_id").alias("first_station_id"),
            max_by("end_station_id", "start_time").alias("last_station_id"),
            (count("*") + 1).alias("leg_count"),
            (F.sum("duration_minutes") + get_first_leg_value("duration_minutes")).alias(
                "riding_minutes"
            ),
        )
        .drop("chain")
    )


def dwell_times(trips: DataFrame) -> DataFrame:
    """Return the median and 90th percentile dwell time per station, in whole minutes.

    Dwell time runs from the end of a ride to the start of the bike's next ride, if that is at the
    same station. Long dwell times show where surplus bikes could be removed.
    """
    stays = _filter_by_previous_trip(
        rides(filter_not_null(trips, "bike_id", *ROUTE)),
        _get_shortest_ride,
        ["end_time", "end_station_id"],
        _starts_at_previous_end_station() & (_idle_micros() >= 0),
    ).select(
        col("start_station_id").alias("station_id"),
        floor(_idle_micros() / MINUTE_MICROS).alias("minutes"),
    )
    percentile_levels = {"p50_minutes": 50, "p90_minutes": 90}
    percentiles = exact_percentiles(stays, ["station_id"], "minutes", percentile_levels)
    return percentiles.withColumnRenamed("value_count", "stay_count")


def midnight_stock(trips: DataFrame, days: DayRange, long_days: int = 14) -> DataFrame:
    """Estimate end-of-day inventory per station from each bike's latest trip.

    A bike counts at a station until its next trip starts, with no time limit. ``idle_count`` counts
    bikes that arrived before that day. ``long_standing_count`` counts those that arrived at least
    ``long_days`` days earlier and may actually have been removed. Inventory is a running sum of
    deltas per station and day, so the cost does not depend on the length of a stay.
    """
    min_days_by_metric = {
        "bike_count": 0,
        "idle_count": 1,
        "long_standing_count": long_days,
    }
    range_end_exclusive = date_add(lit(days.last), 1)
    end_date = least("left_on", range_end_exclusive)
    delta_exprs = []
    for name, min_days in min_days_by_metric.items():
        start_date = least(
            greatest(date_add("arrived_on", min_days), lit(days.first)), end_date
        )
        delta_exprs += [lit(name), start_date, lit(1), lit(name), end_date, lit(-1)]
    stacked_deltas = stack(lit(2 * len(min_days_by_metric)), *delta_exprs).alias(
        "counter", "since", "change"
    )
    station_window = Window.partitionBy("station_id").orderBy("since")
    return (
        _get_station_stays(trips)
        .select("station_id", stacked_deltas)
        .groupBy("station_id", "since")
        .agg(
            *(
                expr(f"sum(if(counter = '{name}', change, 0))").alias(name)
                for name in min_days_by_metric
            )
        )
        .withColumns(
            {name: F.sum(name).over(station_window) for name in min_days_by_metric}
        )
        .withColumn("until", date_sub(lead("since").over(station_window), 1))
        .filter(col("bike_count") > 0)
        .select(
            "station_id",
            explode(sequence("since", "until")).alias("date"),
            *min_days_by_metric,
        )
    )


def _get_station_stays(trips: DataFrame) -> DataFrame:
    """Return the end station, ``arrived_on`` and ``left_on`` for each bike's last trip per day.

    Ties on start time are broken by longest duration, then highest station id. A null or
    non-positive duration is treated as zero. Trips that end in a write-off are excluded.
    """
    last_trip = F.max(struct("start_time", "duration_minutes", "end_station_id"))
    duration_minutes = greatest("trip.duration_minutes", lit(0))
    arrival_time = when(
        duration_minutes < WRITE_OFF_MINUTES,
        add_minutes("trip.start_time", duration_minutes),
    )
    bike_window = Window.partitionBy("bike_id").orderBy(PARTITION_DATE)
    stays = (
        filter_not_null(trips, "bike_id")
        .groupBy("bike_id", PARTITION_DATE)
        .agg(last_trip.alias("trip"))
        .select(
            col("trip.end_station_id").alias("station_id"),
            utc_date(arrival_time).alias("arrived_on"),
            lead(PARTITION_DATE).over(bike_window).alias("left_on"),
        )
    )
    return filter_not_null(stays, "station_id", "arrived_on")


def _filter_by_previous_trip(
    trips: DataFrame,
    deduplicate: Aggregator,
    lag_columns: Sequence[str],
    condition: Column,
    per_bike: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Filter trips by a condition on the current trip and the same bike's ``previous`` trip.

    ``per_bike`` can aggregate the matches while a non-skewed bike's rows are still in one partition.
    """

    def filter_trips(df: DataFrame, time_bucket: Column | None) -> DataFrame:
        matched = filter_with_previous_row(
            df, ["bike_id"], "start_time", time_bucket, lag_columns, condition
        )
        return per_bike(matched)

    return process_in_time_order(
        trips, ["bike_id"], "start_time", deduplicate, filter_trips
    )


def _count_moves(moves: DataFrame) -> DataFrame:
    return moves.groupBy(
        "bike_id",
        col("previous.end_station_id").alias("from_station_id"),
        col("start_station_id").alias("to_station_id"),
    ).agg(count("*").alias("move_count"))


def _get_min_station_ids(trips: DataFrame, groups: Sequence[str]) -> DataFrame:
    return trips.groupBy(*groups).agg(*[F.min(name).alias(name) for name in ROUTE])


def _get_shortest_ride(trips: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Keep the shortest of rides with the same start time, breaking ties by lowest station ids."""
    shortest_rides = (
        trips.groupBy(*groups)
        .agg(F.min(struct("duration_minutes", *ROUTE)).alias("ride"))
        .select(*groups, "ride.*")
    )
    return shortest_rides.withColumn(
        "end_time", add_minutes("start_time", col("duration_minutes"))
    )


def _starts_at_previous_end_station() -> Column:
    return col("previous.end_station_id") == col("start_station_id")


def _idle_micros() -> Column:
    return micros_between("previous.end_time", "start_time")
