"""Plausibility checks for overlapping trips per bike and duration outliers per route."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    try_add,
    try_multiply,
    try_subtract,
    unix_micros,
)

from spokelake.functions.clock import add_minutes
from spokelake.operators.lookups import materialize_lookup
from spokelake.operators.quantiles import exact_percentiles
from spokelake.operators.sequences import filter_with_running_max, process_in_time_order
from spokelake.operators.trips import rides, filter_not_null
from spokelake.schema import ROUTE

# Duration recorded when a bike is written off (30 days).
WRITE_OFF_MINUTES = 43_200


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Find trips that start before ``busy_until``, the latest end of the bike's earlier trips.

    Rows are deduplicated by bike, start time and duration. Trips with the same start time are not
    treated as overlapping each other.
    """

    def deduplicate(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
        return df.select(*group_columns, "duration_minutes").distinct()

    def find_overlaps(df: DataFrame, block: Column | None) -> DataFrame:
        return filter_with_running_max(
            df,
            keys=["bike_id"],
            order=unix_micros("start_time"),
            block=block,
            value=add_minutes("start_time", col("duration_minutes")),
            condition=col("start_time") < col("earlier_maximum"),
        ).withColumnRenamed("earlier_maximum", "busy_until")

    valid_trips = rides(filter_not_null(trips, "bike_id"), WRITE_OFF_MINUTES)
    return process_in_time_order(
        valid_trips, ["bike_id"], "start_time", deduplicate, find_overlaps
    )


def duration_outliers(
    trips: DataFrame, min_rows: int = 10, spreads: int = 3
) -> DataFrame:
    """Return trips whose duration exceeds their route's upper fence, ``Q3 + spreads * IQR``.

    Routes with fewer than ``min_rows`` non-null durations are skipped.
    """
    valid_trips = filter_not_null(trips, *ROUTE, "duration_minutes")
    quartiles = exact_percentiles(
        valid_trips, ROUTE, "duration_minutes", {"q1": 25, "q3": 75}
    )
    # A fence that overflows bigint becomes null, so no trips on that route are flagged.
    upper_fence = try_add("q3", try_multiply(try_subtract("q3", "q1"), lit(spreads)))
    route_fences = quartiles.filter(col("value_count") >= min_rows).select(
        *ROUTE, upper_fence.alias("upper_fence")
    )
    return (
        valid_trips.join(materialize_lookup(route_fences), list(ROUTE))
        .filter(col("duration_minutes") > col("upper_fence"))
        .select("trip_id", "start_time", *ROUTE, "duration_minutes", "upper_fence")
    )
