"""Single-pass estimates of distinct counts, quantiles and frequent routes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
)

from spokelake.functions.clock import month_start
from spokelake.operators.tallies import sum_columns
from spokelake.operators.trips import filter_not_null
from spokelake.schema import PARTITION_DATE, ROUTE

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
HLL_PRECISION = 14
# The maximum rank error of a quantile is the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1_000

# A frequent-items sketch with m slots over n items has a maximum error of this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256


def bikes_per_station(trips: DataFrame) -> DataFrame:
    """Compute the exact ride count and approximate distinct bike count per station and month."""
    bike_estimate = hll_sketch_estimate(hll_sketch_agg("bike_id", HLL_PRECISION))
    return (
        filter_not_null(trips, "start_station_id", "bike_id")
        .groupBy("start_station_id", month_start(PARTITION_DATE))
        .agg(count("*").alias("ride_count"), bike_estimate.alias("bike_estimate"))
    )


def daily_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile trip duration per day."""
    percentiles = (50, 90, 99)
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("duration_minutes", probabilities, QUANTILE_ACCURACY)
    return (
        filter_not_null(trips, "duration_minutes")
        .groupBy(col(PARTITION_DATE).alias("date"))
        .agg(
            count("*").alias("duration_count"),
            *[
                quantiles[i].alias(f"p{percentile}_minutes")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def frequent_routes(trips: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Find the routes with at least ``1 / one_in`` of all trips, without counting every route.

    Each task builds a Misra-Gries sketch, and only the sketches are shuffled. They are merged in
    two stages so that no task receives all of them. The maximum error is one eighth of the
    threshold: every route above the threshold is returned, and none below three quarters of it.
    """
    error_fraction = 1 / (8 * one_in)
    num_slots = 2 ** math.ceil(math.log2(_FREQUENT_ITEMS_ERROR / error_fraction))
    max_items_tracked = lit(num_slots * 3 // 4)
    partial_sketch = call_function(
        "approx_top_k_accumulate", concat_ws(" ", *ROUTE), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("summary"), max_items_tracked
    )
    estimates = call_function(
        "approx_top_k_estimate", col("summary"), max_items_tracked
    )
    total_trips = col("total_trips")

    def parse_station_id(position: int) -> Column:
        return split("item", " ")[position].cast("long").alias(ROUTE[position])

    return (
        filter_not_null(trips, "trip_id", *ROUTE)
        .select(*ROUTE, (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(partial_sketch.alias("summary"), count("*").alias("total_trips"))
        # Group by a constant so that empty input yields no rows instead of an empty sketch.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("summary"), *sum_columns("total_trips"))
        .select(inline(estimates), total_trips)
        .filter(col("count") >= total_trips * (1 / one_in - error_fraction))
        .select(
            parse_station_id(0),
            parse_station_id(1),
            col("count").alias("trip_estimate"),
            total_trips,
        )
    )
