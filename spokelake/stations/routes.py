"""Traffic metrics for directed routes (origin-destination pairs of station ids)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, greatest, least, try_divide, when

from spokelake.operators.ranking import top_per_group
from spokelake.operators.trips import filter_not_null
from spokelake.schema import ROUTE


def traffic_matrix(trips: DataFrame) -> DataFrame:
    """Compute each route's trip count, mean duration, share of origin starts and reverse count.

    The windows run over aggregated routes rather than trips, so a partition holds at most two rows
    per station pair, or one row per destination.
    """
    start_col, end_col = map(col, ROUTE)
    trip_count = col("trip_count")
    origin_total = F.sum(trip_count).over(Window.partitionBy(start_col))
    bidirectional_total = F.sum(trip_count).over(
        Window.partitionBy(least(start_col, end_col), greatest(start_col, end_col))
    )
    return (
        filter_not_null(trips, *ROUTE)
        .groupBy(*ROUTE)
        .agg(
            F.count("trip_id").alias("trip_count"),
            avg("duration_minutes").alias("average_duration"),
        )
        .withColumn("share_of_starts", try_divide(trip_count, origin_total))
        .withColumn(
            "reverse_trip_count",
            when(start_col == end_col, trip_count).otherwise(
                bidirectional_total - trip_count
            ),
        )
    )


def top_destinations(trips: DataFrame, count: int = 3) -> DataFrame:
    """Return each station's most frequent destinations, breaking ties by ascending station id."""
    start_col, end_col = ROUTE
    valid_trips = filter_not_null(trips, "trip_id", *ROUTE)
    route_counts = valid_trips.groupBy(*ROUTE).agg(F.count("*").alias("trip_count"))
    top_routes = top_per_group(
        route_counts, [start_col], [desc("trip_count"), end_col], count
    )
    return top_routes.select(start_col, "ranking", end_col, "trip_count")
