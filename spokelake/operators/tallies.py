"""Additive trip measures.

The four measures below are additive, so a report gives the same result from trip-level rows as
from any pre-aggregated table that retains the report's grouping keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_sum


def with_trip_measures(trips: DataFrame) -> DataFrame:
    """Add the measure columns to each row. Only rows with a non-null trip id count as trips."""
    return trips.withColumns(
        {
            "row_count": lit(1).cast("long"),
            "trip_count": col("trip_id").isNotNull().cast("long"),
            "duration_count": col("duration_minutes").isNotNull().cast("long"),
            "total_minutes": col("duration_minutes"),
        }
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def subtotals() -> list[Column]:
    """Return aggregate expressions that roll up the measures needed for counts and means."""
    return [
        *sum_columns("trip_count", "duration_count"),
        _minutes().alias("total_minutes"),
    ]


def mean_minutes() -> Column:
    """Aggregate the measures into the mean of the non-null durations, or null if there are none."""
    return try_divide(_minutes(), F.sum("duration_count"))


def compute_control_totals(trips: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count, trip count and total minutes per group, for reconciling a load."""
    return (
        with_trip_measures(trips)
        .groupBy(*keys)
        .agg(*sum_columns("row_count", "trip_count", "total_minutes"))
    )


def _minutes() -> Column:
    """Sum minutes exactly so that equal means compare equal; fall back to double on overflow."""
    return coalesce(
        try_sum("total_minutes"), F.sum(col("total_minutes").cast("double"))
    )
