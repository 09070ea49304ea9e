"""Exact percentiles and cumulative distributions of integers, computed from value counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``value_count`` and one named column per percentile.

    Uses the nearest-rank method: percentile p is the smallest value with at least p% of the group's
    non-null values at or below it. Values are counted map-side, so each group reduces to one row
    per distinct value regardless of its row count.
    """
    group_window = Window.partitionBy(*keys)
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .count()
        .withColumns(
            {
                "at_or_below": F.sum("count").over(group_window.orderBy(value_col)),
                "total": F.sum("count").over(group_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        meets_threshold = col("at_or_below") * 100 >= col("total") * percent
        return F.min(when(meets_threshold, col(value_col)))

    return histogram.groupBy(*keys).agg(
        F.sum("count").alias("value_count"),
        *[percentile(percent).alias(name) for name, percent in percentiles.items()],
    )


def cumulative_share(count_col: str, key_col: str, order_col: str) -> Column:
    """Return the fraction of each key's total ``count_col`` in the current or a lower bin."""
    key_window = Window.partitionBy(key_col)
    return F.sum(count_col).over(key_window.orderBy(order_col)) / F.sum(count_col).over(
        key_window
    )
