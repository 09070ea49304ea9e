"""Ranking operators that avoid sorting all rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit


def keep_top_ranked(totals: DataFrame, metric_col: str) -> DataFrame:
    """Keep all rows tied for the highest ``metric_col`` and add a ``ranking`` of 1.

    Nulls rank last, so they are kept only if every value is null. Filtering against the maximum
    needs no repartitioning, so the result stays distributed even if all rows tie.
    """
    max_value = totals.select(F.max(metric_col)).scalar()
    return totals.filter(col(metric_col).eqNullSafe(max_value)).withColumn(
        "ranking", lit(1)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep the top ``limit`` rows per group, numbered from 1 in ``ranking``.

    Spark also applies the limit before the shuffle, so each task emits at most ``limit`` rows per
    group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("ranking", row_number).filter(col("ranking") <= limit)


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], metric_col: str
) -> DataFrame:
    """Rank each group's distinct ``metric_col`` values as 1 plus the number of higher-valued rows.

    Only distinct values are sorted. Counts that sum to n take fewer than sqrt(2n) + 1 such values.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(metric_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranking = coalesce(F.sum("count").over(preceding_window), lit(0)) + 1
    value_counts = df.groupBy(*keys, metric_col).count()
    return value_counts.select(*keys, metric_col, ranking.cast("int").alias("ranking"))
