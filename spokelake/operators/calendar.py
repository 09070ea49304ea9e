"""Partition date helpers and date spines for filling gaps in time series."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from spokelake.days import DayRange
from spokelake.functions.clock import epoch_day
from spokelake.schema import PARTITION_DATE


def calendar_days(spark: SparkSession, days: DayRange) -> DataFrame:
    """Return one row with a ``date`` for each day in the range."""
    epoch_days = spark.range(
        epoch_day(days.first), epoch_day(days.last) + 1, numPartitions=1
    )
    return epoch_days.select(date_from_unix_date(col("id").cast("int")).alias("date"))


def calendar_hours(spark: SparkSession, days: DayRange) -> DataFrame:
    """Return one row with a ``date`` and an ``hour`` for each hour in the range."""
    hours = explode(sequence(lit(0), lit(23)))
    return calendar_days(spark, days).withColumn("hour", hours)


def build_partition_dates(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Return one row with a ``partition_date`` for each of the given days."""
    epoch_days = expr(f"array({', '.join(str(epoch_day(day)) for day in days)})").cast(
        "array<int>"
    )
    exploded = spark.range(1, numPartitions=1).select(
        explode(epoch_days).alias("number")
    )
    return exploded.select(date_from_unix_date("number").alias(PARTITION_DATE))


def lookup_by_partition_date(values_by_date: Mapping[date, int]) -> Column:
    """Look up each row's ``partition_date`` in the mapping, returning null if it is absent."""
    entries = ", ".join(
        f"{epoch_day(day)}, {value}L" for day, value in values_by_date.items()
    )
    return expr(
        f"CAST(map({entries}) AS map<int, bigint>)[unix_date({PARTITION_DATE})]"
    )


def collect_distinct_dates(df: DataFrame, column: str = PARTITION_DATE) -> list[date]:
    """Collect sorted distinct non-null dates. Size is bounded by the date range, not row count."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def count_with_prior_weeks(
    df: DataFrame, keys: Sequence[str], lookback_weeks: int
) -> DataFrame:
    """Count rows per key on each ``date`` and on the same weekday of the prior ``lookback_weeks``.

    These are returned as ``count`` and ``earlier_count``. Each daily count is exploded onto the
    later dates whose lookback includes it, so those dates appear even if the key has no rows then.
    """
    count = col("count")
    is_same_day = col("days_ahead") == 0
    return (
        df.groupBy(*keys, PARTITION_DATE)
        .count()
        .withColumn(
            "days_ahead", explode(lit([7 * week for week in range(lookback_weeks + 1)]))
        )
        .groupBy(*keys, date_add(PARTITION_DATE, "days_ahead").alias("date"))
        .agg(
            F.sum(when(is_same_day, count).otherwise(0)).alias("count"),
            F.sum(when(is_same_day, 0).otherwise(count)).alias("earlier_count"),
        )
    )
