"""Transformations from raw source rows to published trips, and common trip filters.

*Raw* rows have string ids. *Published* trips have a start time, 64-bit ids and the two partition
keys. Analyses take published trips, whether from `to_published`, a dataset or its table.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spokelake.days import DAY_OFFSET, DayRange, parse_day
from spokelake.functions.clock import (
    is_within_days,
    midnight,
    add_minutes,
    utc_date,
    utc_hour,
)
from spokelake.functions.ids import id_type, parse_id
from spokelake.schema import (
    PARTITION_DATE,
    PARTITION_HOUR,
    TEXT_ID_COLUMNS,
    TRIP_COLUMNS,
)

MAX_RIDE_MINUTES = 1_440


def require_trip_columns(raw_df: DataFrame) -> None:
    """Raise ``ValueError`` if the source is missing any of the ten trip columns."""
    source_columns = set(raw_df.columns)
    missing = [name for name in TRIP_COLUMNS if name not in source_columns]
    if missing:
        raise ValueError(f"the source lacks the columns {', '.join(missing)}")


def cast_ids(
    raw_df: DataFrame, id_bits: int = 32, columns: Sequence[str] = TEXT_ID_COLUMNS
) -> DataFrame:
    """Cast string ids to ``bigint``, setting those that are malformed or exceed ``id_bits`` to null.

    No rows are dropped. With ANSI mode off, Spark's cast matches `parse_id` and is much faster.
    """
    dtypes = dict(raw_df.dtypes)
    is_ansi = raw_df.sparkSession.conf.get("spark.sql.ansi.enabled").lower() == "true"

    def cast_id(name: str) -> Column:
        value, target_type = col(name), id_type(id_bits)
        if dtypes[name] != "string":
            return value.try_cast(target_type)
        return parse_id(value, id_bits) if is_ansi else value.cast(target_type)

    return raw_df.withColumns({name: cast_id(name).cast("long") for name in columns})


def with_partition_keys(
    trips: DataFrame,
    date_column: str = PARTITION_DATE,
    hour_column: str = PARTITION_HOUR,
) -> DataFrame:
    """Add partition columns for the UTC date and hour of ``start_time``."""
    return trips.withColumns(
        {date_column: utc_date("start_time"), hour_column: utc_hour("start_time")}
    )


def to_published(raw_df: DataFrame, id_bits: int = 32) -> DataFrame:
    """Convert raw rows to published trips, dropping rows with no start time to partition by."""
    valid_df = raw_df.filter(col("start_time").isNotNull())
    return with_partition_keys(cast_ids(valid_df, id_bits))


def filter_by_start_date(raw_df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter to rows that start on the given UTC days. The predicate is pushed down."""
    return raw_df.filter(is_within_days("start_time", days))


def filter_for_run_date(
    raw_df: DataFrame, run_date: str | date, day_offset: int = DAY_OFFSET
) -> DataFrame:
    """Filter to the rows to load for the given run date."""
    return filter_by_start_date(raw_df, [parse_day(run_date) + timedelta(day_offset)])


def filter_date_range(trips: DataFrame, days: DayRange) -> DataFrame:
    """Filter published trips to a date range, pruning dataset partitions or source row groups."""
    return filter_by_start_date(trips, days).filter(
        col(PARTITION_DATE).between(days.first, days.last)
    )


def before(trips: DataFrame, day: date) -> DataFrame:
    """Filter to published trips starting before ``day``, pruning like `filter_date_range`."""
    return trips.filter(
        (col("start_time") < midnight(day)) & (col(PARTITION_DATE) < day)
    )


def since(trips: DataFrame, day: date) -> DataFrame:
    """Filter to published trips starting on or after ``day``, pruning like `filter_date_range`."""
    return trips.filter(
        (col("start_time") >= midnight(day)) & (col(PARTITION_DATE) >= day)
    )


def rides(trips: DataFrame, max_minutes: int = MAX_RIDE_MINUTES) -> DataFrame:
    """Filter to trips lasting from 1 to ``max_minutes`` minutes and add ``end_time``."""
    duration = col("duration_minutes")
    return trips.filter(duration.between(1, max_minutes)).withColumn(
        "end_time", add_minutes("start_time", duration)
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this is pushed down."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
