"""Persisted daily sketches for estimating distinct routes per period without scanning trips."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    stack,
    trunc,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DateType, LongType, StructField, StructType

from spokelake.functions.clock import month_start
from spokelake.functions.keys import is_in_keys
from spokelake.operators.tallies import sum_columns
from spokelake.operators.trips import filter_by_start_date, filter_not_null
from spokelake.schema import PARTITION_DATE, ROUTE
from spokelake.sketches.estimates import HLL_PRECISION
from spokelake.sources.partitioned import PartitionedDataset

_SCHEMA = StructType(
    [
        StructField(PARTITION_DATE, DateType()),
        StructField("ride_count", LongType()),
        StructField("routes", BinaryType()),
        StructField("month_start", DateType()),
    ]
)


class RouteSketches:
    """Daily HyperLogLog sketches of routes, partitioned by month because they are small."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._dataset = PartitionedDataset(spark, root, _SCHEMA, ["month_start"])

    def refresh(self, trips: DataFrame, days: Iterable[date] | None = None) -> None:
        """Recompute the sketches for the given days (default: all) from published trips.

        An interrupted refresh is completed by the next one, so other days are never lost.
        """
        self._dataset.complete_rewrites()
        if days is None:
            self._dataset.replace(_build_daily_sketches(trips))
            return
        days = list(days)
        months = {day.replace(day=1) for day in days}
        is_refreshed = is_in_keys(PARTITION_DATE, days)
        refreshed_df = _build_daily_sketches(
            filter_by_start_date(trips, days).filter(is_refreshed)
        )
        unchanged_df = self._dataset.read(months).filter(~is_refreshed)
        self._dataset.rewrite(unchanged_df.unionByName(refreshed_df), months)

    def per_period(self) -> DataFrame:
        """Return ride counts and estimated distinct routes by day, week (from Monday) and month."""
        periods = stack(
            lit(3),
            *(lit("day"), PARTITION_DATE),
            *(lit("week"), trunc(PARTITION_DATE, "week")),
            *(lit("month"), "month_start"),
        )
        route_estimate = hll_sketch_estimate(hll_union_agg("routes"))
        return (
            self._dataset.read()
            .select(
                periods.alias("period_kind", "period_start"), "ride_count", "routes"
            )
            .groupBy("period_kind", "period_start")
            .agg(*sum_columns("ride_count"), route_estimate.alias("route_estimate"))
        )


def _build_daily_sketches(trips: DataFrame) -> DataFrame:
    sketch = hll_sketch_agg(xxhash64(*ROUTE), HLL_PRECISION)
    return (
        filter_not_null(trips, *ROUTE)
        .groupBy(PARTITION_DATE)
        .agg(
            count("*").alias("ride_count"),
            sketch.alias("routes"),
            month_start(PARTITION_DATE),
        )
    )
