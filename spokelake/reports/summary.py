"""A summary table by day and start station, refreshed incrementally by date partition."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from spokelake.operators.tallies import sum_columns, with_trip_measures
from spokelake.operators.trips import to_published, filter_by_start_date
from spokelake.reports.standard import START_STATION
from spokelake.schema import PARTITION_DATE, PUBLISHED_SCHEMA
from spokelake.sources.partitioned import PartitionedDataset

_KEYS = (PARTITION_DATE, *START_STATION)
_MEASURES = ("trip_count", "duration_count", "total_minutes")
_SCHEMA = StructType(
    [PUBLISHED_SCHEMA[key] for key in _KEYS]
    + [StructField(name, LongType()) for name in _MEASURES]
)


class StationSummary:
    """Aggregates that serve the reports by day, month and start station without scanning trips."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._dataset = PartitionedDataset(spark, root, _SCHEMA, [PARTITION_DATE])

    def refresh(
        self, source: DataFrame, days: Iterable[date] | None = None, id_bits: int = 32
    ) -> None:
        """Recompute the given days (default: all) from raw trips and overwrite their partitions.

        Pass the same ``id_bits`` used to load those days, so that the same rows count as trips.
        """
        if days is not None:
            days = list(days)
            source = filter_by_start_date(source, days)
        summary = (
            with_trip_measures(to_published(source, id_bits))
            .groupBy(*_KEYS)
            .agg(*sum_columns(*_MEASURES))
        )
        self._dataset.replace(summary, days)

    def read(self) -> DataFrame:
        """Read the stored aggregates."""
        return self._dataset.read()
