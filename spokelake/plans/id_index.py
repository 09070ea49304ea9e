"""A persisted index from trip id buckets to the days that contain them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright
from pyspark.sql.types import DateType, LongType, StructType

from spokelake.operators.calendar import (
    collect_distinct_dates,
    lookup_by_partition_date,
)
from spokelake.operators.lookups import apply_join_hint
from spokelake.plans.history import TripHistory
from spokelake.schema import PARTITION_DATE
from spokelake.sources.dataset import TripDataset
from spokelake.sources.partitioned import PartitionedDataset

_BUCKET_BITS = 12
_SCHEMA = (
    StructType()
    .add("run", LongType())
    .add("file_mark", LongType())
    .add(PARTITION_DATE, DateType())
)


class IdIndex:
    """An index of the trip id buckets (ranges of 4,096 ids) in each day, including archived days.

    Ids increase over time, so each day spans few buckets, and a placeholder id adds only one. Each
    day's entries store a fingerprint of their source files. If any job changes a day's files, that
    day is reindexed before the next lookup.
    """

    def __init__(self, trips: TripDataset, root: str) -> None:
        self._trips = TripHistory(trips)
        self._runs = PartitionedDataset(trips.spark, root, _SCHEMA, [PARTITION_DATE])
        self._indexed: dict[date, int] | None = None

    def days_near(self, ids: DataFrame, id_count: int) -> list[date]:
        """Return the days that may contain a ``trip_id`` from ``ids``.

        ``ids`` is a materialized DataFrame with ``id_count`` rows.
        """
        self.refresh()
        lookup_buckets = apply_join_hint(ids.select(_run()), id_count)
        return collect_distinct_dates(
            self._runs.read().join(lookup_buckets, "run", "left_semi")
        )

    def refresh(self) -> None:
        """Reindex only the days whose files have changed."""
        fingerprints = self._trips.file_marks()
        if self._indexed is None:
            indexed_df = (
                self._runs.read().select(PARTITION_DATE, "file_mark").distinct()
            )
            self._indexed = dict(indexed_df.collect())
        if stale_days := {
            day for day, _ in fingerprints.items() ^ self._indexed.items()
        }:
            buckets = (
                self._trips.read(stale_days).select(_run(), PARTITION_DATE).distinct()
            )
            fingerprint = lookup_by_partition_date(
                {day: fingerprints.get(day, 0) for day in stale_days}
            )
            self._runs.replace(buckets.withColumn("file_mark", fingerprint), stale_days)
        self._indexed = fingerprints


def _run() -> Column:
    return shiftright("trip_id", _BUCKET_BITS).alias("run")
