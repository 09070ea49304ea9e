"""Incrementally refresh the aggregates for the nine reports, avoiding a nightly full scan."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from spokelake.functions.keys import is_in_keys
from spokelake.operators.calendar import build_partition_dates, lookup_by_partition_date
from spokelake.operators.tallies import sum_columns, with_trip_measures
from spokelake.plans.history import TripHistory
from spokelake.reports import standard
from spokelake.reports.store import TIME_REPORTS, Report
from spokelake.schema import (
    PARTITION_DATE,
    PARTITION_HOUR,
    PARTITION_NAMES,
    PUBLISHED_SCHEMA,
)
from spokelake.sources.dataset import TripDataset
from spokelake.sources.partitioned import PartitionedDataset

_COUNT_COLUMNS = ("row_count", "trip_count", "duration_count")
_MEASURES = (*_COUNT_COLUMNS, "total_minutes")
# Incremental updates also subtract minutes, so the sums must stay exact however large they get.
_MINUTES_TYPE = DecimalType(38, 0)

_DAY_SCHEMA = StructType(
    [
        *(PUBLISHED_SCHEMA[key] for key in (*PARTITION_NAMES, *standard.NAMED_ROUTE)),
        *(StructField(name, LongType()) for name in (*_COUNT_COLUMNS, "slot")),
        StructField("total_minutes", _MINUTES_TYPE),
    ]
)
_TOTAL_SCHEMA = (
    StructType([*_DAY_SCHEMA]).add("file_mark", LongType()).add("kind", StringType())
)


class DailyTallies:
    """A dataset's report aggregates, stored under ``root`` and refreshed incrementally by day.

    ``totals`` has four small tables: ``hours``, all-time ``routes`` and ``stations``, and ``days``,
    which records a fingerprint of each day's source files so that writers need not report which
    days they changed. Archived days remain in the totals.

    ``by_day`` holds per-day aggregates, read only to update the totals when a day changes. Each day
    is double-buffered in two slots. New aggregates are written to the inactive slot, then all
    totals are replaced together, so an interrupted refresh never double-counts.
    """

    def __init__(self, trips: TripDataset, root: str) -> None:
        make_dataset = partial(PartitionedDataset, trips.spark)
        self._trips = TripHistory(trips)
        self._by_day = make_dataset(
            f"{root}/by_day", _DAY_SCHEMA, [PARTITION_DATE, "slot"]
        )
        self._totals = make_dataset(f"{root}/totals", _TOTAL_SCHEMA, ["kind"])

    def refresh(self) -> list[date]:
        """Recompute and return the days whose files have changed. No other days are read."""
        self._totals.complete_rewrites()
        processed = (
            self._totals.read(["days"])
            .select(PARTITION_DATE, "file_mark", "slot")
            .collect()
        )
        fingerprints = self._trips.file_marks()
        changed_days = {
            day
            for day, _ in fingerprints.items()
            ^ {(day, fingerprint) for day, fingerprint, _ in processed}
        }
        if changed_days:
            old_slots = {day: slot for day, _, slot in processed if day in changed_days}
            new_slots = {
                day: 1 - old_slots.get(day, 1)
                for day in changed_days & fingerprints.keys()
            }
            self._count(new_slots)
            day_metadata = build_partition_dates(
                self._trips.spark, new_slots
            ).withColumns(
                {
                    "file_mark": lookup_by_partition_date(fingerprints),
                    "slot": lookup_by_partition_date(new_slots),
                }
            )
            self._move_totals(
                changed_days, self._read(old_slots), self._read(new_slots), day_metadata
            )
        return sorted(changed_days)

    def for_report(self, report: Report) -> DataFrame:
        """Return the smallest totals table serving a standard report, as of the last refresh."""
        location_table = (
            "routes" if report is standard.most_common_route else "stations"
        )
        return self._totals.read(
            ["hours" if report in TIME_REPORTS else location_table]
        )

    def _count(self, slots: Mapping[date, int]) -> None:
        """Write the given days' aggregates by hour and by route. Route rows have a null hour."""
        route_keys = (PARTITION_DATE, *standard.NAMED_ROUTE)
        aggregates = (
            with_trip_measures(self._trips.read_published(slots))
            .withColumn("total_minutes", col("total_minutes").cast(_MINUTES_TYPE))
            .groupingSets(
                [PARTITION_NAMES, route_keys], *PARTITION_NAMES, *standard.NAMED_ROUTE
            )
            .agg(*sum_columns(*_MEASURES))
            .withColumn("slot", lookup_by_partition_date(slots))
        )
        self._by_day.overwrite_partitions(aggregates.hint("rebalance", PARTITION_DATE))

    def _read(self, slots: Mapping[date, int]) -> DataFrame:
        return self._by_day.read(slots).filter(
            col("slot") == lookup_by_partition_date(slots)
        )

    def _move_totals(
        self,
        changed_days: set[date],
        old_aggregates: DataFrame,
        new_aggregates: DataFrame,
        day_metadata: DataFrame,
    ) -> None:
        is_route = isnull(PARTITION_HOUR)
        is_unchanged = ~is_in_keys(PARTITION_DATE, changed_days)
        retractions = old_aggregates.withColumns(
            {name: col(name) * -1 for name in _MEASURES}
        )
        deltas = new_aggregates.union(retractions).filter(is_route)

        def apply_deltas(kind: str, keys: Sequence[str]) -> DataFrame:
            combined = _union_by_name(self._totals.read([kind]), deltas)
            return (
                combined.groupBy(*keys)
                .agg(*sum_columns(*_MEASURES))
                .filter(col("row_count") > 0)
            )

        tables = {
            "days": _union_by_name(
                self._totals.read(["days"]).filter(is_unchanged), day_metadata
            ),
            "hours": _union_by_name(
                self._totals.read(["hours"]).filter(is_unchanged),
                new_aggregates.filter(~is_route),
            ),
            "routes": apply_deltas("routes", standard.NAMED_ROUTE),
            "stations": apply_deltas("stations", standard.START_STATION),
        }
        labelled = (
            table.withColumn("kind", lit(kind)) for kind, table in tables.items()
        )
        self._totals.rewrite(_union_by_name(*labelled), tables)


def _union_by_name(*tables: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
