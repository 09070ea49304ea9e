"""Load daily trips from a source table into the partitioned dataset."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from spokelake.concurrency import SharedExclusiveLock, run_concurrently
from spokelake.days import DAY_OFFSET, DayRange, parse_day
from spokelake.operators.calendar import collect_distinct_dates
from spokelake.operators.comparison import count_rows_by_side
from spokelake.operators.trips import require_trip_columns, filter_by_start_date
from spokelake.schema import PARTITION_DATE, PARTITION_NAMES, PUBLISHED_SCHEMA
from spokelake.sources.catalog import register_table
from spokelake.sources.dataset import TripDataset

MAX_CONCURRENT_RUNS = 5

_log = logging.getLogger(__name__)


class TripLoader:
    """Loads raw trips into the dataset at ``root`` and, if ``table`` is given, publishes it.

    Loads overwrite whole days, so they are idempotent. The table is re-registered only after a
    successful load. Loads return the days they overwrote.

    By default a load runs as one job regardless of how many days it covers: a source scan with the
    date filter pushed down, a shuffle and a write. ``days_per_job`` splits it into batches, oldest
    first. This limits shuffle disk usage and lets `catch_up` skip completed batches after a failure.

    Reloading from a partially restored source would delete stored trips. ``max_loss`` guards
    against this: a load fails before writing if any day would lose more than this fraction of rows.

    Each day keeps its id width unless ``id_bits`` is given, and ``partition_names`` names the date
    and hour columns. With ``all_columns``, any extra source columns are also stored, but the table
    still declares the ten trip columns. Archived days are not reloaded.
    """

    def __init__(
        self,
        source: DataFrame,
        root: str,
        table: str | None = None,
        *,
        day_offset: int = DAY_OFFSET,
        id_bits: int | None = None,
        hourly: bool = True,
        partition_names: Sequence[str] = PARTITION_NAMES,
        all_columns: bool = False,
        days_per_job: int | None = None,
        max_loss: float = 1.0,
    ) -> None:
        require_trip_columns(source)
        if days_per_job is not None and days_per_job < 1:
            raise ValueError("days_per_job must be at least 1")
        if not 0 <= max_loss <= 1:
            raise ValueError(f"max_loss is a share from 0 to 1, not {max_loss}")
        self.source = source
        reserved_names = {
            name.lower() for name in (*PUBLISHED_SCHEMA.names, *partition_names)
        }
        extra_fields = [
            field for field in source.schema if field.name.lower() not in reserved_names
        ]
        self.dataset = TripDataset(
            source.sparkSession,
            root,
            hourly=hourly,
            id_bits=id_bits,
            partition_names=partition_names,
            further_columns=extra_fields if all_columns else (),
        )
        self.table = table
        self.day_offset = day_offset
        self.days_per_job = days_per_job
        self.max_loss = max_loss
        # Registration lists all partition directories, so it waits for in-progress swaps to finish.
        self._folders = SharedExclusiveLock()

    def load_day(self, run_date: str | date) -> list[date]:
        """Run the daily load, overwriting the day at ``day_offset`` from ``run_date``."""
        return self.replace_days([self._day_of(run_date)])

    def backfill(self, first_run: str | date, last_run: str | date) -> list[date]:
        """Run the daily loads for an inclusive range of run dates."""
        return self.replace_days(
            DayRange.of(first_run, last_run).shifted(self.day_offset)
        )

    def catch_up(self, first_run: str | date, last_run: str | date) -> list[date]:
        """Run the daily loads in a range whose target day has no rows in the dataset."""
        expected_days = DayRange.of(first_run, last_run).shifted(self.day_offset)
        return self.replace_days(
            self._unarchived(
                set(expected_days) - set(self.dataset.stored_days(expected_days))
            )
        )

    def retry_failed(self, run_log: DataFrame) -> list[date]:
        """Retry the daily runs whose latest load attempt in the run log did not succeed."""
        run_dates = collect_distinct_dates(find_unfinished_runs(run_log), "run_date")
        return self.replace_days(self._unarchived(map(self._day_of, run_dates)))

    def load_concurrently(
        self, run_dates: Iterable[str | date], at_once: int = MAX_CONCURRENT_RUNS
    ) -> list[date]:
        """Run separate daily loads concurrently. A failed load does not stop the others."""
        distinct_dates = sorted({parse_day(run_date) for run_date in run_dates})
        days_per_run = run_concurrently(
            self.dataset.spark, self.load_day, distinct_dates, at_once
        )
        return [day for days in days_per_run for day in days]

    def load_all(self) -> None:
        """Run a full refresh of the dataset from the source in a single job."""
        with self._folders.shared():
            self._refuse_heavy_loss(None)
            self.dataset.replace(self._rows_of(None))
        self._publish()

    def replace_days(self, days: Iterable[date]) -> list[date]:
        """Overwrite the given days with the source rows. Files for other days are not modified."""
        days = sorted(set(days))
        with self._folders.shared():
            self._refuse_heavy_loss(days)
            for batch_days in self._jobs(days):
                self.dataset.replace(self._rows_of(batch_days), batch_days)
                _log.info(
                    "replaced %d day(s) in %s", len(batch_days), self.dataset.root
                )
        self._publish()
        return days

    def _day_of(self, run_date: str | date) -> date:
        return parse_day(run_date) + timedelta(self.day_offset)

    def _jobs(self, days: list[date]) -> list[list[date]]:
        batch_size = self.days_per_job
        return (
            [days]
            if batch_size is None
            else [days[i : i + batch_size] for i in range(0, len(days), batch_size)]
        )

    def _rows_of(self, days: list[date] | None) -> DataFrame:
        return self.dataset.prepare(
            self.source if days is None else filter_by_start_date(self.source, days)
        )

    def _publish(self) -> None:
        if self.table is not None:
            with self._folders.exclusive():
                register_table(self.dataset, self.table)

    def _unarchived(self, days: Iterable[date]) -> list[date]:
        cutoff = self.dataset.journal.read().archived_before
        return [day for day in days if day >= cutoff]

    def _refuse_heavy_loss(self, days: list[date] | None) -> None:
        if self.max_loss == 1:
            return
        sides = {"stored": self.dataset.read(days), "new": self._rows_of(days)}
        row_counts = count_rows_by_side([PARTITION_DATE], **sides)
        exceeds_max_loss = col("stored") - col("new") > col("stored") * self.max_loss
        first_violation = (
            row_counts.filter(exceeds_max_loss).orderBy(PARTITION_DATE).first()
        )
        if first_violation is not None:
            day, stored_count, new_count = first_violation
            raise ValueError(
                f"{day} would shrink from {stored_count} rows to {new_count}; nothing was loaded"
            )


def find_unfinished_runs(run_log: DataFrame) -> DataFrame:
    """Return ``run_date`` and ``outcome`` where the latest load failed, hung or never started."""
    return (
        run_log.filter(col("task_name") == "load")
        .groupBy("run_date")
        .agg(max_by("outcome", "attempt_id").alias("outcome"))
        .filter(~col("outcome").eqNullSafe("success"))
    )
