"""Move old days from the trip dataset to an archive partitioned by month."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import DateType, LongType, StructField, StructType

from spokelake.days import parse_day
from spokelake.functions.clock import month_start
from spokelake.functions.keys import is_in_keys
from spokelake.operators.calendar import collect_distinct_dates
from spokelake.operators.lookups import materialize_lookup, filter_by_ids, join_on_id
from spokelake.schema import PARTITION_DATE
from spokelake.sources import folders
from spokelake.sources.catalog import quote_table_name, register_table
from spokelake.sources.dataset import TripDataset
from spokelake.sources.journal import ArchiveLink
from spokelake.sources.partitioned import PartitionedDataset, UnfinishedRewriteError
from spokelake.sources.scratch import Scratch

_ORIGIN, _MONTH = "archived_from", "archive_month"


class TripArchive:
    """An archive of a dataset's old days, stored at ``root``.

    Each archived row has a hash identifying its source file. Retrying a run that failed after
    writing the archive therefore overwrites that run's rows, while late-arriving rows are appended
    to their day. A dataset has at most one archive, whose location is recorded in its journal.
    """

    def __init__(self, dataset: TripDataset, root: str) -> None:
        archive_fields = [
            StructField(_ORIGIN, LongType()),
            StructField(_MONTH, DateType()),
        ]
        schema = StructType([*dataset.schema, *archive_fields])
        self._dataset = dataset
        self._months = PartitionedDataset(dataset.spark, root, schema, [_MONTH])

    @classmethod
    def of(cls, dataset: TripDataset) -> TripArchive | None:
        """Return the dataset's archive, or ``None`` if nothing has been archived.

        Raises if an archival is incomplete, since a day may exist in both places. Also raises if
        either directory was moved or copied, since a copy of a dataset must not modify the
        original's archive. Rerunning the archival resolves both cases.
        """
        link = dataset.journal.read().archive
        if link is None:
            return None
        if not link.is_complete:
            raise UnfinishedRewriteError(
                f"an archival of {dataset.root} has not ended; wait for it or run it again"
            )
        if not _is_valid_archive_link(link, dataset):
            raise FileNotFoundError(
                f"{dataset.root} or its archive has moved; archive again to say where that is"
            )
        return cls(dataset, link.archive_root)

    def take_days_before(self, cutoff: str | date) -> list[date]:
        """Move all stored days before the cutoff to the archive and return them.

        Days are deleted from the dataset only after they are written to the archive, and the next
        run completes an interrupted one. Files for later days are not modified. Concurrent writes
        to the dataset are not allowed. Subsequent loads do not modify days before the cutoff.
        """
        dataset, cutoff = self._dataset, parse_day(cutoff)
        roots = (
            folders.qualify_path(dataset.spark, store.root)
            for store in (dataset, self._months)
        )
        link = ArchiveLink(*roots, is_complete=False)
        journal_state = dataset.journal.read()
        if previous_link := journal_state.archive:
            if (
                previous_link.archive_root != link.archive_root
                and _is_valid_archive_link(previous_link, dataset)
            ):
                raise ValueError(
                    f"{dataset.root} already has an archive: {previous_link.archive_root}"
                )
            if not previous_link.is_complete:
                cutoff = max(cutoff, journal_state.archived_before)
        dataset.complete_rewrites()
        self.complete_rewrites()
        dataset.journal.record_archival(cutoff)
        days = [day for day in dataset.stored_days() if day < cutoff]
        if days:
            dataset.journal.record_archive(link)
            self._store(days)
            # Delete via a rewrite so that a partially deleted day is never archived again.
            dataset.rewrite(dataset.read([]), days)
        if self._months.folder_keys():
            dataset.journal.record_archive(link._replace(is_complete=True))
        return days

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all archived rows, or only the given days without listing other months' files."""
        self._months.require_writable()
        if days is None:
            return self._months.read().select(*self._dataset.columns())
        cutoff = self._dataset.journal.read().archived_before
        archived_df = self._months.read(
            {day.replace(day=1) for day in days if day < cutoff}
        )
        return archived_df.filter(is_in_keys(PARTITION_DATE, days)).select(
            *self._dataset.columns()
        )

    def file_marks(self) -> dict[date, int]:
        """Map each day the archive may contain to the fingerprint of its month's files."""
        cutoff = self._dataset.journal.read().archived_before
        fingerprints = {}
        for month, fingerprint in self._months.file_marks().items():
            _, days_in_month = monthrange(month.year, month.month)
            days = (month.replace(day=offset + 1) for offset in range(days_in_month))
            fingerprints |= {day: fingerprint for day in days if day < cutoff}
        return fingerprints

    def remove_trips(
        self,
        ids: DataFrame,
        id_count: int,
        candidate_days: Collection[date] | None = None,
    ) -> list[date]:
        """Delete rows whose ``trip_id`` is in the materialized ``ids``; return the affected days.

        Searches ``candidate_days`` if given, otherwise all days. Only affected months are rewritten.
        """
        with Scratch(self._dataset.spark, "archived-trips") as scratch:
            days = collect_distinct_dates(
                filter_by_ids(self.read(candidate_days), ids, id_count, scratch)
            )
        if months := {day.replace(day=1) for day in days}:
            retained_df = join_on_id(
                self._months.read(months), ids, id_count, "left_anti"
            )
            self._months.rewrite(retained_df, months)
        return days

    def complete_rewrites(self) -> None:
        """Complete any interrupted rewrite of the monthly partitions."""
        self._months.complete_rewrites()

    def register(self, name: str) -> None:
        """Register the view ``name`` over the tables ``<name>_dataset`` and ``<name>_archive``.

        The view has the dataset's table columns plus ``stored_in`` (``dataset`` or ``archive``).
        """
        dataset, selects = self._dataset, []
        for tier, store in {"dataset": dataset, "archive": self._months}.items():
            if store is dataset or store.folder_keys():
                register_table(store, f"{name}_{tier}")
                columns = ", ".join(
                    f"`{store.stored_name(column)}`" for column in dataset.table_columns
                )
                table = quote_table_name(f"{name}_{tier}")
                selects.append(f"SELECT {columns}, '{tier}' AS stored_in FROM {table}")
        union_sql = " UNION ALL ".join(selects)
        dataset.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_table_name(name)} AS {union_sql}"
        )

    def _store(self, days: list[date]) -> None:
        dataset = self._dataset
        months = {day.replace(day=1) for day in days}
        incoming_df = dataset.read_with_positions(days).select(
            *dataset.columns(),
            xxhash64(*dataset.partition_columns, "file_name").alias(_ORIGIN),
            month_start(PARTITION_DATE).alias(_MONTH),
        )
        if not self._months.filled_keys(months):
            self._months.replace(incoming_df, months)
            return
        with Scratch(dataset.spark, "archival") as scratch:
            file_hashes = materialize_lookup(
                incoming_df.select(_ORIGIN).distinct(), scratch
            )
            retained_df = self._months.read(months).join(
                file_hashes, _ORIGIN, "left_anti"
            )
            self._months.rewrite(retained_df.unionByName(incoming_df), months)


def _is_valid_archive_link(link: ArchiveLink, dataset: TripDataset) -> bool:
    root_matches = link.dataset_root == folders.qualify_path(
        dataset.spark, dataset.root
    )
    return root_matches and folders.exists(dataset.spark, link.archive_root)
