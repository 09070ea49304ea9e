"""Reading all stored trips, whether they are still in the dataset or already in its archive."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from spokelake.operators.calendar import collect_distinct_dates
from spokelake.plans.archive import TripArchive
from spokelake.schema import PUBLISHED_SCHEMA
from spokelake.sources.dataset import TripDataset


class TripHistory:
    """A combined view of a dataset and its archive, if any. The archive is resolved on each call."""

    def __init__(self, dataset: TripDataset) -> None:
        self.spark = dataset.spark
        self._dataset = dataset

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all trips or only the given days. A day with late rows can span both stores."""
        days = None if days is None else list(days)
        active_df = self._dataset.read(days)
        archive = TripArchive.of(self._dataset)
        return active_df.union(archive.read(days)) if archive else active_df

    def read_published(self, days: Iterable[date] | None = None) -> DataFrame:
        """Like `read`, but select only the columns of the published schema."""
        return self.read(days).select(*PUBLISHED_SCHEMA.names)

    def stored_days(self) -> list[date]:
        """Return the sorted days that contain rows. Scans the archive's date column."""
        archive = TripArchive.of(self._dataset)
        archived_days = collect_distinct_dates(archive.read()) if archive else []
        return sorted({*archived_days, *self._dataset.stored_days()})

    def file_marks(self) -> dict[date, int]:
        """Map each day to a fingerprint that changes whenever its dataset or archive files do."""
        fingerprints = self._dataset.file_marks()
        if archive := TripArchive.of(self._dataset):
            fingerprints |= {
                day: fingerprint ^ fingerprints.get(day, 0)
                for day, fingerprint in archive.file_marks().items()
            }
        return fingerprints
