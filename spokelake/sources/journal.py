"""Append-only metadata journal for a trip dataset: id widths, extra columns and archive state.

Each change is a small JSON file under ``<root>/_journal``, which is ignored when reading trips. A
dataset that has only ever used the defaults has no journal. Entries are immutable, so jobs that
process different days can append concurrently.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.types import StructField

from spokelake.functions.keys import is_in_keys
from spokelake.schema import PARTITION_DATE
from spokelake.sources import folders


class ArchiveLink(NamedTuple):
    """Qualified paths of a dataset and its archive, and whether the last archival run completed."""

    dataset_root: str
    archive_root: str
    is_complete: bool


@dataclass
class JournalState:
    """Replayed journal state. Ids are ``usual_bits`` wide; ``other_days`` use the other width."""

    usual_bits: int = 32
    other_days: set[date] = field(default_factory=set)
    columns: dict[str, StructField] = field(default_factory=dict)
    archived_before: date = date.min
    archive: ArchiveLink | None = None

    @property
    def widest_bits(self) -> int:
        """The maximum id width across all days."""
        return 64 if self.other_days else self.usual_bits

    def bits_of(self, day: date) -> int:
        """Return the id width, in bits, for the given day."""
        return 64 if (self.usual_bits == 64) != (day in self.other_days) else 32

    def is_wide_day(self) -> Column:
        """Return a predicate matching published trips whose partition date uses 64-bit ids."""
        return is_in_keys(PARTITION_DATE, self.other_days) != (self.usual_bits == 64)

    def apply(self, entry: dict[str, Any]) -> None:
        """Apply a journal entry to this state."""
        if "column" in entry:
            self.columns[entry["column"]["name"].lower()] = StructField.fromJson(
                entry["column"]
            )
        elif "archived_before" in entry:
            self.archived_before = date.fromisoformat(entry["archived_before"])
        elif "archive" in entry:
            self.archive = ArchiveLink(**entry["archive"])
        elif entry["days"] is None:
            self.usual_bits, self.other_days = entry["id_bits"], set()
        elif entry["id_bits"] == self.usual_bits:
            self.other_days.difference_update(map(date.fromisoformat, entry["days"]))
        else:
            self.other_days.update(map(date.fromisoformat, entry["days"]))


class Journal:
    """The journal of the dataset at ``root``. Recording an unchanged value is a no-op."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = f"{root}/_journal"

    def read(self) -> JournalState:
        """Replay all entries and return the current state."""
        state = JournalState()
        for name in self._entries():
            state.apply(
                json.loads(folders.read_text(self._spark, f"{self._folder}/{name}"))
            )
        return state

    def record_width(self, id_bits: int, days: Iterable[date] | None) -> None:
        """Record the id width for the given days, or for all current and future days if None."""
        state = self.read()
        if days is None:
            if state.other_days or state.usual_bits != id_bits:
                self._add({"id_bits": id_bits, "days": None})
        elif changed_days := [
            str(day) for day in days if state.bits_of(day) != id_bits
        ]:
            self._add({"id_bits": id_bits, "days": changed_days})

    def record_columns(self, columns: Iterable[StructField]) -> None:
        """Record extra columns that files may contain in addition to the published schema."""
        for column in columns:
            if column.name.lower() not in self.read().columns:
                self._add({"column": column.jsonValue()})

    def record_archival(self, cutoff: date) -> None:
        """Record that the days before the cutoff belong to an archive."""
        if cutoff > self.read().archived_before:
            self._add({"archived_before": str(cutoff)})

    def record_archive(self, link: ArchiveLink) -> None:
        """Record the location of the archive."""
        if link != self.read().archive:
            self._add({"archive": link._asdict()})

    def _entries(self) -> list[str]:
        names = folders.list_names(self._spark, self._folder)
        return sorted(name for name in names if name.endswith(".json"))

    def _add(self, entry: dict[str, Any]) -> None:
        name = f"{len(self._entries()):08}-{uuid.uuid4().hex}.json"
        folders.write_text_atomically(
            self._spark, f"{self._folder}/{name}", json.dumps(entry)
        )
