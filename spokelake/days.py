"""Date and date range utilities. Trips are loaded and overwritten at day granularity."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta


def parse_day(value: str | date) -> date:
    """Parse a ``date`` or a ``YYYY-MM-DD`` string; raise ``ValueError`` for anything else."""
    text = str(value)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")
    return date.fromisoformat(text)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"reversed range: {self.first} is after {self.last}")

    @classmethod
    def of(cls, first: str | date, last: str | date) -> DayRange:
        """Build a range from dates or ``YYYY-MM-DD`` strings."""
        return cls(parse_day(first), parse_day(last))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(offset) for offset in range(len(self)))

    def shifted(self, days: int) -> DayRange:
        """Return the range shifted by the given number of days."""
        return DayRange(self.first + timedelta(days), self.last + timedelta(days))


def group_consecutive_days(days: Iterable[date]) -> list[DayRange]:
    """Group the given days into the fewest contiguous ranges."""
    ranges: list[DayRange] = []
    for day in sorted(set(days)):
        if ranges and (day - ranges[-1].last).days == 1:
            ranges[-1] = DayRange(ranges[-1].first, day)
        else:
            ranges.append(DayRange(day, day))
    return ranges


# Each run loads the day before its run date, which is the latest complete day.
DAY_OFFSET = -1

# Date range covered by the built-in queries, starting on the first day of service.
HISTORY = DayRange.of("2023-12-12", "2024-05-05")
