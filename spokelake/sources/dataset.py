"""The partitioned dataset of published trips."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, when
from pyspark.sql.types import StructField, StructType

from spokelake.functions.ids import id_type
from spokelake.operators.calendar import collect_distinct_dates
from spokelake.operators.trips import to_published
from spokelake.schema import PARTITION_NAMES, PUBLISHED_SCHEMA, TEXT_ID_COLUMNS
from spokelake.sources import folders
from spokelake.sources.journal import Journal
from spokelake.sources.partitioned import PartitionedDataset


class TripDataset(PartitionedDataset):
    """Published trips under ``partition_date=YYYY-MM-DD/partition_hour=H``.

    ``partition_names`` renames those two in the folders and the table; the library's DataFrames
    keep the usual names. With ``hourly=False`` there is one folder per day and the hour is an
    ordinary column, which suits datasets that are rewritten by the day.

    The three cast ids of a day have 32 or 64 bits, and reading always gives 64. The dataset
    remembers each day's width and keeps to it, unless ``id_bits`` names one for what is written. It
    also remembers the ``further_columns`` that were ever stored, which are null in other files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        hourly: bool = True,
        id_bits: int | None = None,
        partition_names: Sequence[str] = PARTITION_NAMES,
        further_columns: Iterable[StructField] = (),
    ) -> None:
        if id_bits is not None:
            id_type(id_bits)
        self._asked_bits = id_bits
        self.journal = Journal(spark, str(root))
        self._further = _merge_schema_fields(
            self.journal.read().columns, further_columns
        )
        schema = StructType([*PUBLISHED_SCHEMA, *self._further])
        depth = 2 if hourly else 1
        super().__init__(
            spark, root, schema, PARTITION_NAMES[:depth], partition_names[:depth]
        )
        self.table_columns = PUBLISHED_SCHEMA.names

    @classmethod
    def existing(
        cls, spark: SparkSession, root: str, id_bits: int | None = None
    ) -> TripDataset:
        """Open an existing dataset, inferring its partition layout without opening data files."""
        if not folders.exists(spark, str(root)):
            raise FileNotFoundError(f"no dataset at {root}")
        names = folders.partition_names(spark, str(root)) or PARTITION_NAMES
        return cls(
            spark, root, hourly=len(names) > 1, id_bits=id_bits, partition_names=names
        )

    @property
    def id_bits(self) -> int:
        """The id width for new files: the requested width, or else the maximum across all days."""
        return self._asked_bits or self.journal.read().widest_bits

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Conform raw source rows to the dataset's schema, applying each day's id width."""
        state = self.journal.read()
        df = to_published(raw_df, self._asked_bits or state.widest_bits)
        if self._asked_bits is None and state.other_days:
            in_range = {
                name: state.is_wide_day() | _fits_int32(name)
                for name in TEXT_ID_COLUMNS
            }
            df = df.withColumns({c: when(cond, col(c)) for c, cond in in_range.items()})
        source_columns = {name.lower() for name in raw_df.columns}
        for field in self._further:
            if field.name.lower() not in source_columns:
                df = df.withColumn(field.name, lit(None).cast(field.dataType))
        return df.select(*self.columns())

    def read_published(self, days: Iterable[date] | None = None) -> DataFrame:
        """Like `read`, but return only the columns of the published schema."""
        return self.read(days).select(*PUBLISHED_SCHEMA.names)

    def stored_days(self, days: Iterable[date] | None = None) -> list[date]:
        """List the days that have data files, and therefore rows, without opening any file."""
        return [date.fromisoformat(key) for key in self.filled_keys(days)]

    def replace(self, df: DataFrame, keys: Iterable[date] | None = None) -> None:
        """Overwrite whole days and record any requested id width for them. Reject archived days."""
        days = None if keys is None else list(keys)
        cutoff = self.journal.read().archived_before
        if any(day < cutoff for day in ([date.min] if days is None else days)):
            raise ValueError(
                f"the days before {cutoff} are archived; loading would double them"
            )
        # Order matters: an interrupted job must never leave 64-bit ids on a day recorded as 32-bit.
        if self._asked_bits == 64:
            self.journal.record_width(64, days if self.folder_keys() else None)
        super().replace(df, days)
        if self._asked_bits == 32:
            self.journal.record_width(32, days)

    def append(self, df: DataFrame) -> None:
        """Append rows, widening a day to 64-bit ids if a new id overflows 32 bits."""
        self._widen_for(df)
        super().append(df)

    def rewrite(self, df: DataFrame, keys: Iterable[date]) -> None:
        """Rewrite whole days, widening a day to 64-bit ids if a new id overflows 32 bits."""
        self._widen_for(df)
        super().rewrite(df, keys)

    def _widen_for(self, df: DataFrame) -> None:
        state = self.journal.read()
        if self.id_bits == 32 or (state.usual_bits == 64 and not state.other_days):
            return
        wide_df = df.filter(~least(*map(_fits_int32, TEXT_ID_COLUMNS)))
        self.journal.record_width(
            64, collect_distinct_dates(wide_df) if self.folder_keys() else None
        )

    def _begin_write(self) -> None:
        super()._begin_write()
        self.journal.record_columns(self._further)

    def _stored_forms(self) -> dict[str, str]:
        exprs = super()._stored_forms()
        bits = self.id_bits
        for name in TEXT_ID_COLUMNS:
            # Rewriting 64-bit ids as 32-bit must fail on overflow rather than silently lose them.
            overflow_error = (
                f"raise_error('a stored {name} needs more than {bits} id bits')"
            )
            cast_expr = f"try_cast({name} AS {id_type(bits)})"
            exprs[name] = (
                f"if({name} IS NULL, NULL, nvl({cast_expr}, {overflow_error}))"
            )
        return exprs


def _fits_int32(name: str) -> Column:
    return col(name).between(-(2**31), 2**31 - 1)


def _merge_schema_fields(
    stored_fields: dict[str, StructField], new_fields: Iterable[StructField]
) -> list[StructField]:
    merged = dict(stored_fields)
    for field in new_fields:
        existing = merged.setdefault(
            field.name.lower(), StructField(field.name, field.dataType)
        )
        stored_type = existing.dataType.simpleString()
        new_type = field.dataType.simpleString()
        if stored_type != new_type:
            raise ValueError(
                f"{field.name} is stored as {stored_type}, but now comes as {new_type}"
            )
    return list(merged.values())
