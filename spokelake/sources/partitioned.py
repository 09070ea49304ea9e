"""Hive-style partitioned Parquet datasets with idempotent partition overwrites.

Existing rows are removed only through Spark overwrites, and only within the partitions that the
caller asked to replace. The root directory and its other contents are never overwritten.
"""

import json
import logging
import re
import secrets
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    collect_set,
    regexp_extract,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spokelake.concurrency import run_concurrently
from spokelake.functions.keys import Key, is_in_keys
from spokelake.session import fallback_settings
from spokelake.sources import folders
from spokelake.sources.safety_copies import RewriteBackups
from spokelake.sources.tables import empty_table

# Small writes are dominated by file-open overhead, so stop AQE from coalescing them into one task.
_USE_ALL_CORES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

_MAX_CONCURRENT_DELETES = 8

_ROW_POSITION_SCHEMA = (
    StructType().add("file_name", StringType()).add("row_index", LongType())
)

_log = logging.getLogger(__name__)


class UnfinishedRewriteError(RuntimeError):
    """A merge or compaction of the dataset is in progress or was interrupted."""


class PartitionedDataset:
    """A Parquet dataset with a declared schema and one or two partition columns.

    A *key* is a value of the first partition column: a date, an integer or a simple string.
    Different keys may be replaced concurrently, alongside at most one append to other keys.
    ``folder_names`` renames the partition columns in storage and in the catalog table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_columns: Sequence[str],
        folder_names: Sequence[str] | None = None,
    ) -> None:
        if len(partition_columns) not in (1, 2):
            raise ValueError("a dataset has one or two partition columns")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.schema = schema
        self.table_columns = schema.names
        self.partition_columns = tuple(partition_columns)
        self.folder_names = tuple(folder_names or partition_columns)
        self._renamed = dict(
            zip(self.partition_columns, self.folder_names, strict=True)
        )
        self.stored_schema = StructType(
            [
                StructField(self.stored_name(field.name), field.dataType)
                for field in schema
            ]
        )
        is_distinct = len({name.lower() for name in self.stored_schema.names}) == len(
            schema
        )
        if not is_distinct or not all(
            re.fullmatch(r"[A-Za-z]\w*", n) for n in self.folder_names
        ):
            raise ValueError(
                f"partitions need plain names of their own, not {self.folder_names}"
            )
        self._key_column = self.partition_columns[0]
        self._is_nested = len(self.partition_columns) == 2
        self._copies = RewriteBackups(spark, self.root)
        self._layout_confirmed = False

    def stored_name(self, column: str) -> str:
        """Return a column's physical name, as used in files, directories and the catalog table."""
        return self._renamed.get(column, column)

    def columns(self) -> list[str]:
        """Return the schema's column names, quoted for use in ``select``."""
        return [f"`{name}`" for name in self.schema.names]

    def folder_keys(self) -> set[str]:
        """Return the keys that have a directory, as strings. Truncated partitions are included."""
        return folders.list_partition_values(
            self.spark, self.root, self.folder_names[0]
        )

    def filled_keys(self, keys: Iterable[Key] | None = None) -> list[str]:
        """Return the keys that have at least one data file, as sorted strings."""
        key_by_dir = {
            f"{self.folder_names[0]}={key}": key for key in self._present(keys)
        }
        return [
            key_by_dir[d]
            for d in folders.filter_nonempty_folders(self.spark, self.root, key_by_dir)
        ]

    def file_marks(self) -> dict[date, int]:
        """Fingerprint each key's file metadata without opening any file. Keys must be dates."""
        if not self.folder_keys():
            return {}
        with folders.bulk_listing(self.spark):
            files = self.spark.read.load(
                self.root, format="binaryFile", recursiveFileLookup=True
            )
        # Coalesce because Spark plans tasks by file size, even though contents are not read here.
        files = files.coalesce(self.spark.sparkContext.defaultParallelism)
        day = regexp_extract("path", f".*/{self.folder_names[0]}=([^/]+)/", 1).try_cast(
            "date"
        )
        fingerprint = bit_xor(xxhash64("path", "length", "modificationTime"))
        return dict(
            files.filter(day.isNotNull()).groupBy(day).agg(fingerprint).collect()
        )

    def read(self, keys: Iterable[Key] | None = None) -> DataFrame:
        """Read the whole dataset, or only the given keys without listing other keys' files."""
        return self._scan(keys)

    def read_with_positions(self, keys: Iterable[Key] | None = None) -> DataFrame:
        """Like `read`, but add each row's ``file_name`` and its ``row_index`` in that file."""
        return self._scan(
            keys, *(f"_metadata.{name}" for name in _ROW_POSITION_SCHEMA.names)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, leaving existing files unchanged."""
        self._begin_write()
        # A unique attempt id prevents this job from committing a killed job's leftover output.
        options = {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}
        self._write(self._spread(df), "append", options)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions in ``df``, writing one file per task and partition.

        Files go to a job-specific staging directory and are committed once all tasks succeed, so a
        failure before the commit leaves the dataset unchanged.
        """
        self._begin_write()
        self._swap_in(df)

    def replace(self, df: DataFrame, keys: Iterable[Key] | None = None) -> None:
        """Overwrite the given keys (default: the whole dataset) with the matching rows of ``df``.

        New partitions are committed before those without new rows are truncated, so a source
        failure loses no existing data, and a retry completes an interrupted run.
        """
        if keys is not None:
            keys = list(keys)
            df = df.filter(is_in_keys(self._key_column, keys))
        self._begin_write()
        self._swap_in_and_vacate(df, self._present(keys))

    def rewrite(self, df: DataFrame, keys: Iterable[Key]) -> None:
        """Like `replace`, for rows derived from this dataset; `rewriting` backs them up first."""
        keys = list(keys)
        with self.rewriting(
            df.filter(is_in_keys(self._key_column, keys)), keys
        ) as backup_df:
            self._swap_in_and_vacate(backup_df, self._present(keys))

    @contextmanager
    def rewriting(
        self, df: DataFrame, replaced_keys: Sequence[Key] = ()
    ) -> Iterator[DataFrame]:
        """Back up whole partitions derived from this dataset and yield the backup to write back.

        Other writers are rejected until the block succeeds or `complete_rewrites` has run.
        """
        self._begin_write()
        extra_columns = [name for name in df.columns if name not in self.schema.names]
        stored_df = self._as_stored(df, *extra_columns)
        with self._copies.holding(
            stored_df, [str(key) for key in replaced_keys]
        ) as location:
            yield self.spark.read.schema(df.schema).parquet(location)

    def complete_rewrites(self) -> None:
        """Complete interrupted rewrites from their backups. No rewrite may be running."""
        for backup_dir in self._copies.unfinished():
            with self._copies.restoring(backup_dir) as (location, replaced_keys):
                backup_df = self.spark.read.schema(self.schema).parquet(location)
                self._swap_in_and_vacate(backup_df, self._present(replaced_keys))
            _log.warning(
                "completed an interrupted rewrite; %s is no longer needed", backup_dir
            )

    def require_layout(self) -> None:
        """Raise ``ValueError`` if the stored partition layout differs from the declared one."""
        expected = self.folder_names
        if not self._layout_confirmed:
            if folders.partition_names(self.spark, self.root) not in ((), expected):
                raise ValueError(
                    f"{self.root} is not partitioned by exactly {', '.join(expected)}"
                )
            self._layout_confirmed = True

    def require_writable(self) -> None:
        """Like `require_layout`, and raise `UnfinishedRewriteError` if a rewrite is pending."""
        self.require_layout()
        if self._copies.unfinished():
            raise UnfinishedRewriteError(
                f"a merge or compaction of {self.root} has not ended; wait for it or run it again"
            )

    def _begin_write(self) -> None:
        self.require_writable()

    def _present(self, keys: Iterable[Key] | None) -> list[str]:
        existing_keys = self.folder_keys()
        return sorted(
            existing_keys
            if keys is None
            else existing_keys.intersection(map(str, keys))
        )

    def _folder(self, key: str) -> str:
        return f"{self.root}/{self.folder_names[0]}={key}"

    def _scan(self, keys: Iterable[Key] | None, *extra_columns: str) -> DataFrame:
        existing_keys = self._present(keys)
        if existing_keys:
            paths = (
                [self.root]
                if keys is None
                else [self._folder(key) for key in existing_keys]
            )
            reader = self.spark.read.schema(self.stored_schema).option(
                "basePath", self.root
            )
            with folders.bulk_listing(self.spark):
                df = reader.parquet(*paths)
        else:
            schema = StructType([*self.stored_schema]).add(
                "_metadata", _ROW_POSITION_SCHEMA
            )
            df = empty_table(self.spark, schema)
        exprs = (
            f"`{self.stored_name(name)}` AS `{name}`" for name in self.schema.names
        )
        return df.selectExpr(*exprs, *extra_columns)

    def _stored_forms(self) -> dict[str, str]:
        """Map each column to the SQL expression that casts it to its storage type."""
        return {
            f.name: f"CAST(`{f.name}` AS {f.dataType.simpleString()})"
            for f in self.schema
        }

    def _as_stored(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        exprs = [f"{expr} AS `{name}`" for name, expr in self._stored_forms().items()]
        return df.selectExpr(*exprs, *extra_columns)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        stored_df = self._as_stored(df).toDF(*self.stored_schema.names)
        return stored_df.write.options(**folders.WRITE_OPTIONS).partitionBy(
            *self.folder_names
        )

    def _write(self, df: DataFrame, mode: str, options: dict[str, str]) -> None:
        with fallback_settings(df.sparkSession, _USE_ALL_CORES):
            self._writer(df).options(**options).mode(mode).parquet(self.root)

    def _spread(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid writing many small files.

        Skewed partitions are split across multiple tasks according to their size in bytes.
        """
        return df.hint("rebalance", *self.partition_columns)

    def _swap_in(self, df: DataFrame) -> None:
        self._write(df, "overwrite", {"partitionOverwriteMode": "dynamic"})

    def _swap_in_and_vacate(self, df: DataFrame, existing_keys: Sequence[str]) -> None:
        """Overwrite partitions, then truncate those under ``existing_keys`` with no new rows."""
        if not existing_keys:
            self._swap_in(self._spread(df))
            return
        written = self._swap_in_and_report(df)

        def truncate_stale_partitions(key: str) -> None:
            if key not in written:
                self._empty_key(key)
            else:
                self._empty_inner_partitions(key, keep=written[key])

        affected_keys = [
            key for key in existing_keys if self._is_nested or key not in written
        ]
        run_concurrently(
            self.spark,
            truncate_stale_partitions,
            affected_keys,
            _MAX_CONCURRENT_DELETES,
        )

    def _swap_in_and_report(self, df: DataFrame) -> dict[str, set[str]]:
        """Overwrite partitions and return the subpartition values written for each key.

        They are observed during the write, since a second read of the source could differ.
        """
        observation = Observation()
        partitions = to_json(collect_set(struct(*self.partition_columns))).alias(
            "written"
        )
        self._swap_in(self._spread(df).observe(observation, partitions))
        written: dict[str, set[str]] = {}
        for partition in json.loads(observation.get["written"]):
            key, *subpartitions = (
                str(partition[name]) for name in self.partition_columns
            )
            written.setdefault(key, set()).update(subpartitions)
        return written

    def _empty_key(self, key: str) -> None:
        """Truncate a key's partition. An empty partitioned overwrite creates no files."""
        writer = self._writer(empty_table(self.spark, self.schema)).mode("overwrite")
        writer.option("partitionOverwriteMode", "static").parquet(self._folder(key))

    def _empty_inner_partitions(self, key: str, keep: set[str]) -> None:
        """Truncate a key's subpartitions not in ``keep``, writing only within its directory."""
        key_column, subpartition_column = self.folder_names
        stale = (
            folders.list_partition_values(
                self.spark, self._folder(key), subpartition_column
            )
            - keep
        )
        if not stale:
            return
        schema = StructType(
            [field for field in self.stored_schema if field.name != key_column]
        )
        nulls = ", ".join(["NULL"] * (len(schema) - 1))
        view = f"partitions_{uuid.uuid4().hex}"
        reader = self.spark.read.options(
            partitionOverwriteMode="static", **folders.WRITE_OPTIONS
        )
        reader.schema(schema).parquet(self._folder(key)).createTempView(view)
        try:
            for value in sorted(stale):
                self.spark.sql(
                    f"INSERT OVERWRITE {view} PARTITION (`{subpartition_column}` = {value!r})"
                    f" SELECT {nulls} WHERE false"
                )
        finally:
            self.spark.catalog.dropTempView(view)
