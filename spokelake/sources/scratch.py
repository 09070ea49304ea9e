"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts a plan's lineage, outlives any executor and has a known size.
"""

from __future__ import annotations

import functools
import itertools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from spokelake.session import SKEW_JOIN_SETTINGS, fallback_settings, is_single_machine
from spokelake.sources import folders

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[ExitStack | None] = ContextVar("working_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared scratch root."""
    scratch_dir = f"{_working_area(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    if scope := _scope.get():
        scope.callback(_remove, spark, scratch_dir)
    return scratch_dir


def _remove(spark: SparkSession, own_folder: str) -> None:
    file_system, path = folders.resolve(spark, own_folder)
    file_system.delete(path, True)


def _working_area(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="spokelake-", ignore_cleanup_errors=True)


@contextmanager
def working_scope() -> Iterator[None]:
    """On exit, delete every directory allocated by `new_scratch_path` within the block.

    Write or collect results inside the block, because they may read from those directories.
    """
    with ExitStack() as cleanup_stack:
        token = _scope.set(cleanup_stack)
        try:
            yield
        finally:
            _scope.reset(token)


class Scratch:
    """A unique scratch directory for one job's intermediate tables.

    As a context manager, it deletes the directory on exit. Otherwise the tables are retained until
    the enclosing `working_scope` exits, because DataFrames returned to the caller still read them.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)
        self._numbers = itertools.count()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        _remove(self._spark, self._folder)

    def new_location(self) -> str:
        """Return an unused path in the scratch directory."""
        return f"{self._folder}/{next(self._numbers)}"

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows as Parquet and return a DataFrame that reads them back."""
        location = self.new_location()
        with fallback_settings(
            rows.sparkSession, SKEW_JOIN_SETTINGS | _SHUFFLE_CLEANUP_SETTINGS
        ):
            rows.write.options(**folders.WRITE_OPTIONS).parquet(location)
        return self._spark.read.schema(rows.schema).parquet(location)

    def save_measured(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `save`, but also return named aggregate metrics observed during the write."""
        observation = Observation()
        metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.save(rows.observe(observation, *metric_exprs)), observation.get

    def save_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like `save`, but also return the row count."""
        saved_df, metrics = self.save_measured(rows, rows=count("*"))
        return saved_df, metrics["rows"]


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage, for repeated reads or before its inputs change."""
    return Scratch(rows.sparkSession, "table").save(rows)
