"""Running batch functions on the executors, and putting their results beside the input rows."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing
from importlib import resources
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from spokelake.llm import arrays
from spokelake.sources import folders
from spokelake.sources.scratch import new_scratch_path

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare(spark: SparkSession) -> None:
    """Send the library to the executors, and bound Arrow batches unless the session does.

    The bound stays set, because the DataFrames that need it run later.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, arrays.BATCH_BYTES * 7 // 8)
    if spark.sparkContext not in _contexts_with_library:
        spark.sparkContext.addPyFile(_archive_library(spark))
        _contexts_with_library.add(spark.sparkContext)


def _archive_library(spark: SparkSession) -> str:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, source in _iter_modules(resources.files("spokelake"), "spokelake"):
            archive.writestr(name, source)
    file_system, path = folders.resolve(
        spark, new_scratch_path(spark, "spokelake") + ".zip"
    )
    with closing(file_system.create(path, False)) as file:
        file.write(content.getvalue())
    return file_system.makeQualified(path).toUri().toString()


def _iter_modules(
    folder: Path | zipfile.Path, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def make_text_udf(
    spark: SparkSession, compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Make a column function of one that maps a bounded batch of `arrays.well_formed` texts."""
    prepare(spark)

    def in_batches(texts: pa.Array) -> pa.Array:
        batches = (
            arrays.well_formed(texts[rows]) for rows in _iter_bounded_slices(texts)
        )
        return pa.concat_arrays([compute(batch) for batch in batches])

    in_batches.__name__ = compute.__name__
    return arrow_udf(in_batches, result_type)


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches with a function of this library."""
    prepare(rows.sparkSession)
    return rows.mapInArrow(compute, schema)


def iter_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches with a ``text`` to a bounded size; give each with its well-formed texts."""
    for batch in batches:
        for rows in _iter_bounded_slices(batch["text"]):
            yield batch[rows], arrays.well_formed(batch["text"][rows])


def _iter_bounded_slices(texts: pa.Array) -> Iterator[slice]:
    for rows in arrays.chunk_texts(texts):
        yield rows
        # Arrow would keep what it has freed, and NumPy cannot use that.
        pa.default_memory_pool().release_unused()
