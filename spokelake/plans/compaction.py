"""Compact the small files that appends create in a dataset's partitions."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, count_if, pmod, xxhash64

from spokelake.operators.calendar import collect_distinct_dates
from spokelake.operators.lookups import apply_join_hint
from spokelake.sources.dataset import TripDataset
from spokelake.sources.scratch import materialize

ROWS_PER_FILE = 1_000_000


def count_partition_files(
    dataset: TripDataset, days: Iterable[date] | None = None
) -> DataFrame:
    """Count the data ``files`` and ``rows`` per partition without reading any data columns."""
    return (
        dataset.read_with_positions(days)
        .groupBy(*dataset.partition_columns)
        .agg(count_if(col("row_index") == 0).alias("files"), count("*").alias("rows"))
    )


def compact(
    dataset: TripDataset,
    rows_per_file: int = ROWS_PER_FILE,
    days: Iterable[date] | None = None,
) -> DataFrame:
    """Rewrite partitions that have more files than needed, optionally limited to ``days``.

    Row contents are unchanged. An interrupted job loses no data: compacted files are fully written
    before they replace the originals, and the next run completes an interrupted swap. Concurrent
    writes to the dataset are not allowed. Returns ``files_before`` and ``files_after`` for each
    partition.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    dataset.complete_rewrites()
    counts_before = materialize(count_partition_files(dataset, days))
    fragmented_df = counts_before.withColumn(
        "needed", ceil(col("rows") / rows_per_file)
    ).filter(col("files") > col("needed"))
    fragmented_days = collect_distinct_dates(fragmented_df)
    if fragmented_days:
        _rewrite_partitions(dataset, fragmented_df, fragmented_days, rows_per_file)

    partition_columns = list(dataset.partition_columns)
    counts_after = count_partition_files(dataset, fragmented_days).select(
        *partition_columns, col("files").alias("recounted")
    )
    return counts_before.join(counts_after, partition_columns, "left").select(
        *partition_columns,
        col("files").alias("files_before"),
        coalesce("recounted", "files").alias("files_after"),
    )


def _rewrite_partitions(
    dataset: TripDataset, fragmented_df: DataFrame, days: list[date], rows_per_file: int
) -> None:
    """Rewrite each fragmented partition, using the ``needed`` column as its target file count."""
    partition_columns = list(dataset.partition_columns)
    partition_count, row_count = fragmented_df.agg(count("*"), F.sum("rows")).first()
    task_count = max(
        row_count // rows_per_file, dataset.spark.sparkContext.defaultParallelism
    )
    # Assign output files by hashing the source file name and row index. This distributes duplicate
    # rows evenly and is deterministic across task retries.
    file_bucket = pmod(xxhash64("file_name", "row_index"), "needed").alias("new_file")
    trips = dataset.read_with_positions(days).join(
        apply_join_hint(fragmented_df, partition_count), partition_columns
    )
    with dataset.rewriting(trips.select(*dataset.columns(), file_bucket)) as staged_df:
        dataset.overwrite_partitions(
            staged_df.repartition(task_count, *partition_columns, "new_file")
        )
