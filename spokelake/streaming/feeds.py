"""File-based streaming sources."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokelake.sources import folders
from spokelake.sources.scratch import new_scratch_path
from spokelake.sources.tables import read_raw_table, table_path


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using an explicit schema."""
    file_system, path = folders.resolve(spark, source_dir)
    if not file_system.isDirectory(path):
        raise NotADirectoryError(
            f"a stream needs a folder for files to arrive in, not {source_dir}"
        )
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of approximately ``batches`` micro-batches.

    A micro-batch reads whole files, so a table with too few is first rewritten into smaller files.
    """
    table = read_raw_table(spark, data_dir, table_name)
    source_dir = table_path(data_dir, table_name)
    if len(table.inputFiles()) < batches:
        source_dir = new_scratch_path(spark, table_name)
        writer = table.write.options(**folders.WRITE_OPTIONS)
        writer.option("maxRecordsPerFile", math.ceil(table.count() / batches)).parquet(
            source_dir
        )
        table = spark.read.schema(table.schema).parquet(source_dir)
    files_per_batch = max(len(table.inputFiles()) // batches, 1)
    return read_file_stream(spark, source_dir, table.schema, files_per_batch)
