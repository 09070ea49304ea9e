"""File and directory helpers for any Hadoop file system accessible to the Spark session."""

import uuid
from collections.abc import Iterable
from contextlib import AbstractContextManager, closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from spokelake.session import fallback_settings

WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Parquet pages have their own checksums, so ``file:`` paths need no ``.crc`` sidecar files.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` of a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, which resolves identically in every job."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, path = resolve(spark, location)
    with closing(file_system.create(path, False)) as file:
        file.write(text.encode())


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Like `write_text`, but rename a temporary file so readers never see a partial write."""
    temp_suffix = f".{uuid.uuid4().hex}.draft"
    write_text(spark, location + temp_suffix, text)
    file_system, path = resolve(spark, location)
    if not file_system.rename(path.suffix(temp_suffix), path):
        raise OSError(f"could not write {location}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    file_system, path = resolve(spark, location)
    with closing(file_system.open(path)) as file:
        return file.readAllBytes().decode()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's immediate children; empty if it does not exist."""
    file_system, path = resolve(spark, directory)
    if not file_system.exists(path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(path)]


def list_partition_values(spark: SparkSession, directory: str, column: str) -> set[str]:
    """Return the partition values of a directory's immediate ``column=value`` subdirectories."""
    prefix = f"{column}="
    return {
        name[len(prefix) :]
        for name in list_names(spark, directory)
        if name.startswith(prefix)
    }


def partition_names(spark: SparkSession, directory: str) -> tuple[str, ...]:
    """Infer partition column names from a data file's path; empty if there are no data files."""
    file_system, path = resolve(spark, directory)
    levels = (
        _find_data_file_path(file_system, path, top=True)
        if file_system.exists(path)
        else None
    )
    return tuple(name.partition("=")[0] for name in levels or ())


def filter_nonempty_folders(
    spark: SparkSession, directory: str, names: Iterable[str]
) -> list[str]:
    """Return the named subdirectories that contain data. Each search stops at the first file."""
    file_system, path = resolve(spark, directory)
    return [
        n
        for n in names
        if _find_data_file_path(file_system, path.suffix(f"/{n}")) is not None
    ]


def _find_data_file_path(
    file_system: JavaObject, path: JavaObject, top: bool = False
) -> list[str] | None:
    """Return the partition directories leading to a data file, ignoring root-level files."""
    for entry in file_system.listStatus(path):
        name = entry.getPath().getName()
        if name.startswith((".", "_")):
            continue
        if entry.isFile():
            if not top:
                return []
        elif (
            "=" in name
            and (subdirs := _find_data_file_path(file_system, entry.getPath()))
            is not None
        ):
            return [name, *subdirs]
    return None


def bulk_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Run partition discovery with one task per core instead of one task per directory."""
    # Enforce a minimum, since a cluster with dynamic allocation may have very few cores so far.
    parallelism = str(max(spark.sparkContext.defaultParallelism, 16))
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return fallback_settings(spark, {config_key: parallelism})
