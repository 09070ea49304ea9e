"""Readers for the source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType, TimestampNTZType

from spokelake.operators.trips import to_published
from spokelake.schema import CHANGE_SCHEMA, FEED_SCHEMA, RAW_TRIP_SCHEMA, STATION_SCHEMA

TABLE_SCHEMAS = {
    "trips": RAW_TRIP_SCHEMA,
    "trips_prior": RAW_TRIP_SCHEMA,
    "trip_feed": FEED_SCHEMA,
    "trip_changes": CHANGE_SCHEMA,
    "stations": STATION_SCHEMA,
}


def read_source(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table from any Spark data source, using the schema that the source reports.

    Pass ``schema`` for formats without an embedded schema, such as CSV and JSON. Timestamps without
    a time zone are interpreted as UTC.
    """
    df = spark.read.load(format=source_format, schema=schema, **options)
    ntz_columns = [
        field.name for field in df.schema if field.dataType == TimestampNTZType()
    ]
    if not ntz_columns:
        return df
    if spark.conf.get("spark.sql.session.timeZone") in ("UTC", "Etc/UTC"):
        # A plain cast preserves predicate pushdown, but it uses the session time zone.
        return df.withColumns(
            {name: col(name).cast("timestamp") for name in ntz_columns}
        )
    utc_columns = {
        name: concat(name, lit("Z")).cast("timestamp") for name in ntz_columns
    }
    return df.withColumns(utc_columns)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in a directory that contains one ``<name>.parquet`` per table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_source_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, inferring the schema from its files as a load does."""
    return read_source(spark, "parquet", {"path": table_path(data_dir, name)})


def read_raw_table(
    spark: SparkSession, data_dir: str, name: str = "trips"
) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_published_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips from ``data_dir`` and convert them to the published schema."""
    return to_published(read_raw_table(spark, data_dir))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer recognizes as empty."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")
