"""Row-level validation that loads valid rows and quarantines invalid ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from spokelake.functions.clock import midnight, utc_date
from spokelake.operators.trips import MAX_RIDE_MINUTES, cast_ids, require_trip_columns
from spokelake.schema import PARTITION_DATE, RAW_TRIP_SCHEMA, TRIP_COLUMNS
from spokelake.sources.dataset import PartitionedDataset, TripDataset

ACCEPTED = "accepted"
QUARANTINE_SCHEMA = StructType([*RAW_TRIP_SCHEMA, StructField("verdict", StringType())])


def with_verdict(raw_trips: DataFrame, first_day: date, id_bits: int = 32) -> DataFrame:
    """Return the raw trip columns with a ``verdict``: the first failed check, or ``accepted``."""
    id_columns = {"trip_number": col("trip_id"), "end_number": col("end_station_id")}
    duration = col("duration_minutes")
    verdict = (
        when(col("start_time").isNull(), "no_start_time")
        .when(col("start_time") < midnight(first_day), "before_first_day")
        .when(col("trip_number").isNull(), "bad_trip_id")
        .when(
            col("start_station_id").isNull() | col("end_number").isNull(), "no_station"
        )
        .when(
            duration.isNull() | ~duration.between(1, MAX_RIDE_MINUTES), "bad_duration"
        )
        .otherwise(ACCEPTED)
    )
    parsed_trips = cast_ids(
        raw_trips.withColumns(id_columns), id_bits, list(id_columns)
    )
    return parsed_trips.select(*TRIP_COLUMNS, verdict.alias("verdict"))


def load_validated(
    source: DataFrame, dataset: TripDataset, quarantine_root: str, first_day: date
) -> DataFrame:
    """Overwrite the dataset with valid source rows and the quarantine with invalid ones.

    Quarantined rows keep their raw values and are partitioned by verdict. Returns row counts by
    start date and verdict, computed from the written data.
    """
    require_trip_columns(source)
    quarantine = PartitionedDataset(
        dataset.spark, quarantine_root, QUARANTINE_SCHEMA, ["verdict"]
    )
    validated = with_verdict(source, first_day, dataset.id_bits)
    is_valid = col("verdict") == ACCEPTED
    quarantine.replace(validated.filter(~is_valid))
    dataset.replace(dataset.prepare(validated.filter(is_valid)))

    rejected = quarantine.read().select(
        utc_date("start_time").alias("start_date"), "verdict"
    )
    accepted = dataset.read().select(PARTITION_DATE, lit(ACCEPTED))
    return (
        rejected.union(accepted)
        .groupBy("start_date", "verdict")
        .agg(count("*").alias("row_count"))
    )
