"""The station dimension table and station name history, derived from trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    stack,
    struct,
    unix_micros,
    when,
)

from spokelake.functions.text import clean_name
from spokelake.operators.tallies import sum_columns
from spokelake.operators.trips import filter_not_null
from spokelake.schema import PARTITION_DATE


def directory(trips: DataFrame) -> DataFrame:
    """Return each station's latest valid name, departures, arrivals and first and last seen times.

    Both endpoints of a trip use its start time. Ties between names with the same timestamp are
    broken by code point order.
    """
    endpoints = stack(
        lit(2),
        *("start_station_id", "start_station_name", lit(True)),
        *("end_station_id", "end_station_name", lit(False)),
    )
    events = trips.select(
        "start_time", endpoints.alias("station_id", "name", "is_departure")
    )
    # Selecting the latest name requires a sort, so pre-aggregate to one row per station and name.
    name_stats = (
        filter_not_null(events, "station_id")
        .groupBy("station_id", "name")
        .agg(
            count_if("is_departure").alias("departures"),
            count_if(~col("is_departure")).alias("arrivals"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
        .withColumn("name", clean_name("name"))
    )
    name_sort_key = when(
        col("name").isNotNull(), struct(-unix_micros("last_seen"), "name")
    )
    return name_stats.groupBy("station_id").agg(
        F.min(name_sort_key)["name"].alias("station_name"),
        *sum_columns("departures", "arrivals"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def name_history(trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station names, with each version valid until the next begins.

    Each day uses the most frequent name among the station's starts, so an occasional misspelling
    is not treated as a rename.
    """
    station_names = trips.select(
        col("start_station_id").alias("station_id"),
        col(PARTITION_DATE).alias("valid_from"),
        clean_name("start_station_name").alias("station_name"),
    )
    most_frequent_name = F.min(struct(-col("count"), "station_name"))["station_name"]
    daily_names = (
        filter_not_null(station_names, "station_id", "station_name")
        .groupBy("station_id", "valid_from", "station_name")
        .count()
        .groupBy("station_id", "valid_from")
        .agg(most_frequent_name.alias("station_name"))
    )
    station_window = Window.partitionBy("station_id").orderBy("valid_from")
    name_changes = daily_names.withColumn(
        "name_before", lag("station_name").over(station_window)
    ).filter(~col("station_name").eqNullSafe(col("name_before")))
    return name_changes.select(
        "station_id",
        row_number().over(station_window).alias("version"),
        "station_name",
        "valid_from",
        lead("valid_from").over(station_window).alias("valid_to"),
    )
