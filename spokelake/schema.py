"""Column names and schemas of the tables that the library reads and publishes.

All trip columns are nullable, and none is a unique key. ``delivery_id``, ``change_id`` and the
station table's ``station_id`` are unique keys.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PARTITION_DATE = "partition_date"
PARTITION_HOUR = "partition_hour"
PARTITION_NAMES = (PARTITION_DATE, PARTITION_HOUR)

# These ids are strings in the source and are cast to integers on load.
TEXT_ID_COLUMNS = ("trip_id", "bike_id", "end_station_id")
ROUTE = ("start_station_id", "end_station_id")

TRIP_SCHEMA = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("subscriber_type", StringType()),
        StructField("bike_id", LongType()),
        StructField("bike_type", StringType()),
        StructField("start_time", TimestampType()),
        StructField("start_station_id", LongType()),
        StructField("start_station_name", StringType()),
        StructField("end_station_id", LongType()),
        StructField("end_station_name", StringType()),
        StructField("duration_minutes", LongType()),
    ]
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

PUBLISHED_SCHEMA = StructType(
    [
        *TRIP_SCHEMA,
        StructField(PARTITION_DATE, DateType()),
        StructField(PARTITION_HOUR, IntegerType()),
    ]
)

RAW_TRIP_SCHEMA = StructType(
    [
        (
            StructField(field.name, StringType())
            if field.name in TEXT_ID_COLUMNS
            else field
        )
        for field in TRIP_SCHEMA
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("received_at", TimestampType()),
        *RAW_TRIP_SCHEMA,
    ]
)

CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("change_type", StringType()),
        *RAW_TRIP_SCHEMA,
    ]
)

STATION_SCHEMA = StructType(
    [
        StructField("station_id", LongType()),
        StructField("station_name", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("dock_count", IntegerType()),
    ]
)
