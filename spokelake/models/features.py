"""Trip features shared by several models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokelake.functions.clock import is_weekend
from spokelake.functions.text import clean_label
from spokelake.schema import PARTITION_DATE


def with_trip_features(trips: DataFrame) -> DataFrame:
    """Append ``rider_label``, ``bike_label``, ``is_weekend`` and ``is_round_trip``."""
    return trips.withColumns(
        {
            "rider_label": clean_label("subscriber_type"),
            "bike_label": clean_label("bike_type"),
            "is_weekend": is_weekend(PARTITION_DATE),
            "is_round_trip": col("start_station_id") == col("end_station_id"),
        }
    )
