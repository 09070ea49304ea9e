"""Detect drift in daily value distributions, such as after an unannounced upstream change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, stack, struct, when

from spokelake.operators.calendar import count_with_prior_weeks
from spokelake.schema import PARTITION_DATE, PARTITION_HOUR


def mix_drift(trips: DataFrame, weeks: int = 4) -> DataFrame:
    """Measure daily distribution drift in rider type, bike type, start hour and duration.

    The baseline is the same weekday in the preceding ``weeks``. ``drift`` is the total variation
    distance: the share of the day's rows that would have to change value to match the baseline.
    ``most_shifted_value`` is the value whose share changed most. Strings are not normalized, since
    a new spelling counts as drift. Durations are bucketed and labeled by lower bound: 0, 1, 2, 4,
    8 and so on. A day is omitted if it or its baseline has no rows.
    """
    duration_bucket = floor(F.pow(2, length(F.bin("duration_minutes")) - 1))
    dimensions = {
        "subscriber_type": col("subscriber_type"),
        "bike_type": col("bike_type"),
        "start_hour": col(PARTITION_HOUR),
        "duration_band": when(col("duration_minutes") < 1, 0).otherwise(
            duration_bucket
        ),
    }
    stack_args = [
        arg
        for name, column in dimensions.items()
        for arg in (lit(name), column.cast("string"))
    ]
    stacked = stack(lit(len(dimensions)), *stack_args).alias("aspect", "value")
    counts = count_with_prior_weeks(
        trips.select(PARTITION_DATE, stacked), ["aspect", "value"], weeks
    )

    window = Window.partitionBy("date", "aspect")
    day_total = col("row_count")
    baseline_total = col("earlier_rows")
    # Compare shares over a common denominator so that equal differences tie exactly.
    scaled_diff = F.abs(
        col("count") * baseline_total.cast("double")
        - col("earlier_count") * day_total.cast("double")
    )
    return (
        counts.withColumn("row_count", F.sum("count").over(window))
        .withColumn("earlier_rows", F.sum("earlier_count").over(window))
        .filter((day_total > 0) & (baseline_total > 0))
        .groupBy("date", "aspect", "row_count")
        .agg(
            (F.sum(scaled_diff) / day_total / F.max(baseline_total) / 2).alias("drift"),
            F.min(struct(-scaled_diff, "value"))["value"].alias("most_shifted_value"),
        )
    )
