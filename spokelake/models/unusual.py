"""Anomaly scores for detecting bad records and misuse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    log,
    signum,
    stack,
    struct,
    when,
)

from spokelake.functions.keys import fingerprint
from spokelake.models.duration import DurationModel
from spokelake.models.features import with_trip_features
from spokelake.operators.lookups import apply_join_hint
from spokelake.schema import PARTITION_HOUR, ROUTE
from spokelake.sources.scratch import Scratch

# Typical absolute difference between a ride's actual and predicted log duration.
USUAL_LOG_DEVIATION = 0.5
# Additive smoothing: the assumed number of outcomes and the pseudocount added to each.
PRIOR_VALUES = 24
PRIOR_COUNT = 0.5


def _context_outcome_keys() -> dict[str, tuple[Column, Column]]:
    """Return the hashed context and outcome keys for each categorical score component."""
    start, end = ROUTE
    components = {
        "route_surprise": (start, [end]),
        "rider_surprise": (start, ["rider_label"]),
        "hour_surprise": ("rider_label", ["is_weekend", PARTITION_HOUR]),
        "invalid_duration_surprise": (lit("any trip"), [signum("duration_minutes")]),
    }
    return {
        name: (
            fingerprint(lit(name), context),
            fingerprint(lit(name), context, *outcome_cols),
        )
        for name, (context, outcome_cols) in components.items()
    }


def score_trips(trips: DataFrame) -> DataFrame:
    """Compute an anomaly score for each trip relative to the others; higher is more unusual.

    ``score`` sums five surprisals (negative log-likelihoods): destination given start station,
    rider type given start station, hour and day type given rider type, duration validity, and the
    deviation of a positive duration from its prediction. Null, zero and negative durations are
    scored only by their frequency, so a common data quality issue does not mask misuse.
    ``main_reason`` names the largest component. Null is treated as its own category.
    """
    component_keys = _context_outcome_keys()
    surprisal_lookups = _build_surprisal_lookups(
        with_trip_features(trips), component_keys
    )
    scored = with_trip_features(DurationModel.fit(trips).predict(trips))
    for name, (_, outcome_key) in component_keys.items():
        keyed = scored.withColumn("choice", outcome_key)
        scored = keyed.join(surprisal_lookups[name], "choice", "left")

    minutes = col("duration_minutes")
    ratio = when(minutes > 0, minutes / col("predicted_minutes")).otherwise(1.0)
    deviation = F.abs(log(ratio))
    component_cols = [*component_keys, "duration_surprise"]
    reasons = [
        struct(
            col(name).alias("size"), lit(name.removesuffix("_surprise")).alias("reason")
        )
        for name in component_cols
    ]
    return scored.withColumn(
        "duration_surprise", deviation / USUAL_LOG_DEVIATION
    ).select(
        "trip_id",
        "start_time",
        *ROUTE,
        "subscriber_type",
        "duration_minutes",
        col("predicted_minutes").alias("typical_minutes"),
        *component_cols,
        sum(map(col, component_cols)).alias("score"),
        greatest(*reasons)["reason"].alias("main_reason"),
    )


def _build_surprisal_lookups(
    trips: DataFrame, component_keys: dict[str, tuple[Column, Column]]
) -> dict[str, DataFrame]:
    """Build a surprisal lookup table per score component in a single pass over the trips.

    Counts are leave-one-out, so a trip cannot lower its own score. Each lookup gets its own join
    hint, so the rider and hour joins avoid a shuffle even if the route lookup cannot be broadcast.
    """
    stack_args = [
        arg
        for index, pair in enumerate(component_keys.values())
        for arg in (lit(index), *pair)
    ]
    columns = ("kind", "situation", "choice")
    stacked = trips.select(stack(lit(len(component_keys)), *stack_args).alias(*columns))
    smoothed_count = col("count") - 1 + PRIOR_COUNT
    context_count = F.sum("count").over(Window.partitionBy("situation")) - 1
    surprisal = log(
        (context_count + PRIOR_VALUES * PRIOR_COUNT) / smoothed_count
    ).alias("surprise")
    component_filters = {
        name: col("kind") == index for index, name in enumerate(component_keys)
    }
    surprisals, row_counts = Scratch(trips.sparkSession, "surprises").save_measured(
        stacked.groupBy(*columns).count().select("kind", "choice", surprisal),
        **{name: count_if(condition) for name, condition in component_filters.items()},
    )
    return {
        name: apply_join_hint(
            surprisals.filter(condition).drop("kind").toDF("choice", name),
            row_counts[name],
        )
        for name, condition in component_filters.items()
    }
