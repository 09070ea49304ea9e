"""Trip duration prediction."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit, log

from spokelake.functions.keys import fingerprint
from spokelake.models.features import with_trip_features
from spokelake.operators.lookups import materialize_lookup
from spokelake.operators.trips import rides
from spokelake.schema import PARTITION_HOUR, ROUTE
from spokelake.sources.scratch import Scratch

# Pseudo-count of zero-effect rides added to each group, shrinking its effect towards zero.
PRIOR_RIDES = 1.5

# The groupings in a tier are fitted from one aggregate table. Aggregating by all five keys would
# give nearly one row per ride; with two tiers, the larger table has one row per route.
_TIERS = (("_rider", "_time"), ("_end", "_start", "_pair"))


def _groupings() -> dict[str, Column]:
    """Return the grouping key expressions, ordered from coarse to fine."""
    start, end = ROUTE
    return {
        "_rider": fingerprint("rider_label", "bike_label", "is_round_trip"),
        "_time": fingerprint("is_weekend", PARTITION_HOUR),
        "_end": fingerprint(end, "is_round_trip"),
        "_start": fingerprint(start, "is_round_trip"),
        # Both directions of a route take about as long, so they share one effect.
        "_pair": fingerprint(least(start, end), greatest(start, end), "is_round_trip"),
    }


@dataclass(frozen=True)
class DurationModel:
    """Additive model of log duration: a baseline plus one effect per grouping.

    Each grouping is fitted to the residuals of the coarser ones. Unseen values have zero effect,
    so a new route falls back to its station effects, and a new station to rider and time effects.
    """

    baseline: float
    effects: Sequence[DataFrame]

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit on trips with a plausible duration, using one pass per tier."""
        keyed = with_trip_features(rides(trips)).withColumns(_groupings())
        baseline, effects = 0.0, []
        for tier in _TIERS:
            offset, tier_effects = _fit_tier(
                _sum_effects(keyed, baseline, effects), tier
            )
            baseline += offset
            effects += tier_effects
        return cls(baseline, effects)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Append ``predicted_minutes``, the typical duration of trips with the same features."""
        keyed = with_trip_features(trips).withColumns(_groupings())
        predictions = _sum_effects(keyed, self.baseline, self.effects)
        return predictions.select(
            *trips.columns, exp("_log_minutes").alias("predicted_minutes")
        )

    def errors(self, trips: DataFrame) -> DataFrame:
        """Append the absolute errors, in minutes, of the model and its baseline.

        Only trips with a plausible duration are evaluated.
        """
        actual = col("duration_minutes")
        return self.predict(rides(trips)).withColumns(
            {
                "error": F.abs(actual - col("predicted_minutes")),
                "guess_error": F.abs(actual - math.exp(self.baseline)),
            }
        )


def _fit_tier(df: DataFrame, tier: Sequence[str]) -> tuple[float, list[DataFrame]]:
    """Fit the residuals of ``_log_minutes``; return their mean and an effect table per grouping."""
    count = col("count")
    residual_sum = col("total")
    fitted = col("_log_minutes")
    totals = df.groupBy(*tier).agg(
        F.count("*").alias("count"),
        F.sum(log("duration_minutes") - fitted).alias("total"),
    )
    effect = F.sum(residual_sum - count * fitted) / (F.sum(count) + PRIOR_RIDES)
    effects: list[DataFrame] = []
    with Scratch(df.sparkSession, "duration-model") as scratch:
        totals, metrics = scratch.save_measured(
            totals, mean=F.sum(residual_sum) / F.sum(count)
        )
        mean_residual = metrics["mean"] or 0.0
        for key in tier:
            groups = _sum_effects(totals, mean_residual, effects).groupBy(key)
            effects.append(
                materialize_lookup(groups.agg(effect.alias(f"{key}_effect")))
            )
    return mean_residual, effects


def _sum_effects(
    df: DataFrame, baseline: float, effects: Sequence[DataFrame]
) -> DataFrame:
    total = lit(baseline)
    for table in effects:
        join_key, effect_col = table.columns
        df = df.join(table, join_key, "left")
        total += coalesce(effect_col, lit(0.0))
    return df.withColumn("_log_minutes", total)
