"""Rider type (pass or ticket) classification."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    min_by,
    struct,
    when,
    xxhash64,
)

from spokelake.functions.keys import fingerprint
from spokelake.functions.text import clean_label
from spokelake.models.features import with_trip_features
from spokelake.operators.trips import filter_not_null
from spokelake.schema import PARTITION_HOUR
from spokelake.sources.scratch import Scratch, materialize

# Smoothing pseudo-count added to each feature value, split by the overall label distribution.
PRIOR_TRIPS = 20

# Sentinel feature value present on every trip. It provides the label counts and makes the majority
# class a candidate for every trip.
_ANY_TRIP = 0


def _feature_values() -> Column:
    duration_bucket = floor(log2("duration_minutes"))
    features = [
        ("start_station_id",),
        ("is_weekend", PARTITION_HOUR),
        (duration_bucket, "bike_label", "is_round_trip"),
    ]
    values = (
        fingerprint(lit(index), *columns) for index, columns in enumerate(features)
    )
    return array(lit(_ANY_TRIP), *values)


@dataclass(frozen=True)
class RiderTypeModel:
    """Naive Bayes classifier on start station, time of week and ride characteristics.

    ``evidence`` has a row per observed (``value``, ``rider_label``) pair, however rare the label.
    ``log_share`` is the label's log prior, and ``lift`` is its log-likelihood gain over a label
    never seen with that feature value. A label with no lift cannot outscore the majority class
    (``commonest``), so unobserved pairs need no row.
    """

    commonest: str | None
    evidence: DataFrame | None

    @classmethod
    def fit(cls, trips: DataFrame) -> RiderTypeModel:
        """Fit in a single pass over the trips that have a ``subscriber_type``."""
        label = col("rider_label")
        count = col("count")
        is_total = col("value") == _ANY_TRIP
        observations = filter_not_null(with_trip_features(trips), "rider_label").select(
            label, explode(_feature_values()).alias("value")
        )
        with Scratch(trips.sparkSession, "rider-type-model") as scratch:
            counts, metrics = scratch.save_measured(
                observations.groupBy(label, "value").count(),
                trips=F.sum(when(is_total, count)),
                commonest=F.min(when(is_total, struct(-count, label)))["rider_label"],
            )
            if not metrics["trips"]:
                return cls(None, None)
            prior = (count / metrics["trips"]).alias("share")
            lift = when(is_total, 0.0).otherwise(
                log1p(count / col("share") / PRIOR_TRIPS)
            )
            evidence = (
                counts.filter(~is_total | (label == metrics["commonest"]))
                .join(counts.filter(is_total).select(label, prior), "rider_label")
                .select(
                    "value", label, log("share").alias("log_share"), lift.alias("lift")
                )
            )
            return cls(metrics["commonest"], materialize(evidence))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Append ``predicted_type``, which is null only if the training data had no labels.

        Each distinct combination of feature values is scored once. Ties are broken alphabetically
        by label.
        """
        if self.evidence is None:
            return trips.withColumn("predicted_type", lit(None).cast("string"))
        featurized = with_trip_features(trips).withColumn("_values", _feature_values())
        # Round so that floating-point summation order cannot affect tie-breaking.
        score = F.round(F.max("log_share") + F.sum("lift"), 9)
        predictions = materialize(
            featurized.select("_values")
            .distinct()
            .select(
                xxhash64("_values").alias("_case"), explode("_values").alias("value")
            )
            .join(self.evidence, "value")
            .groupBy("_case", "rider_label")
            .agg((-score).alias("cost"))
            .groupBy("_case")
            .agg(
                min_by("rider_label", struct("cost", "rider_label")).alias(
                    "predicted_type"
                )
            )
        )
        keyed = featurized.withColumn("_case", xxhash64("_values"))
        return keyed.join(predictions, "_case", "left").select(
            *trips.columns, "predicted_type"
        )

    def errors(self, trips: DataFrame) -> DataFrame:
        """Append the 0/1 errors of the model and the majority-class baseline.

        Only labelled trips are evaluated.
        """
        actual = clean_label("subscriber_type")
        return self.predict(trips.filter(actual.isNotNull())).withColumns(
            {
                "error": when(actual == col("predicted_type"), 0).otherwise(1),
                "guess_error": when(actual == lit(self.commonest), 0).otherwise(1),
            }
        )
