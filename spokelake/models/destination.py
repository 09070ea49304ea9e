"""Destination prediction from a trip's start station."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    desc,
    get,
    lit,
    stack,
    when,
)

from spokelake.operators.lookups import materialize_lookup
from spokelake.operators.ranking import top_per_group
from spokelake.operators.trips import filter_not_null
from spokelake.schema import ROUTE
from spokelake.sources.scratch import Scratch

CHOICES = ("first_choice", "second_choice", "third_choice")
# Weight of trips in the reverse direction, which also indicate that two stations are close.
RETURN_WEIGHT = 0.25


@dataclass(frozen=True)
class DestinationModel:
    """Top destinations per start station, with the most popular ones overall as a fallback."""

    likeliest: DataFrame
    popular: Sequence[int]

    @classmethod
    def fit(cls, trips: DataFrame) -> DestinationModel:
        """Fit on trips with both station ids. Only their end stations can be predicted."""
        start, end = ROUTE
        count = col("count").cast("double")
        edges = stack(
            lit(2), *(start, end, count), *(end, start, count * RETURN_WEIGHT)
        )
        with Scratch(trips.sparkSession, "destination-model") as scratch:
            route_counts = scratch.save(
                filter_not_null(trips, *ROUTE).groupBy(*ROUTE).count()
            )
            arrivals = scratch.save(
                route_counts.groupBy(end).agg(F.sum(count).alias("arrivals"))
            )
            candidates = (
                route_counts.select(edges.alias(start, end, "weight"))
                .groupBy(*ROUTE)
                .agg(F.sum("weight").alias("weight"))
                .join(arrivals, end)
            )
            by_popularity = [desc("arrivals"), end]
            by_weight = [desc("weight"), *by_popularity]
            top_candidates = top_per_group(candidates, [start], by_weight, len(CHOICES))
            top_destinations = top_candidates.groupBy(start).agg(
                *[
                    F.max(when(col("ranking") == rank, col(end))).alias(name)
                    for rank, name in enumerate(CHOICES, start=1)
                ]
            )
            popular = [
                row[end] for row in arrivals.orderBy(*by_popularity).take(len(CHOICES))
            ]
            return cls(materialize_lookup(top_destinations), popular)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Append the top three distinct destinations, null-padded if training had fewer."""
        candidates = array(*CHOICES, *self._popular_stations())
        ranked = array_except(candidates, array(lit(None).cast("long")))
        return trips.join(self.likeliest, "start_station_id", "left").select(
            *trips.columns,
            *[get(ranked, i).alias(name) for i, name in enumerate(CHOICES)],
        )

    def errors(self, trips: DataFrame) -> DataFrame:
        """Append the 0/1 errors of the model and the most-popular-stations baseline.

        Only trips with both station ids are evaluated.
        """

        def top_k_error(*choices: Column | str) -> Column:
            is_hit = array_contains(array(*choices), col("end_station_id"))
            return when(is_hit, 0).otherwise(1)

        return self.predict(filter_not_null(trips, *ROUTE)).withColumns(
            {
                "error": top_k_error(*CHOICES),
                "guess_error": top_k_error(*self._popular_stations()),
            }
        )

    def _popular_stations(self) -> list[Column]:
        return [lit(station).cast("long") for station in self.popular]
