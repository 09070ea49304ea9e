"""Shortest paths from the busiest station, weighted by median ride duration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, desc, explode, lit, struct

from spokelake.network.iteration import Edges, iterate_until_converged
from spokelake.operators.quantiles import exact_percentiles
from spokelake.operators.trips import rides, filter_not_null
from spokelake.schema import ROUTE
from spokelake.sources.scratch import Scratch, materialize

_STEPS_PER_CHECKPOINT = 6


def times_from_hub(trips: DataFrame) -> DataFrame:
    """Return each reachable station's shortest time from the hub and the fewest legs achieving it.

    The hub is the station with the most departures, with ties broken by lowest id. Each leg is
    weighted by its route's median duration. Uses Bellman-Ford: each iteration relaxes the outgoing
    edges of the stations whose time just improved, until none improves.
    """
    start, end = ROUTE
    medians = exact_percentiles(
        rides(filter_not_null(trips, *ROUTE)),
        ROUTE,
        "duration_minutes",
        {"minutes": 50},
    )
    is_ride = col("legs") == 1
    # The self-loop sorts first on ties, so only a strictly better path is marked as improved.
    candidate_path = struct(
        (col("total_minutes") + col("minutes")).alias("total_minutes"),
        (col("leg_count") + col("legs")).alias("leg_count"),
        is_ride.alias("improved"),
    )

    with Scratch(trips.sparkSession, "quickest-times") as scratch:
        routes = scratch.save(medians)
        stations = routes.select(explode(array(*ROUTE)).alias("station_id")).distinct()
        route_edges = routes.filter(col(start) != col(end)).select(
            *ROUTE, "minutes", lit(1)
        )
        self_loops = stations.select("station_id", "station_id", lit(0), lit(0))
        legs = route_edges.union(self_loops).toDF(
            "station_id", "next_station_id", "minutes", "legs"
        )
        edges = Edges(legs, scratch)

        def relax_edges(state: DataFrame) -> DataFrame:
            return (
                edges.leaving(state)
                .filter(col("improved") | ~is_ride)
                .groupBy("next_station_id")
                .agg(F.min(candidate_path).alias("best"))
                .select(col("next_station_id").alias("station_id"), "best.*")
            )

        times = iterate_until_converged(
            _find_busiest_station(routes),
            relax_edges,
            bool_or("improved"),
            _STEPS_PER_CHECKPOINT,
            scratch,
        )
        return materialize(times.drop("improved"))


def _find_busiest_station(routes: DataFrame) -> DataFrame:
    return (
        routes.groupBy(col("start_station_id").alias("station_id"))
        .agg(F.sum("value_count").alias("starts"))
        .orderBy(desc("starts"), "station_id")
        .limit(1)
        .select(
            "station_id",
            lit(0).cast("long").alias("total_minutes"),
            lit(0).alias("leg_count"),
            lit(True).alias("improved"),
        )
    )
