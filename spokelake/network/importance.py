"""Station PageRank, which estimates where bikes accumulate given the observed trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from spokelake.network.iteration import Edges, iterate_until_converged
from spokelake.operators.trips import filter_not_null
from spokelake.schema import ROUTE
from spokelake.sources.scratch import Scratch, materialize

_STEPS_PER_CHECKPOINT = 6


def page_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute station PageRank scores that sum to 1, each with relative error within ``tolerance``.

    Iteratively solves ``mass = (1 - damping) + damping * inflow``. Mass reaching a dangling node (a
    station with no departures) is dropped, as uniform redistribution would only rescale the result.

    If an iteration's changes all lie in ``[min_delta, max_delta]``, each previous mass was between
    ``1 - max_delta / (1 - damping)`` and ``1 - min_delta / (1 - damping)`` times its limit. This
    bounds the relative error of each score and provides the convergence criterion.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance above 0")
    reset_prob = 1 - damping
    mass = col("mass")
    transition_prob = col("share")
    new_mass = reset_prob + damping * F.sum(mass * transition_prob)
    old_mass = F.max(when(transition_prob == 0, mass))
    min_delta = F.min("change")
    max_delta = F.max("change")

    with Scratch(trips.sparkSession, "page-rank") as scratch:
        routes = scratch.save(filter_not_null(trips, *ROUTE).groupBy(*ROUTE).count())
        stations = routes.select(explode(array(*ROUTE)).alias("station_id")).distinct()
        departures = F.sum("count").over(Window.partitionBy("start_station_id"))
        # Zero-weight self-loops keep every station in the state and expose its previous mass.
        transitions = routes.select(*ROUTE, col("count") / departures).union(
            stations.select("station_id", "station_id", lit(0.0))
        )
        edges = Edges(
            transitions.toDF("station_id", "next_station_id", "share"), scratch
        )

        def propagate_mass(state: DataFrame) -> DataFrame:
            return (
                edges.leaving(state)
                .groupBy(col("next_station_id").alias("station_id"))
                .agg(new_mass.alias("mass"), (new_mass - old_mass).alias("change"))
            )

        initial_state = stations.withColumn("mass", lit(1.0))
        not_converged = max_delta - min_delta > tolerance * (reset_prob - max_delta)
        masses = iterate_until_converged(
            initial_state, propagate_mass, not_converged, _STEPS_PER_CHECKPOINT, scratch
        )
        total_mass = masses.select(F.sum(mass)).scalar()
        return materialize(
            masses.select("station_id", (mass / total_mass).alias("score"))
        )
