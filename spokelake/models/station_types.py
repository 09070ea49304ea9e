"""Station clustering by the hourly distribution of trip starts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    expr,
    lit,
    sqrt,
    zip_with,
)

from spokelake.operators.trips import filter_not_null
from spokelake.schema import PARTITION_HOUR
from spokelake.sources.scratch import Scratch

_HOURS = range(24)
_ITERATION_LIMITS = (100, 1_000, 10_000)


def usage_clusters(
    trips: DataFrame, clusters: int = 4, min_starts: int = 20, seed: int = 1
) -> DataFrame:
    """Cluster stations with k-means on their share of trip starts in each hour of the day.

    Stations with fewer than ``min_starts`` starts have no reliable profile and are excluded.
    ``distance`` is the Euclidean distance from a station's profile to its cluster centroid.
    """
    shares = [expr(f"sum(if(hour = {hour}, count, 0)) / sum(count)") for hour in _HOURS]
    profiles, station_count = Scratch(
        trips.sparkSession, "station-profiles"
    ).save_counted(
        filter_not_null(trips, "start_station_id")
        .groupBy("start_station_id", col(PARTITION_HOUR).alias("hour"))
        .count()
        .groupBy("start_station_id")
        .agg(F.sum("count").alias("start_count"), array(*shares).alias("profile"))
        .filter(col("start_count") >= min_starts)
    )
    if station_count == 0:
        assignments = profiles.withColumn("cluster_id", lit(0))
    else:
        points = profiles.withColumn("features", array_to_vector("profile"))
        assignments = _fit_k_means_to_convergence(points, clusters, seed).transform(
            points
        )

    mean_profile = array(*[expr(f"avg(profile[{hour}])") for hour in _HOURS])
    centroids = assignments.groupBy("cluster_id").agg(mean_profile.alias("centre"))
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(broadcast(centroids), "cluster_id").select(
        "start_station_id", "start_count", "cluster_id", distance.alias("distance")
    )


def _fit_k_means_to_convergence(
    points: DataFrame, clusters: int, seed: int
) -> KMeansModel:
    """Fit k-means, retrying with a higher iteration limit if it does not converge."""
    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=clusters, seed=seed, tol=1e-6, solver="row", predictionCol="cluster_id"
    )
    for max_iter in _ITERATION_LIMITS:
        model = k_means.setMaxIter(max_iter).fit(points)
        if model.summary.numIter < max_iter:
            return model
    raise RuntimeError(
        f"k-means did not converge in {_ITERATION_LIMITS[-1]} iterations"
    )
