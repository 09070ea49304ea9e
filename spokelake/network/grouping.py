"""Group stations into networks (connected components) and service zones (communities)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spokelake.network.iteration import merge_nodes, build_station_links
from spokelake.operators.lookups import materialize_lookup
from spokelake.sources.scratch import Scratch, materialize


def networks(trips: DataFrame) -> DataFrame:
    """Return the id (lowest station id) and size of each station's connected component.

    Uses randomised contraction: each iteration relabels a node with the node of lowest random
    priority among itself and its neighbours. This is expected to remove a constant fraction of the
    nodes, so even a long chain of stations takes O(log n) iterations (Boegeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    with Scratch(trips.sparkSession, "networks") as scratch:
        members = merge_nodes(
            scratch.save(build_station_links(trips)), _random_merge_moves, scratch
        )
        components = _assign_group_ids(members, scratch)
        return materialize(components.toDF("station_id", "network_id", "network_size"))


def service_zones(trips: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Cluster stations into zones so that most trips start and end in the same zone.

    Starting from one zone per station, zones are merged greedily while modularity increases.
    Modularity is the fraction of trips within zones minus the fraction expected from zone volumes
    alone. A higher ``resolution`` gives smaller zones. Returns each station's ``zone_id`` (the
    zone's lowest station id), ``zone_size``, ``trip_ends`` and ``inside_share``, the fraction of
    those trip ends whose other end is in the same zone.
    """
    with Scratch(trips.sparkSession, "zones") as scratch:
        links, metrics = scratch.save_measured(
            build_station_links(trips), ends=F.sum("trips")
        )
        null_model_scale = resolution / (metrics["ends"] or 1)

        def choose_moves(zone_links: DataFrame, number: int) -> DataFrame:
            return _select_non_conflicting_moves(
                scratch.save(_propose_moves(zone_links, null_model_scale, number)),
                null_model_scale,
            )

        zones = scratch.save(
            _assign_group_ids(merge_nodes(links, choose_moves, scratch), scratch)
        )
        neighbour_zones = zones.select("station_id", "group_id").toDF(
            "neighbour", "far_zone_id"
        )
        intra_zone_trips = when(
            col("zone_id") == col("far_zone_id"), col("trips")
        ).otherwise(0)
        return materialize(
            links.join(neighbour_zones, "neighbour")
            .join(zones.toDF("node", "zone_id", "zone_size"), "node")
            .groupBy(col("node").alias("station_id"), "zone_id", "zone_size")
            .agg(
                F.sum("trips").alias("trip_ends"),
                try_divide(F.sum(intra_zone_trips), F.sum("trips")).alias(
                    "inside_share"
                ),
            )
        )


def _assign_group_ids(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``station_id``, ``group_id`` (the group's lowest station id) and ``group_size``."""
    groups = members.groupBy("group").agg(
        F.min("station_id").alias("group_id"), count("*").alias("group_size")
    )
    labelled = members.join(materialize_lookup(groups, scratch), "group")
    return labelled.select("station_id", "group_id", "group_size")


def _random_priority(node_col: str, number: int) -> Column:
    """Hash a node with the iteration number, passed as a string so Spark reuses generated code."""
    return xxhash64(lit(str(number)), node_col)


def _random_merge_moves(links: DataFrame, number: int) -> DataFrame:
    candidates = [
        struct(
            _random_priority(endpoint, number).alias("lot"),
            col(endpoint).alias("target"),
        )
        for endpoint in ("node", "neighbour")
    ]
    return (
        links.filter(col("node") != col("neighbour"))
        .groupBy("node")
        .agg(F.min(least(*candidates))["target"].alias("target"))
    )


def _propose_moves(links: DataFrame, null_model_scale: float, number: int) -> DataFrame:
    """Return each zone's best higher-volume neighbour by modularity gain, and a random priority."""
    volumes = links.groupBy("node").agg(F.sum("trips").cast("double").alias("volume"))
    priority, neighbour_priority = (
        _random_priority(endpoint, number) for endpoint in ("node", "neighbour")
    )
    volume = col("volume")
    neighbour_volume = col("far_volume")
    is_larger_neighbour = (neighbour_volume > volume) | (
        (neighbour_volume == volume) & (neighbour_priority > priority)
    )
    gain = col("trips") - null_model_scale * volume * neighbour_volume
    best_move = F.max(
        struct(
            gain, col("neighbour").alias("target"), "trips", volume, neighbour_volume
        )
    )
    return (
        links.join(volumes.toDF("neighbour", "far_volume"), "neighbour")
        .join(volumes, "node")
        .filter(is_larger_neighbour & (gain > 0))
        .groupBy("node")
        .agg(best_move.alias("best"))
        .select("node", "best.*", priority.alias("lot"))
    )


def _select_non_conflicting_moves(
    proposals: DataFrame, null_model_scale: float
) -> DataFrame:
    """Select proposed merges that each increase modularity when applied together.

    A zone cannot be both source and target: it moves only if its priority exceeds that of every
    incoming proposal. Each target ranks its proposals by trips per unit volume, descending, and
    rejects those with no gain after the preceding merges. At least one proposal is always accepted.
    """
    incoming_priorities = proposals.groupBy(col("target").alias("node")).agg(
        F.max("lot").alias("rival_lot")
    )
    candidates = proposals.join(incoming_priorities, "node", "left").filter(
        col("rival_lot").isNull() | (col("lot") > col("rival_lot"))
    )
    preceding_window = (
        Window.partitionBy("target")
        .orderBy(desc(col("trips") / col("volume")), "node")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_volume = col("far_volume") + coalesce(
        F.sum("volume").over(preceding_window), lit(0)
    )
    return (
        candidates.join(
            candidates.select(col("node").alias("target")), "target", "left_anti"
        )
        .withColumn("grown_volume", merged_volume)
        .filter(
            col("trips") - null_model_scale * col("volume") * col("grown_volume") > 0
        )
        .select("node", "target")
    )
