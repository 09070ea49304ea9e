"""Capacity, distance and neighbour analyses that join trips to the operator's station register."""

import itertools
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from spokelake.days import DayRange
from spokelake.functions.globe import (
    EARTH_RADIUS_METRES,
    to_cartesian,
    haversine_metres,
)
from spokelake.functions.text import clean_label
from spokelake.operators.lookups import materialize_lookup
from spokelake.operators.ranking import top_per_group
from spokelake.operators.trips import MAX_RIDE_MINUTES, filter_date_range
from spokelake.schema import PARTITION_DATE, ROUTE
from spokelake.sources.scratch import Scratch, materialize
from spokelake.stations.activity import idle_spells
from spokelake.stations.directory import directory
from spokelake.stations.flow import stock_need

_FIRST_RADIUS_METRES = 500
_RADIUS_FACTOR = 8


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return the ``station_id`` and ``position`` of stations with valid coordinates."""
    has_valid_coordinates = col("latitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )
    position = struct("latitude", "longitude").alias("position")
    return stations.filter(has_valid_coordinates).select("station_id", position)


def check_dock_capacity(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare each station's daily dock requirement with its registered capacity.

    The daily requirement is the sum of the bikes and free docks from `stock_need`. Returns one row
    per station that has rides or is registered. Comparisons are null if the dock count is null or
    negative.
    """
    dock_count = col("dock_count")
    registered_stations = stations.select(
        "station_id",
        lit(True).alias("listed"),
        when(dock_count >= 0, dock_count).alias("dock_count"),
    )
    required_docks = col("bikes_needed") + col("docks_needed")
    peak_required = coalesce(F.max(required_docks), lit(0))
    return (
        stock_need(trips)
        .join(registered_stations, "station_id", "full")
        .groupBy("station_id", isnotnull("listed").alias("listed"), dock_count)
        .agg(
            count(required_docks).alias("active_days"),
            peak_required.alias("peak_need"),
            when(dock_count.isNotNull(), count_if(required_docks > dock_count)).alias(
                "days_over_capacity"
            ),
            when(
                dock_count.isNotNull(), greatest(peak_required - dock_count, lit(0))
            ).alias("docks_short"),
        )
    )


def compute_distance_ridden(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute daily straight-line distance in kilometres and mean speed by bike type.

    A trip is measured only if it has a valid duration and connects two different stations with
    valid coordinates.
    """
    start_col, end_col = ROUTE
    minutes = col("duration_minutes")
    is_one_way_ride = minutes.between(1, MAX_RIDE_MINUTES) & (
        col(start_col) != col(end_col)
    )
    bike_type = coalesce(clean_label("bike_type"), lit("unknown"))
    measured_hours = F.sum(when(isnotnull("km"), minutes)) / 60
    return (
        _with_distance_km(trips, stations)
        .withColumn("km", when(is_one_way_ride, col("km")))
        .groupBy(col(PARTITION_DATE).alias("date"), bike_type.alias("bike_type"))
        .agg(
            count("*").alias("ride_count"),
            count("km").alias("measured_count"),
            F.sum("km").alias("total_km"),
            (F.sum("km") / measured_hours).alias("average_kmh"),
        )
    )


def find_too_fast_trips(
    trips: DataFrame, stations: DataFrame, max_speed_kmh: float = 45
) -> DataFrame:
    """Return trips whose minimum implied speed exceeds ``max_speed_kmh``.

    ``least_kmh`` uses the straight-line distance and adds one minute to the duration, which is
    recorded in whole minutes. Trips with a null or negative duration, or without valid coordinates
    for both stations, are excluded.
    """
    minutes = col("duration_minutes")
    implied_speed = when(minutes >= 0, col("km") * 60 / (minutes + 1.0))
    return (
        _with_distance_km(trips, stations)
        .select(
            "trip_id",
            "bike_id",
            "start_time",
            *ROUTE,
            minutes,
            "km",
            implied_speed.alias("least_kmh")
        )
        .filter(col("least_kmh") > max_speed_kmh)
    )


def find_register_faults(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per station and register ``fault``, with ``trip_ends`` and ``last_seen``.

    Faults are ``not_listed`` (in trips but not in the register), ``never_used`` (no trips),
    ``no_position`` (missing or invalid coordinates), ``shared_position`` (duplicate coordinates)
    and ``no_docks`` (null or non-positive dock count).
    """
    positions = get_station_positions(stations)
    positions_with_counts = positions.join(
        positions.groupBy("position").count(), "position"
    )
    registered_stations = stations.select(
        "station_id", "dock_count", lit(True).alias("listed")
    )
    trip_ends = coalesce(col("departures") + col("arrivals"), lit(0))
    checks = {
        "not_listed": isnull("listed"),
        "never_used": trip_ends == 0,
        "no_position": col("listed") & isnull("position"),
        "shared_position": col("count") > 1,
        "no_docks": col("listed") & (coalesce("dock_count", lit(0)) < 1),
    }
    faults = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        directory(trips)
        .join(
            registered_stations.join(positions_with_counts, "station_id", "left"),
            "station_id",
            "full",
        )
        .withColumn("fault", explode(faults))
        .select("station_id", "fault", trip_ends.alias("trip_ends"), "last_seen")
    )


def compute_closure_spillover(
    trips: DataFrame,
    stations: DataFrame,
    history: DayRange,
    num_neighbours: int = 3,
    baseline_days: int = 28,
) -> DataFrame:
    """Compute the nearest stations' mean daily starts before and during each `idle_spells` period.

    Days without starts count as 0, and days before ``history`` are excluded from the baseline.
    """
    idle_start = col("first_idle_date")
    idle_end = col("last_idle_date")
    day = col(PARTITION_DATE)
    idle_periods = materialize(
        idle_spells(trips, history).select("station_id", idle_start, idle_end)
    )
    neighbours = find_nearest_stations(
        get_station_positions(stations),
        idle_periods.select("station_id"),
        num_neighbours,
    )
    daily_starts = (
        filter_date_range(trips, history)
        .groupBy(col("start_station_id").alias("starter"), day)
        .count()
    )
    baseline_start = greatest(date_sub(idle_start, baseline_days), lit(history.first))
    join_condition = (col("starter") == col("neighbour_id")) & day.between(
        baseline_start, idle_end
    )

    def mean_daily_starts(start_date: Column, end_date: Column) -> Column:
        total = F.sum(
            when(day.between(start_date, end_date), col("count")).otherwise(0)
        )
        return total / (datediff(end_date, start_date) + 1)

    return (
        idle_periods.join(neighbours, "station_id")
        .join(daily_starts, join_condition, "left")
        .groupBy(
            "station_id",
            idle_start,
            idle_end,
            "ranking",
            "neighbour_id",
            "distance_metres",
        )
        .agg(
            mean_daily_starts(baseline_start, date_sub(idle_start, 1)).alias(
                "starts_before"
            ),
            mean_daily_starts(idle_start, idle_end).alias("starts_during"),
        )
    )


def find_nearest_stations(
    positions: DataFrame, query_stations: DataFrame, k: int
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``station_id`` in ``query_stations``.

    ``positions`` comes from `get_station_positions`. Neighbours are ranked by distance in whole
    metres, then by id, and exclude the station itself.

    Stations are compared only within adjacent cells of a 3D grid. Those with too few neighbours are
    retried on a coarser grid, so the result is exact even for remote stations. Co-located stations
    share one search, and each position contributes at most ``k + 1`` candidates.
    """
    scratch = Scratch(positions.sparkSession, "neighbours")
    query_positions = positions.join(query_stations, "station_id", "left_semi")
    # Keep one extra candidate because a station can match itself.
    candidates = top_per_group(positions, ["position"], ["station_id"], k + 1).drop(
        "ranking"
    )
    pending = query_positions.select("position").distinct()
    completed = []
    radius = _FIRST_RADIUS_METRES
    while True:
        is_complete = (size("nearest") > k) | lit(
            radius > math.pi * EARTH_RADIUS_METRES + 1
        )
        matches, metrics = scratch.save_measured(
            _find_nearest_within_radius(pending, candidates, radius, k + 1),
            short=count_if(~is_complete),
        )
        completed.append(matches.filter(is_complete))
        if not metrics["short"]:
            break
        pending = matches.filter(~is_complete).select("position")
        radius = radius * _RADIUS_FACTOR
    neighbours = F.filter(
        "nearest", lambda neighbour: neighbour["neighbour_id"] != col("station_id")
    )
    return (
        query_positions.join(reduce(DataFrame.union, completed), "position")
        .select(
            "station_id", posexplode(F.slice(neighbours, 1, k)).alias("place", "other")
        )
        .select("station_id", (col("place") + 1).alias("ranking"), "other.*")
    )


def _with_distance_km(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the haversine ``km`` between a trip's stations; null if either lacks valid coordinates."""
    start_col, end_col = ROUTE
    positions = materialize_lookup(get_station_positions(stations))
    return (
        trips.join(positions.toDF(start_col, "origin"), start_col, "left")
        .join(positions.toDF(end_col, "destination"), end_col, "left")
        .withColumn("km", haversine_metres(col("origin"), col("destination")) / 1000)
    )


def _find_nearest_within_radius(
    origins: DataFrame, candidates: DataFrame, radius: int, k: int
) -> DataFrame:
    def grid_cell(position_col: str, offsets: Sequence[Column | int]) -> Column:
        axes = zip(to_cartesian(col(position_col)), offsets)
        return array(
            *(floor(coordinate / radius) + offset for coordinate, offset in axes)
        )

    cell_offsets = explode(
        lit([list(offsets) for offsets in itertools.product((-1, 0, 1), repeat=3)])
    )
    probes = origins.withColumn("steps", cell_offsets)
    probes = probes.withColumn(
        "cube", grid_cell("position", [col("steps")[axis] for axis in range(3)])
    )
    indexed_candidates = candidates.toDF("neighbour_id", "site").withColumn(
        "cube", grid_cell("site", (0, 0, 0))
    )
    distance = F.round(haversine_metres(col("position"), col("site"))).cast("long")
    matches = (
        probes.join(indexed_candidates, "cube")
        .withColumn("distance_metres", distance)
        .filter(distance < radius)
    )
    sort_keys = ["distance_metres", "neighbour_id"]
    nearest = sort_array(collect_list(struct(*sort_keys))).alias("nearest")
    return (
        top_per_group(matches, ["position"], sort_keys, k)
        .groupBy("position")
        .agg(nearest)
    )
