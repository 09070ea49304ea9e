"""Recover station ids and start dates that are missing in the source or nulled by casting."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    isnotnull,
    lit,
    stack,
    struct,
    unix_micros,
    when,
)

from spokelake.functions.clock import (
    HOUR_MICROS,
    micros_between,
    midnight,
    month_start,
    utc_date,
)
from spokelake.functions.text import clean_name
from spokelake.operators.lookups import materialize_lookup
from spokelake.operators.sequences import (
    filter_with_running_max,
    find_nearest_marked,
    time_block,
)
from spokelake.operators.trips import cast_ids, filter_not_null
from spokelake.schema import PARTITION_DATE
from spokelake.sources.scratch import materialize

_BIKE_START_KEYS = ["bike_id", "start_time"]
_MONTH_NAME_KEYS = ["month_start", "station_name"]


def stations_by_name(trips: DataFrame, min_percent: int = 90) -> DataFrame:
    """Infer missing ``start`` and ``end`` station ids from the station name.

    Stations can be renamed or share a name, so a name maps to an id only if that id accounts for
    at least ``min_percent`` of the name's occurrences with a non-null id in that month.
    """
    return (
        _explode_trip_endpoints(trips)
        .filter(col("station_id").isNull())
        .join(
            _infer_station_ids_from_names(trips, min_percent), _MONTH_NAME_KEYS, "left"
        )
        .select(
            "trip_id", "start_time", "trip_end", "station_name", "recovered_station_id"
        )
    )


def infer_end_stations(trips: DataFrame) -> DataFrame:
    """Infer missing end station ids from the start station of the bike's next trip.

    Nothing is inferred if the bike id is null or there is no next start within 24 hours.
    The search is limited to the same bike, on the trip's start date and the following day.
    """
    missing_end = materialize(
        trips.filter("end_station_id IS NULL").select("trip_id", *_BIKE_START_KEYS)
    )
    return missing_end.join(
        _build_next_start_lookup(trips, missing_end), _BIKE_START_KEYS, "left"
    ).select("trip_id", *_BIKE_START_KEYS, "inferred_station_id", "next_start_time")


def with_repaired_stations(
    trips: DataFrame, evidence: DataFrame, min_percent: int = 90
) -> DataFrame:
    """Fill null station ids as in `stations_by_name`, falling back to `infer_end_stations`.

    ``trips`` holds some or all rows of ``evidence``, which is scanned twice. The appended
    ``start_id_source`` and ``end_id_source`` columns are ``recorded``, ``name``, ``next_start``, or
    null if the id cannot be recovered. Only rows with a missing id are joined.
    """
    name_lookup = _infer_station_ids_from_names(evidence, min_percent)
    next_starts = _build_next_start_lookup(
        evidence, trips.filter("end_station_id IS NULL")
    )
    has_both_ids = (
        col("start_station_id").isNotNull() & col("end_station_id").isNotNull()
    )

    def fill_station_id(df: DataFrame, side: str, **fallbacks: Column) -> DataFrame:
        id_column = f"{side}_station_id"
        name = clean_name(f"{side}_station_name")
        candidates = {
            "recorded": col(id_column),
            "name": col("recovered_station_id"),
        } | fallbacks
        id_source = coalesce(
            *[when(value.isNotNull(), source) for source, value in candidates.items()]
        )
        return (
            df.select(
                "*", month_start(utc_date("start_time")), name.alias("station_name")
            )
            .join(name_lookup, _MONTH_NAME_KEYS, "left")
            .withColumns(
                {
                    id_column: coalesce(*candidates.values()),
                    f"{side}_id_source": id_source,
                }
            )
            .drop(*name_lookup.columns)
        )

    recorded_sources = dict.fromkeys(
        ["start_id_source", "end_id_source"], lit("recorded")
    )
    complete = trips.filter(has_both_ids).withColumns(recorded_sources)
    incomplete = trips.filter(~has_both_ids).join(next_starts, _BIKE_START_KEYS, "left")
    repaired = fill_station_id(
        fill_station_id(incomplete, "start"),
        "end",
        next_start=col("inferred_station_id"),
    )
    return complete.union(repaired.select(*complete.columns))


def infer_trip_dates(raw_trips: DataFrame, min_date: date) -> DataFrame:
    """Infer dates from trip ids for raw rows whose start time is null or before ``min_date``.

    Trip ids increase with time, so the nearest id with a valid start time on each side, at any
    distance, gives ``earliest_start`` and ``latest_start``. A valid duplicate of the trip itself is
    nearest on both sides. A date is inferred only if both sides have valid neighbours and they all
    start on the same day.
    """
    trips = cast_ids(raw_trips, columns=["trip_id"]).select("trip_id", "start_time")
    has_valid_start = isnotnull("start_time") & (
        col("start_time") >= midnight(min_date)
    )
    neighbours = materialize_lookup(
        find_nearest_marked(trips, "trip_id", has_valid_start)
    )

    earliest = F.min("start_time")
    latest = F.max("start_time")
    has_both_sides = F.min("side") != F.max("side")
    is_same_day = utc_date(earliest) == utc_date(latest)
    inferred_dates = (
        trips.filter(has_valid_start)
        .withColumnRenamed("trip_id", "nearest")
        .join(neighbours, "nearest")
        .groupBy(col("number").alias("trip_id"))
        .agg(
            earliest.alias("earliest_start"),
            latest.alias("latest_start"),
            when(has_both_sides & is_same_day, utc_date(earliest)).alias(
                "inferred_date"
            ),
        )
    )
    return trips.filter(~has_valid_start).join(
        materialize_lookup(inferred_dates), "trip_id", "left"
    )


def _explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    endpoints = stack(
        lit(2),
        *(lit("start"), clean_name("start_station_name"), "start_station_id"),
        *(lit("end"), clean_name("end_station_name"), "end_station_id"),
    ).alias("trip_end", "station_name", "station_id")
    return trips.select("trip_id", "start_time", month_start(PARTITION_DATE), endpoints)


def _infer_station_ids_from_names(trips: DataFrame, min_percent: int) -> DataFrame:
    """Materialize a mapping from month and station name to ``recovered_station_id``."""
    if not 50 < min_percent <= 100:
        raise ValueError(
            "min_percent must be a majority, so that a name implies at most one id"
        )
    return materialize(
        filter_not_null(_explode_trip_endpoints(trips), "station_name", "station_id")
        .groupBy(*_MONTH_NAME_KEYS, col("station_id").alias("recovered_station_id"))
        .count()
        .withColumn("uses", F.sum("count").over(Window.partitionBy(*_MONTH_NAME_KEYS)))
        .filter(col("count") * 100 >= col("uses") * min_percent)
        .drop("count", "uses")
    )


def _build_next_start_lookup(trips: DataFrame, missing_end: DataFrame) -> DataFrame:
    """Build a lookup of the bike's next start for each trip with a null end station id."""
    start_date = utc_date("start_time")
    search_dates = explode(array(start_date, date_add(start_date, 1))).alias(
        PARTITION_DATE
    )
    search_keys = materialize_lookup(
        missing_end.select("bike_id", search_dates).distinct()
    )
    bike_starts = (
        filter_not_null(trips, "bike_id")
        .join(search_keys, ["bike_id", PARTITION_DATE], "left_semi")
        .groupBy(*_BIKE_START_KEYS)
        .agg(
            F.min("start_station_id").alias("station_id"),
            F.max(col("end_station_id").isNull()).alias("lacks_end"),
        )
    )
    # With timestamps negated, the next start is the running maximum over the preceding rows.
    negated_start = -unix_micros("start_time")
    next_start = col("earlier_maximum")
    is_within_24h = (
        micros_between("start_time", next_start["start_time"]) <= 24 * HOUR_MICROS
    )
    next_starts = filter_with_running_max(
        bike_starts,
        keys=["bike_id"],
        order=negated_start,
        block=-time_block("start_time"),
        value=when(
            isnotnull("station_id"), struct(negated_start, "start_time", "station_id")
        ),
        condition=col("lacks_end") & is_within_24h,
    ).select(
        *_BIKE_START_KEYS,
        next_start["station_id"].alias("inferred_station_id"),
        next_start["start_time"].alias("next_start_time"),
    )
    return materialize_lookup(next_starts)
