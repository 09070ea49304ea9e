"""Streaming jobs that maintain live metrics. Deliveries are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, window

from spokelake.operators.lookups import materialize_lookup
from spokelake.operators.quantiles import exact_percentiles
from spokelake.operators.tallies import mean_minutes, sum_columns, with_trip_measures
from spokelake.operators.trips import to_published, cast_ids, filter_not_null
from spokelake.reports.standard import select_top_stations, starts_per_station
from spokelake.schema import PARTITION_DATE
from spokelake.sources.snapshots import Snapshot
from spokelake.streaming.job import StreamJob
from spokelake.streaming.sinks import AppendLog, UpdateLog


def daily_totals(feed: DataFrame, root: str, id_bits: int = 32) -> StreamJob:
    """Maintain the trip count and mean duration for each day."""
    totals = (
        with_trip_measures(to_published(feed, id_bits))
        .groupBy(col(PARTITION_DATE).alias("date"))
        .agg(*sum_columns("trip_count"), mean_minutes().alias("average_duration"))
    )
    return _create_upsert_job(totals, root, ["date"])


def top_stations(
    feed: DataFrame, root: str, count: int = 5, id_bits: int = 32
) -> StreamJob:
    """Publish a snapshot of the top stations by cumulative starts after every micro-batch."""
    start_counts = starts_per_station(with_trip_measures(to_published(feed, id_bits)))
    snapshot = Snapshot(
        feed.sparkSession, root, "top_start_stations", start_counts.schema
    )

    def write_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        snapshot.write(select_top_stations(batch_df, count))

    return StreamJob(start_counts, "complete", write_snapshot, snapshot.read)


def rolling_starts(
    feed: DataFrame,
    root: str,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> StreamJob:
    """Maintain each station's start counts over sliding event-time windows."""
    counts = (
        filter_not_null(feed, "start_station_id", "start_time")
        .groupBy(
            "start_station_id", window("start_time", window_duration, slide_duration)
        )
        .count()
        .select("start_station_id", "window.start", "window.end", "count")
        .toDF("start_station_id", "window_start", "window_end", "start_count")
    )
    return _create_upsert_job(counts, root, ["start_station_id", "window_start"])


def bike_positions(feed: DataFrame, root: str, id_bits: int = 32) -> StreamJob:
    """Track the end station of each bike's latest trip, breaking ties by highest delivery id."""
    latest_trip = F.max(
        struct("start_time", "delivery_id", "end_station_id", "end_station_name")
    )
    positions = (
        filter_not_null(to_published(feed, id_bits), "bike_id", "end_station_id")
        .groupBy("bike_id")
        .agg(
            latest_trip["end_station_id"].alias("station_id"),
            latest_trip["end_station_name"].alias("station_name"),
            latest_trip["start_time"].alias("last_start_time"),
            latest_trip["delivery_id"].alias("delivery_id"),
        )
    )
    return _create_upsert_job(positions, root, ["bike_id"])


def long_trip_alerts(
    feed: DataFrame,
    history: DataFrame,
    root: str,
    percentile: int = 95,
    min_trips: int = 20,
    id_bits: int = 32,
) -> StreamJob:
    """Write an alert for each delivery whose duration exceeds its start station's threshold.

    The threshold is the given ``percentile`` of the station's durations in ``history``, which holds
    published trips and is read once, not per batch. Stations with fewer than ``min_trips``
    durations produce no alerts.
    """
    station_key = "start_station_id"
    station_percentiles = exact_percentiles(
        filter_not_null(history, station_key),
        [station_key],
        "duration_minutes",
        {"limit_minutes": percentile},
    )
    thresholds = materialize_lookup(
        station_percentiles.filter(col("value_count") >= min_trips).drop("value_count")
    )
    long_trips = feed.join(thresholds, station_key).filter(
        col("duration_minutes") > col("limit_minutes")
    )
    alerts = cast_ids(long_trips, id_bits).select(
        "delivery_id", "trip_id", station_key, "duration_minutes", "limit_minutes"
    )
    sink = AppendLog(feed.sparkSession, root, alerts.schema)
    return StreamJob(alerts, "append", sink.store, sink.read)


def _create_upsert_job(
    aggregated_df: DataFrame, root: str, keys: list[str]
) -> StreamJob:
    sink = UpdateLog(aggregated_df.sparkSession, root, aggregated_df.schema, keys)
    return StreamJob(aggregated_df, "update", sink.store, sink.read)
