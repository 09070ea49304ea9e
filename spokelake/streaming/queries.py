"""Entry points that replay a recorded feed through a streaming job and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from spokelake.plans.queries import load_dataset
from spokelake.sources.scratch import new_scratch_path
from spokelake.sources.tables import read_published_trips
from spokelake.streaming import ingest, live
from spokelake.streaming.feeds import replay_table
from spokelake.streaming.job import StreamJob


def _run_to_completion(job: StreamJob) -> DataFrame:
    return job.drain(new_scratch_path(job.rows.sparkSession, "stream-checkpoint"))


def stream_partitioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries into a partitioned dataset as they arrive.

    Late-arriving trips are written to the partition for their start time, so no backfill is needed.
    Each delivery is written exactly once, with its ``delivery_id``.
    """
    feed = replay_table(spark, data_dir, "trip_feed")
    return _run_to_completion(
        ingest.load_deliveries(feed, new_scratch_path(spark, "deliveries"))
    )


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip feed.

    Docks resend trips, even weeks later. Deliveries are duplicates if all ten trip columns match
    after casting, so an amended trip is kept as a separate row.
    """
    feed = replay_table(spark, data_dir, "trip_feed")
    return _run_to_completion(
        ingest.first_copies(feed, new_scratch_path(spark, "distinct-trips"))
    )


def stream_change_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into the trip dataset as they arrive, in any order.

    This keeps the dataset current between nightly merges. A late-arriving change never overrides a
    newer one, including a delete. Returns all stored rows.
    """
    dataset = load_dataset(spark, data_dir, hourly=False)
    return _run_to_completion(
        ingest.apply_corrections(replay_table(spark, data_dir, "trip_changes"), dataset)
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the trip count and mean duration for each day.

    Provides both daily reports without waiting for the nightly load. Late-arriving trips count
    towards their start date, and deliveries are not deduplicated.
    """
    feed = replay_table(spark, data_dir, "trip_feed")
    return _run_to_completion(
        live.daily_totals(feed, new_scratch_path(spark, "daily-totals"))
    )


def stream_top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five stations by start count.

    A snapshot is published after every micro-batch for dashboards. Counts and ordering follow the
    same rules as ``top_start_stations``.
    """
    feed = replay_table(spark, data_dir, "trip_feed")
    return _run_to_completion(
        live.top_stations(feed, new_scratch_path(spark, "top-stations"))
    )


def stream_station_rolling_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's starts in one-hour windows that slide every 15 minutes.

    Lets dispatchers spot demand spikes as they develop. A trip counts in the four windows that
    contain its start time, however late it arrives.
    """
    feed = replay_table(spark, data_dir, "trip_feed")
    return _run_to_completion(
        live.rolling_starts(feed, new_scratch_path(spark, "rolling-starts"))
    )


def stream_bike_last_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each bike's last known station.

    Helps staff locate a bike. The station comes from the trip with the latest start time, so an
    older trip that arrives late does not overwrite it.
    """
    feed = replay_table(spark, data_dir, "trip_feed")
    return _run_to_completion(
        live.bike_positions(feed, new_scratch_path(spark, "bike-positions"))
    )


def stream_long_trip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming trip that is unusually long for its start station.

    The bike was probably not docked properly. The threshold is the 95th percentile of the station's
    historical durations; stations with fewer than twenty are skipped.
    """
    feed = replay_table(spark, data_dir, "trip_feed")
    history = read_published_trips(spark, data_dir)
    return _run_to_completion(
        live.long_trip_alerts(feed, history, new_scratch_path(spark, "alerts"))
    )
