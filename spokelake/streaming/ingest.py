"""Streaming jobs that ingest trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from spokelake.operators.trips import to_published
from spokelake.plans.id_index import IdIndex
from spokelake.plans.merges import apply_changes, get_latest_changes
from spokelake.schema import FEED_SCHEMA, PUBLISHED_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from spokelake.sources.dataset import TripDataset
from spokelake.sources.scratch import new_scratch_path
from spokelake.streaming.job import StreamJob
from spokelake.streaming.sinks import AppendLog, DeliveryAppender


def load_deliveries(
    feed: DataFrame, root: str, id_bits: int | None = None
) -> StreamJob:
    """Append each delivery, with its ``delivery_id``, to the partition for its start time."""
    extra_fields = [FEED_SCHEMA["delivery_id"]]
    dataset = TripDataset(
        feed.sparkSession, root, id_bits=id_bits, further_columns=extra_fields
    )

    def read_deliveries() -> DataFrame:
        return dataset.read().select("delivery_id", *PUBLISHED_SCHEMA.names)

    return StreamJob(
        dataset.prepare(feed),
        "append",
        DeliveryAppender(dataset).store,
        read_deliveries,
    )


def first_copies(feed: DataFrame, root: str, id_bits: int = 32) -> StreamJob:
    """Deduplicate the feed, writing each distinct trip once however late its duplicates arrive.

    A trip is new if its earliest and latest batch timestamps are equal. Unlike ``dropDuplicates``,
    this partially aggregates duplicates before the shuffle.
    """
    new_trips = (
        to_published(feed, id_bits)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*TRIP_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    sink = AppendLog(feed.sparkSession, root, TRIP_SCHEMA)
    return StreamJob(new_trips, "update", sink.store, sink.read)


def apply_corrections(
    changes: DataFrame, dataset: TripDataset, index: IdIndex | None = None
) -> StreamJob:
    """Merge each micro-batch of inserts, updates and deletes into the trip dataset.

    The state store holds each trip's latest change, including deletes, so an older change that
    arrives out of order has no effect. Each batch reads only the date partitions that the index
    lists for its ids. If no persistent index is given, the first batch builds one in scratch space.
    """
    index = index or IdIndex(dataset, new_scratch_path(dataset.spark, "id-index"))

    def merge_batch(latest_changes: DataFrame, _batch_id: int) -> None:
        apply_changes(dataset, latest_changes, index)

    return StreamJob(
        get_latest_changes(changes, dataset.id_bits),
        "update",
        merge_batch,
        dataset.read,
    )
