"""Merge change records and late-arriving trips into the stored trips.

Locating the affected ids scans the ``trip_id`` column of the whole dataset and its archive. Jobs
that merge frequently can pass an `IdIndex` to read only the candidate days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from spokelake.functions.keys import is_in_keys
from spokelake.operators.comparison import count_rows_by_side
from spokelake.operators.lookups import materialize_lookup, filter_by_ids, join_on_id
from spokelake.operators.trips import (
    to_published,
    cast_ids,
    filter_not_null,
    with_partition_keys,
)
from spokelake.plans.archive import TripArchive
from spokelake.plans.history import TripHistory
from spokelake.plans.id_index import IdIndex
from spokelake.schema import PARTITION_DATE, TRIP_COLUMNS
from spokelake.sources.dataset import TripDataset
from spokelake.sources.scratch import Scratch, materialize

_NON_KEY_COLUMNS = [name for name in TRIP_COLUMNS if name != "trip_id"]


def get_latest_changes(changes: DataFrame, id_bits: int = 32) -> DataFrame:
    """Deduplicate raw changes to the latest per trip, by ``changed_at`` and then ``change_id``.

    Changes without a valid trip id are dropped. Supports both batch and streaming DataFrames.
    """
    latest_change = max_by(
        struct("change_type", *_NON_KEY_COLUMNS), struct("changed_at", "change_id")
    )
    return (
        filter_not_null(cast_ids(changes, id_bits), "trip_id")
        .groupBy("trip_id")
        .agg(latest_change.alias("change"))
        .select("trip_id", "change.*")
    )


def apply_changes(
    dataset: TripDataset, latest_changes: DataFrame, index: IdIndex | None = None
) -> list[date]:
    """Apply one change per trip, as from `get_latest_changes`, and return the rewritten days.

    All existing rows for a changed trip are deleted, then one new row is inserted unless the change
    is a delete or has no start time. Only days whose rows differ are rewritten, so reapplying the
    same changes either modifies no files or completes an interrupted merge. Concurrent writes to
    the dataset are not allowed.

    An archived trip is deleted from the archive. Its new row stays in the dataset until the next
    archival.
    """
    dataset.complete_rewrites()
    if archive := TripArchive.of(dataset):
        archive.complete_rewrites()
    with Scratch(dataset.spark, "changes") as scratch:
        latest_changes, id_count = scratch.save_counted(latest_changes)
        ids = latest_changes.select("trip_id")
        upserts_df = _incoming_trips(latest_changes)
        candidate_days = index and index.days_near(ids, id_count)
        matched_df = filter_by_ids(dataset.read(candidate_days), ids, id_count, scratch)

        changed_days = _find_changed_days(matched_df, upserts_df)
        if changed_days:
            retained_df = join_on_id(
                dataset.read(changed_days), ids, id_count, "left_anti"
            )
            dataset.rewrite(
                retained_df.unionByName(upserts_df, allowMissingColumns=True),
                changed_days,
            )
        archived_days = (
            archive.remove_trips(ids, id_count, candidate_days) if archive else []
        )
    return sorted({*changed_days, *archived_days})


def merge_changes(
    dataset: TripDataset, changes: DataFrame, index: IdIndex | None = None
) -> list[date]:
    """Merge raw inserts, updates and deletes, applying only the latest change for each trip."""
    return apply_changes(dataset, get_latest_changes(changes, dataset.id_bits), index)


def merge_late_trips(
    dataset: TripDataset, feed: DataFrame, index: IdIndex | None = None
) -> DataFrame:
    """Append the first delivery of each new trip id to the partition for its start date.

    Existing files are not rewritten, and merging the same feed is idempotent. Returns
    ``added_rows`` for each day that received rows. Archived trips count as already stored.
    """
    first_deliveries = (
        filter_not_null(to_published(feed, dataset.id_bits), "trip_id")
        .unionByName(dataset.read([]), allowMissingColumns=True)
        .groupBy("trip_id")
        .agg(min_by(struct(*dataset.columns()), struct("delivery_id")).alias("trip"))
        .select("trip.*")
    )
    with Scratch(dataset.spark, "late-trips") as scratch:
        staged_df, id_count = scratch.save_counted(first_deliveries)
        existing_df = TripHistory(dataset).read(
            index and index.days_near(staged_df, id_count)
        )
        # A broadcast filter runs before this distinct; a shuffle join receives deduplicated ids.
        existing_ids = existing_df.select("trip_id").distinct()
        matched_ids = filter_by_ids(
            existing_ids, staged_df.select("trip_id"), id_count, scratch
        )
        new_trips = staged_df.join(
            materialize_lookup(matched_ids, scratch), "trip_id", "left_anti"
        )
        dataset.append(new_trips)
        return materialize(
            new_trips.groupBy(PARTITION_DATE).agg(count("*").alias("added_rows"))
        )


def preview_change_impact(
    trips: DataFrame, changes: DataFrame, id_bits: int = 32
) -> DataFrame:
    """Preview how `merge_changes` would affect the daily reports, without modifying the trips.

    For each affected day, returns the number of rows removed and added, along with the trip count
    and mean duration before and after the merge.
    """
    scratch = Scratch(trips.sparkSession, "changes")
    latest_changes, id_count = scratch.save_counted(
        get_latest_changes(changes, id_bits)
    )
    changed_ids = latest_changes.select("trip_id", lit(True).alias("is_changed"))
    columns = [PARTITION_DATE, "trip_id", "duration_minutes"]
    existing_df = join_on_id(trips, changed_ids, id_count, "left").select(
        *columns, lit(True).alias("before"), col("is_changed").isNull().alias("after")
    )
    upserts_df = _incoming_trips(latest_changes).select(*columns, lit(False), lit(True))
    exists_before = col("before")
    exists_after = col("after")
    duration = col("duration_minutes")
    return (
        existing_df.union(upserts_df)
        .groupBy(col(PARTITION_DATE).alias("date"))
        .agg(
            count_if(~exists_after).alias("removed_rows"),
            count_if(~exists_before).alias("added_rows"),
            count(when(exists_before, col("trip_id"))).alias("trips_before"),
            count(when(exists_after, col("trip_id"))).alias("trips_after"),
            avg(when(exists_before, duration)).alias("average_duration_before"),
            avg(when(exists_after, duration)).alias("average_duration_after"),
        )
        .filter(col("removed_rows") + col("added_rows") > 0)
    )


def _incoming_trips(latest_changes: DataFrame) -> DataFrame:
    is_upsert = col("start_time").isNotNull() & ~col("change_type").eqNullSafe("delete")
    return with_partition_keys(latest_changes.filter(is_upsert)).drop("change_type")


def _find_changed_days(matched_df: DataFrame, upserts_df: DataFrame) -> list[date]:
    """Return the days that differ, comparing ids first and full rows only where the ids match."""

    def compare_by_day(columns: Sequence[str], day_filter: Column) -> dict[date, bool]:
        row_counts = count_rows_by_side(
            [PARTITION_DATE, *columns], lost=matched_df, gained=upserts_df
        )
        is_changed = bool_or(col("lost") != col("gained"))
        return dict(
            row_counts.filter(day_filter)
            .groupBy(PARTITION_DATE)
            .agg(is_changed)
            .collect()
        )

    changed_by_day = compare_by_day(["trip_id"], lit(True))
    days_with_same_ids = [
        day for day, is_changed in changed_by_day.items() if not is_changed
    ]
    if days_with_same_ids:
        changed_by_day |= compare_by_day(
            TRIP_COLUMNS, is_in_keys(PARTITION_DATE, days_with_same_ids)
        )
    return sorted(day for day, is_changed in changed_by_day.items() if is_changed)
