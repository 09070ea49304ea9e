"""Tests for merge, refresh, validation and compaction jobs: affected files and idempotency."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from spokelake.plans.compaction import compact
from spokelake.plans.loads import TripLoader
from spokelake.plans.merges import merge_changes, merge_late_trips
from spokelake.plans.reconciliation import reconcile, refresh_stale_days
from spokelake.plans.validation import load_validated
from spokelake.sources.dataset import TripDataset
from spokelake.sources.partitioned import UnfinishedRewriteError
from tests.building import (
    change,
    delivery,
    get_file_mtimes,
    list_leftover_paths,
    make_published_df,
    make_raw_df,
    trip,
)
from tests.comparing import collect_rows

STORED_TRIPS = [
    trip(1, "2024-04-27 07:00"),
    trip(2, "2024-04-28 07:00"),
    trip(2, "2024-04-29 07:00"),
    trip(3, "2024-04-29 08:00"),
    trip(None, "2024-04-29 08:00"),
]


def april_dates(*days):
    return [date(2024, 4, day) for day in days]


def loaded(spark, root, rows=STORED_TRIPS, **loader_options):
    loader = TripLoader(make_raw_df(spark, rows), root, **loader_options)
    loader.load_all()
    return loader.dataset


def get_trip_partitions(dataset):
    return collect_rows(
        dataset.read().selectExpr("trip_id", "day(partition_date)", "partition_hour")
    )


@pytest.mark.parametrize("hourly", [True, False])
def test_merge_moves_trips_and_rewrites_only_affected_days(spark, tmp_path, hourly):
    dataset = loaded(spark, tmp_path, hourly=hourly)
    unaffected_mtimes = get_file_mtimes(tmp_path / "partition_date=2024-04-27")
    changes = [
        change(1, "update", trip("002", "2024-04-30 09:00"), issued="2024-05-06 10:00"),
        change(2, "delete", trip(2, None), issued="2024-05-06 09:00"),
        change(3, "update", trip(3, "2024-04-29 11:00")),
        change(4, "update", trip(3, None)),
        change(5, "delete", trip(None, None)),
    ]
    changes = make_raw_df(spark, changes, "trip_changes")

    assert merge_changes(dataset, changes) == april_dates(28, 29, 30)
    assert get_trip_partitions(dataset) == [(None, 29, 8), (1, 27, 7), (2, 30, 9)]
    assert get_file_mtimes(tmp_path / "partition_date=2024-04-27") == unaffected_mtimes

    mtimes_after_merge = get_file_mtimes(tmp_path)
    assert merge_changes(dataset, changes) == []
    assert get_file_mtimes(tmp_path) == mtimes_after_merge
    assert list_leftover_paths(tmp_path) == []


def test_merge_handles_extreme_timestamps(spark, tmp_path):
    start_times = [
        "0001-01-01 00:00",
        "0001-01-01 05:00",
        "1582-10-10 06:00",
        "1582-10-10 07:00",
    ]
    dataset = loaded(
        spark, tmp_path, [trip(n, start) for n, start in zip([1, 2, 1, 3], start_times)]
    )
    changes_df = make_raw_df(
        spark, [change(1, "update", trip(1, "9999-12-31 23:00"))], "trip_changes"
    )
    assert merge_changes(dataset, changes_df) == [
        date.min,
        date(1582, 10, 10),
        date.max,
    ]
    assert get_trip_partitions(dataset) == [(1, 31, 23), (2, 1, 5), (3, 10, 7)]


def test_rewrite_fails_on_32_bit_id_overflow_without_data_loss(spark, tmp_path):
    int64_dataset = loaded(spark, tmp_path, [trip(3_000_000_000), trip(1)], id_bits=64)
    changes_df = make_raw_df(
        spark, [change(1, "delete", trip(1, None))], "trip_changes"
    )
    with pytest.raises(Exception, match="needs more than 32 id bits"):
        merge_changes(TripDataset(spark, tmp_path, id_bits=32), changes_df)
    assert get_trip_partitions(int64_dataset) == [(1, 29, 8), (3_000_000_000, 29, 8)]


def test_late_trips_are_appended_once_without_rewriting_files(spark, tmp_path):
    dataset = loaded(spark, tmp_path)
    mtimes_before = get_file_mtimes(tmp_path)
    feed = [
        delivery(1, trip(1, "2024-04-30 07:00")),
        delivery(2, trip(4, None)),
        delivery(4, trip(4, "2024-04-29 09:00")),
        delivery(3, trip("+4", "2024-04-28 09:00")),
        delivery(5, trip("n/a", "2024-04-28 09:00")),
    ]
    feed = make_raw_df(spark, feed, "trip_feed")

    assert collect_rows(merge_late_trips(dataset, feed)) == [(date(2024, 4, 28), 1)]
    mtimes_after_merge = get_file_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after_merge.items()
    assert collect_rows(merge_late_trips(dataset, feed)) == []
    assert get_file_mtimes(tmp_path) == mtimes_after_merge


def test_append_does_not_commit_orphaned_task_files(spark, tmp_path):
    dataset = loaded(spark, tmp_path, [trip(1)])
    file = next(tmp_path.rglob("*.parquet"))
    orphan_dir = (
        tmp_path
        / "_temporary/0/task_1_0001_m_000000"
        / file.parent.relative_to(tmp_path)
    )
    orphan_dir.mkdir(parents=True)
    (orphan_dir / "part-orphan.parquet").write_bytes(file.read_bytes())

    dataset.append(dataset.prepare(make_raw_df(spark, [trip(2)])))
    assert get_trip_partitions(dataset) == [(1, 29, 8), (2, 29, 8)]


def test_refresh_reloads_only_stale_days_and_is_idempotent(spark, tmp_path):
    loaded(spark, tmp_path)
    unaffected_mtimes = get_file_mtimes(tmp_path / "partition_date=2024-04-27")
    source_trips = [
        trip("01", "2024-04-27 07:00"),
        *STORED_TRIPS[2:],
        STORED_TRIPS[4],
        trip(9, "2024-04-30 07:00"),
    ]
    loader = TripLoader(make_raw_df(spark, source_trips), tmp_path)

    assert [row[1:] for row in collect_rows(refresh_stale_days(loader))] == [
        (False, 1, 1, 1, 10),
        (True, 1, 0, 0, None),
        (True, 3, 4, 2, 40),
    ]
    assert get_file_mtimes(tmp_path / "partition_date=2024-04-27") == unaffected_mtimes

    mtimes_after_refresh = get_file_mtimes(tmp_path)
    assert not any(row.reloaded for row in refresh_stale_days(loader).collect())
    assert get_file_mtimes(tmp_path) == mtimes_after_refresh


def test_reconcile_compares_row_contents_when_counts_match(spark):
    row_a = {"bike_type": "a"}
    row_b = {"bike_type": "b"}
    source_stored_pairs = [
        ([row_a, row_b], [row_b, row_a]),
        ([row_a, row_a], [row_b, row_b]),
        ([row_a, row_a, row_b], [row_a, row_b, row_b]),
        ([{"bike_type": None}], [{"bike_type": ""}]),
        ([{"trip_id": None, "bike_id": "7"}], [{"trip_id": "7", "bike_id": None}]),
        ([row_a | {"minutes": 1}, row_b], [row_a, row_b | {"minutes": 1}]),
    ]
    source_trips, stored_trips = (
        [
            trip(start=f"2024-04-0{day}", **row)
            for day, rows in enumerate(rows_by_day, 1)
            for row in rows
        ]
        for rows_by_day in zip(*source_stored_pairs)
    )
    report_df = reconcile(
        make_published_df(spark, source_trips), make_published_df(spark, stored_trips)
    )
    assert [row[3:] for row in collect_rows(report_df)] == [
        (0, 0, "current"),
        (2, 2, "stale"),
        (1, 1, "stale"),
        (1, 1, "stale"),
        (1, 1, "stale"),
        (2, 2, "stale"),
    ]


def test_narrower_source_integer_type_does_not_trigger_reload(spark, tmp_path):
    source_df = make_raw_df(spark, STORED_TRIPS)
    source_df = source_df.withColumn(
        "duration_minutes", source_df.duration_minutes.cast("smallint")
    )
    loader = TripLoader(source_df, tmp_path)
    loader.load_all()
    assert [row.reloaded for row in refresh_stale_days(loader).collect()] == [False] * 3


def test_validation_quarantines_raw_rejects_and_rerun_overwrites_both_outputs(
    spark, tmp_path
):
    dataset = TripDataset(spark, tmp_path / "trips")
    quarantine_path = str(tmp_path / "quarantine")
    # The second ID is intentionally malformed.
    first_batch = [trip(1), trip(" x2 ", minutes=0), trip(3, None)]
    load_validated(
        make_raw_df(spark, first_batch), dataset, quarantine_path, date(2024, 1, 1)
    )
    rejected_df = spark.read.parquet(quarantine_path).select("trip_id", "verdict")
    assert collect_rows(rejected_df) == [
        (" x2 ", "bad_trip_id"),
        ("3", "no_start_time"),
    ]

    second_batch = [
        trip(4, "2024-04-30 08:00"),
        trip(5, "2024-04-30 08:00", minutes=1441),
    ]
    counts_df = load_validated(
        make_raw_df(spark, second_batch), dataset, quarantine_path, date(2024, 1, 1)
    )
    assert collect_rows(counts_df) == [
        (*april_dates(30), "accepted", 1),
        (*april_dates(30), "bad_duration", 1),
    ]


def test_validation_writes_nothing_if_a_column_is_missing(spark, tmp_path):
    source_df = make_raw_df(spark, STORED_TRIPS).drop("bike_id")
    dataset = TripDataset(spark, tmp_path / "trips")
    with pytest.raises(ValueError, match="bike_id"):
        load_validated(source_df, dataset, tmp_path / "quarantine", date(2024, 1, 1))
    assert list(tmp_path.iterdir()) == []


@pytest.fixture
def fragmented(spark, tmp_path):
    """Build three hour partitions in four appends: many duplicates, a few rows, and a single file."""
    dataset = TripDataset(spark, tmp_path)
    for batch_index in range(4):
        rows = [trip(1, "2024-04-29 07:00")] * 50 + [
            trip(batch_index, "2024-04-29 08:00")
        ]
        rows += [trip(9, "2024-04-29 09:00")] * (batch_index == 0)
        dataset.append(dataset.prepare(make_raw_df(spark, rows)))
    return dataset


def test_compaction_preserves_rows_and_splits_duplicates_across_files(
    fragmented, tmp_path
):
    expected_rows = collect_rows(fragmented.read())
    unaffected_mtimes = get_file_mtimes(
        tmp_path / "partition_date=2024-04-29/partition_hour=9"
    )

    assert collect_rows(compact(fragmented, days=april_dates(30))) == []
    report_df = compact(fragmented, rows_per_file=100)

    assert [row[1:] for row in collect_rows(report_df)] == [
        (7, 4, 2),
        (8, 4, 1),
        (9, 1, 1),
    ]
    assert collect_rows(fragmented.read()) == expected_rows
    assert (
        get_file_mtimes(tmp_path / "partition_date=2024-04-29/partition_hour=9")
        == unaffected_mtimes
    )
    stored_types = [
        pq.read_schema(f).field("trip_id").type for f in tmp_path.rglob("*.parquet")
    ]
    assert stored_types == ["int32"] * 4

    mtimes_after_compaction = get_file_mtimes(tmp_path)
    compact(fragmented, rows_per_file=100)
    assert get_file_mtimes(tmp_path) == mtimes_after_compaction


def test_failed_compaction_preserves_all_rows(spark, fragmented, tmp_path):
    int64_dataset = TripDataset(spark, tmp_path, id_bits=64)
    int64_dataset.append(
        int64_dataset.prepare(
            make_raw_df(spark, [trip(3_000_000_000, "2024-04-29 08:00")])
        )
    )
    expected_rows = collect_rows(int64_dataset.read())
    with pytest.raises(Exception, match="needs more than 32 id bits"):
        compact(TripDataset(spark, tmp_path, id_bits=32))
    assert collect_rows(int64_dataset.read()) == expected_rows


def inject_swap_failure(dataset, partition_dir):
    """Make partition swaps fail after deleting the old files and before adding the new ones."""

    def fail_swap(_df):
        for file in partition_dir.glob("*.parquet"):
            file.unlink()
        raise OSError("made-up outage")

    dataset._swap_in = fail_swap


def test_compaction_recovers_from_interrupted_swap(spark, fragmented, tmp_path):
    expected_rows = collect_rows(fragmented.read())
    inject_swap_failure(
        fragmented, tmp_path / "partition_date=2024-04-29/partition_hour=7"
    )
    with pytest.raises(OSError, match="made-up outage"):
        compact(fragmented)

    reopened_dataset = TripDataset(spark, tmp_path)
    new_trips_df = reopened_dataset.prepare(
        make_raw_df(spark, [trip(8, "2024-04-29 07:00")])
    )
    with pytest.raises(UnfinishedRewriteError):
        reopened_dataset.append(new_trips_df)
    compact(reopened_dataset)
    assert collect_rows(reopened_dataset.read()) == expected_rows

    reopened_dataset.append(new_trips_df)
    compact(reopened_dataset)
    assert reopened_dataset.read().count() == len(expected_rows) + 1


def test_merge_recovers_from_interrupted_swap(spark, tmp_path):
    dataset = loaded(spark, tmp_path)
    changes = [change(1, "delete", trip(2, None)), change(2, "delete", trip(3, None))]
    changes = make_raw_df(spark, changes, "trip_changes")
    inject_swap_failure(
        dataset, tmp_path / "partition_date=2024-04-29/partition_hour=8"
    )
    with pytest.raises(OSError, match="made-up outage"):
        merge_changes(dataset, changes)

    reopened_dataset = TripDataset(spark, tmp_path)
    merge_changes(reopened_dataset, changes)
    assert get_trip_partitions(reopened_dataset) == [(None, 29, 8), (1, 27, 7)]


def test_merge_recovery_preserves_days_with_already_applied_changes(spark, tmp_path):
    dataset = loaded(spark, tmp_path)
    changes = [
        change(1, "update", STORED_TRIPS[3]),
        change(2, "update", trip(1, "2024-04-27 09:00")),
    ]
    inject_swap_failure(
        dataset, tmp_path / "partition_date=2024-04-27/partition_hour=9"
    )
    with pytest.raises(OSError, match="made-up outage"):
        merge_changes(dataset, make_raw_df(spark, changes, "trip_changes"))

    reopened_dataset = TripDataset(spark, tmp_path)
    reopened_dataset.complete_rewrites()
    assert get_trip_partitions(reopened_dataset) == [
        (None, 29, 8),
        (1, 27, 9),
        (2, 28, 7),
        (2, 29, 7),
        (3, 29, 8),
    ]
