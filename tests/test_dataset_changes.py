"""Dataset lifecycle tests: ID widening, schema evolution, ID indexing, rollback and archival."""

import shutil
from datetime import date

import pytest
from pyspark.sql.functions import array, lit

from spokelake.plans.archive import TripArchive
from spokelake.plans.compaction import compact
from spokelake.plans.history import TripHistory
from spokelake.plans.id_index import IdIndex
from spokelake.plans.loads import TripLoader
from spokelake.plans.merges import merge_changes, merge_late_trips
from spokelake.plans.rollback import rollback_backfill, backfill_with_backup
from spokelake.reports import standard
from spokelake.reports.daily_tallies import DailyTallies
from spokelake.schema import CHANGE_SCHEMA, TRIP_COLUMNS
from spokelake.sources.dataset import TripDataset
from spokelake.sources.partitioned import UnfinishedRewriteError
from spokelake.streaming.feeds import read_file_stream
from spokelake.streaming.ingest import apply_corrections
from tests.building import (
    change,
    delivery,
    get_file_mtimes,
    make_published_df,
    make_raw_df,
    corrupt_data_files,
    trip,
    write_file,
)
from tests.comparing import collect_rows
from tests.test_maintenance import (
    april_dates,
    inject_swap_failure,
    loaded,
    get_trip_partitions,
)

WIDE_ID = 3_000_000_000
CUSTOM_PARTITION_NAMES = ("ride_date", "ride_hour")


def test_reload_preserves_id_width_per_day_unless_overridden(spark, tmp_path):
    rows = [trip(WIDE_ID, "2024-04-28"), trip(WIDE_ID, "2024-04-29")]
    source_df = make_raw_df(spark, rows)
    dataset = loaded(spark, tmp_path, rows)
    TripLoader(source_df, tmp_path, id_bits=64).load_day("2024-04-30")
    TripLoader(source_df, tmp_path).load_all()
    assert get_trip_partitions(dataset) == [(None, 28, 0), (WIDE_ID, 29, 0)]

    TripLoader(source_df, tmp_path, id_bits=32).load_day("2024-04-30")
    TripLoader(source_df, tmp_path).load_all()
    assert get_trip_partitions(dataset) == [(None, 28, 0), (None, 29, 0)]
    assert dataset.id_bits == 32


def test_new_days_inherit_64_bit_ids_from_initial_load(spark, tmp_path):
    source_df = make_raw_df(spark, [trip(1, "2024-04-28"), trip(WIDE_ID, "2024-04-29")])
    TripLoader(source_df, tmp_path, id_bits=64).load_day("2024-04-29")
    TripLoader(source_df, tmp_path).load_day("2024-04-30")
    assert get_trip_partitions(TripDataset(spark, tmp_path)) == [
        (1, 28, 0),
        (WIDE_ID, 29, 0),
    ]


def test_moving_64_bit_id_widens_32_bit_partition(spark, tmp_path):
    dataset = loaded(spark, tmp_path, [trip(1, "2024-04-27"), trip(2, "2024-04-28")])
    TripLoader(make_raw_df(spark, [trip(WIDE_ID)]), tmp_path, id_bits=64).load_day(
        "2024-04-30"
    )
    changes_df = make_raw_df(
        spark, [change(1, "update", trip(WIDE_ID, "2024-04-28"))], "trip_changes"
    )
    assert merge_changes(dataset, changes_df) == april_dates(28, 29)
    assert merge_changes(dataset, changes_df) == []
    assert get_trip_partitions(dataset) == [(1, 27, 0), (2, 28, 0), (WIDE_ID, 28, 0)]
    assert [dataset.journal.read().bits_of(day) for day in april_dates(27, 28)] == [
        32,
        64,
    ]


def test_extra_columns_are_preserved_across_jobs_but_excluded_from_table(
    spark, tmp_path, table_name
):
    loaded(
        spark, tmp_path, [trip(1, "2024-04-28")], partition_names=CUSTOM_PARTITION_NAMES
    )
    evolved_df = make_raw_df(spark, [trip(2), trip(3)]).withColumn(
        "fare.cents", array(lit(250))
    )
    loader = TripLoader(
        evolved_df,
        tmp_path,
        table_name,
        partition_names=CUSTOM_PARTITION_NAMES,
        all_columns=True,
    )
    for _ in range(2):
        loader.load_day("2024-04-30")
    assert spark.table(table_name).columns == [*TRIP_COLUMNS, *CUSTOM_PARTITION_NAMES]
    assert spark.table(table_name).count() == 3
    assert (tmp_path / "ride_date=2024-04-29/ride_hour=8").is_dir()

    dataset = TripDataset.existing(spark, tmp_path)
    merge_late_trips(dataset, make_raw_df(spark, [delivery(1, trip(4))], "trip_feed"))
    compact(dataset)
    merge_changes(
        dataset, make_raw_df(spark, [change(1, "delete", trip(3))], "trip_changes")
    )
    fares_df = dataset.read().select("trip_id", "`fare.cents`")
    assert collect_rows(fares_df) == [(1, None), (2, [250]), (4, None)]


def test_extra_columns_are_dropped_by_default(spark, tmp_path):
    TripLoader(
        make_raw_df(spark, [trip()]).withColumn("fare", lit(1)), tmp_path
    ).load_all()
    assert "fare" not in spark.read.parquet(str(tmp_path)).columns


def test_load_rejects_incompatible_schema_or_partitioning(spark, tmp_path):
    source_df = make_raw_df(spark, [trip()]).withColumn("fare", lit(1))
    TripLoader(
        source_df, tmp_path, partition_names=CUSTOM_PARTITION_NAMES, all_columns=True
    ).load_all()
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="not partitioned by"):
        TripLoader(source_df, tmp_path).load_all()
    with pytest.raises(ValueError, match="stored as int, but now comes as string"):
        TripLoader(source_df.withColumn("fare", lit("1")), tmp_path, all_columns=True)
    with pytest.raises(ValueError, match="names of their own"):
        TripLoader(source_df, tmp_path, partition_names=("start_time", "hour"))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_noop_catch_up_reads_no_data_files(spark, tmp_path):
    loaded(spark, tmp_path / "trips")
    write_file(tmp_path / "source/trips.parquet", [trip()], "trips")
    source_df = spark.read.parquet(str(tmp_path / "source"))
    corrupt_data_files(tmp_path)
    assert (
        TripLoader(source_df, tmp_path / "trips").catch_up("2024-04-28", "2024-04-30")
        == []
    )
    assert TripDataset.existing(spark, tmp_path / "trips").stored_days() == april_dates(
        27, 28, 29
    )


def test_correction_batch_does_not_read_unrelated_partitions(spark, tmp_path):
    stored_trips = [
        trip(n, f"2024-04-{day}") for day in (27, 28, 29) for n in (0, day * 10_000)
    ]
    dataset = loaded(spark, tmp_path / "trips", stored_trips)

    def stream_update(change_id, row):
        batch = [change(change_id, "update", row)]
        write_file(tmp_path / f"in/{change_id}.parquet", batch, "trip_changes")
        changes_df = read_file_stream(spark, str(tmp_path / "in"), CHANGE_SCHEMA)
        index = IdIndex(dataset, tmp_path / "index")
        apply_corrections(changes_df, dataset, index).drain(
            str(tmp_path / "checkpoint")
        )

    stream_update(1, trip(290_000, "2024-04-30 05:00"))
    corrupt_data_files(tmp_path / "trips/partition_date=2024-04-27")
    dataset.append(make_published_df(spark, [trip(290_000, "2024-04-28 07:00")]))
    stream_update(2, trip(290_000, "2024-04-29 06:00"))
    updated_df = dataset.read(april_dates(28, 29, 30)).filter("trip_id = 290000")
    assert collect_rows(updated_df.select("partition_date", "partition_hour")) == [
        (*april_dates(29), 6)
    ]


def test_rollback_restores_only_backfilled_days_and_is_idempotent(
    spark, tmp_path, table_name
):
    dataset = loaded(
        spark, tmp_path, [trip(1, "2024-04-27"), trip(2, "2024-04-28 07:00")]
    )
    TripLoader(make_raw_df(spark, [trip(WIDE_ID)]), tmp_path, id_bits=64).load_day(
        "2024-04-30"
    )
    faulty_df = make_raw_df(
        spark, [trip(9, f"2024-04-{day} 09:00") for day in (27, 29, 30)]
    )
    loader = TripLoader(faulty_df, tmp_path, table_name, id_bits=32)
    for _ in range(2):
        backfill_with_backup(loader, "2024-04-29", "2024-05-01", "faulty")
    loader.load_day("2024-04-28")
    assert spark.table(table_name).count() == 3
    unaffected_mtimes = get_file_mtimes(tmp_path / "partition_date=2024-04-27")

    assert rollback_backfill(dataset, "faulty", table_name) == april_dates(28, 29, 30)
    assert get_trip_partitions(dataset) == [(2, 28, 7), (9, 27, 9), (WIDE_ID, 29, 8)]
    assert collect_rows(spark.table(table_name)) == collect_rows(dataset.read())
    assert get_file_mtimes(tmp_path / "partition_date=2024-04-27") == unaffected_mtimes

    mtimes_after_rollback = get_file_mtimes(tmp_path)
    assert rollback_backfill(dataset, "faulty") == []
    assert get_file_mtimes(tmp_path) == mtimes_after_rollback
    with pytest.raises(ValueError, match="belongs to another backfill"):
        backfill_with_backup(loader, "2024-04-29", "2024-05-01", "faulty")


@pytest.fixture
def spring(spark, tmp_path):
    start_times = [
        "2024-03-31",
        "2024-04-01 07:00",
        "2024-04-01 08:00",
        "2024-04-02",
        "2024-04-03",
    ]
    return loaded(
        spark,
        tmp_path / "trips",
        [trip(n, start) for n, start in enumerate(start_times)],
    )


def get_storage_locations(archive, spark, table_name):
    archive.register(table_name)
    return [
        location[0]
        for _, location in collect_rows(
            spark.table(table_name).select("trip_id", "stored_in")
        )
    ]


def test_month_is_archived_incrementally_including_late_rows(
    spark, spring, tmp_path, table_name
):
    archive = TripArchive(spring, tmp_path / "archive")
    assert get_storage_locations(archive, spark, table_name) == list("ddddd")
    unaffected_mtimes = get_file_mtimes(tmp_path / "trips/partition_date=2024-04-03")
    assert archive.take_days_before("2024-04-02") == [
        date(2024, 3, 31),
        *april_dates(1),
    ]
    spring.append(make_published_df(spark, [trip(5, "2024-04-01 07:00")]))
    assert archive.take_days_before("2024-04-03") == april_dates(1, 2)

    assert get_storage_locations(archive, spark, table_name) == list("aaaada")
    assert (
        get_file_mtimes(tmp_path / "trips/partition_date=2024-04-03")
        == unaffected_mtimes
    )
    month_partitions = sorted(
        file.parent.name for file in (tmp_path / "archive").rglob("*.parquet")
    )
    assert month_partitions == ["archive_month=2024-03-01", "archive_month=2024-04-01"]
    mtimes_after_archival = get_file_mtimes(tmp_path)
    assert (
        archive.take_days_before("2024-04-02")
        == archive.take_days_before("2024-04-03")
        == []
    )
    assert get_file_mtimes(tmp_path) == mtimes_after_archival


@pytest.mark.parametrize("moment", ["in the archive", "in between", "in the dataset"])
def test_interrupted_archival_recovers_without_data_loss_or_duplicates(
    spark, spring, tmp_path, table_name, moment
):
    failing_archive = TripArchive(spring, tmp_path / "archive")
    failing_archive.take_days_before("2024-04-01")
    spring.append(make_published_df(spark, [trip(5, "2024-03-30")]))

    def fail_rewrite(*_):
        raise OSError("made-up outage")

    if moment == "in the archive":
        inject_swap_failure(
            failing_archive._months, tmp_path / "archive/archive_month=2024-03-01"
        )
    elif moment == "in between":
        spring.rewrite = fail_rewrite
    else:
        inject_swap_failure(
            spring, tmp_path / "trips/partition_date=2024-04-01/partition_hour=7"
        )
    with pytest.raises(OSError, match="made-up outage"):
        failing_archive.take_days_before("2024-04-03")

    reopened_archive = TripArchive(
        TripDataset(spark, spring.root), tmp_path / "archive"
    )
    reopened_archive.take_days_before("2024-04-03")
    assert get_storage_locations(reopened_archive, spark, table_name) == list("aaaada")


def test_archived_days_are_not_reloaded(spark, spring, tmp_path):
    TripArchive(spring, tmp_path / "archive").take_days_before("2024-04-02")
    loader = TripLoader(
        make_raw_df(spark, [trip(1, "2024-04-01"), trip(6, "2024-04-04")]), spring.root
    )
    assert loader.catch_up("2024-04-01", "2024-04-05") == april_dates(4)
    with pytest.raises(ValueError, match="archived"):
        loader.load_day("2024-04-02")


def minutes_by_trip(dataset):
    return collect_rows(
        TripHistory(dataset).read().select("trip_id", "duration_minutes")
    )


@pytest.mark.parametrize("is_indexed", [False, True])
def test_merges_apply_to_archived_trips_without_duplicates(
    spark, spring, tmp_path, is_indexed
):
    index = IdIndex(spring, tmp_path / "index") if is_indexed else None
    TripArchive(spring, tmp_path / "archive").take_days_before("2024-04-03")
    deliveries = [
        delivery(1, trip(2, "2024-04-01", 99)),
        delivery(2, trip(5, "2024-04-01", 50)),
    ]
    added_counts_df = merge_late_trips(
        spring, make_raw_df(spark, deliveries, "trip_feed"), index
    )
    assert collect_rows(added_counts_df) == [(date(2024, 4, 1), 1)]

    rows = [
        change(1, "delete", trip(0)),
        change(2, "update", trip(1, "2024-04-02", 11)),
    ]
    changes_df = make_raw_df(spark, rows, "trip_changes")
    assert merge_changes(spring, changes_df, index) == [
        date(2024, 3, 31),
        *april_dates(1, 2),
    ]
    assert minutes_by_trip(spring) == [(1, 11), (2, 10), (3, 10), (4, 10), (5, 50)]
    assert merge_changes(spring, changes_df, index) == []


def test_merge_recovers_from_interrupted_archive_swap(
    spark, spring, tmp_path, monkeypatch
):
    failing_archive = TripArchive(spring, tmp_path / "archive")
    failing_archive.take_days_before("2024-04-03")
    changes_df = make_raw_df(
        spark, [change(1, "update", trip(1, "2024-04-01", 11))], "trip_changes"
    )
    inject_swap_failure(
        failing_archive._months, tmp_path / "archive/archive_month=2024-04-01"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(TripArchive, "of", lambda _: failing_archive)
        merge_changes(spring, changes_df)
    with pytest.raises(UnfinishedRewriteError):
        minutes_by_trip(spring)
    merge_changes(spring, changes_df)
    assert minutes_by_trip(spring) == [(0, 10), (1, 11), (2, 10), (3, 10), (4, 10)]


def test_nightly_jobs_retain_archived_days_without_rescanning(spark, spring, tmp_path):
    daily_aggregates = DailyTallies(spring, tmp_path / "tallies")
    index = IdIndex(spring, tmp_path / "index")
    daily_aggregates.refresh()
    TripArchive(spring, tmp_path / "archive").take_days_before("2024-04-02")
    daily_aggregates.refresh()
    index.refresh()
    corrupt_data_files(tmp_path / "archive")
    changes_df = make_raw_df(
        spark, [change(1, "insert", trip(9000, "2024-04-03"))], "trip_changes"
    )
    assert (
        merge_changes(spring, changes_df, index)
        == daily_aggregates.refresh()
        == april_dates(3)
    )
    daily_counts_df = standard.trips_per_day(
        daily_aggregates.for_report(standard.trips_per_day)
    )
    assert [count for _, count in collect_rows(daily_counts_df)] == [1, 2, 1, 2]


def test_history_read_fails_until_interrupted_archival_completes(
    spark, spring, tmp_path
):
    inject_swap_failure(
        spring, tmp_path / "trips/partition_date=2024-04-01/partition_hour=7"
    )
    with pytest.raises(OSError, match="made-up outage"):
        TripArchive(spring, tmp_path / "archive").take_days_before("2024-04-03")
    reopened_dataset = TripDataset(spark, spring.root)
    with pytest.raises(UnfinishedRewriteError, match="archival"):
        minutes_by_trip(reopened_dataset)
    TripArchive(reopened_dataset, tmp_path / "archive").take_days_before("2024-04-01")
    assert minutes_by_trip(reopened_dataset) == [(trip_id, 10) for trip_id in range(5)]


def test_dataset_has_single_archive_not_shared_with_copies(spark, spring, tmp_path):
    TripArchive(spring, tmp_path / "archive").take_days_before("2024-04-02")
    with pytest.raises(ValueError, match="already has an archive"):
        TripArchive(spring, tmp_path / "other").take_days_before("2024-04-03")
    copied_dataset = TripDataset(spark, shutil.copytree(spring.root, tmp_path / "copy"))
    with pytest.raises(FileNotFoundError, match="moved"):
        merge_changes(
            copied_dataset,
            make_raw_df(spark, [change(1, "delete", trip(0))], "trip_changes"),
        )
    copied_archive_path = shutil.copytree(
        tmp_path / "archive", tmp_path / "copied archive"
    )
    assert (
        TripArchive(copied_dataset, copied_archive_path).take_days_before("2024-04-02")
        == []
    )
    assert (
        minutes_by_trip(copied_dataset)
        == minutes_by_trip(spring)
        == [(n, 10) for n in range(5)]
    )
