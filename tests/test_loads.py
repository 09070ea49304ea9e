"""Tests for how loads affect the dataset's rows, files and catalog table."""

import threading
import time
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, raise_error, when

from spokelake.days import DayRange
from spokelake.plans import loads
from spokelake.plans.loads import TripLoader
from spokelake.sources.dataset import TripDataset
from tests.building import (
    get_file_mtimes,
    list_leftover_paths,
    make_raw_df,
    trip,
    write_file,
)
from tests.comparing import collect_rows

OLD_TRIPS = [
    trip(1, "2024-04-28 07:00"),
    trip(2, "2024-04-29 05:00"),
    trip(3, "2024-04-29 09:00"),
    trip(4, "2024-04-30 07:00"),
    trip(5, "2024-05-01 07:00"),
]
NEW_TRIPS = [
    trip(11, "2024-04-27 07:00"),
    trip(12, "2024-04-28 08:00"),
    trip(13, "2024-04-29 09:00"),
    trip(13, "2024-04-29 09:00"),
    trip(14, "2024-04-29 23:59"),
    trip(15, "2024-05-01 07:00"),
]


@pytest.fixture
def root(spark, tmp_path):
    """Return the root path of a dataset preloaded with OLD_TRIPS."""
    TripLoader(make_raw_df(spark, OLD_TRIPS), tmp_path / "trips").load_all()
    return tmp_path / "trips"


def ids(trips_df):
    return [trip_id for (trip_id,) in collect_rows(trips_df.select("trip_id"))]


def get_files_excluding_days(root, *days):
    file_mtimes = get_file_mtimes(root).items()
    return {
        path: mtime
        for path, mtime in file_mtimes
        if not any(day in path for day in days)
    }


def inject_read_failure(df, trip_id):
    """Return a DataFrame that raises an error when the row with this trip ID is evaluated."""
    error = raise_error("made-up fault")
    return df.withColumn(
        "bike_type", when(col("trip_id") == trip_id, error).otherwise("x")
    )


def test_reload_overwrites_only_target_day_and_drops_stale_hour_partitions(spark, root):
    unaffected_mtimes = get_files_excluding_days(root, "2024-04-29")
    loader = TripLoader(make_raw_df(spark, NEW_TRIPS), root)
    for _ in range(2):
        assert loader.load_day("2024-04-30") == [date(2024, 4, 29)]
        assert ids(loader.dataset.read()) == [1, 4, 5, 13, 13, 14]

    hour_partitions = {
        path.name for path in (root / "partition_date=2024-04-29").iterdir()
    }
    assert hour_partitions == {"partition_hour=9", "partition_hour=23"}
    assert get_files_excluding_days(root, "2024-04-29") == unaffected_mtimes
    assert list_leftover_paths(root) == []


def test_reload_without_source_rows_drops_day_partition(spark, root, table_name):
    unaffected_mtimes = get_files_excluding_days(root, "2024-04-30")
    TripLoader(make_raw_df(spark, NEW_TRIPS), root, table_name).load_day("2024-05-01")

    assert get_file_mtimes(root) == unaffected_mtimes
    assert ids(spark.table(table_name)) == [1, 2, 3, 5]
    assert "2024-04-30" not in str(spark.sql(f"SHOW PARTITIONS {table_name}").collect())
    assert list_leftover_paths(root) == []


def test_initial_load_of_empty_day_registers_empty_table(spark, tmp_path, table_name):
    loader = TripLoader(make_raw_df(spark, NEW_TRIPS), tmp_path / "trips", table_name)
    loader.load_day("2020-01-01")
    assert ids(spark.table(table_name)) == ids(loader.dataset.read()) == []


def test_backfill_matches_out_of_order_daily_loads(spark, root, tmp_path):
    backfill_loader = TripLoader(make_raw_df(spark, NEW_TRIPS), root)
    backfill_loader.backfill("2024-04-29", "2024-05-01")

    TripLoader(make_raw_df(spark, OLD_TRIPS), tmp_path / "daily").load_all()
    daily_loader = TripLoader(make_raw_df(spark, NEW_TRIPS), tmp_path / "daily")
    for run_date in ("2024-05-01", "2024-04-29", "2024-04-30"):
        daily_loader.load_day(run_date)

    assert ids(backfill_loader.dataset.read()) == [5, 12, 13, 13, 14]
    assert collect_rows(backfill_loader.dataset.read()) == collect_rows(
        daily_loader.dataset.read()
    )


def test_catch_up_loads_only_missing_days(spark, root):
    TripLoader(make_raw_df(spark, []), root).load_day("2024-05-02")
    mtimes_before = get_file_mtimes(root)
    loader = TripLoader(make_raw_df(spark, NEW_TRIPS), root)

    assert loader.catch_up("2024-04-28", "2024-05-02") == [
        date(2024, 4, 27),
        date(2024, 5, 1),
    ]
    assert ids(loader.dataset.read()) == [1, 2, 3, 4, 11, 15]
    mtimes_after_catch_up = get_file_mtimes(root)
    assert mtimes_before.items() <= mtimes_after_catch_up.items()

    assert loader.catch_up("2024-04-28", "2024-05-02") == []
    assert get_file_mtimes(root) == mtimes_after_catch_up


def test_retry_uses_latest_load_attempt_per_run_date(spark, root):
    attempts = [
        (29, "load", "success"),
        (29, "load", None),
        (29, "register", "success"),
        (30, "load", "failed"),
        (30, "load", "success"),
        (30, "register", "failed"),
    ]
    run_log = [
        {
            "attempt_id": n,
            "run_date": date(2024, 4, day),
            "task_name": task,
            "outcome": outcome,
        }
        for n, (day, task, outcome) in enumerate(attempts)
    ]
    unaffected_mtimes = get_files_excluding_days(root, "2024-04-28")
    retried_days = TripLoader(make_raw_df(spark, NEW_TRIPS), root).retry_failed(
        make_raw_df(spark, run_log[::-1], "load_runs")
    )
    assert retried_days == [date(2024, 4, 28)]
    assert get_files_excluding_days(root, "2024-04-28") == unaffected_mtimes


def test_invalid_arguments_are_rejected_before_writing(spark, tmp_path):
    loader = TripLoader(make_raw_df(spark, NEW_TRIPS), tmp_path / "trips")
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        loader.load_day("30.04.2024")
    for load_range in (loader.backfill, loader.catch_up):
        with pytest.raises(ValueError, match="reversed"):
            load_range("2024-05-03", "2024-05-01")
    with pytest.raises(ValueError, match="bike_type"):
        TripLoader(make_raw_df(spark, NEW_TRIPS).drop("bike_type"), tmp_path / "trips")
    assert not (tmp_path / "trips").exists()


def test_source_failure_preserves_existing_data_and_skips_registration(
    spark, root, tmp_path, table_name
):
    write_file(tmp_path / "source.parquet", NEW_TRIPS, "trips")
    source_df = spark.read.parquet(str(tmp_path / "source.parquet"))
    mtimes_before = get_file_mtimes(root)

    with pytest.raises(Exception, match="made-up fault"):
        TripLoader(inject_read_failure(source_df, "14"), root, table_name).load_day(
            "2024-04-30"
        )
    assert get_file_mtimes(root) == mtimes_before
    assert not spark.catalog.tableExists(table_name)

    TripLoader(source_df, root, table_name).load_day("2024-04-30")
    assert ids(spark.table(table_name)) == [1, 4, 5, 13, 13, 14]


def test_partial_write_is_not_visible_to_readers(spark, root, tmp_path):
    write_file(tmp_path / "source" / "sound.parquet", NEW_TRIPS[:-1], "trips")
    write_file(tmp_path / "source" / "faulty.parquet", NEW_TRIPS[-1:], "trips")
    dataset = TripDataset(spark, root)
    failing_df = dataset.prepare(
        inject_read_failure(spark.read.parquet(str(tmp_path / "source")), "15")
    )

    with pytest.raises(Exception, match="made-up fault"):
        dataset.overwrite_partitions(failing_df)
    assert ids(dataset.read()) == [1, 2, 3, 4, 5]


def test_failed_registration_fails_the_run(spark, root):
    with pytest.raises(Exception, match="no_such_schema"):
        TripLoader(
            make_raw_df(spark, NEW_TRIPS), root, "no_such_schema.trips"
        ).load_day("2024-04-30")


def test_concurrent_loads_overlap_but_registration_is_exclusive(
    spark, root, table_name, monkeypatch
):
    loader = TripLoader(make_raw_df(spark, NEW_TRIPS), root, table_name)
    active_steps = []
    snapshots = []
    lock = threading.Lock()

    def track_concurrency(step_name, func):
        def wrapper(*args):
            with lock:
                active_steps.append(step_name)
                snapshots.append(sorted(active_steps))
            time.sleep(0.5)
            func(*args)
            with lock:
                active_steps.remove(step_name)

        return wrapper

    monkeypatch.setattr(
        loader.dataset, "replace", track_concurrency("load", loader.dataset.replace)
    )
    monkeypatch.setattr(
        loads, "register_table", track_concurrency("register", loads.register_table)
    )
    run_dates = [*DayRange.of("2024-04-28", "2024-05-02"), "2024-04-30"]
    assert len(loader.load_concurrently(run_dates, at_once=3)) == 5

    assert ids(spark.table(table_name)) == [11, 12, 13, 13, 14, 15]
    assert max(map(len, snapshots)) == 3
    assert [steps for steps in snapshots if "register" in steps] == [["register"]] * 5
    assert list_leftover_paths(root) == []


def test_one_failing_concurrent_run_does_not_stop_the_others(spark, root, tmp_path):
    write_file(tmp_path / "source.parquet", NEW_TRIPS, "trips")
    loader = TripLoader(
        inject_read_failure(spark.read.parquet(str(tmp_path / "source.parquet")), "12"),
        root,
    )
    with pytest.raises(Exception, match="made-up fault"):
        loader.load_concurrently(["2024-04-29", "2024-04-30"], at_once=1)
    assert ids(loader.dataset.read()) == [1, 4, 5, 13, 13, 14]


def test_table_reads_mixed_32_and_64_bit_id_files(spark, root, table_name):
    source_df = make_raw_df(spark, [trip(3_000_000_000, "2024-04-29 09:00")])
    TripLoader(source_df, root, table_name, id_bits=64).load_day("2024-04-30")

    def get_stored_id_type(day):
        file = next((root / f"partition_date={day}").rglob("*.parquet"))
        return pq.read_schema(file).field("trip_id").type

    assert (get_stored_id_type("2024-04-28"), get_stored_id_type("2024-04-29")) == (
        "int32",
        "int64",
    )
    table_df = spark.table(table_name)
    assert ids(table_df) == [1, 4, 5, 3_000_000_000]
    assert ids(table_df.filter("trip_id > 4")) == [5, 3_000_000_000]
    assert ids(table_df.filter("trip_id = 3000000000")) == [3_000_000_000]


def test_full_load_preserves_unmanaged_files(spark, root):
    (root / "_NOTES").write_text("kept by the data team")
    loader = TripLoader(make_raw_df(spark, NEW_TRIPS), root)
    loader.load_all()
    assert ids(loader.dataset.read()) == [11, 12, 13, 13, 14, 15]
    assert (root / "_NOTES").exists()


def test_load_rejects_daily_row_count_drop_above_max_loss(spark, tmp_path):
    other_day_trips = [trip(9, "2024-04-28 08:00")]

    def load(row_count):
        source_df = make_raw_df(
            spark, other_day_trips + [trip(n) for n in range(row_count)]
        )
        TripLoader(source_df, tmp_path, max_loss=0.25).backfill(
            "2024-04-29", "2024-05-01"
        )

    load(4)
    mtimes_before = get_file_mtimes(tmp_path)
    for reduced_count in (0, 2):
        with pytest.raises(
            ValueError, match=f"2024-04-29 would shrink from 4 rows to {reduced_count}"
        ):
            load(reduced_count)
    assert get_file_mtimes(tmp_path) == mtimes_before

    load(3)
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_batched_catch_up_resumes_after_last_completed_batch(
    spark, tmp_path, table_name
):
    days = list(DayRange.of("2024-04-01", "2024-04-05"))
    write_file(
        tmp_path / "source.parquet", [trip(1, f"{day} 08:00") for day in days], "trips"
    )
    source_df = spark.read.parquet(str(tmp_path / "source.parquet"))
    failure_expr = "if(start_time < TIMESTAMP '2024-04-04 00:00:00Z', bike_type, raise_error('made up'))"

    def catch_up(df):
        loader = TripLoader(
            df, tmp_path / "trips", table_name, day_offset=0, days_per_job=2
        )
        return loader.catch_up(days[0], days[-1])

    with pytest.raises(Exception, match="made up"):
        catch_up(source_df.withColumn("bike_type", expr(failure_expr)))
    assert not spark.catalog.tableExists(table_name)

    assert catch_up(source_df) == days[2:]
    assert collect_rows(spark.table(table_name).select("partition_date")) == [
        (day,) for day in days
    ]
