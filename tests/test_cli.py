"""Tests for the CLI, run in-process on the shared test SparkSession."""

import shlex

import pytest

from spokelake.cli import main
from spokelake.definitions import get_query_sql
from spokelake.plans.queries import load_dataset
from spokelake.ready_made import get_all_queries
from spokelake.sources.dataset import TripDataset
from tests.building import change, delivery, get_file_mtimes, trip, write_file
from tests.comparing import assert_matches_sql, collect_rows, run_sql


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a helper that runs a CLI command, checks its exit status and returns its output."""
    monkeypatch.setattr("spokelake.cli.build_session", lambda master, settings: spark)

    def run_command(command: str, status: int = 0) -> str:
        try:
            exit_code = main(shlex.split(command))
        except SystemExit as exc:
            exit_code = exc.code
        captured = capsys.readouterr()
        assert exit_code == status, captured.err
        return captured.out + captured.err

    return run_command


def test_daily_runs_load_and_publish(spark, run, awkward, tmp_path, table_name):
    load_args = (
        f"--source {awkward}/trips.parquet --dataset {tmp_path} --table {table_name}"
    )
    assert "replaced 2024-04-28 to 2024-04-29" in run(
        f"load 2024-04-29 2024-04-30 {load_args}"
    )
    expected_sql = get_query_sql("plans", "daily_load_and_publish")
    assert_matches_sql(spark.table(table_name), awkward, expected_sql)


def test_backfill_and_sql_accept_arguments_from_file(spark, run, awkward, tmp_path):
    (tmp_path / "lake.args").write_text(
        f"# Our lake.\n--dataset '{tmp_path}/trips #2'\n"
    )
    argfile = f"@{tmp_path}/lake.args"
    run(
        f"backfill 2023-01-01 2024-06-01 --source {awkward}/trips.parquet --daily-folders {argfile}"
    )
    assert (tmp_path / "trips #2").is_dir()

    statement = "SELECT partition_date AS date, count(trip_id) AS trip_count FROM trips GROUP BY 1"
    run(f"sql '{statement}' {argfile} --output {tmp_path}/answer")
    result_df = spark.read.parquet(str(tmp_path / "answer"))
    assert_matches_sql(result_df, awkward, get_query_sql("reports", "trips_per_day"))


def test_dataset_maintenance_and_reporting_end_to_end(
    run, awkward, tmp_path, table_name
):
    dataset_args = f"--dataset {tmp_path}/trips"
    prior_args = f"--source {awkward}/trips_prior.parquet {dataset_args}"
    current_args = f"--source {awkward}/trips.parquet {dataset_args}"
    run(f"backfill 2024-04-27 2024-05-03 {prior_args} --daily-folders")
    assert "stale" in run(f"reconcile {current_args}")

    run(f"retry {current_args} --daily-folders --run-log {awkward}/load_runs.parquet")
    run(f"refresh {current_args} --daily-folders")
    run(f"catch-up 2023-01-01 2024-05-07 {current_args} --daily-folders")
    output = run(f"reconcile {current_args}")
    assert "current" in output and "stale" not in output and "not_loaded" not in output

    assert "added_rows" in run(
        f"merge-late --source {awkward}/trip_feed.parquet {dataset_args}"
    )
    assert "files_after" in run(f"compact {dataset_args}")
    assert "replaced" in run(
        f"merge-changes --source {awkward}/trip_changes.parquet {dataset_args}"
    )
    assert table_name in run(f"register {dataset_args} --table {table_name}")
    assert "busiest_day" in run(f"report {dataset_args} --output {tmp_path}/reports")
    assert len(list((tmp_path / "reports").iterdir())) == 9

    incremental_cmd = f"report {dataset_args} --output {tmp_path}/reports --incremental"
    assert "counted 2023-01-01" in run(incremental_cmd)
    assert "counted no day" in run(incremental_cmd)


@pytest.fixture(scope="module")
def lake(spark, awkward):
    return f"--dataset {load_dataset(spark, awkward, 'trips', hourly=False).root}"


def test_analyse_accepts_date_range_and_options(spark, run, lake, awkward, tmp_path):
    date_args = "--days 2024-04-28 2024-04-29"
    run(
        f"analyse duration_histogram {lake} {date_args} --set width=60 --output {tmp_path}/bins"
    )
    bins = spark.read.parquet(str(tmp_path / "bins")).toPandas()
    count_sql = """
        SELECT count(duration_minutes) FROM loaded_trips
        WHERE partition_date BETWEEN '2024-04-28' AND '2024-04-29'"""
    assert set(bins.bin_start) == {-60, 0, 60, 120}
    assert [(bins.row_count.sum(),)] == run_sql(awkward, count_sql)

    assert "[--set width=5]" in run("list duration_histogram")
    errors = {
        "depth=1": "no option depth",
        "width=0": "above 0",
        "width=2.5": "whole number",
    }
    for option, message in errors.items():
        assert message in run(
            f"analyse duration_histogram {lake} --set {option}", status=1
        )


def test_curate_writes_queryable_dataset_and_refuses_overwrite(run, lake, tmp_path):
    assert "next_start" in run(f"curate {lake} --output {tmp_path}")
    assert "station_name" in run(f"analyse station_directory --dataset {tmp_path}")

    mtimes_before = get_file_mtimes(tmp_path)
    assert "already holds trips" in run(f"curate {lake} --output {tmp_path}", status=1)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_trained_model_is_reused_and_not_overwritten(run, lake, tmp_path):
    args = f"{lake} --model {tmp_path}/model"
    assert "no trained model" in run(f"predict {args}", status=1)
    assert "no trips" in run(
        f"train destination {args} --days 2020-01-01 2020-01-31", status=1
    )

    run(f"train destination {args} --days 2023-12-12 2024-03-31")
    assert "first_choice" in run(f"predict {args} --days 2024-04-01 2024-04-30")
    output = run(f"evaluate {args} --days 2024-04-29 2024-04-29")
    assert "2024-04-29" in output and "2024-04-30" not in output

    mtimes_before = get_file_mtimes(tmp_path)
    assert "already exists" in run(f"train destination {args}", status=1)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_validates_csv_source(spark, run, tmp_path):
    # Synthetic rows; the second ID is deliberately malformed.
    row_template = "{};Staff;7;cargo;2024-04-29T08:00:00Z;1;Quay;2;Park;10\n"
    (tmp_path / "trips.csv").write_text(
        row_template.format("1") + row_template.format("x2")
    )
    validate_cmd = (
        f"validate --format csv --option sep=; --source {tmp_path}/trips.csv"
        f" --dataset {tmp_path}/trips --quarantine {tmp_path}/rejects --first-day 2024-01-01"
    )
    assert "bad_trip_id" in run(validate_cmd)
    assert "--replace-all" in run(validate_cmd, status=1)
    run(f"{validate_cmd} --replace-all")
    assert collect_rows(
        TripDataset(spark, tmp_path / "trips").read().select("trip_id")
    ) == [(1,)]


# Synthetic exports, deliberately malformed.
@pytest.mark.parametrize(
    ("source_format", "text"),
    [
        ("json", '{"trip_id": "2", "startTime": "2024-04-29T08:00:00Z"}'),
        ("csv", "2,Staff,7,cargo,29 April 8 o'clock,1,Quay,2,Park,10"),
    ],
)
def test_unreadable_timestamps_fail_load_and_keep_partitions(
    run, tmp_path, source_format, text
):
    write_file(tmp_path / "sound.parquet", [trip()], "trips")
    load_cmd = f"load 2024-04-30 --dataset {tmp_path}/trips"
    run(f"{load_cmd} --source {tmp_path}/sound.parquet")
    mtimes_before = get_file_mtimes(tmp_path / "trips")

    (tmp_path / "broken").write_text(text)
    run(f"{load_cmd} --source {tmp_path}/broken --format {source_format}", status=1)
    assert get_file_mtimes(tmp_path / "trips") == mtimes_before


def test_streams_resume_from_checkpoint(spark, run, tmp_path):
    stream_args = f"--arrivals {tmp_path}/feed --checkpoint {tmp_path}/progress"
    for trip_id in (1, 3_000_000_000):
        deliveries = [delivery(trip_id, trip(trip_id))]
        write_file(tmp_path / f"feed/{trip_id}.parquet", deliveries, "trip_feed")
        run(f"stream load {stream_args}/load --output {tmp_path}/trips --id-bits 64")
    dataset_args = f"--dataset {tmp_path}/trips --id-bits 64"
    alerts = run(
        f"stream-alerts {stream_args}/alerts {dataset_args} --output {tmp_path}/alerts"
    )
    assert "limit_minutes" in alerts

    write_file(
        tmp_path / "changes/1.parquet", [change(1, "delete", trip(1))], "trip_changes"
    )
    run(
        f"stream-changes --arrivals {tmp_path}/changes --checkpoint {tmp_path}/merged {dataset_args}"
    )
    trips = spark.read.parquet(str(tmp_path / "trips"))
    assert collect_rows(trips.select("delivery_id", "trip_id")) == [
        (3_000_000_000, 3_000_000_000)
    ]


def test_lists_shows_and_saves_builtin_queries(spark, run, awkward, tmp_path):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        get_all_queries()
    )
    assert "total_trip_count" in run(f"query busiest_day --data {awkward}")

    save_cmd = f"query busiest_day --data {awkward} --output {tmp_path}/result"
    run(save_cmd)
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result_df, awkward, get_query_sql("reports", "busiest_day"))
    assert "already exists" in run(save_cmd, status=1)


@pytest.mark.parametrize(
    ("line", "status", "message"),
    [
        ("load 2024-02-30 --source {source}", 2, "day is out of range"),
        ("load yesterday --source {source}", 2, "YYYY-MM-DD"),
        ("load 2024-04-30 --option header", 2, "KEY=VALUE"),
        ("load 2024-04-30", 1, "name the source"),
        ("load 2024-04-30 --source {source}.missing", 1, "does not exist"),
        (
            "load 2024-04-30 --source {source} --format scrolls",
            1,
            "DATA_SOURCE_NOT_FOUND",
        ),
        ("backfill 2024-05-03 2024-05-01 --source {source}", 1, "reversed range"),
        ("load 2024-04-30 --source {source} --max-loss 20", 1, "from 0 to 1"),
        ("compact", 1, "no dataset"),
        ("analyse daily_load", 2, "no analysis"),
        ("analyse missing_bikes --set min_days=many", 2, "expected a number"),
    ],
)
def test_invalid_command_reports_error_without_writing(
    run, awkward, tmp_path, line, status, message
):
    line = line.format(source=f"{awkward}/trips.parquet")
    assert message in run(f"{line} --dataset {tmp_path}/trips", status)
    assert list(tmp_path.iterdir()) == []


def test_mixed_id_widths_do_not_require_id_bits_flag(spark, run, tmp_path):
    trips = [
        trip(3_000_000_000 + n, f"2024-04-{day}") for n, day in enumerate((29, 28, 29))
    ]
    write_file(tmp_path / "trips.parquet", trips, "trips")
    dataset_args = f"--dataset {tmp_path}/lake"
    load_args = f"--source {tmp_path}/trips.parquet {dataset_args}"
    run(f"load 2024-04-29 {load_args}")
    run(f"load 2024-04-30 {load_args} --id-bits 64")
    mtimes_before = get_file_mtimes(tmp_path / "lake")

    assert run(f"reconcile {load_args}").count("current") == 2
    run(f"refresh {load_args}")
    assert get_file_mtimes(tmp_path / "lake") == mtimes_before

    deletion = [change(1, "delete", trip(3_000_000_000, None))]
    write_file(tmp_path / "changes.parquet", deletion, "trip_changes")
    run(
        f"merge-changes --source {tmp_path}/changes.parquet {dataset_args} --id-index {tmp_path}/ids"
    )
    remaining = TripDataset(spark, tmp_path / "lake").read().select("trip_id")
    assert collect_rows(remaining) == [(None,), (3_000_000_002,)]


def test_undo_archive_and_report_support_custom_partition_columns(
    spark, run, awkward, tmp_path
):
    dataset_args = f"--dataset {tmp_path}/lake"
    view = f"all_{tmp_path.name}"
    load_args = f"2024-04-29 2024-05-01 {dataset_args} --partition-names day hour --all-columns --source"
    run(f"backfill {load_args} {awkward}/trip_feed.parquet")
    before = collect_rows(TripDataset.existing(spark, tmp_path / "lake").read())

    run(f"backfill {load_args} {awkward}/trips.parquet --undo-name second")
    assert "restored 2024-04-28 to 2024-04-30" in run(f"undo second {dataset_args}")
    assert collect_rows(TripDataset.existing(spark, tmp_path / "lake").read()) == before
    assert "has no backfill named third" in run(f"undo third {dataset_args}", status=1)

    assert "counted 2024-04-28 to" in run(
        f"report {dataset_args} --output {tmp_path}/out --incremental"
    )
    daily_counts = collect_rows(
        spark.read.parquet(f"{tmp_path}/out/table=trips_per_day")
    )
    run(f"archive 2024-04-30 {dataset_args} --archive {tmp_path}/old --view {view}")
    assert spark.table(view).columns[-3:] == ["day", "hour", "stored_in"]
    assert spark.table(view).count() == len(before)
    for options in ("", "--incremental"):
        run(f"report {dataset_args} --output {tmp_path}/out {options}")
        assert (
            collect_rows(spark.read.parquet(f"{tmp_path}/out/table=trips_per_day"))
            == daily_counts
        )


@pytest.mark.parametrize(
    "name", ["curated_trip_load", "unusual_trip_scores", "late_trip_merge"]
)
def test_command_cleans_up_temp_tables(run, awkward, tmp_path, monkeypatch, name):
    monkeypatch.setattr(
        "spokelake.sources.scratch._working_area", lambda _: f"{tmp_path}/work"
    )
    run(f"query {name} --data {awkward} --output {tmp_path}/result")
    assert list((tmp_path / "work").iterdir()) == []
    assert get_file_mtimes(tmp_path / "result")
