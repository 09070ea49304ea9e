"""Tests that streaming results are unaffected by input order or crash recovery."""

import dataclasses
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from spokelake.definitions import get_query_sql
from spokelake.plans.queries import load_dataset
from spokelake.sources.tables import TABLE_SCHEMAS, read_published_trips
from spokelake.streaming import ingest, live
from spokelake.streaming.feeds import read_file_stream, replay_table
from spokelake.streaming.job import StreamJob
from spokelake.streaming.sinks import UpdateLog
from tests.awkward import generate_edge_case_tables
from tests.building import delivery, trip, write_file
from tests.comparing import collect_rows

JOBS = {
    "stream_partitioned_load": lambda feed_df, root, _: ingest.load_deliveries(
        feed_df, root
    ),
    "stream_trip_dedup": lambda feed_df, root, _: ingest.first_copies(feed_df, root),
    "stream_daily_totals": lambda feed_df, root, _: live.daily_totals(feed_df, root),
    "stream_top_start_stations": lambda feed_df, root, _: live.top_stations(
        feed_df, root
    ),
    "stream_station_rolling_starts": lambda feed_df, root, _: live.rolling_starts(
        feed_df, root
    ),
    "stream_bike_last_station": lambda feed_df, root, _: live.bike_positions(
        feed_df, root
    ),
    "stream_long_trip_alerts": lambda feed_df, root, data_dir: live.long_trip_alerts(
        feed_df, read_published_trips(feed_df.sparkSession, data_dir), root
    ),
    "stream_change_upsert": lambda changes_df, _, data_dir: ingest.apply_corrections(
        changes_df, load_dataset(changes_df.sparkSession, data_dir, hourly=False)
    ),
}


def add_stream_file(
    source_dir: Path, rows: list[dict], table: str = "trip_feed"
) -> None:
    """Write an input file with an increasing mtime so the stream treats it as the newest."""
    file_index = len(list(source_dir.glob("*.parquet")))
    write_file(source_dir / f"{file_index}.parquet", rows, table)
    os.utime(source_dir / f"{file_index}.parquet", (1_700_000_000 + file_index,) * 2)


def inject_crash_after_batch(job: StreamJob, crash_batch_id: int) -> StreamJob:
    """Return a copy of the job that fails between the given batch's write and checkpoint commit."""

    def write_then_crash(batch_df, batch_id):
        job.store(batch_df, batch_id)
        if batch_id == crash_batch_id:
            raise RuntimeError("made-up crash")

    return dataclasses.replace(job, store=write_then_crash)


def test_restart_completes_partially_written_batch(spark, tmp_path):
    start_times = ["2024-05-06 07:00", "2024-05-06 08:00", "2024-04-20 09:00"]
    add_stream_file(
        tmp_path / "arrivals",
        [delivery(n, trip(1, start)) for n, start in enumerate(start_times)],
    )
    feed_df = read_file_stream(
        spark, str(tmp_path / "arrivals"), TABLE_SCHEMAS["trip_feed"]
    )
    job = ingest.load_deliveries(feed_df, tmp_path / "trips")

    def write_partial_batch(batch_df, batch_id):
        job.store(batch_df.filter("delivery_id = 1"), batch_id)
        raise RuntimeError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        dataclasses.replace(job, store=write_partial_batch).drain(
            tmp_path / "checkpoint"
        )
    result_df = ingest.load_deliveries(feed_df, tmp_path / "trips").drain(
        tmp_path / "checkpoint"
    )
    assert collect_rows(result_df.select("delivery_id", "partition_hour")) == [
        (0, 7),
        (1, 8),
        (2, 9),
    ]


def test_stored_aggregates_update_after_each_batch(spark, tmp_path):
    add_stream_file(tmp_path / "arrivals", [delivery(1, trip(route=(1, 2)))])
    add_stream_file(
        tmp_path / "arrivals", [delivery(n, trip(route=(2, 1))) for n in (2, 3)]
    )
    feed_df = read_file_stream(
        spark, str(tmp_path / "arrivals"), TABLE_SCHEMAS["trip_feed"], 1
    )
    job = live.top_stations(feed_df, tmp_path / "board", count=1)
    snapshots = []

    def write_and_snapshot(batch_df, batch_id):
        job.store(batch_df, batch_id)
        snapshots.append(collect_rows(job.read()))

    dataclasses.replace(job, store=write_and_snapshot).drain(tmp_path / "checkpoint")
    assert snapshots == [[(1, "Station 1", 1)], [(2, "Station 2", 2)]]


def test_state_store_uses_changelog_checkpointing(spark, awkward, tmp_path):
    job = live.daily_totals(
        replay_table(spark, awkward, "trip_feed"), tmp_path / "totals"
    )
    job.drain(tmp_path / "checkpoint")
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_update_log_skips_batches_before_latest_full_snapshot(spark, tmp_path):
    def make_updates_df(*pairs):
        return spark.sql(
            f"SELECT * FROM VALUES {', '.join(map(str, pairs))} AS t(key, value)"
        )

    log = UpdateLog(
        spark, tmp_path, make_updates_df((0, 0)).schema, ["key"], full_every=2
    )
    batches = [[(1, 10), (2, 20)], [(1, 11)], [(3, 30)], [(2, 21)]]
    for batch_id, pairs in enumerate(batches):
        for _ in range(2):
            log.store(make_updates_df(*pairs), batch_id)

    assert collect_rows(log.read()) == [(1, 11), (2, 21), (3, 30)]
    partitions_read = {Path(file).parent.name for file in log.read().inputFiles()}
    assert partitions_read == {"batch_id=2", "batch_id=3"}


def test_read_file_stream_requires_directory(spark, awkward):
    with pytest.raises(NotADirectoryError):
        read_file_stream(
            spark, f"{awkward}/trip_feed.parquet", TABLE_SCHEMAS["trip_feed"]
        )


def test_replay_table_emits_all_rows_across_batches(spark, awkward, tmp_path):
    batch_sizes = []
    feed_df = replay_table(spark, awkward, "trip_feed", batches=4)
    StreamJob(
        feed_df,
        "append",
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        list,
    ).drain(tmp_path)
    assert len(batch_sizes) == 4
    assert sum(batch_sizes) == len(generate_edge_case_tables(seed=1)["trip_feed"])
