"""Tests for source readers, catalog registration and shared scratch storage."""

from contextlib import ExitStack
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spokelake.plans.loads import TripLoader
from spokelake.schema import PUBLISHED_SCHEMA, RAW_TRIP_SCHEMA
from spokelake.session import fallback_settings
from spokelake.sources.catalog import register_table
from spokelake.sources.dataset import TripDataset
from spokelake.sources.scratch import Scratch, new_scratch_path
from spokelake.sources.snapshots import store_snapshot
from spokelake.sources.tables import read_source
from tests.building import parse_timestamp, get_file_mtimes, make_raw_df, trip
from tests.comparing import collect_rows

TRIPS = [
    trip(1, "2024-04-28 07:00"),
    trip(2, "2024-04-29 09:00:00.000001"),
    trip(3, "2024-04-29 10:00"),
    trip(4, "2024-04-29 11:00"),
]


def loaded(spark, root):
    loader = TripLoader(make_raw_df(spark, TRIPS), root)
    loader.load_all()
    return loader.dataset


@pytest.mark.parametrize(
    ("source_format", "schema"),
    [
        ("parquet", None),
        ("orc", None),
        ("csv", RAW_TRIP_SCHEMA),
        ("json", RAW_TRIP_SCHEMA),
    ],
)
def test_read_source_uses_format_and_options(spark, tmp_path, source_format, schema):
    options = {
        "path": str(tmp_path / "source"),
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    }
    make_raw_df(spark, TRIPS).write.save(format=source_format, **options)
    assert collect_rows(
        read_source(spark, source_format, options, schema)
    ) == collect_rows(make_raw_df(spark, TRIPS))


def test_read_source_treats_timestamp_ntz_as_utc(spark, tmp_path):
    # This local time does not exist in the session time zone because DST starts that night.
    spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30' AS t").write.parquet(
        str(tmp_path / "t")
    )
    source_df = read_source(spark, "parquet", {"path": str(tmp_path / "t")})
    assert source_df.dtypes == [("t", "timestamp")]
    assert collect_rows(source_df) == [(parse_timestamp("2024-03-10 02:30"),)]


def test_register_table_is_idempotent(spark, tmp_path, table_name):
    dataset = loaded(spark, tmp_path / "the team's trips")
    mtimes_before = get_file_mtimes(dataset.root)
    for _ in range(2):
        register_table(dataset, f"default.{table_name}")

    assert spark.table(table_name).schema == PUBLISHED_SCHEMA
    assert collect_rows(spark.table(table_name)) == collect_rows(dataset.read())
    assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == 4
    assert get_file_mtimes(dataset.root) == mtimes_before


def test_register_table_does_not_drop_managed_table(spark, tmp_path, table_name):
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not an external table"):
        register_table(loaded(spark, tmp_path), table_name)
    assert spark.table(table_name).count() == 3


def test_invalid_location_or_name_preserves_existing_table(spark, tmp_path, table_name):
    dataset = loaded(spark, tmp_path / "trips")
    register_table(dataset, table_name)
    with pytest.raises(FileNotFoundError):
        register_table(TripDataset(spark, tmp_path / "elsewhere"), table_name)
    with pytest.raises(ValueError, match="not a table name"):
        register_table(dataset, f"{table_name}; SELECT 1")
    assert spark.table(table_name).count() == 4


def test_read_prunes_unselected_partitions(spark, tmp_path):
    dataset = loaded(spark, tmp_path)
    for hour in (7, 11):
        # Corrupt these files so the read fails if either one is opened.
        next(tmp_path.glob(f"*/partition_hour={hour}/*.parquet")).write_bytes(
            b"garbage"
        )
    filtered_df = dataset.read([date(2024, 4, 29), date(2030, 1, 1)]).filter(
        "partition_hour IN (9, 10)"
    )
    assert collect_rows(filtered_df.select("trip_id", "partition_hour")) == [
        (2, 9),
        (3, 10),
    ]


@pytest.mark.parametrize("hourly", [True, False])
def test_dataset_rejects_mixed_partition_layouts(spark, tmp_path, hourly):
    TripLoader(make_raw_df(spark, TRIPS), tmp_path, hourly=hourly).load_all()
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="not partitioned by exactly"):
        TripLoader(make_raw_df(spark, TRIPS), tmp_path, hourly=not hourly).load_day(
            "2024-04-30"
        )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_missing_dataset_reads_as_empty(spark, tmp_path):
    df = TripDataset(spark, tmp_path / "nothing").read()
    assert df.schema == PUBLISHED_SCHEMA
    assert df.isEmpty()


def test_store_snapshot_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="named"):
        store_snapshot(spark.range(1), tmp_path, "../other")


def make_fake_session(master, checkpoint_dir=None):
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_path_uses_cluster_checkpoint_dir():
    assert new_scratch_path(
        make_fake_session("yarn", "hdfs:///work/"), "job"
    ).startswith("hdfs:///work/job-")


def test_scratch_path_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(new_scratch_path(make_fake_session("local[2]"), "job")).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn"), "job")


def test_scratch_collects_metrics_on_write_and_removes_only_its_own_dir(spark):
    other_df = Scratch(spark, "test").save(spark.range(2))
    with Scratch(spark, "test") as scratch:
        saved_df, metrics = scratch.save_measured(spark.range(5), total=F.sum("id"))
        assert (saved_df.count(), metrics) == (5, {"total": 10})
        file = Path(saved_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.parent.parent.exists()
    assert other_df.count() == 2


def test_fallback_settings_are_temporary_and_do_not_override_session_config(spark):
    configured_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with fallback_settings(spark, {configured_key: "Asia/Tokyo", unset_key: "9"}):
        assert spark.conf.get(configured_key) != "Asia/Tokyo"
        assert spark.conf.get(unset_key) == "9"
    assert spark.conf.get(unset_key, None) is None


def test_fallback_setting_stays_set_until_last_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first_context = ExitStack()
    first_context.enter_context(fallback_settings(spark, {key: "9"}))
    with fallback_settings(spark, {key: "9"}):
        first_context.close()
        assert spark.conf.get(key) == "9"
    assert spark.conf.get(key, None) is None
