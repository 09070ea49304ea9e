"""Tests for the query plan properties that let the jobs scale on a large cluster."""

import re
import uuid
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from spokelake.days import DayRange
from spokelake.definitions import get_query_sql
from spokelake.operators import lookups, sequences
from spokelake.operators.trips import to_published, filter_date_range
from spokelake.plans.loads import TripLoader
from spokelake.plans.queries import load_dataset
from spokelake.quality.versions import diff_snapshots
from spokelake.ready_made import get_all_queries, get_package_queries
from spokelake.session import SKEW_JOIN_SETTINGS
from spokelake.sources.scratch import Scratch
from spokelake.sources.tables import read_raw_table
from tests.building import (
    parse_timestamp,
    make_raw_df,
    station,
    trip,
    write_file,
    write_tables,
)
from tests.comparing import assert_matches_sql

ANALYSES = [
    name
    for package in ("reports", "quality", "demand", "stations", "fleet", "sketches")
    for name in get_package_queries(package)
    if name != "history_load_and_reports"
]
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    """Run the query and return its final adaptive (AQE) plan, without the initial plans."""
    df.collect()
    return re.sub(
        r"(?m)^([ :]*)\+- == Initial Plan ==(\n\1   .*)*", "", get_physical_plan(df)
    )


def get_max_stage_tasks(df) -> int:
    """Run the query and return the maximum number of completed tasks in any stage."""
    context = df.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        df.collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numCompletedTasks for stage in stages if stage)


def get_max_adaptive_shuffle_rows(df) -> int:
    """Run the query and return the row count of the largest shuffle whose task count AQE sets."""
    df.collect()

    def iter_shuffle_row_counts(node):
        if node.nodeName() == "Exchange" and "ENSURE_REQUIREMENTS" in node.simpleString(
            100
        ):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_row_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_row_counts(node.children().apply(index))

    return max(
        iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def get_shuffle_partition_counts(df, column_pattern: str) -> list[int]:
    """Return the partition count of each hash shuffle with a key matching ``column_pattern``."""
    matches = re.findall(
        rf"Exchange hashpartitioning\([^)]*(?:{column_pattern})#.*, (\d+)\)",
        get_physical_plan(df),
    )
    return list(map(int, matches))


def write_synthetic_tables(data_dir, trip_count: int, crowd: int = 0) -> str:
    """Write tables with ten trips per bike, skewed by ``crowd`` more on one bike and route."""
    base_time = parse_timestamp("2024-04-29 06:00")
    bike_count = trip_count // 10
    trips = [
        trip(
            n,
            base_time + timedelta(minutes=n),
            bike=n % bike_count,
            route=(n % 97, n % 89),
        )
        for n in range(trip_count)
    ]
    trips += [
        trip(-1, base_time + timedelta(seconds=n // 2), bike=-1, route=(500, 501))
        for n in range(crowd)
    ]
    return write_tables(
        data_dir, trips=trips, stations=[station(n, docks=1) for n in range(5, 105)]
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_avoid_python_udfs_cross_joins_and_collect_aggregates(
    spark, awkward, name
):
    plan = get_physical_plan(get_all_queries()[name](spark, awkward))
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|collect_list|collect_set", plan
    )


def test_daily_extract_pushes_filters_down_to_source(spark, awkward, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        to_published(get_all_queries()["previous_day_slice"](spark, awkward))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(start_time.*LessThan\(start_time", plan
    )


def test_date_range_filter_uses_partition_pruning_and_predicate_pushdown(
    spark, awkward
):
    days = DayRange.of("2024-04-29", "2024-04-30")
    dataset_plan = get_physical_plan(
        filter_date_range(load_dataset(spark, awkward).read(), days)
    )
    assert re.search(r"PartitionFilters: .*>= 2024-04-29", dataset_plan)
    source_plan = get_physical_plan(
        filter_date_range(to_published(read_raw_table(spark, awkward)), days)
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(start_time", source_plan)


def test_report_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, awkward
):
    plan = get_physical_plan(get_all_queries()["trips_per_day"](spark, awkward))
    assert "ReadSchema: struct<trip_id:string,start_time:timestamp>" in plan
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_sum")


@pytest.mark.parametrize(
    "name",
    [
        "most_common_route",
        "longest_avg_duration_station",
        "busiest_hour",
        "busiest_day",
    ],
)
def test_top_rank_reports_scan_once_without_window_or_sort(spark, awkward, name):
    plan = get_final_plan(get_all_queries()[name](spark, awkward))
    assert plan.count("FileScan") == 1
    assert not re.search("Window|Sort", plan)


def test_top_n_per_group_applies_limit_before_shuffle(spark, awkward):
    plan = get_physical_plan(
        get_all_queries()["top_destinations_per_station"](spark, awkward)
    )
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


def test_small_lookup_is_broadcast_and_large_lookup_uses_skew_join(
    spark, configure, monkeypatch
):
    configure(NO_BROADCAST_SETTINGS | SMALL_TASK_SETTINGS)
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    counts = df.groupBy("key").count()
    assert "BroadcastHashJoin" in get_physical_plan(
        df.join(lookups.materialize_lookup(counts), "key")
    )

    monkeypatch.setattr(lookups, "BROADCAST_CELLS", 1_000)
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        df.join(lookups.materialize_lookup(counts), "key")
    )


def test_filter_by_ids_prefilters_before_shuffle_above_broadcast_limit(
    spark, configure, monkeypatch
):
    configure(NO_BROADCAST_SETTINGS)
    monkeypatch.setattr(lookups, "BROADCAST_CELLS", 10)
    expected_ids = range(-4_100, 4_100, 3)
    with Scratch(spark, "test") as scratch:
        ids = scratch.save(
            spark.range(expected_ids.start, expected_ids.stop, expected_ids.step)
        )
        filtered = lookups.filter_by_ids(
            spark.range(-50_000, 50_000), ids, len(expected_ids), scratch
        )
        assert re.search(
            r"Exchange hashpartitioning.*\n.*BroadcastHashJoin",
            get_physical_plan(filtered),
        )
        assert sorted(row.id for row in filtered.collect()) == list(expected_ids)


def test_diff_uses_skew_join_for_placeholder_id_with_default_aqe_rule(
    spark, configure, monkeypatch
):
    configure(
        NO_BROADCAST_SETTINGS
        | SMALL_TASK_SETTINGS
        | dict.fromkeys(SKEW_JOIN_SETTINGS, "false")
    )
    # AQE splits a skewed partition by map task, so the hot key's rows must span several files.
    configure({"spark.sql.files.maxRecordsPerFile": "500"})
    monkeypatch.setattr(lookups, "BROADCAST_CELLS", -1)
    new_snapshot = [trip(n if n % 3 else -1, bike=n) for n in range(15_000)]
    differences = diff_snapshots(
        make_raw_df(spark, [trip(-1)]), make_raw_df(spark, new_snapshot)
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(differences)


@pytest.mark.parametrize(
    ("package", "name"),
    [
        ("quality", "overlapping_bike_trips"),
        ("stations", "station_stock_need"),
        ("fleet", "bike_relocations"),
        ("fleet", "bike_ride_chains"),
        ("fleet", "station_dwell_times"),
    ],
)
def test_isolating_hot_keys_preserves_results(
    spark, awkward, monkeypatch, package, name
):
    monkeypatch.setattr(sequences, "CROWDED_ROWS", 14)
    result = get_package_queries(package)[name](spark, awkward)
    assert re.search(
        r"Exchange hashpartitioning\([^)]*block", get_physical_plan(result)
    )
    assert_matches_sql(result, awkward, get_query_sql(package, name))


@pytest.mark.parametrize(("trip_count", "crowd"), [(1_000, 0), (2_000, 300)])
@pytest.mark.parametrize(
    ("package", "name", "rows_per_trip"),
    [
        ("stations", "station_capacity_check", 2),
        ("stations", "station_stock_need", 2),
        ("fleet", "bike_relocations", 1),
        ("fleet", "bike_ride_chains", 1),
        ("fleet", "station_dwell_times", 1),
        ("quality", "overlapping_bike_trips", 1),
    ],
)
def test_sort_parallelism_scales_with_trip_count(
    spark, tmp_path, monkeypatch, package, name, rows_per_trip, trip_count, crowd
):
    monkeypatch.setattr(sequences, "CROWDED_ROWS", 100)
    monkeypatch.setattr(sequences, "TASK_ROWS", 100 * rows_per_trip)
    data_dir = write_synthetic_tables(tmp_path, trip_count, crowd)
    result = get_package_queries(package)[name](spark, data_dir)
    assert get_max_stage_tasks(result) >= trip_count / 100
    assert_matches_sql(result, data_dir, get_query_sql(package, name))


@pytest.mark.parametrize("crowd", [1_000, 2_000])
@pytest.mark.parametrize(
    ("package", "name", "rows_per_trip"),
    [("stations", "station_stock_need", 2), ("fleet", "bike_relocations", 1)],
)
def test_aggregation_and_sort_parallelism_scale_with_hot_key_size(
    spark, tmp_path, monkeypatch, package, name, rows_per_trip, crowd
):
    monkeypatch.setattr(sequences, "CROWDED_ROWS", 100)
    monkeypatch.setattr(sequences, "TASK_ROWS", 100 * rows_per_trip)
    data_dir = write_synthetic_tables(tmp_path, 100, crowd)
    result = get_package_queries(package)[name](spark, data_dir)
    assert set(
        get_shuffle_partition_counts(result, "instant|start_time|_time_block")
    ) == {crowd // 100}
    assert_matches_sql(result, data_dir, get_query_sql(package, name))


def test_duplicate_timestamps_are_spread_across_partitions_and_aggregated_to_one_row(
    spark, monkeypatch
):
    monkeypatch.setattr(sequences, "CROWDED_ROWS", 100)
    monkeypatch.setattr(sequences, "TASK_ROWS", 100)
    events = spark.range(0, 1_600, numPartitions=16).selectExpr(
        "id div 1600 AS key", "timestamp_seconds(id div 1600) AS instant", "1 AS change"
    )
    max_partition_sizes = []

    def aggregate(df, group_keys):
        sizes = df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        max_partition_sizes.append(
            max((row["count"] for row in sizes.collect()), default=0)
        )
        return sequences.net_changes(df, group_keys)

    result = sequences.process_in_time_order(
        events, ["key"], "instant", aggregate, lambda df, _block: df
    )
    assert [row.change for row in result.collect()] == [1_600]
    assert max(max_partition_sizes) <= 400


def test_hot_key_relocations_are_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sequences, "CROWDED_ROWS", 100)
    monkeypatch.setattr(sequences, "TASK_ROWS", 500)
    minutes = 50
    data_dir = write_synthetic_tables(tmp_path, 20, crowd=minutes * 120)
    result = get_package_queries("fleet")["bike_relocations"](spark, data_dir)
    assert get_max_adaptive_shuffle_rows(result) == 2 * minutes
    assert len(re.findall("FileScan.*start_time", get_final_plan(result))) == 2
    assert_matches_sql(result, data_dir, get_query_sql("fleet", "bike_relocations"))


def test_hour_partition_skewed_by_duplicates_is_written_by_multiple_tasks(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"})
    for part in range(8):
        write_file(tmp_path / "source" / f"{part}.parquet", [trip()] * 10_000, "trips")
    source = spark.read.parquet(str(tmp_path / "source"))
    TripLoader(source, tmp_path / "trips").load_day("2024-04-30")

    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "trips").rglob("*.parquet")
    ]
    assert sum(row_counts) == 80_000
    assert max(row_counts) <= 20_000
