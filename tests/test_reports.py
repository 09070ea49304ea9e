"""Tests for the nine reports, checked against hand-computed expected results."""

from datetime import date

import pytest

from spokelake.operators.tallies import with_trip_measures
from spokelake.plans.loads import TripLoader
from spokelake.plans.merges import merge_changes
from spokelake.plans.queries import (
    BACKFILL_RUNS,
    HISTORY_RUNS,
    load_dataset,
    create_trip_loader,
)
from spokelake.reports import standard
from spokelake.reports.daily_tallies import DailyTallies
from spokelake.reports.queries import nightly_report_update
from spokelake.reports.store import (
    PLACE_REPORTS,
    TIME_REPORTS,
    load_and_report,
    build_report_digest,
    store_reports,
)
from spokelake.reports.summary import StationSummary
from spokelake.sources.dataset import TripDataset
from tests.building import (
    change,
    get_file_mtimes,
    make_published_df,
    make_raw_df,
    corrupt_data_files,
    trip,
)
from tests.comparing import sort_rows, collect_rows
from tests.test_maintenance import inject_swap_failure

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)


def named_trip(trip_id, start, minutes, origin, destination):
    route = (origin[0], destination[0])
    names = {"start_station_name": origin[1], "end_station_name": destination[1]}
    return trip(trip_id, start, minutes, route=route, **names)


# Synthetic trips; some IDs are intentionally malformed.
TRIPS = [
    named_trip("1", "2024-01-31 00:00:00", 10, (1, "A"), ("2", "B")),
    named_trip("2", "2024-01-31 08:15:00", 20, (1, "A"), ("2", "B")),
    named_trip("3", "2024-01-31 23:59:59", 30, (2, "B"), ("1", "A")),
    named_trip("4", "2024-02-01 00:00:00", None, (2, "B"), ("1", "A")),
    named_trip("bad", "2024-02-01 08:30:00", 90, (3, "C"), ("n/a", "D")),
    named_trip("6", "2024-02-01 08:45:00", 5, (None, None), ("12.7", "E")),
    named_trip("7", "2024-02-01 09:00:00", 90, (1, "A2"), ("", "F")),
    named_trip("8", None, 7, (1, "A"), ("2", "B")),
    named_trip("3000000000", "2024-02-01 08:50:00", 90, (3, "C"), ("1", "A")),
]

EXPECTED = {
    "trips_per_day": [(JANUARY, 3), (FEBRUARY, 3)],
    "avg_duration_per_day": [(JANUARY, 20.0), (FEBRUARY, 68.75)],
    "top_start_stations": [
        (1, "A", 2),
        (2, "B", 2),
        (None, None, 1),
        (1, "A2", 1),
        (3, "C", 0),
    ],
    "avg_trips_per_hour": [(0, 1.0), (8, 1.0), (9, 1.0), (23, 1.0)],
    "most_common_route": [(1, "A", 2, "B", 2, 1), (2, "B", 1, "A", 2, 1)],
    "trips_per_month": [(2024, 1, 3), (2024, 2, 3)],
    "longest_avg_duration_station": [(1, "A2", 90.0, 1), (3, "C", 90.0, 1)],
    "busiest_hour": [(0, 2, 1), (8, 2, 1)],
    "busiest_day": [(JANUARY, 3, 1), (FEBRUARY, 3, 1)],
}


def test_end_to_end_run_stores_all_nine_reports(spark, tmp_path, table_name):
    loader = TripLoader(make_raw_df(spark, TRIPS), tmp_path / "trips", table_name)
    reports = load_and_report(loader, "2024-02-01", "2024-02-02", tmp_path / "reports")

    assert {name: collect_rows(df) for name, df in reports.items()} == {
        name: sort_rows(rows) for name, rows in EXPECTED.items()
    }
    stored = spark.read.parquet(str(tmp_path / "reports" / "table=busiest_day"))
    assert stored.columns == ["date", "total_trip_count", "ranking"]


def test_store_reports_overwrites_even_with_empty_input(spark, tmp_path):
    store_reports(make_published_df(spark, TRIPS), tmp_path)
    assert all(
        df.isEmpty()
        for df in store_reports(make_published_df(spark, []), tmp_path).values()
    )


@pytest.mark.parametrize(
    "name", ["top_start_stations", "avg_trips_per_hour", "trips_per_month"]
)
def test_ordered_reports_return_sorted_rows(spark, name):
    report = getattr(standard, name)(
        with_trip_measures(make_published_df(spark, TRIPS[::-1]))
    )
    assert [tuple(row) for row in report.collect()] == EXPECTED[name]


def test_null_average_duration_ranks_first_only_if_all_are_null(spark):
    null_duration_trips = [
        trip(minutes=None, route=(1, 2)),
        trip(minutes=None, route=(2, 1)),
    ]

    def get_top_stations(rows):
        report = standard.longest_avg_duration_station(
            with_trip_measures(make_published_df(spark, rows))
        )
        return collect_rows(report.select("start_station_id", "average_trip_duration"))

    assert get_top_stations(null_duration_trips) == [(1, None), (2, None)]
    assert get_top_stations([*null_duration_trips, trip(minutes=-4, route=(3, 1))]) == [
        (3, -4.0)
    ]


def test_station_summary_supports_day_and_station_reports(spark, tmp_path):
    summary = StationSummary(spark, tmp_path)
    summary.refresh(make_raw_df(spark, TRIPS))
    for name in EXPECTED.keys() - {
        "avg_trips_per_hour",
        "busiest_hour",
        "most_common_route",
    }:
        assert collect_rows(getattr(standard, name)(summary.read())) == sort_rows(
            EXPECTED[name]
        )


def test_summary_refresh_overwrites_only_requested_partitions(spark, tmp_path):
    summary = StationSummary(spark, tmp_path)
    summary.refresh(make_raw_df(spark, TRIPS))
    january_mtimes = get_file_mtimes(tmp_path / f"partition_date={JANUARY}")

    for _ in range(2):
        summary.refresh(make_raw_df(spark, [TRIPS[0], TRIPS[3]]), [FEBRUARY])

    assert collect_rows(standard.trips_per_day(summary.read())) == [
        (JANUARY, 3),
        (FEBRUARY, 1),
    ]
    assert get_file_mtimes(tmp_path / f"partition_date={JANUARY}") == january_mtimes


@pytest.mark.parametrize("tables", ["awkward", "no_rows"])
def test_incremental_report_update_matches_full_scan(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    loader = create_trip_loader(spark, data_dir, load_dataset(spark, data_dir).root)
    loader.catch_up(HISTORY_RUNS.first, HISTORY_RUNS.last)
    loader.backfill(BACKFILL_RUNS.first, BACKFILL_RUNS.last)
    full_scan_digest = build_report_digest(
        store_reports(loader.dataset.read(), tmp_path)
    )
    assert collect_rows(nightly_report_update(spark, data_dir)) == collect_rows(
        full_scan_digest
    )


@pytest.mark.parametrize("hourly", [True, False])
def test_daily_tallies_refresh_only_changed_days_for_every_write_type(
    spark, tmp_path, hourly
):
    days = [date(2024, 4, day) for day in (1, 2, 3, 4)]
    source = make_raw_df(spark, [trip(day.day, f"{day} 08:00") for day in days])
    loader = TripLoader(source, tmp_path / "trips", hourly=hourly)
    loader.load_all()
    dataset = loader.dataset
    tallies = DailyTallies(dataset, tmp_path / "reports")
    assert tallies.refresh() == days
    assert tallies.refresh() == []

    dataset.append(make_published_df(spark, [trip(9, f"{days[0]} 09:00")]))
    merge_changes(
        dataset, make_raw_df(spark, [change(1, "delete", trip(2))], "trip_changes")
    )
    loader.replace_days([days[2]])
    assert tallies.refresh() == days[:3]
    assert_matches_full_scan(tallies, dataset)


def assert_matches_full_scan(tallies, dataset):
    for report in TIME_REPORTS + PLACE_REPORTS:
        assert collect_rows(report(tallies.for_report(report))) == collect_rows(
            report(with_trip_measures(dataset.read()))
        )


@pytest.fixture
def changed_after_counting(spark, tmp_path):
    """Return a dataset whose top route, on the second day, was replaced after aggregation."""
    initial_trips = [
        trip(1, "2024-04-01", 5),
        *[trip(2, "2024-04-02", 2**62, route=(3, 4))] * 3,
    ]
    TripLoader(make_raw_df(spark, initial_trips), tmp_path / "trips").load_all()
    dataset = TripDataset(spark, tmp_path / "trips")
    DailyTallies(dataset, tmp_path).refresh()
    source = make_raw_df(spark, [trip(3, "2024-04-02", route=(5, 6))])
    TripLoader(source, dataset.root).load_day("2024-04-03")
    return dataset


def test_refresh_does_not_read_unchanged_trip_or_tally_partitions(
    changed_after_counting, tmp_path
):
    tallies = DailyTallies(changed_after_counting, tmp_path)
    for table in ("trips", "by_day"):
        corrupt_data_files(tmp_path / table / "partition_date=2024-04-01")
    assert tallies.refresh() == [date(2024, 4, 2)]
    routes = standard.most_common_route(tallies.for_report(standard.most_common_route))
    assert collect_rows(routes.select("start_station_id", "trip_route_count")) == [
        (1, 1),
        (5, 1),
    ]


@pytest.mark.parametrize(
    ("table", "folder"),
    [
        ("_by_day", "by_day/partition_date=2024-04-02/slot=1"),
        ("_totals", "totals/kind=routes"),
    ],
)
def test_retrying_interrupted_refresh_does_not_double_count(
    changed_after_counting, tmp_path, table, folder
):
    failing = DailyTallies(changed_after_counting, tmp_path)
    inject_swap_failure(getattr(failing, table), tmp_path / folder)
    with pytest.raises(OSError, match="made-up outage"):
        failing.refresh()

    restarted = DailyTallies(changed_after_counting, tmp_path)
    restarted.refresh()
    assert restarted.refresh() == []
    assert_matches_full_scan(restarted, changed_after_counting)
