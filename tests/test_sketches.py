"""Tests that compare sketch estimates with exact results."""

import math
import random
from collections import Counter
from datetime import date

import pytest

from spokelake.definitions import get_query_sql
from spokelake.ready_made import get_package_queries
from spokelake.sketches import queries
from spokelake.sketches.estimates import bikes_per_station, frequent_routes
from spokelake.sketches.route_sketches import RouteSketches
from tests.building import get_file_mtimes, make_published_df, trip
from tests.comparing import collect_rows, run_sql
from tests.test_maintenance import inject_swap_failure


@pytest.fixture(params=["awkward", "medium_sample"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def answer(data_dir, query_name):
    return run_sql(data_dir, get_query_sql("sketches", query_name))


def assert_close_counts(estimated, exact):
    """Assert that the last column is within 5% or 2 and all other columns match exactly."""
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [r[-1] for r in exact], rel=0.05, abs=2
    )


def assert_frequent(estimated_rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {(start, end): estimate for start, end, estimate, _ in estimated_rows}
    assert {row[3] for row in estimated_rows} == {total}
    assert estimates.keys() >= {
        route for route, count in exact_counts.items() if count >= total / 1000
    }
    for route, estimate in estimates.items():
        assert exact_counts[route] >= total / 2000
        assert abs(estimate - exact_counts[route]) <= total / 2000


def test_bikes_per_station(spark, data_dir):
    estimated = collect_rows(queries.approx_bikes_per_station(spark, data_dir))
    assert_close_counts(estimated, answer(data_dir, "exact_bikes_per_station"))


def test_distinct_routes(spark, data_dir):
    estimated = collect_rows(queries.approx_distinct_routes(spark, data_dir))
    assert_close_counts(estimated, answer(data_dir, "exact_distinct_routes"))


def test_duration_quantiles(spark, data_dir):
    estimated = collect_rows(queries.approx_duration_quantiles(spark, data_dir))
    exact = answer(data_dir, "exact_daily_durations")
    for row, (day, durations) in zip(estimated, exact, strict=True):
        n = len(durations)
        assert row[:2] == (day, n)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            min_rank = math.ceil((quantile - 0.005) * n - 1)
            max_rank = math.floor((quantile + 0.005) * n + 1)
            assert estimate in durations[max(min_rank, 1) - 1 : max_rank]


def test_frequent_routes(spark, data_dir):
    exact_counts = {
        (start, end): count
        for start, end, count in answer(data_dir, "exact_route_counts")
    }
    assert_frequent(
        collect_rows(queries.approx_frequent_routes(spark, data_dir)), exact_counts
    )


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    routes = [(-(2**40), -1)] * 30_000 + [(1, 2)] * 100 + [(2, 1)] * 49
    routes += [(station_id, 0) for station_id in range(100_000 - len(routes))]
    random.Random(1).shuffle(routes)
    trips_df = make_published_df(spark, [trip(route=route) for route in routes])
    assert_frequent(collect_rows(frequent_routes(trips_df)), Counter(routes))


def test_estimates_distinct_bikes_when_cardinality_exceeds_sketch_registers(spark):
    trips_df = spark.range(400_000).selectExpr(
        "1L AS start_station_id",
        "id % 200000 AS bike_id",
        "DATE '2024-04-29' AS partition_date",
    )
    exact = [(1, date(2024, 4, 1), 400_000, 200_000)]
    assert_close_counts(collect_rows(bikes_per_station(trips_df)), exact)


def test_incremental_refresh_preserves_sketches_for_other_days(spark, tmp_path):
    sketches = RouteSketches(spark, tmp_path)
    days = ["2024-03-31", "2024-04-01", "2024-04-02", "2024-04-03"]
    sketches.refresh(make_published_df(spark, [trip(start=day) for day in days]))
    march_mtimes = get_file_mtimes(tmp_path / "month_start=2024-03-01")

    updated_trips = [
        trip(start="2024-04-02", route=route) for route in [(1, 2), (2, 1)]
    ]
    sketches.refresh(
        make_published_df(spark, updated_trips), [date(2024, 4, 2), date(2024, 4, 3)]
    )

    monthly_rows = [
        row[1:] for row in collect_rows(sketches.per_period()) if row[0] == "month"
    ]
    assert monthly_rows == [(date(2024, 3, 1), 1, 1), (date(2024, 4, 1), 3, 2)]
    assert get_file_mtimes(tmp_path / "month_start=2024-03-01") == march_mtimes


def test_refresh_recovers_from_failed_partition_swap_without_data_loss(spark, tmp_path):
    trips_df = make_published_df(
        spark, [trip(start=f"2024-04-0{day}") for day in (1, 2, 3)]
    )
    failing_sketches = RouteSketches(spark, tmp_path)
    failing_sketches.refresh(trips_df)
    expected = collect_rows(failing_sketches.per_period())
    inject_swap_failure(failing_sketches._dataset, tmp_path / "month_start=2024-04-01")
    with pytest.raises(OSError, match="made-up outage"):
        failing_sketches.refresh(trips_df, [date(2024, 4, 2)])

    restarted_sketches = RouteSketches(spark, tmp_path)
    restarted_sketches.refresh(trips_df, [date(2024, 4, 2)])
    assert collect_rows(restarted_sketches.per_period()) == expected


@pytest.mark.parametrize("name", get_package_queries("sketches"))
def test_empty_input_returns_no_estimates(spark, no_rows, name):
    assert get_package_queries("sketches")[name](spark, no_rows).collect() == []
