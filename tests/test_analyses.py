"""Tests for analyses on a stored dataset, and for algorithms that SQL alone cannot verify."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta

import pytest

from spokelake.analyses import ANALYSES, run_analysis
from spokelake.days import HISTORY
from spokelake.definitions import get_query_sql
from spokelake.demand.riding_time import daily_peaks
from spokelake.fleet.usage import pace_by_type
from spokelake.plans.queries import load_dataset
from spokelake.quality.repairs import infer_trip_dates
from spokelake.ready_made import get_all_queries
from tests.building import parse_timestamp, make_published_df, make_raw_df, trip
from tests.comparing import assert_matches_sql, collect_rows
from tests.test_sql_definitions import QUERIES_WITH_SQL

# These built-in queries cover the service history date range rather than every stored day.
HISTORY_QUERIES = {
    "missing_hour_gaps",
    "daily_trip_trend",
    "weekday_hour_profile",
    "station_demand_anomalies",
    "station_idle_spells",
    "station_midnight_stock",
}


@pytest.fixture(scope="module")
def dataset(spark, small_sample):
    return load_dataset(spark, small_sample, "trips", hourly=False)


def test_every_analysis_has_builtin_query():
    assert ANALYSES.keys() <= get_all_queries().keys()


@pytest.mark.parametrize(
    ("package", "name"), [case for case in QUERIES_WITH_SQL if case[1] in ANALYSES]
)
def test_dataset_analysis_matches_reference_sql_on_source(
    dataset, small_sample, package, name
):
    result = run_analysis(name, dataset, HISTORY if name in HISTORY_QUERIES else None)
    assert_matches_sql(result, small_sample, get_query_sql(package, name))


def test_sub_minute_peaks_match_daily_sweep_line_reference(spark):
    rng = random.Random(1)
    trips, expected = [], []
    for day in range(1, 29):
        deltas = Counter()
        for _ in range(rng.choice([1, 5, 200])):
            start = parse_timestamp(f"2024-04-{day:02} 08:00") + timedelta(
                seconds=10 * rng.randrange(120)
            )
            minutes = rng.randint(1, 3)
            trips.append(trip(start=start, minutes=minutes))
            deltas.update({start: 1, start + timedelta(minutes=minutes): -1})
        timestamps = sorted(deltas)
        counts = list(
            itertools.accumulate(deltas[timestamp] for timestamp in timestamps)
        )
        expected.append(
            (date(2024, 4, day), max(counts), timestamps[counts.index(max(counts))])
        )
    assert collect_rows(daily_peaks(make_published_df(spark, trips))) == expected


def test_inferred_start_dates_are_correct_or_null(spark):
    starts = {
        trip_id: parse_timestamp("2024-04-01") + timedelta(minutes=7 * trip_id)
        for trip_id in range(2_000)
    }
    rng = random.Random(1)
    # Corrupt some start times to simulate missing values and clock resets.
    bad_starts = {
        n: rng.choice([None, "2023-01-01"]) for n in rng.sample(range(2_000), 200)
    }
    rows = [trip(trip_id, start) for trip_id, start in (starts | bad_starts).items()]

    inferred_df = infer_trip_dates(make_raw_df(spark, rows), HISTORY.first)
    dates = dict(collect_rows(inferred_df.select("trip_id", "inferred_date")))
    assert dates.keys() == bad_starts.keys()
    assert all(day in (None, starts[trip_id].date()) for trip_id, day in dates.items())
    assert sum(day is not None for day in dates.values()) > 0.9 * len(bad_starts)


def test_pace_by_type_controls_for_route_length(spark):
    rides = [("electric", 2, 5, 1), ("classic", 2, 10, 9), ("electric", 3, 30, 9)]
    rides += [("classic", 3, 60, 1), ("classic", 1, 900, 1), ("cargo", 4, 20, 5)]
    trips = [
        trip(route=(1, end_station), minutes=minutes, bike_type=bike_type)
        for bike_type, end_station, minutes, trip_count in rides
        for _ in range(trip_count)
    ]
    classic, electric = (
        pace_by_type(make_published_df(spark, trips)).orderBy("bike_type").collect()
    )
    assert electric.average_minutes > classic.average_minutes
    assert electric.time_ratio < 1 < classic.time_ratio
