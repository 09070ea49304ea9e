"""Tests for analyses on small inputs, with results computed by hand from the intended behaviour."""

import math
import random
from datetime import date, timedelta

import pytest

from spokelake.days import DayRange
from spokelake.fleet.movements import dwell_times, midnight_stock
from spokelake.fleet.usage import service_dates, unused_bikes
from spokelake.plans.audit import audit_runs
from spokelake.plans.merges import preview_change_impact
from spokelake.quality.curation import store_curated
from spokelake.quality.drift import mix_drift
from spokelake.quality.repairs import infer_trip_dates, stations_by_name
from spokelake.quality.versions import cleaning_impact, count_redeliveries
from spokelake.stations import register
from tests.building import (
    parse_timestamp,
    change,
    delivery,
    make_published_df,
    make_raw_df,
    station,
    trip,
)
from tests.comparing import collect_rows

KM_PER_DEGREE = 6_371 * math.pi / 180


def april_date(day):
    return date(2024, 4, day)


@pytest.mark.parametrize(
    ("start", "minutes", "stations_by_night"),
    [
        ("2024-04-02 23:50", 20, [2, None, 3, 3]),
        ("2024-04-02 23:50", 9, [2, 3, 3, 3]),
        ("2024-04-01 12:00", 2_000, [None, 3, 3, 3]),
        ("2024-04-02 12:00", 43_200, [2, None, None, None]),
        ("2024-04-03 12:00", None, [2, 2, 3, 3]),
        ("2024-04-05 00:00", 10, [2, 2, 2, 2]),
    ],
)
def test_midnight_stock_counts_bike_from_arrival_until_next_departure(
    spark, start, minutes, stations_by_night
):
    trips = [
        trip(start="2024-04-01 08:00"),
        trip(start=start, minutes=minutes, route=(2, 3)),
    ]
    stock_df = midnight_stock(
        make_published_df(spark, trips), DayRange(april_date(1), april_date(4))
    )
    expected = [
        (april_date(day), station_id, 1)
        for day, station_id in enumerate(stations_by_night, 1)
        if station_id
    ]
    assert collect_rows(stock_df.select("date", "station_id", "bike_count")) == expected


def test_midnight_stock_counts_parked_bikes_and_excludes_written_off_bikes(spark):
    trips = [
        trip(start="2024-04-01 08:00"),
        trip(start="2024-04-01", minutes=43_200, bike=8),
    ]
    date_range = DayRange(april_date(1), april_date(1) + timedelta(59))
    assert collect_rows(
        midnight_stock(make_published_df(spark, trips), date_range)
    ) == [
        (2, day, 1, int(idle_days >= 1), int(idle_days >= 14))
        for idle_days, day in enumerate(date_range)
    ]


def test_audit_distinguishes_gap_types_from_days_published_by_later_runs(spark):
    attempts = [
        (2, "load", "success"),
        (2, "register", "failed"),
        (3, "load", "success"),
        (4, "load", "failed"),
        (4, "load", "success"),
        (4, "register", "success"),
        (3, "load", "running"),
        (6, "load", "success"),
        (6, "register", "failed"),
    ]
    run_log = [
        {
            "attempt_id": attempt_id,
            "run_date": april_date(day),
            "task_name": task,
            "outcome": outcome,
        }
        for attempt_id, (day, task, outcome) in enumerate(attempts)
    ]
    source_df = make_raw_df(spark, [trip(start="2024-04-04")] * 3)
    audit_df = audit_runs(
        source_df,
        make_raw_df(spark, run_log, "load_runs"),
        DayRange(april_date(2), april_date(6)),
    )
    assert collect_rows(audit_df) == [
        (april_date(2), 1, 0, "complete"),
        (april_date(3), 2, 0, "load_unfinished"),
        (april_date(4), 2, 0, "complete"),
        (april_date(5), 0, 3, "never_run"),
        (april_date(6), 1, 0, "not_published"),
    ]


def test_infers_missing_date_from_neighbouring_ids_regardless_of_gap_size(spark):
    day_by_trip_id = {-90: 1, 1_000: 1, 3_000: 1, 3_002: 2, 90_000_000: 2}
    expected = {
        -91: None,
        0: 1,
        2_000: 1,
        3_000: 1,
        3_001: None,
        40_000_000: 2,
        90_000_001: None,
    }
    rows = [trip(trip_id, f"2024-04-0{day}") for trip_id, day in day_by_trip_id.items()]
    rows += [trip(trip_id, None) for trip_id in expected]
    inferred_df = infer_trip_dates(make_raw_df(spark, rows), april_date(1))
    assert (
        dict(collect_rows(inferred_df.selectExpr("trip_id", "day(inferred_date)")))
        == expected
    )


def test_change_preview_reports_impact_on_old_and_new_trip_dates(spark):
    trips = [
        trip(1, "2024-04-01", 10),
        trip(2, "2024-04-01", 20),
        trip(3, "2024-04-01", 60),
    ]
    changes = [
        change(1, "update", trip(2, "2024-04-02", 25)),
        change(2, "delete", trip(3, None)),
    ]
    target_df = make_published_df(spark, [*trips, trip(4, "2024-04-03")])
    assert collect_rows(
        preview_change_impact(target_df, make_raw_df(spark, changes, "trip_changes"))
    ) == [
        (april_date(1), 2, 0, 3, 1, 30.0, 10.0),
        (april_date(2), 0, 1, 0, 1, None, 25.0),
    ]


def test_recovers_station_id_only_when_name_is_unambiguous_within_month(spark):
    def make_trip(station_name, station_id, trip_id=0, start="2024-04-01"):
        return trip(
            trip_id, start, route=(station_id, 9), start_station_name=station_name
        )

    known_id_trips = [make_trip("Quay", 1)] * 9 + [
        make_trip("Quay", 2),
        make_trip("Mill", 3),
        make_trip("Mill", 4),
    ]
    missing_id_trips = [make_trip("Quay ", None, 1), make_trip("Mill", None, 2)]
    missing_id_trips += [make_trip("Quay", None, 3, "2024-05-01")]
    recovered_df = stations_by_name(
        make_published_df(spark, known_id_trips + missing_id_trips)
    )
    assert collect_rows(recovered_df.select("trip_id", "recovered_station_id")) == [
        (1, 1),
        (2, None),
        (3, None),
    ]


def test_drift_equals_total_variation_distance(spark):
    types_by_monday = {
        1: ["classic", "electric"] * 2,
        8: ["classic", "electric", "E-BIKE", "E-BIKE"],
    }
    trips = [
        trip(1, str(april_date(day)), bike_type=bike_type)
        for day in types_by_monday
        for bike_type in types_by_monday[day]
    ]
    drift_df = mix_drift(make_published_df(spark, [*trips, trip(start="2024-04-09")]))
    assert collect_rows(drift_df.filter("drift > 0")) == [
        (april_date(8), "bike_type", 4, 0.5, "E-BIKE")
    ]
    assert drift_df.count() == 4


def test_classifies_deliveries_as_new_updated_duplicate_or_unidentified(spark):
    trips_by_day = {
        6: [trip(1), trip("01"), trip("n/a")],
        7: [trip(1, minutes=11), trip(1), trip(2)],
    }
    arrivals = [
        (row, f"2024-05-0{day}") for day, rows in trips_by_day.items() for row in rows
    ]
    deliveries = [
        delivery(delivery_id, *arrival) for delivery_id, arrival in enumerate(arrivals)
    ]
    assert collect_rows(
        count_redeliveries(make_raw_df(spark, deliveries, "trip_feed"))
    ) == [
        (date(2024, 5, 6), 3, 1, 0, 1, 1),
        (date(2024, 5, 7), 3, 1, 1, 1, 0),
    ]


def test_cleaning_removes_duplicates_and_implausible_durations(spark):
    trip_durations = [(1, 10), (1, 10), (2, 20), (3, 43_200), (None, 60)]
    trips_df = make_published_df(
        spark, [trip(trip_id, minutes=minutes) for trip_id, minutes in trip_durations]
    )
    assert collect_rows(cleaning_impact(trips_df)) == [
        (april_date(29), 4, 2, 8_660.0, 15.0)
    ]


def test_curation_deduplicates_trips_and_records_station_id_source(spark, tmp_path):
    trips = [
        *[trip(1, "2024-04-29 08:00", route=(1, 2))] * 2,
        trip(2, "2024-04-29 09:00", route=(2, None), end_station_name="Station 1"),
        trip(3, "2024-04-29 10:00", route=(1, None), end_station_name=None),
        trip(4, "2024-04-29 11:00", route=(5, None), end_station_name=None),
    ]
    curated_df = store_curated(make_published_df(spark, trips), tmp_path)
    assert collect_rows(
        curated_df.select("trip_id", "copies", "end_station_id", "end_id_source")
    ) == [
        (1, 2, 2, "recorded"),
        (2, 1, 1, "name"),
        (3, 1, 5, "next_start"),
        (4, 1, None, None),
    ]


def test_dwell_time_requires_next_trip_to_start_at_arrival_station(spark):
    routes_by_time = {
        "08:00": (1, 2),
        "08:15": (2, 2),
        "08:45": (2, 2),
        "10:55": (2, 3),
        "12:00": (4, 1),
    }
    trips = [
        trip(start=f"2024-04-29 {time}", route=route)
        for time, route in routes_by_time.items()
    ]
    assert collect_rows(dwell_times(make_published_df(spark, trips))) == [
        (2, 3, 20, 120)
    ]


def test_service_is_due_when_cumulative_minutes_reach_next_interval(spark):
    daily_minutes = [(1, 600), (2, 400), (3, 999), (4, 43_200), (5, 1_400)]
    trips = [
        trip(start=str(april_date(day)), minutes=minutes)
        for day, minutes in daily_minutes
    ]
    assert collect_rows(service_dates(make_published_df(spark, trips))) == [
        (7, april_date(2), 1_000, 1),
        (7, april_date(5), 3_399, 3),
    ]


def test_flags_bike_as_unused_after_two_weeks_without_departure(spark):
    departures = [(1, 1), (1, 6), (1, 20), (2, 7)]
    trips = [
        trip(start=str(april_date(day)), bike=bike_id, route=(1, day))
        for bike_id, day in departures
    ]
    unused_df = unused_bikes(make_published_df(spark, trips), april_date(20))
    assert collect_rows(unused_df) == [(1, 14, parse_timestamp("2024-04-06"), 10, 6, 2)]


def test_dock_shortfall_uses_max_daily_occupancy_range(spark):
    trips = [trip(start="2024-04-01 08:00")] * 3 + [trip(start="2024-04-02 08:00")] * 2
    trips += [trip(start="2024-04-01 17:00", route=(2, 1))] * 4
    stations_df = make_raw_df(
        spark, [station(1, docks=2), station(9, docks=0)], "stations"
    )
    assert collect_rows(
        register.check_dock_capacity(make_published_df(spark, trips), stations_df)
    ) == [
        (1, True, 2, 2, 4, 1, 2),
        (2, False, None, 2, 4, None, None),
        (9, True, 0, 0, 0, 0, 0),
    ]


def test_distance_requires_two_distinct_stations_with_valid_coordinates(spark):
    stations_df = make_raw_df(
        spark, [station(1), station(2, 0.1), station(3, 999.0)], "stations"
    )
    trips = [trip(minutes=30), trip(minutes=0), trip(route=(1, 1))]
    trips += [trip(route=(1, 3), bike_type="")]
    expected_km = pytest.approx(KM_PER_DEGREE / 10)
    assert collect_rows(
        register.compute_distance_ridden(make_published_df(spark, trips), stations_df)
    ) == [
        (
            april_date(29),
            "classic",
            3,
            1,
            expected_km,
            pytest.approx(KM_PER_DEGREE / 5),
        ),
        (april_date(29), "unknown", 1, 0, None, None),
    ]


def test_speed_check_allows_one_minute_tolerance(spark):
    # The stations are 11.1 km apart, which takes 14.8 minutes at 45 km/h.
    stations_df = make_raw_df(spark, [station(1), station(2, 0.1)], "stations")
    trips = [trip(minutes=minutes) for minutes in (None, -1, 0, 13, 14, 2**63 - 1)]
    too_fast_df = register.find_too_fast_trips(
        make_published_df(spark, [*trips, trip(minutes=0, route=(1, 3))]), stations_df
    )
    assert collect_rows(too_fast_df.select("duration_minutes", "least_kmh")) == [
        (0, pytest.approx(6 * KM_PER_DEGREE)),
        (13, pytest.approx(6 * KM_PER_DEGREE / 14)),
    ]


def test_reports_station_register_faults_with_affected_trip_counts(spark):
    stations = [
        station(1),
        station(2, 999.0, docks=None),
        station(3, 5.0),
        station(4, 5.0),
    ]
    trips_df = make_published_df(
        spark, [trip(route=route) for route in [(1, 2), (2, 2), (3, 9), (1, None)]]
    )
    faults_df = register.find_register_faults(
        trips_df, make_raw_df(spark, stations, "stations")
    )
    assert collect_rows(faults_df.drop("last_seen")) == [
        (2, "no_docks", 3),
        (2, "no_position", 3),
        (3, "shared_position", 1),
        (4, "never_used", 0),
        (4, "shared_position", 0),
        (9, "not_listed", 1),
    ]


def test_closure_spillover_reports_daily_departures_at_nearest_stations(spark):
    departures = [
        (1, 1),
        (1, 2),
        (1, 11),
        (2, 1),
        *[(2, day) for day in range(3, 12)] * 2,
    ]
    trips = [
        trip(start=str(april_date(day)), route=(station_id, 9))
        for station_id, day in departures
    ]
    stations_df = make_raw_df(
        spark, [station(1), station(2, 0.001), station(3, 0.0, 179.0)], "stations"
    )
    date_range = DayRange(april_date(1), april_date(11))
    assert collect_rows(
        register.compute_closure_spillover(
            make_published_df(spark, trips), stations_df, date_range
        )
    ) == [
        (1, april_date(3), april_date(10), 1, 2, 111, 0.5, 2.0),
        (
            1,
            april_date(3),
            april_date(10),
            2,
            3,
            round(179_000 * KM_PER_DEGREE),
            0.0,
            0.0,
        ),
    ]


def test_grid_nearest_neighbours_match_brute_force(spark):
    rng = random.Random(1)
    # Stations lie on the equator, span the antimeridian and include duplicate coordinates.
    longitudes = (
        [180 - rng.random() / 20 for _ in range(30)] + [-179.999, 0.0, 3.0] + [50.0] * 6
    )
    stations = [
        station(station_id, 0.0, lon) for station_id, lon in enumerate(longitudes)
    ]
    positions_df = register.get_station_positions(
        make_raw_df(spark, stations, "stations")
    )

    def find_nearest_brute_force(station_id):
        lon_deltas = [abs(lon - longitudes[station_id]) for lon in longitudes]
        distances_m = [
            round(1000 * KM_PER_DEGREE * min(delta, 360 - delta))
            for delta in lon_deltas
        ]
        ranked = sorted(
            (distance, other_id)
            for other_id, distance in enumerate(distances_m)
            if other_id != station_id
        )
        return [(station_id, rank, *pair) for rank, pair in enumerate(ranked[:3], 1)]

    nearest_df = register.find_nearest_stations(
        positions_df, positions_df.select("station_id"), 3
    )
    assert collect_rows(nearest_df) == [
        row
        for station_id in range(len(stations))
        for row in find_nearest_brute_force(station_id)
    ]
