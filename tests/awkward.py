"""Small edge-case tables with many ties, duplicates, nulls and boundary values.

All values are synthetic; the ids and names are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta

from tests.building import parse_timestamp, change, delivery, station, trip

BAD_IDS = [
    None,
    "",
    "n/a",
    "-",
    "1e3",
    "1,200",
    "\u00a07",
    "\uff17",
    "3000000000",
    "9" * 25,
]
EDGE_CASE_IDS = [
    "0",
    "-1",
    ".5",
    "2147483647",
    "-2147483648",
    "65535",
    "65536",
    "131073",
]
STATION_NAMES = [
    None,
    "",
    "  ",
    "Quay",
    "Quay ",
    "quay",
    "Caf\u00e9",
    "Cafe\u0301",
    "\uffe5",
    "\U0001f6b2",
]
SUBSCRIBER_TYPES = [
    None,
    "",
    "Annual Pass",
    " annual pass ",
    "TARIF R\u00c9DUIT",
    "Unknown",
    "Staff\t",
]
BIKE_TYPES = [None, "classic", "Classic ", "electric"]
STATIONS = [1, 1, 1, 1, 2, 2, 3, 4, 0, -5, None]
MINUTES = [
    None,
    -3,
    0,
    1,
    1,
    5,
    5,
    5,
    6,
    7,
    10,
    10,
    60,
    119,
    120,
    1440,
    1441,
    43200,
    43201,
]
DAYS = [
    *(
        "2023-01-01",
        "2023-12-11",
        "2023-12-12",
        "2023-12-31",
        "2024-01-01",
        "2024-01-09",
    ),
    *(
        "2024-03-10",
        "2024-03-31",
        "2024-04-01",
        "2024-04-21",
        "2024-04-22",
        "2024-04-28",
    ),
    *(
        "2024-04-29",
        "2024-04-29",
        "2024-04-30",
        "2024-05-02",
        "2024-05-05",
        "2024-05-06",
    ),
]
TIMES = [
    *(
        "00:00",
        "00:00",
        "00:00:20",
        "00:00:40",
        "00:05",
        "07:00",
        "07:05",
        "07:10",
        "23:00",
    ),
    *("23:55", "23:59:59.999999"),
]
REGISTER = [
    station(1, 48.2, 16.37, 3),
    station(2, 48.2, 16.37, 0),
    station(3, 48.21, 16.39, None),
    station(4, 999.0, 16.4, -1),
    station(0, -90.0, 180.0),
    station(50, None, 16.37),
    station(51, 48.2, 16.37),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the six source tables, keyed by table name."""
    rng = random.Random(seed)
    trips = [_random_trip(rng) for _ in range(700)] + _generate_overnight_trips(rng)
    trips += rng.choices(trips, k=60) + [trips[0]] * 30
    rng.shuffle(trips)

    def starts_on(row: dict, *days: str) -> bool:
        return str(row["start_time"])[:10] in days

    prior_trips = [row for row in trips if starts_on(row, "2024-04-28")]
    prior_trips += [
        _amend_trip(rng, row) if rng.random() < 0.3 else row
        for row in trips
        if starts_on(row, "2024-04-29", "2024-04-30", "2024-05-02")
        and rng.random() < 0.9
    ]
    deleted_starts = [
        "2024-04-26 10:00",
        "2024-04-29 10:00",
        "2024-05-01 09:00",
        "2024-05-02 11:00",
    ]
    prior_trips += [
        trip(900 + i, start) for i, start in enumerate([None, *deleted_starts])
    ]

    feed_trips = [_random_trip(rng, ids=800) for _ in range(120)] + rng.sample(
        trips, 20
    )
    feed_trips += rng.choices(feed_trips, k=30) + [
        _amend_trip(rng, row) for row in feed_trips[:20]
    ]
    rng.shuffle(feed_trips)
    feed = [
        delivery(delivery_id, row, f"2024-05-0{rng.randint(5, 7)} {rng.choice(TIMES)}")
        for delivery_id, row in zip(
            rng.sample(range(-50, 500), len(feed_trips)), feed_trips
        )
    ]
    change_types = ["insert", "update", "delete", "DELETE"]
    change_times = ["2024-05-06 09:00", "2024-05-06 09:01", "2024-05-06 09:02"]
    changes = [
        change(
            change_id,
            rng.choice(change_types),
            _random_trip(rng, ids=60),
            rng.choice(change_times),
        )
        for change_id in rng.sample(range(1000), 120)
    ]
    attempts = [
        {
            "attempt_id": attempt_id,
            "run_date": date(2024, 4, 27) + timedelta(rng.randrange(8)),
            "task_name": rng.choice(["load", "load", "Load", "register"]),
            "outcome": rng.choice(
                ["success", "success", "Success", "failed", "running", None]
            ),
        }
        for attempt_id in rng.sample(range(100), 40)
    ]
    return {
        "trips": trips,
        "trips_prior": prior_trips,
        "trip_feed": feed,
        "trip_changes": changes,
        "load_runs": attempts,
        "stations": REGISTER,
    }


def _random_id_text(rng: random.Random, numeric_id: int | None) -> str | None:
    if numeric_id is None or rng.random() < 0.15:
        return rng.choice(BAD_IDS + EDGE_CASE_IDS)
    return rng.choice(["{}", "{}", "{}", "{:+}", "{:05}", " {}\t", "{}.7"]).format(
        numeric_id
    )


def _random_trip(rng: random.Random, ids: int = 400) -> dict:
    return trip(
        _random_id_text(rng, rng.randrange(ids)),
        f"{rng.choice(DAYS)} {rng.choice(TIMES)}" if rng.random() < 0.95 else None,
        rng.choice(MINUTES + [5, 6, 7] * 5),
        _random_id_text(rng, rng.choice([1, 1, 2, rng.randrange(40)])),
        (rng.choice(STATIONS), _random_id_text(rng, rng.choice(STATIONS))),
        subscriber_type=rng.choice(SUBSCRIBER_TYPES),
        bike_type=rng.choice(BIKE_TYPES),
        start_station_name=rng.choice(STATION_NAMES),
        end_station_name=rng.choice(STATION_NAMES),
    )


def _amend_trip(rng: random.Random, row: dict) -> dict:
    new_values = _random_trip(rng)
    return row | {column: new_values[column] for column in rng.sample(list(row)[1:], 2)}


def _generate_overnight_trips(rng: random.Random) -> list[dict]:
    """Generate consecutive trips per bike, with little or no gap, spanning several midnights."""
    rows = []
    for bike_id in range(100, 108):
        start: datetime = parse_timestamp("2024-04-28 23:40")
        start_station = 1
        for _ in range(14):
            minutes = rng.choice([1, 2, 5, 5, 5, 5, 1410, 1440])
            end_station = rng.choice([1, 2, 3])
            rows.append(
                trip(
                    1000 + len(rows),
                    start,
                    minutes,
                    bike_id,
                    (start_station, end_station),
                )
            )
            gap_seconds = rng.choice([0, 0, 0, 60, 300, 300, 300.000001, -0.000001])
            start += timedelta(minutes=minutes, seconds=gap_seconds)
            start_station = end_station if rng.random() < 0.85 else 4
    return rows
