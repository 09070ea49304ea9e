"""Tests for ID parsing, date ranges, UTC partitioning and fingerprints."""

import itertools
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from spokelake.days import DayRange, group_consecutive_days, parse_day
from spokelake.functions.ids import parse_id
from spokelake.functions.keys import fingerprint
from spokelake.operators.trips import (
    cast_ids,
    filter_for_run_date,
    filter_by_start_date,
    with_partition_keys,
)
from tests.building import make_raw_df, trip
from tests.comparing import collect_rows


@pytest.fixture(params=["true", "false"])
def parsed(spark, configure, request):
    """Return a function mapping strings to parsed IDs, with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def parse(raw_ids, bits=32):
        df = spark.createDataFrame(
            pa.table({"text": list(raw_ids), "id": list(raw_ids)})
        )
        return dict(cast_ids(df, bits, ["id"]).collect())

    return parse


def test_ids_are_parsed_leniently(parsed):
    # Synthetic IDs, most of them intentionally malformed.
    expected = {
        **dict.fromkeys(["12", "+012", "12.", "12.7", " 12\t\r\n"], 12),
        **dict.fromkeys(["\x0012\x7f", "0" * 40 + "12"], 12),
        **dict.fromkeys([".5", ".", "-.9", "-0"], 0),
        **{"-12.7": -12, "2147483647.9": 2**31 - 1, "-2147483648": -(2**31)},
        **dict.fromkeys(
            [None, "", " ", "-", "+-1", "1e3", "1,200", "1 2", "1.2.3", "x1", "0x1F"]
        ),
        **dict.fromkeys(
            ["2147483648", "-2147483649", "\u00a012", "12\u2028", "\uff11", "12\x85"]
        ),
    }
    assert parsed(expected) == expected


def test_64_bit_ids_parse_up_to_long_max(parsed):
    expected = {
        "3000000000": 3_000_000_000,
        f"{2**63 - 1}.9": 2**63 - 1,
        str(2**63): None,
    }
    assert parsed(expected, bits=64) == expected


def test_parse_id_matches_non_ansi_cast_for_short_strings(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    raw_ids = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("07+-. \ne", repeat=n)
    ]
    df = spark.createDataFrame(pa.table({"text": raw_ids}))
    text_col = col("text")
    assert (
        df.filter(~parse_id(text_col).eqNullSafe(text_col.cast("int"))).collect() == []
    )


def test_numeric_ids_follow_string_parsing_rules(spark):
    ids_df = spark.sql(
        "SELECT 3000000000L AS trip_id, 12345678.9D AS bike_id, 4 AS end_station_id"
    )
    assert collect_rows(cast_ids(ids_df)) == [(None, 12_345_678, 4)]


def test_parse_id_rejects_unsupported_bit_width(spark):
    with pytest.raises(ValueError, match="32 or 64"):
        parse_id(col("text"), 16)


@pytest.mark.parametrize(
    "value",
    [
        "2024-02-30",
        "2024-4-3",
        "20240430",
        "2024-W18-2",
        "",
        None,
        datetime(2024, 4, 30),
    ],
)
def test_parse_day_rejects_invalid_dates(value):
    with pytest.raises(ValueError):
        parse_day(value)


def test_day_range_is_inclusive_and_rejects_reversed_bounds():
    assert [day.day for day in DayRange.of("2024-02-28", "2024-03-01")] == [28, 29, 1]
    with pytest.raises(ValueError, match="reversed"):
        DayRange.of("2024-03-01", "2024-02-29")


def test_consecutive_days_are_grouped_into_ranges():
    days = [date(2024, 1, day) for day in (5, 1, 2, 2, 3, 7, 8)]
    bounds = [
        (day_range.first.day, day_range.last.day)
        for day_range in group_consecutive_days(days)
    ]
    assert bounds == [(1, 3), (5, 5), (7, 8)]


def test_partition_keys_are_utc_and_can_be_renamed(spark):
    start_times = [
        None,
        "1969-12-31 23:59:59.999999",
        "2024-03-10 00:00",
        "2024-03-10 23:59:59.999999",
    ]
    keyed_df = with_partition_keys(
        make_raw_df(spark, [trip(start=start) for start in start_times]), "d", "h"
    )
    assert collect_rows(keyed_df.select("d", "h")) == [
        (None, None),
        (date(1969, 12, 31), 23),
        (date(2024, 3, 10), 0),
        (date(2024, 3, 10), 23),
    ]


def test_date_filters_include_first_and_last_microsecond_of_day(spark):
    end_of_day = "23:59:59.999999"
    start_times = [
        f"2024-04-28 {end_of_day}",
        "2024-04-29 00:00",
        f"2024-04-29 {end_of_day}",
        "2024-04-30 00:00",
    ]
    source_df = make_raw_df(
        spark, [trip(n, start) for n, start in enumerate([*start_times, None])]
    )

    def collect_trip_ids(df):
        return sorted(row.trip_id for row in df.collect())

    assert collect_trip_ids(filter_for_run_date(source_df, "2024-04-30")) == ["1", "2"]
    assert collect_trip_ids(
        filter_for_run_date(source_df, "2024-04-30", day_offset=0)
    ) == ["3"]
    assert collect_trip_ids(
        filter_by_start_date(source_df, [date(2024, 4, 28), date(2024, 4, 30)])
    ) == ["0", "3"]
    assert collect_trip_ids(filter_by_start_date(source_df, [])) == []


def test_fingerprint_is_sensitive_to_null_position(spark):
    null_col = lit(None).cast("long")
    value_col = lit(7).cast("long")
    fingerprints = (
        spark.range(1)
        .select(fingerprint(null_col, value_col), fingerprint(value_col, null_col))
        .first()
    )
    assert fingerprints[0] != fingerprints[1]
