"""Tests for the block-partitioned sequence operators, checked against sequential Python code."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, floor

from spokelake.functions.clock import epoch_period
from spokelake.operators.sequences import (
    filter_with_running_max,
    compute_balance_extremes,
    find_missing_ranges,
    filter_with_previous_row,
)
from tests.building import parse_timestamp
from tests.comparing import sort_rows, collect_rows


def table(spark, rows, **column_types):
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), schema=pa.schema(column_types))
    )


@pytest.mark.parametrize("block_size", [None, 1, 7, 1_000])
def test_previous_row_filter_is_independent_of_block_size(spark, block_size):
    rng = random.Random(block_size)
    rows = [
        (key, position, rng.choice([None, 1, 2]))
        for key, count in [(None, 9), (1, 1), (2, 150)]
        for position in rng.sample(range(-100, 100), count)
    ]
    pairs = filter_with_previous_row(
        table(spark, rows, key="int64", position="int64", value="int64"),
        keys=["key"],
        order="position",
        block=block_size and floor(col("position") / block_size),
        carried=["position", "value"],
        condition=~col("value").eqNullSafe(col("previous.value")),
    )

    expected = []
    for key, group in itertools.groupby(sort_rows(rows), key=lambda row: row[0]):
        for previous, current in itertools.pairwise([(key, None, None), *group]):
            if previous[2] != current[2]:
                expected.append((key, current[1], previous[1]))
    assert (
        collect_rows(
            pairs.selectExpr("key", "position", "previous.position AS earlier")
        )
        == expected
    )


@pytest.mark.parametrize("block_size", [None, 1, 7, 1_000])
def test_running_max_filter_is_independent_of_block_size(spark, block_size):
    rng = random.Random(block_size)
    positions = [(key, rng.randrange(-60, 60)) for key in [1] + [None] * 9 + [2] * 200]
    rows = {
        (key, position, rng.choice([None, position + rng.randrange(12)]))
        for key, position in positions
    }
    overlapping = filter_with_running_max(
        table(spark, rows, key="int64", position="int64", reach="int64"),
        keys=["key"],
        order=col("position"),
        block=block_size and floor(col("position") / block_size),
        value=col("reach"),
        condition=col("position") < col("earlier_maximum"),
    )

    expected = []
    for key, position, reach in rows:
        preceding_values = [
            r for k, p, r in rows if k == key and p < position and r is not None
        ]
        if preceding_values and position < max(preceding_values):
            expected.append((key, position, reach, max(preceding_values)))
    assert collect_rows(overlapping) == sort_rows(expected)


def test_finds_missing_ranges_across_word_and_block_boundaries(spark):
    rng = random.Random(1)
    ids = [
        -(2**31),
        2**31 - 1,
        None,
        1_000_063,
        1_000_064,
        *range(640, 768),
        *range(769, 900),
    ]
    ids += [
        boundary + rng.randint(-130, 130)
        for boundary in (-(2**16), 0, 2**16)
        for _ in range(400)
    ]
    distinct_ids = sorted(set(ids) - {None})
    expected = [
        (a + 1, b - 1, b - a - 1)
        for a, b in itertools.pairwise(distinct_ids)
        if b - a > 1
    ]
    assert (
        collect_rows(find_missing_ranges(table(spark, zip(ids), id="int64"), "id"))
        == expected
    )


@pytest.mark.parametrize("block_seconds", [None, 1, 60, 86_400])
def test_balance_extremes_are_independent_of_block_size(spark, block_seconds):
    rng = random.Random(block_seconds)
    events = [
        (
            key,
            parse_timestamp("2024-04-29") + timedelta(seconds=rng.randrange(400)),
            rng.choice([-1, 1]),
        )
        for key in [1] + [2] * 30 + [3] * 600
    ]
    expected = []
    for key in (1, 2, 3):
        net_changes = Counter()
        for _, instant, change in (event for event in events if event[0] == key):
            net_changes[instant] += change
        instants = sorted(net_changes)
        balances = list(
            itertools.accumulate(net_changes[instant] for instant in instants)
        )
        peak = max(balances)
        expected.append(
            (key, min(balances), peak, instants[balances.index(peak)], balances[-1])
        )

    df = table(
        spark, events, key="int64", instant=pa.timestamp("us", "UTC"), change="int32"
    )
    block = block_seconds and epoch_period("instant", block_seconds)
    assert collect_rows(compute_balance_extremes(df, ["key"], block)) == expected
