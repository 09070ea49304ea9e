"""Skew-resistant window operations on ordered rows.

A plain window sorts all rows of a key in one task. Given a ``block``, a non-null number that is
non-decreasing in each key's order, these operators process each block separately and combine the
results using one or two rows per block. Without one they use a plain window, which is cheaper.

Time blocks are one minute long. Rows are pre-aggregated per timestamp, so timestamp precision
bounds each task's sort, even if one key holds a third of all rows and they all fall on one day.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from spokelake.functions.clock import MINUTE_SECONDS, epoch_period
from spokelake.sources.scratch import Scratch

# A key is hot if it exceeds this row count and holds more than this fraction of the rows of all
# such keys. The fraction allows fewer than a million hot keys, so they can always be broadcast.
CROWDED_ROWS = 50_000
HOT_KEY_FRACTION = 1e-6

# Target rows per task. Aggregating and sorting this many takes a few hundred MB.
TASK_ROWS = 500_000

_NUMBER_BLOCK_BITS = 16

Aggregator = Callable[[DataFrame, Sequence[str]], DataFrame]


def process_in_time_order(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregate: Aggregator,
    transform: Callable[[DataFrame, Column | None], DataFrame],
) -> DataFrame:
    """Apply ``transform(rows, block)``, using time blocks for hot keys and ``None`` for the rest.

    Rows sharing a key and timestamp are first combined by ``aggregate(rows, groups)``, which must
    preserve the ``groups`` columns and return the same result on partially aggregated input.

    Keys must be non-null. An initial pass detects hot keys and counts the rows. The partition count
    on both paths scales with the row count, and regular keys need only one shuffle.
    """
    keys = list(keys)
    is_large = col("_is_large")
    key_counts, metrics = Scratch(rows.sparkSession, "crowded-keys").save_measured(
        _count_rows_per_key(rows, keys),
        rows=coalesce(F.sum("count"), lit(0)),
        large_rows=F.sum(when(is_large, col("count"))),
    )

    def process_without_blocks(df: DataFrame) -> DataFrame:
        return transform(
            aggregate(_spread(df, keys, metrics["rows"]), [*keys, time_col]), None
        )

    if not metrics["large_rows"]:
        return process_without_blocks(rows)
    is_hot = is_large & (col("count") > metrics["large_rows"] * HOT_KEY_FRACTION)
    hot_keys = broadcast(key_counts.filter(is_hot).select(*keys))
    regular_rows = rows.join(hot_keys, keys, "left_anti")
    hot_rows = rows.join(hot_keys, keys, "left_semi")
    blocks = _aggregate_time_blocks(
        hot_rows, keys, time_col, aggregate, metrics["large_rows"]
    )
    hot_result = transform(blocks, col("_time_block")).drop("_time_block")
    return process_without_blocks(regular_rows).unionByName(hot_result)


def time_block(time_col: str) -> Column:
    """Return the one-minute block containing the timestamp."""
    return epoch_period(time_col, MINUTE_SECONDS)


def filter_with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column | None,
    carried: Sequence[str],
    condition: Column,
) -> DataFrame:
    """Filter rows on a condition that can reference the previous row with the same key.

    That row's ``carried`` columns are added as the struct ``previous``, which is null for each
    key's first row. ``order`` must be unique within a key.
    """
    lagged = lag(struct(*carried))
    if block is None:
        key_window = Window.partitionBy(*keys).orderBy(order)
        return rows.withColumn("previous", lagged.over(key_window)).filter(condition)

    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    is_interior = col("previous").isNotNull() & col("_next").isNotNull()
    with_neighbours = rows.withColumn("_block", block).withColumns(
        {"previous": lagged.over(block_window), "_next": lead(order).over(block_window)}
    )
    # Only each block's first and last rows are reshuffled, into one window partition per key.
    # ``is_interior`` keeps the partition spec non-empty when there are no keys.
    cross_block_window = Window.partitionBy(*keys, is_interior).orderBy(order)
    boundary_rows = with_neighbours.filter(~is_interior).withColumn(
        "previous", coalesce("previous", lagged.over(cross_block_window))
    )
    return (
        with_neighbours.filter(is_interior)
        .unionByName(boundary_rows)
        .filter(condition)
        .drop("_block", "_next")
    )


def filter_with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    block: Column | None,
    value: Column,
    condition: Column,
) -> DataFrame:
    """Add ``earlier_maximum`` and filter rows on a condition that can reference it.

    The new column is the maximum non-null ``value`` among the key's rows with a strictly lower
    ``order``, an integer. Rows with the same key and ``order`` must differ in ``value``.
    """
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    if block is None:
        preceding_window = (
            Window.partitionBy(*keys).orderBy(order).rangeBetween(start, -1)
        )
        return rows.withColumn(
            "earlier_maximum", F.max(value).over(preceding_window)
        ).filter(condition)

    block_window = Window.partitionBy(*keys, "_block")
    ordered_window = block_window.orderBy("_order", "_value")
    with_block_stats = rows.withColumns(
        {"_block": block, "_order": order, "_value": value}
    ).withColumns(
        {
            "_leads": row_number().over(ordered_window) == 1,
            "_is_alone": count("*").over(ordered_window.rowsBetween(start, end)) == 1,
            "_of_block": F.max("_value").over(ordered_window.rowsBetween(start, end)),
            "_nearby": F.max("_value").over(
                block_window.orderBy("_order").rangeBetween(start, -1)
            ),
        }
    )
    # Compute the maximum of prior blocks on each block's first row, then propagate it to the rest.
    cross_block_window = Window.partitionBy(
        *keys, when(~col("_leads"), col("_block"))
    ).orderBy("_block")
    prior_blocks_max = when(
        col("_leads"),
        F.max("_of_block").over(cross_block_window.rowsBetween(start, -1)),
    )
    running_max = greatest("_nearby", F.max("earlier_maximum").over(block_window))
    return (
        with_block_stats.withColumn("earlier_maximum", prior_blocks_max)
        .filter(~col("_is_alone") | condition)
        .select(*rows.columns, running_max.alias("earlier_maximum"))
        .filter(condition)
    )


def find_missing_ranges(rows: DataFrame, column: str) -> DataFrame:
    """Return the ``first`` value, ``last`` value and ``size`` of each gap in an integer column."""
    current = col("number")
    previous = col("previous.number")
    after_gap = filter_with_previous_row(
        _find_run_boundaries(rows, column),
        keys=[],
        order="number",
        block=shiftright(current, _NUMBER_BLOCK_BITS),
        carried=["number"],
        condition=col("opens_run") & (current > previous + 1),
    )
    return after_gap.select(
        (previous + 1).alias("first"),
        (current - 1).alias("last"),
        (current - previous - 1).alias("size"),
    )


def find_nearest_marked(rows: DataFrame, column: str, is_marked: Column) -> DataFrame:
    """Find the nearest marked values below and above each unmarked ``number`` in an integer column.

    Returns one row per ``side`` (0 for below, -1 for above) that has a marked value at any
    distance, with that value as ``nearest``. A value that is also marked matches itself on both
    sides. Values are packed into 64-bit bitmaps before the shuffle. Bitwise NOT reverses their
    order, so a single backward search covers both directions.
    """
    bitmaps = (
        rows.filter(isnotnull(column))
        .select(
            column, is_marked.alias("is_marked"), explode(lit([0, -1])).alias("side")
        )
        .withColumn("flipped", expr(f"bigint(`{column}`) ^ side"))
        .withColumn("bit", expr("shiftleft(1L, int(flipped & 63))"))
        .groupBy("side", shiftright("flipped", 6).alias("word"))
        .agg(
            expr("bit_or(if(is_marked, bit, 0))").alias("marked"),
            expr("bit_or(if(is_marked, 0, bit))").alias("wanted"),
        )
    )

    def max_marked_up_to(bit_position: str) -> Column:
        bits = f"shiftleft(marked, 63 - {bit_position})"
        return expr(
            f"if({bits} = 0, NULL, word * 64 + ({bit_position} - 64 + length(bin({bits}))))"
        )

    word_index = col("word")
    block = shiftright(word_index, _NUMBER_BLOCK_BITS)
    bitmaps_to_search = filter_with_running_max(
        bitmaps,
        ["side"],
        word_index,
        block,
        max_marked_up_to("63"),
        condition=col("wanted") != 0,
    )
    nearest = coalesce(max_marked_up_to("place"), "earlier_maximum").bitwiseXOR(
        col("side")
    )
    return (
        bitmaps_to_search.withColumn("place", expr("explode(sequence(0, 63))"))
        .filter("getbit(wanted, place) = 1")
        .select(
            expr("(word * 64 + place) ^ side AS number"),
            "side",
            nearest.alias("nearest"),
        )
        .filter(isnotnull("nearest"))
    )


def compute_balance_extremes(
    events: DataFrame, keys: Sequence[str], block: Column | None
) -> DataFrame:
    """Summarise each key's running balance over events with an ``instant`` and a ``change``.

    The balance starts at 0, and events with the same timestamp are applied together. Returns, per
    key, the ``lowest`` and ``highest`` balance after an event, the earliest timestamp of the
    maximum as ``highest_at``, and the ``closing`` balance.
    """
    return compute_step_extremes(net_changes(events, [*keys, "instant"]), keys, block)


def net_changes(events: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Sum ``change`` for each group of events."""
    return events.groupBy(*groups).agg(F.sum("change").alias("change"))


def compute_step_extremes(
    changes: DataFrame, keys: Sequence[str], block: Column | None
) -> DataFrame:
    """Like `compute_balance_extremes`, for input with one ``change`` per key and ``instant``."""
    balances = dict.fromkeys(("lowest", "highest", "closing"), col("change"))
    segments = changes.withColumns({"highest_at": col("instant"), **balances})
    if block is None:
        return _merge_segments(segments, keys, "instant")
    blocks = _merge_segments(
        segments.withColumn("block", block), [*keys, "block"], "instant"
    )
    return _merge_segments(blocks, keys, "block")


def _count_rows_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row ``count`` of each large key, with all others totalled in one null-key row."""
    is_large = col("count") > CROWDED_ROWS
    large_keys = [when(is_large, col(key)).alias(key) for key in keys]
    return (
        rows.groupBy(*keys)
        .count()
        .groupBy(is_large.alias("_is_large"), *large_keys)
        .agg(F.sum("count").alias("count"))
    )


def _aggregate_time_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregate: Aggregator,
    row_count: int,
) -> DataFrame:
    """Aggregate rows by key and timestamp, partitioning the result by key and ``_time_block``.

    Rows are partially aggregated per input partition first, so a hot timestamp never sends all its
    rows to one task. A plain aggregate also does this, but it holds every timestamp of an input
    partition in memory, and its task count cannot be set explicitly.
    """
    partial_keys = [*keys, time_col, "_origin"]
    block_keys = [*keys, "_time_block"]
    repartitioned = _spread(
        rows.withColumn("_origin", spark_partition_id()), partial_keys, row_count
    )
    preaggregated = aggregate(repartitioned, partial_keys).withColumn(
        "_time_block", time_block(time_col)
    )
    return aggregate(
        _spread(preaggregated, block_keys, row_count), [*block_keys, time_col]
    )


def _spread(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition up to ``row_count`` rows by key, with at least one partition per `TASK_ROWS`.

    AQE coalesces partitions by compressed size, so it would give a task millions of narrow rows
    that need far more memory to aggregate and sort. It leaves an explicit partition count as is.
    """
    if row_count <= TASK_ROWS:
        return rows.repartition(*keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(row_count / TASK_ROWS), parallelism), *keys)


def _find_run_boundaries(rows: DataFrame, column: str) -> DataFrame:
    """Return the first and last ``number`` of each consecutive run, split at multiples of 64.

    Values are packed into 64-bit bitmaps before the shuffle, so dense ids need 1/64 of the rows.
    """
    bitmaps = (
        rows.filter(col(column).isNotNull())
        .groupBy(expr(f"shiftright(bigint(`{column}`), 6)").alias("word"))
        .agg(expr(f"bit_or(shiftleft(1L, int(`{column}` & 63)))").alias("used"))
    )
    is_run_start = expr("getbit(used & ~shiftleft(used, 1), place) = 1")
    is_run_end = expr("getbit(used & ~shiftrightunsigned(used, 1), place) = 1")
    return (
        bitmaps.withColumn("place", expr("explode(sequence(0, 63))"))
        .filter(is_run_start | is_run_end)
        .select(
            expr("word * 64 + place").alias("number"), is_run_start.alias("opens_run")
        )
    )


def _merge_segments(segments: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Merge a group's time segments, each relative to its own opening balance, into one summary."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    peak_balance = col("opening") + col("highest")
    return (
        segments.withColumn(
            "opening", F.sum("closing").over(running_window) - col("closing")
        )
        .groupBy(*keys)
        .agg(
            F.min(col("opening") + col("lowest")).alias("lowest"),
            F.max(peak_balance).alias("highest"),
            F.min(struct(-peak_balance, "highest_at"))["highest_at"].alias(
                "highest_at"
            ),
            F.sum("closing").alias("closing"),
        )
    )
