"""Distributed suffix array construction and repeat detection over integer sequences.

The input is a materialized table with a unique integer ``sequence`` and a non-empty array of
non-negative ``symbols``. A suffix is identified by its sequence and ``offset``, and runs to the end
of that sequence. Each sequence must fit in one task; identical suffixes are spread across tasks.
"""

from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    get,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    when,
    zip_with,
)

from spokelake.llm import runtime
from spokelake.llm.tables import lookup, compute_partition_offsets, with_join_hint
from spokelake.sources.scratch import Scratch

_END_SENTINEL = -1
# Number of low bits ``monotonically_increasing_id`` uses for the row position within a partition.
_POSITION_BITS = 33


def find_longest_previous_factors(
    sequences: DataFrame, scratch: Scratch, block_size: int = 1024
) -> DataFrame:
    """Find the ``length`` of each suffix's longest prefix that also starts at an earlier position.

    ``source_sequence`` and ``source_offset`` identify one such position. Positions are ordered by
    sequence, then offset, and a match may overlap its source. Suffixes that start with a previously
    unseen symbol are omitted.
    """
    if block_size < 2:
        raise ValueError("block_size must be 2 or more")
    suffixes, suffix_count = sort_suffixes(sequences, scratch)
    return _close_intervals(
        compute_lcp(suffixes, sequences), suffix_count, block_size, scratch
    )


def sort_suffixes(sequences: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Assign suffix array ``index`` values by prefix doubling. Return the suffixes and their count.

    ``ranks[k]`` ranks a suffix by its first 2^k symbols. Fully ranked sequences are excluded from
    later passes, so the working set shrinks. ``before`` is the symbol preceding the suffix.
    """
    active = sequences.select(
        "*", posexplode("symbols").alias("offset", "symbol")
    ).select(
        "sequence",
        "offset",
        size("symbols").alias("size"),
        get("symbols", col("offset") - 1).alias("before"),
        array("symbol").alias("ranks"),
        col("symbol").alias("head"),
        coalesce(get("symbols", col("offset") + 1), lit(_END_SENTINEL)).alias("tail"),
    )
    max_len = sequences.agg(F.max(size("symbols"))).first()[0] or 0
    finished, prefix_len = [], 1
    while prefix_len < max_len:
        finished.append(active.filter(col("size") <= prefix_len))
        active = scratch.save(
            _rank_doubled_prefixes(
                active.filter(col("size") > prefix_len), 2 * prefix_len, scratch
            )
        )
        prefix_len *= 2
    ranked = reduce(DataFrame.unionByName, finished, active)
    sorted_df = ranked.select("sequence", "offset", "before", "ranks").orderBy(
        col("ranks")[0], "ranks", "sequence"
    )
    return _number(sorted_df, scratch)


def _rank_doubled_prefixes(
    active: DataFrame, prefix_len: int, scratch: Scratch
) -> DataFrame:
    """Rank the first ``prefix_len`` symbols of each suffix using the ranks of the two halves."""
    pair_cols = ["head", "tail"]
    distinct_pairs = active.select(pair_cols).distinct().orderBy(pair_cols)
    pair_ranks = lookup(
        distinct_pairs.withColumn("rank", monotonically_increasing_id()), scratch
    )
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    updated_cols = {
        "ranks": array_append("ranks", col("rank")),
        "head": col("rank"),
        "tail": lead("rank", prefix_len, _END_SENTINEL).over(sequence_window),
    }
    return active.join(pair_ranks, pair_cols).withColumns(updated_cols).drop("rank")


def _number(sorted_df: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    stored, count = scratch.save_counted(
        sorted_df.withColumn("id", monotonically_increasing_id())
    )
    with_partition = stored.withColumn("part", shiftright("id", _POSITION_BITS))
    offsets = with_join_hint(
        *scratch.save_counted(compute_partition_offsets(with_partition, "part", lit(1)))
    )
    index = col("part_start") + col("id").bitwiseAND((1 << _POSITION_BITS) - 1)
    return (
        with_partition.join(offsets, "part").select(
            index.alias("index"), *sorted_df.columns
        ),
        count,
    )


def compute_lcp(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Compute ``lcp``, the longest common prefix length of each sorted suffix and its predecessor.

    If both follow the same symbol, the value is reducible: one less than at the previous offset.
    Only irreducible values need symbol comparisons. They sum to O(n log n) (Kärkkäinen, Manzini and
    Puglisi, 2009), and the ranks bound the length of each comparison to within a factor of two.
    """
    previous = suffixes.select(
        (col("index") + 1).alias("index"),
        *(
            col(name).alias(f"other_{name}")
            for name in ("sequence", "offset", "before", "ranks")
        ),
    )
    n_equal_ranks = coalesce(
        _common_prefix_length(col("ranks"), col("other_ranks")), lit(0)
    )
    is_reducible = coalesce(col("before") == col("other_before"), lit(False))
    max_lcp = when(~is_reducible, F.pow(2, n_equal_ranks).cast("int") - 1)
    pairs = suffixes.join(previous, "index", "left").withColumn("reach", max_lcp)
    # Rows that need no comparison join to their own sequence, to avoid skew on a single join key.
    join_key = when(col("reach") > 0, col("other_sequence")).otherwise(col("sequence"))
    symbols = sequences.select("sequence", "symbols").hint("merge")
    with_other_prefix = (
        pairs.withColumn("source", join_key)
        .join(symbols.toDF("source", "symbols"), "source")
        .select(
            "index",
            "sequence",
            "offset",
            "reach",
            _prefix("other_offset").alias("other"),
        )
    )
    # The explode keeps the slice in the join's generated code. If it were collapsed into the
    # comparison, which is interpreted, the whole sequence would be copied for every suffix.
    prefix = explode(array(_prefix("offset")))
    end = col("offset") + _common_prefix_length(col("own"), col("other"))
    matches = (
        with_other_prefix.join(symbols, "sequence")
        .withColumn("own", prefix)
        .withColumn("end", end)
    )
    last_end = last("end", ignorenulls=True).over(
        Window.partitionBy("sequence").orderBy("offset")
    )
    return matches.select(
        "index", "sequence", "offset", (last_end - col("offset")).alias("lcp")
    )


def _prefix(offset_col: str) -> Column:
    return F.slice("symbols", coalesce(offset_col, lit(0)) + 1, col("reach"))


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the common prefix length of two arrays, or null if either is null."""
    matches = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(matches, False), False) - 1


class _Suffix(NamedTuple):
    """A suffix that is either unresolved or resolved to an earlier match of ``lcp`` symbols."""

    index: int
    sequence: int
    offset: int
    lcp: int
    source_sequence: int | None = None
    source_offset: int | None = None


def _close_intervals(
    suffixes: DataFrame, suffix_count: int, block_size: int, scratch: Scratch
) -> DataFrame:
    """Traverse the LCP intervals bottom-up, first within blocks and then over wider ranges."""
    runtime.prepare(suffixes.sparkSession)
    schema = ", ".join(f"{name} long" for name in _Suffix._fields)
    is_resolved = col("source_sequence").isNotNull()
    resolved_dfs = []
    width = 1
    while not resolved_dfs or width < suffix_count:
        width *= block_size
        is_final_pass = width >= suffix_count

        def close_intervals(block: pa.Table) -> pa.Table:
            return _close_block(block, is_final_pass)

        blocks = suffixes.select(
            *_Suffix._fields[:4], expr(f"index div {width}").alias("block")
        )
        pass_result = scratch.save(
            blocks.groupBy("block").applyInArrow(close_intervals, schema)
        )
        resolved_dfs.append(pass_result.filter(is_resolved))
        suffixes = pass_result.filter(~is_resolved)
    return (
        reduce(DataFrame.union, resolved_dfs)
        .drop("index")
        .withColumnRenamed("lcp", "length")
    )


def _close_block(block: pa.Table, is_final_pass: bool) -> pa.Table:
    """Close the LCP intervals contained in one block of the suffix array.

    Two adjacent suffixes form an innermost interval if their LCP is at least their LCP with either
    outer neighbor. The later one is resolved as a match of that length, and the earlier one then
    represents both. At most two suffixes per distinct LCP value remain unresolved.
    """
    stack: list[_Suffix] = []
    resolved: list[_Suffix] = []

    def close_to_depth(depth: int) -> None:
        while len(stack) > 1 and stack[-1].lcp >= max(depth, stack[-2].lcp):
            right, left = stack.pop(), stack.pop()
            earlier, later = sorted(
                (suffix.sequence, suffix.offset) for suffix in (left, right)
            )
            stack.append(_Suffix(left.index, *earlier, left.lcp))
            if right.lcp:
                resolved.append(_Suffix(right.index, *later, right.lcp, *earlier))

    sorted_block = block.sort_by("index")
    for values in zip(
        *(sorted_block[name].to_numpy().tolist() for name in _Suffix._fields[:4])
    ):
        suffix = _Suffix(*values)
        close_to_depth(suffix.lcp)
        stack.append(suffix)
    if is_final_pass:
        close_to_depth(0)
    columns = [pa.array(column, pa.int64()) for column in zip(*stack, *resolved)]
    return pa.table(columns, names=list(_Suffix._fields))
