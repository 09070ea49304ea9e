"""Lookup joins for enriching rows with per-station or per-route aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, shiftright

from spokelake.sources.scratch import Scratch

# About 32 MB of numeric values.
BROADCAST_CELLS = 4_000_000

_ID_BUCKET_BITS = 12


def fits_broadcast(table: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` rows of a fixed-width table are small enough to broadcast."""
    return row_count * len(table.columns) <= BROADCAST_CELLS


def materialize_lookup(table: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialize and count a table of fixed-width columns, then pass it to `apply_join_hint`."""
    scratch = scratch or Scratch(table.sparkSession, "lookup")
    return apply_join_hint(*scratch.save_counted(table))


def apply_join_hint(stored: DataFrame, row_count: int) -> DataFrame:
    """Hint the join strategy for a materialized, fixed-width table on the right side of a join.

    Small tables are broadcast to avoid shuffling the left side. Larger ones use a sort-merge join,
    where adaptive query execution (AQE) splits the left side's skewed partitions. This requires a
    materialized table: AQE never splits a join that reads directly from an aggregate.
    """
    return (
        broadcast(stored) if fits_broadcast(stored, row_count) else stored.hint("merge")
    )


def join_on_id(
    rows: DataFrame, stored: DataFrame, row_count: int, how: str
) -> DataFrame:
    """Perform a ``left`` or ``left_anti`` join with a materialized table on its first column.

    Null keys never match, so those rows bypass the shuffle when the table cannot be broadcast.
    """
    join_key = stored.columns[0]
    if fits_broadcast(stored, row_count):
        return rows.join(broadcast(stored), join_key, how)
    joined = rows.filter(isnotnull(join_key)).join(stored.hint("merge"), join_key, how)
    return joined.unionByName(rows.filter(isnull(join_key)), allowMissingColumns=True)


def filter_by_ids(
    rows: DataFrame, ids: DataFrame, id_count: int, scratch: Scratch
) -> DataFrame:
    """Keep the rows whose id is in ``ids``, a materialized table with only that integer column.

    Ids increase over time, so even a set too large to broadcast often spans few buckets of 4,096
    consecutive values. Those buckets are then broadcast to prefilter the rows before the shuffle.
    """
    [id_col] = ids.columns
    if not fits_broadcast(ids, id_count):
        bucket = shiftright(id_col, _ID_BUCKET_BITS)
        buckets, bucket_count = scratch.save_counted(
            ids.select(bucket.alias("_run")).distinct()
        )
        if fits_broadcast(buckets, bucket_count):
            rows = rows.join(broadcast(buckets), bucket == col("_run"), "left_semi")
    return rows.join(apply_join_hint(ids, id_count), id_col, "left_semi")
