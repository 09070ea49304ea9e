"""Reconcile the dataset with its source and reload the days that differ.

Most stored days are current. They are identified by row count and by a checksum that sums their
128-bit row digests. Both use map-side partial aggregation, so none of their rows are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit, when

from spokelake.functions.clock import is_within_days
from spokelake.functions.keys import is_in_keys, trip_digest
from spokelake.operators.calendar import collect_distinct_dates
from spokelake.operators.comparison import count_rows_by_side
from spokelake.operators.tallies import compute_control_totals, sum_columns
from spokelake.operators.trips import filter_by_start_date
from spokelake.plans.loads import TripLoader
from spokelake.schema import PARTITION_DATE, TRIP_COLUMNS
from spokelake.sources.scratch import materialize

_COMPARED_COLUMNS = [PARTITION_DATE, *TRIP_COLUMNS]


def reconcile(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each day's stored trips as ``current``, ``stale`` or ``not_loaded``.

    Both inputs use the published trip schema. On stale days, identical rows are matched one to one.
    Unmatched source rows are counted in ``missing_rows`` and unmatched stored rows in
    ``extra_rows``.
    """
    stored_days = collect_distinct_dates(stored)
    comparison = materialize(
        _compare_checksums(filter_by_start_date(source, stored_days), stored)
    )
    stale_days = collect_distinct_dates(comparison.filter("is_stale"))
    stale = _count_row_differences(
        filter_by_start_date(source, stale_days),
        stored.filter(is_in_keys(PARTITION_DATE, stale_days)),
    )
    current = comparison.filter("NOT is_stale").drop("is_stale")
    not_loaded = (
        source.filter(~is_within_days("start_time", stored_days))
        .groupBy(PARTITION_DATE)
        .agg(count("*").alias("source_rows"), count("*").alias("missing_rows"))
    )
    status = (
        when(col("stored_rows") == 0, "not_loaded")
        .when(col("missing_rows") + col("extra_rows") == 0, "current")
        .otherwise("stale")
    )
    return (
        stale.unionByName(current, allowMissingColumns=True)
        .unionByName(not_loaded, allowMissingColumns=True)
        .fillna(0)
        .withColumn("status", status)
    )


def refresh_stale_days(loader: TripLoader) -> DataFrame:
    """Reload stored days that differ from the source to pick up late-arriving and corrected rows.

    Returns one row per day stored before the refresh, with a ``reloaded`` flag, ``rows_before`` and
    the updated control totals. Days that are archived or not stored are neither read nor loaded.
    """
    dataset = loader.dataset
    archive_cutoff = dataset.journal.read().archived_before
    days = [day for day in dataset.stored_days() if day >= archive_cutoff]
    expected = dataset.prepare(filter_by_start_date(loader.source, days))
    comparison = materialize(
        _compare_checksums(expected, dataset.read(days)).select(
            PARTITION_DATE,
            col("is_stale").alias("reloaded"),
            col("stored_rows").alias("rows_before"),
        )
    )
    loader.replace_days(collect_distinct_dates(comparison.filter("reloaded")))
    totals = compute_control_totals(dataset.read(days), PARTITION_DATE)
    return comparison.join(totals, PARTITION_DATE, "left").fillna(
        0, ["row_count", "trip_count"]
    )


def _compare_checksums(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``source_rows``, ``stored_rows`` and an ``is_stale`` flag for each day."""
    digest_columns = trip_digest()
    sign = col("sign")
    # Sum the digests in 16-bit chunks to avoid bigint overflow for up to 100 trillion rows.
    mismatch_sql = " OR ".join(
        f"sum(sign * (shiftright({column}, {shift}) & 65535)) <> 0"
        for column in digest_columns
        for shift in range(0, 64, 16)
    )
    return (
        source.select(*_COMPARED_COLUMNS, lit(1).alias("sign"))
        .union(stored.select(*_COMPARED_COLUMNS, lit(-1)))
        .withColumns(digest_columns)
        .groupBy(PARTITION_DATE)
        .agg(
            count_if(sign > 0).alias("source_rows"),
            count_if(sign < 0).alias("stored_rows"),
            ((F.sum(sign) != 0) | expr(mismatch_sql)).alias("is_stale"),
        )
    )


def _count_row_differences(source: DataFrame, stored: DataFrame) -> DataFrame:
    row_counts = count_rows_by_side(
        _COMPARED_COLUMNS, source_rows=source, stored_rows=stored
    )
    count_diff = col("source_rows") - col("stored_rows")
    return row_counts.groupBy(PARTITION_DATE).agg(
        *sum_columns("source_rows", "stored_rows"),
        F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
        F.sum(greatest(-count_diff, lit(0))).alias("extra_rows"),
    )
