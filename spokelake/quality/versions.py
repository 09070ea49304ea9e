"""Handle duplicate and changed trips in the feed, within a source snapshot or across snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from spokelake.functions.clock import utc_date
from spokelake.functions.keys import trip_digest
from spokelake.functions.text import exact_text
from spokelake.operators.calendar import collect_distinct_dates
from spokelake.operators.comparison import count_rows_by_side
from spokelake.operators.lookups import materialize_lookup
from spokelake.operators.tallies import sum_columns
from spokelake.operators.trips import (
    to_published,
    cast_ids,
    rides,
    filter_by_start_date,
    filter_not_null,
)
from spokelake.schema import PARTITION_DATE, TRIP_COLUMNS, TRIP_SCHEMA
from spokelake.sources.scratch import materialize

_NON_KEY_FIELDS = [field for field in TRIP_SCHEMA if field.name != "trip_id"]


def one_row_per_trip(trips: DataFrame) -> DataFrame:
    """Deduplicate by trip id, keeping one intact row and adding the id's row count as ``copies``.

    Rows are ranked by latest start, then longest duration, then the other columns ascending in
    schema order, always with nulls last. Selection uses an aggregate, so a heavily repeated
    placeholder id is reduced before the shuffle. Rows with a null id are all kept and not shuffled.
    """
    duration = col("duration_minutes")
    tie_breakers = [
        f.name
        for f in _NON_KEY_FIELDS
        if f.name not in ("start_time", "duration_minutes")
    ]
    # Bitwise NOT reverses integer sort order and, unlike negation, cannot overflow.
    sort_key = struct(
        bitwise_not(unix_micros("start_time")).alias("flipped_start"),
        duration.isNull(),
        bitwise_not(duration).alias("flipped_duration"),
        *[expr for name in tie_breakers for expr in (col(name).isNull(), col(name))],
    )
    deduplicated = (
        filter_not_null(trips, "trip_id")
        .groupBy("trip_id")
        .agg(F.min(sort_key).alias("best"), count("*").alias("copies"))
        .select(
            "trip_id",
            timestamp_micros(bitwise_not("best.flipped_start")).alias("start_time"),
            bitwise_not("best.flipped_duration").alias("duration_minutes"),
            *[f"best.{name}" for name in tie_breakers],
            "copies",
        )
    )
    null_id_trips = trips.filter(col("trip_id").isNull()).select(
        *TRIP_COLUMNS, lit(1).cast("long").alias("copies")
    )
    return null_id_trips.unionByName(deduplicated)


def cleaning_impact(trips: DataFrame) -> DataFrame:
    """Compare the reported daily trip count and mean duration with their values after cleaning.

    Cleaning keeps the row that `one_row_per_trip` selects for each id, if its duration is
    plausible. This deduplication shuffles only three columns.
    """
    latest = (
        filter_not_null(trips, "trip_id")
        .groupBy("trip_id")
        .agg(F.max(struct("start_time", "duration_minutes")).alias("latest"))
        .select(
            "trip_id", "latest.*", utc_date("latest.start_time").alias(PARTITION_DATE)
        )
    )
    columns = [PARTITION_DATE, "trip_id", "duration_minutes"]
    is_clean = col("is_clean")
    minutes = col("duration_minutes")
    return (
        trips.select(*columns, lit(False).alias("is_clean"))
        .union(rides(latest).select(*columns, lit(True)))
        .groupBy(col(PARTITION_DATE).alias("date"))
        .agg(
            count(when(~is_clean, col("trip_id"))).alias("reported_trips"),
            count_if(is_clean).alias("clean_trips"),
            avg(when(~is_clean, minutes)).alias("reported_minutes"),
            avg(when(is_clean, minutes)).alias("clean_minutes"),
        )
    )


def diff_snapshots(old_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Return the trips ``added``, ``withdrawn`` or ``changed`` on the dates in the old snapshot.

    A column has changed if its set of distinct values differs between snapshots, so a different
    number of exact duplicates is not a change. Sets are compared value by value, never collected.
    """
    days = collect_distinct_dates(to_published(old_raw))
    old, new = (
        filter_not_null(to_published(snapshot), "trip_id").select(*TRIP_COLUMNS)
        for snapshot in (old_raw, filter_by_start_date(new_raw, days))
    )
    combined = old.selectExpr("*", "1 AS old_rows", "0 AS new_rows").union(
        new.selectExpr("*", "0 AS old_rows", "1 AS new_rows")
    )
    old_rows = col("old_rows")
    new_rows = col("new_rows")
    position = col("position")
    is_unmatched = (old_rows == 0) | (new_rows == 0)

    # A trip can differ only if one of its rows is missing from a snapshot. Such trips are usually
    # rare, and comparing row hashes is enough to find them.
    hash_columns = [expr.alias(name) for name, expr in trip_digest().items()]
    versions = combined.groupBy("trip_id", *hash_columns).agg(
        *sum_columns("old_rows", "new_rows")
    )
    candidate_ids = materialize_lookup(
        versions.filter(is_unmatched).select("trip_id").distinct()
    )
    # Copy the id into each struct to avoid skew. Grouping by the join key would reuse the join's
    # partitioning and keep all versions of a placeholder id in one task.
    field_structs = [
        struct(
            "trip_id", lit(index).alias("position"), exact_text(field).alias("value")
        )
        for index, field in enumerate(_NON_KEY_FIELDS)
    ]
    diffs = (
        combined.join(candidate_ids, "trip_id", "left_semi")
        .select(inline(array(*field_structs)), old_rows, new_rows)
        .groupBy("trip_id", "position", "value")
        .agg(*sum_columns("old_rows", "new_rows"))
        .groupBy("trip_id")
        .agg(
            *[
                F.max(is_unmatched & (position == i)).alias(f.name)
                for i, f in enumerate(_NON_KEY_FIELDS)
            ],
            F.sum(when(position == 0, old_rows)).alias("old_rows"),
            F.sum(when(position == 0, new_rows)).alias("new_rows"),
        )
        .withColumn(
            "names",
            concat_ws(",", *[when(col(f.name), f.name) for f in _NON_KEY_FIELDS]),
        )
        .filter(col("names") != "")
    )
    change_type = (
        when(old_rows == 0, "added")
        .when(new_rows == 0, "withdrawn")
        .otherwise("changed")
    )
    return diffs.select(
        "trip_id",
        change_type.alias("difference"),
        when(~is_unmatched, col("names")).alias("changed_columns"),
        old_rows,
        new_rows,
    )


def count_redeliveries(feed: DataFrame) -> DataFrame:
    """Count each day's deliveries as ``new_trips``, ``amendments`` or unchanged ``repeats``.

    Deliveries are grouped by arrival date and sequenced by ``delivery_id``. Those without a valid
    trip id cannot be matched to a trip and count as ``unidentified``.
    """
    deliveries = cast_ids(feed).withColumn("received_date", utc_date("received_at"))
    first_delivery_aggs = [
        F.min("delivery_id").alias("delivery_id"),
        min_by("received_date", struct("delivery_id")).alias("received_date"),
    ]
    versions = materialize(
        filter_not_null(deliveries, "trip_id")
        .groupBy(*TRIP_COLUMNS)
        .agg(*first_delivery_aggs)
        .select("trip_id", "delivery_id", "received_date")
    )
    counts = count_rows_by_side(
        ["received_date"],
        deliveries=deliveries,
        unidentified=deliveries.filter("trip_id IS NULL"),
        versions=versions,
        new_trips=versions.groupBy("trip_id").agg(*first_delivery_aggs),
    )
    return counts.select(
        "received_date",
        "deliveries",
        "new_trips",
        (col("versions") - col("new_trips")).alias("amendments"),
        (col("deliveries") - col("unidentified") - col("versions")).alias("repeats"),
        "unidentified",
    )
