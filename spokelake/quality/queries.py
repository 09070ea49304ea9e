"""Predefined data quality queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from spokelake.days import HISTORY
from spokelake.quality import (
    completeness,
    drift,
    plausibility,
    profile,
    repairs,
    versions,
)
from spokelake.quality.curation import store_curated
from spokelake.sources.scratch import new_scratch_path
from spokelake.sources.tables import read_published_trips, read_raw_table


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for nulls, blanks, cardinality, skew and length.

    Run this before a load to see which columns are reliable and which are skewed. All metrics are
    exact and computed on the raw values.
    """
    return profile.profile_columns(read_raw_table(spark, data_dir))


def daily_id_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids that are null after casting, by day and reason.

    Trips with a null id are silently excluded from trip counts. Each id is classified as kept,
    missing, too large or malformed; those that are too large require a reload with 64-bit ids.
    """
    return profile.count_id_loss_by_day(read_raw_table(spark, data_dir))


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive hours in the history with no trips.

    These hours have no partition, so they do not appear in reports. A long gap indicates an outage
    in the service or in data collection.
    """
    return completeness.empty_hours(read_raw_table(spark, data_dir), HISTORY)


def trip_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trip ids.

    Ids are assigned sequentially, so a large gap between two observed ids suggests lost records.
    """
    return completeness.find_trip_id_gaps(read_raw_table(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed completeness for each start date by arrival delay in days.

    The cumulative share received rises to 1 for each start date. How quickly it does so determines
    the lookback window needed for reloads.
    """
    return completeness.compute_arrival_delays(
        read_raw_table(spark, data_dir, "trip_feed")
    )


def duplicate_trip_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and amended records to one row per trip.

    Loads keep duplicates, which inflates counts. For each id, this keeps the row with the latest
    start time, breaking ties by longest duration; ``copies`` is the original row count. All rows
    with a null id are kept.
    """
    return versions.one_row_per_trip(read_published_trips(spark, data_dir))


def source_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trips inserted, deleted or updated since the prior source snapshot.

    Shows why a day is stale, including which columns changed. Only the days in the prior snapshot
    are compared.
    """
    prior_snapshot = read_raw_table(spark, data_dir, "trips_prior")
    return versions.diff_snapshots(prior_snapshot, read_raw_table(spark, data_dir))


def overlapping_bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that start before an earlier trip on the same bike has ended.

    One of the two records must be wrong, due to a dock missing a return or a shared bike id. Each
    trip is checked against all of the bike's earlier trips, not just the previous one.
    """
    return plausibility.overlapping_trips(read_published_trips(spark, data_dir))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with an unusually long duration for their route.

    These outliers mostly come from bikes that were not docked, and they distort averages. The upper
    fence is ``Q3 + 3 * IQR``, applied to routes with at least ten rows.
    """
    return plausibility.duration_outliers(read_published_trips(spark, data_dir))


def missing_end_station_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing end stations from the start station of the bike's next trip.

    Missing end stations cause arrivals to be undercounted. The next trip is ignored if it starts
    more than a day later, as the bike may have been moved.
    """
    return repairs.infer_end_stations(read_published_trips(spark, data_dir))


def station_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing start and end station ids from the station names on the same trip.

    Trips without a station id are excluded from station and route analyses. A name is used only if
    at least 90% of its occurrences in that month map to the same id.
    """
    return repairs.stations_by_name(read_published_trips(spark, data_dir))


def daily_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in rider type, bike type, hour and duration against recent weeks.

    Detects upstream changes that do not fail a load, such as a new spelling or a clock offset.
    """
    return drift.mix_drift(read_published_trips(spark, data_dir))


def feed_redelivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's deliveries as new trips, updates or duplicates.

    A rising duplicate rate indicates that docks are resending unacknowledged deliveries.
    """
    return versions.count_redeliveries(read_raw_table(spark, data_dir, "trip_feed"))


def undated_trip_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the date of trips whose start time is missing or comes from a reset clock.

    Daily loads never pick up these rows. Trips with neighbouring ids indicate the day they belong
    to, so that corrections can be issued.
    """
    return repairs.infer_trip_dates(read_raw_table(spark, data_dir), HISTORY.first)


def report_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's trip count and mean duration before and after cleaning.

    The standard reports include duplicates, and one written-off bike can double a day's mean. To
    quantify the error, the cleaned metrics count each id once, for trips of 1 to 1,440 minutes.
    """
    return versions.cleaning_impact(read_published_trips(spark, data_dir))


def curated_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a curated dataset of deduplicated trips with missing station ids imputed.

    This saves analysts from repeating the cleaning in every query. Each row records its original
    row count in ``copies`` and the provenance of both station ids. Returns the stored rows.
    """
    return store_curated(
        read_published_trips(spark, data_dir), new_scratch_path(spark, "curated-trips")
    )
