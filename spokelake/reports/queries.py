"""Built-in report queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spokelake.days import DAY_OFFSET
from spokelake.operators.tallies import with_trip_measures
from spokelake.plans.loads import TripLoader
from spokelake.plans.queries import (
    BACKFILL_RUNS,
    HISTORY_RUNS,
    load_dataset,
    create_trip_loader,
)
from spokelake.reports import standard
from spokelake.reports.daily_tallies import DailyTallies
from spokelake.reports.store import (
    load_and_report,
    build_report_digest,
    store_from_tallies,
)
from spokelake.reports.summary import StationSummary
from spokelake.sources.scratch import new_scratch_path
from spokelake.sources.tables import read_published_trips, read_raw_table


def trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day.

    This is the basic usage metric. Trips are grouped by UTC start date. Rows without a valid trip
    id are not counted, duplicates are counted, and days with no rows are omitted.
    """
    return standard.trips_per_day(
        with_trip_measures(read_published_trips(spark, data_dir))
    )


def avg_duration_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean trip duration per day.

    Together with the trip count, this shows whether people ride more often or for longer. All
    non-null durations count, including outliers and regardless of trip id. The mean is not rounded.
    """
    return standard.avg_duration_per_day(
        with_trip_measures(read_published_trips(spark, data_dir))
    )


def top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five stations with the most trip starts.

    These are the first to need more docks and restocking. Stations are keyed by id and name, so a
    renamed station counts as two. Ties are broken by ascending id, then name.
    """
    return standard.top_start_stations(
        with_trip_measures(read_published_trips(spark, data_dir))
    )


def avg_trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean trip count for each hour of the day.

    This gives a typical daily demand profile for shift planning. The mean covers only the days
    that have a row in that hour, not all days.
    """
    return standard.avg_trips_per_hour(
        with_trip_measures(read_published_trips(spark, data_dir))
    )


def most_common_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent route, including ties.

    This shows where a cycle lane would serve the most riders. Routes are keyed by the ids and names
    of both stations. They are directed, and round trips are included.
    """
    return standard.most_common_route(
        with_trip_measures(read_published_trips(spark, data_dir))
    )


def trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month.

    This shows growth and seasonality. Daily counts are rolled up by month, in chronological order.
    """
    return standard.trips_per_month(
        with_trip_measures(read_published_trips(spark, data_dir))
    )


def longest_avg_duration_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start station with the highest mean duration, including ties.

    This shows where rentals last longest. There is no minimum trip count, so a single lost bike can
    determine the result; ``station_duration_percentiles`` is more robust to outliers.
    """
    return standard.longest_avg_duration_station(
        with_trip_measures(read_published_trips(spark, data_dir))
    )


def busiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of the day with the most trip starts, including ties.

    This is when the most bikes must be available. Starts are summed over all days, not averaged.
    """
    return standard.busiest_hour(
        with_trip_measures(read_published_trips(spark, data_dir))
    )


def busiest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the most trips, including ties.

    This is the service's peak daily load to date.
    """
    return standard.busiest_day(
        with_trip_measures(read_published_trips(spark, data_dir))
    )


def history_load_and_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and publish the full history, write the nine reports and return their rows.

    Runs the pipeline end to end, starting from an empty directory. The reports share one scan of
    the published table. Each report row is returned as report, subject and measure.
    """
    loader = create_trip_loader(
        spark, data_dir, new_scratch_path(spark, "trips"), publish=True
    )
    root = new_scratch_path(spark, "reports")
    return build_report_digest(
        load_and_report(loader, HISTORY_RUNS.first, HISTORY_RUNS.last, root)
    )


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the prior source snapshot, then recompute only the backfilled days.

    Reports by day, month or start station can use this summary without scanning trips. Date
    partitions are overwritten rather than appended to, so the refresh is idempotent.
    """
    summary = StationSummary(spark, new_scratch_path(spark, "station-summary"))
    summary.refresh(read_raw_table(spark, data_dir, "trips_prior"))
    summary.refresh(read_raw_table(spark, data_dir), BACKFILL_RUNS.shifted(DAY_OFFSET))
    return summary.read()


def nightly_report_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all nine reports after a backfill, reading only the changed days.

    The dataset starts with the full history, using the prior snapshot for the days it covers. After
    the initial aggregation, nightly work no longer grows with the history: changed days are
    detected from the dataset's files, and only those update the totals. Each report row is returned
    as report, subject and measure.
    """
    dataset = load_dataset(spark, data_dir, hourly=False)
    loader = TripLoader(read_raw_table(spark, data_dir), dataset.root, hourly=False)
    loader.catch_up(HISTORY_RUNS.first, HISTORY_RUNS.last)
    root = new_scratch_path(spark, "reports")
    aggregates = DailyTallies(dataset, root)
    aggregates.refresh()
    loader.backfill(BACKFILL_RUNS.first, BACKFILL_RUNS.last)
    aggregates.refresh()
    return build_report_digest(store_from_tallies(spark, aggregates.for_report, root))
