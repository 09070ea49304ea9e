"""Running all nine reports from one scan of the published table, and storing them."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, grouping, lit

from spokelake.concurrency import run_concurrently
from spokelake.operators.tallies import subtotals, with_trip_measures
from spokelake.plans.loads import TripLoader
from spokelake.reports import standard
from spokelake.schema import PARTITION_DATE, PARTITION_HOUR
from spokelake.sources.folders import bulk_listing
from spokelake.sources.scratch import Scratch
from spokelake.sources.snapshots import store_snapshot

Report = Callable[[DataFrame], DataFrame]

TIME_REPORTS: tuple[Report, ...] = (
    standard.trips_per_day,
    standard.avg_duration_per_day,
    standard.avg_trips_per_hour,
    standard.trips_per_month,
    standard.busiest_hour,
    standard.busiest_day,
)
PLACE_REPORTS: tuple[Report, ...] = (
    standard.top_start_stations,
    standard.most_common_route,
    standard.longest_avg_duration_station,
)


def build_report_tallies(trips: DataFrame) -> DataFrame:
    """Reduce trips to what the reports need: tallies per hour (``is_by_time``) and per route."""
    by_time = (PARTITION_DATE, PARTITION_HOUR)
    return (
        with_trip_measures(trips)
        .groupingSets([by_time, standard.NAMED_ROUTE], *by_time, *standard.NAMED_ROUTE)
        .agg(*subtotals(), (grouping(PARTITION_HOUR) == 0).alias("is_by_time"))
    )


def store_reports(trips: DataFrame, root: str) -> dict[str, DataFrame]:
    """Read the trips once and do `store_from_tallies`."""
    with Scratch(trips.sparkSession, "reports") as scratch:
        with bulk_listing(trips.sparkSession):
            tallies = scratch.save(build_report_tallies(trips))

        def tallies_for(report: Report) -> DataFrame:
            return tallies.filter(col("is_by_time") == (report in TIME_REPORTS))

        return store_from_tallies(trips.sparkSession, tallies_for, root)


def store_from_tallies(
    spark: SparkSession, tallies_for: Callable[[Report], DataFrame], root: str
) -> dict[str, DataFrame]:
    """Store each report under ``<root>/table=<name>`` and return them, as read back, by name.

    ``tallies_for`` gives the stored tallies that a report is to read.
    """

    def store(report: Report) -> tuple[str, DataFrame]:
        return report.__name__, store_snapshot(
            report(tallies_for(report)), root, report.__name__
        )

    reports = TIME_REPORTS + PLACE_REPORTS
    return dict(run_concurrently(spark, store, reports, len(reports)))


def load_and_report(
    loader: TripLoader, first_run: str | date, last_run: str | date, reports_root: str
) -> dict[str, DataFrame]:
    """The whole flow: load a range of run dates, register the table and report on it."""
    if loader.table is None:
        raise ValueError(
            "the reports read the published table, so the loader needs a table name"
        )
    loader.backfill(first_run, last_run)
    return store_reports(loader.dataset.spark.table(loader.table), reports_root)


def build_report_digest(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Stack reports as ``report``, ``subject`` (the keys joined by ``|``) and ``measure``."""

    def digest(name: str, report: DataFrame) -> DataFrame:
        *keys, measure = (column for column in report.columns if column != "ranking")
        texts = [coalesce(col(key).cast("string"), lit("null")) for key in keys]
        return report.select(
            lit(name).alias("report"),
            concat_ws("|", *texts).alias("subject"),
            col(measure).cast("double").alias("measure"),
        )

    return reduce(
        DataFrame.union, (digest(name, report) for name, report in reports.items())
    )
