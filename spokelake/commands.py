"""Handlers for the CLI subcommands."""

from argparse import Namespace
from collections.abc import Iterable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from spokelake.analyses import run_analysis
from spokelake.days import DayRange, group_consecutive_days
from spokelake.models.accuracy import compute_daily_accuracy
from spokelake.models.storage import MODELS, load_model, save_model
from spokelake.operators.trips import filter_not_null
from spokelake.plans import compaction, merges, reconciliation, rollback, validation
from spokelake.plans.archive import TripArchive
from spokelake.plans.history import TripHistory
from spokelake.plans.id_index import IdIndex
from spokelake.plans.loads import TripLoader
from spokelake.quality.curation import store_curated
from spokelake.ready_made import get_all_queries
from spokelake.reports.daily_tallies import DailyTallies
from spokelake.reports.store import store_from_tallies, store_reports
from spokelake.schema import CHANGE_SCHEMA, FEED_SCHEMA, RAW_TRIP_SCHEMA
from spokelake.sources.catalog import register_table
from spokelake.sources.dataset import TripDataset
from spokelake.sources.tables import read_source
from spokelake.streaming import ingest, live
from spokelake.streaming.feeds import read_file_stream
from spokelake.streaming.job import StreamJob

# Streaming jobs that require only the feed and an output path.
FEED_JOBS = {
    "load": ingest.load_deliveries,
    "dedup": ingest.first_copies,
    "daily-totals": live.daily_totals,
    "top-stations": live.top_stations,
    "rolling-starts": lambda feed, root, **_kwargs: live.rolling_starts(feed, root),
    "bike-positions": live.bike_positions,
}

# These formats have no embedded schema. Records or headers that violate the declared schema fail.
_TEXT_FORMATS = ("csv", "json")
_STRICT_TEXT_OPTIONS = {"mode": "FAILFAST", "enforceSchema": "false"}


def load(spark: SparkSession, args: Namespace) -> None:
    """Run the daily loads for the given run dates concurrently."""
    _print_days(
        _build_loader(spark, args).load_concurrently(args.run_dates, args.at_once)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the date partitions for a range of run dates."""
    loader = _build_loader(spark, args)
    run_range = (args.first_run, args.last_run)
    if args.undo_name:
        _print_days(rollback.backfill_with_backup(loader, *run_range, args.undo_name))
    else:
        _print_days(loader.backfill(*run_range))


def undo(spark: SparkSession, args: Namespace) -> None:
    """Roll back a named backfill, restoring the rows it overwrote."""
    dataset = TripDataset.existing(spark, args.dataset)
    _print_days(rollback.rollback_backfill(dataset, args.name, args.table), "restored")


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Load the missing date partitions for a range of run dates."""
    _print_days(_build_loader(spark, args).catch_up(args.first_run, args.last_run))


def retry(spark: SparkSession, args: Namespace) -> None:
    """Retry loads recorded as failed or incomplete in the run log."""
    _print_days(
        _build_loader(spark, args).retry_failed(spark.read.parquet(args.run_log))
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Reload date partitions that no longer match the source."""
    _show(
        reconciliation.refresh_stale_days(_build_loader(spark, args)),
        args,
        in_order=True,
    )


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Show which days are current, stale or not loaded, without modifying the dataset."""
    dataset = _dataset(spark, args)
    expected = dataset.prepare(_read_trips_source(spark, args))
    _show(
        reconciliation.reconcile(expected, TripHistory(dataset).read()),
        args,
        in_order=True,
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Build the full dataset from valid source rows and quarantine invalid rows."""
    source = _read_trips_source(spark, args)
    dataset = TripDataset(spark, args.dataset, **_get_layout_options(args))
    if dataset.folder_keys() and not args.replace_all:
        raise ValueError(
            f"this would replace every day of {args.dataset}; say --replace-all"
        )
    summary = validation.load_validated(
        source, dataset, args.quarantine, args.first_day
    )
    _show(summary, args, in_order=True)


def merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge a change feed of inserts, updates and deletes into the dataset."""
    changes = _read_source(spark, args, CHANGE_SCHEMA)
    dataset = _dataset(spark, args)
    _print_days(merges.merge_changes(dataset, changes, _open_id_index(dataset, args)))


def merge_late(spark: SparkSession, args: Namespace) -> None:
    """Insert late-arriving trips from a feed if they are not already in the dataset."""
    feed = _read_source(spark, args, FEED_SCHEMA)
    dataset = _dataset(spark, args)
    _show(
        merges.merge_late_trips(dataset, feed, _open_id_index(dataset, args)),
        args,
        in_order=True,
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Move days before a cutoff date to an archive partitioned by month."""
    trip_archive = TripArchive(_dataset(spark, args), args.archive)
    _print_days(trip_archive.take_days_before(args.cut_off), "archived")
    if args.view:
        trip_archive.register(args.view)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each partition."""
    file_counts = compaction.compact(
        _dataset(spark, args), args.rows_per_file, _get_day_range(args)
    )
    _show(file_counts.filter("files_after < files_before"), args, in_order=True)


def curate(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of the dataset with missing station ids filled in."""
    curated = store_curated(_open_history(spark, args).read_published(), args.output)
    _show(
        curated.groupBy("start_id_source", "end_id_source").count(), args, in_order=True
    )


def register(spark: SparkSession, args: Namespace) -> None:
    """Register the dataset as an external table."""
    register_table(_dataset(spark, args), args.table)
    print(f"registered {args.table}")


def report(spark: SparkSession, args: Namespace) -> None:
    """Run the nine standard reports on the dataset, then write and show the results."""
    dataset = _dataset(spark, args)
    if args.incremental:
        daily_aggregates = DailyTallies(dataset, args.output)
        _print_days(daily_aggregates.refresh(), "counted")
        reports = store_from_tallies(spark, daily_aggregates.for_report, args.output)
    else:
        reports = store_reports(TripHistory(dataset).read_published(), args.output)
    for name, report_df in reports.items():
        # Stored rows are unordered. Sort the top stations by count and other reports by key.
        count_order = [desc("trip_start_count")] if name == "top_start_stations" else []
        print(name)
        _show(report_df.orderBy(*count_order, *report_df.columns), args)


def analyse(spark: SparkSession, args: Namespace) -> None:
    """Run an analysis on the dataset, optionally limited to a date range."""
    dataset = _dataset(spark, args)
    _write_or_show(
        run_analysis(args.name, dataset, _get_day_range(args), dict(args.set)), args
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the dataset's trips and save it to a new directory."""
    trips = _read_stored_trips(spark, args)
    if trips.isEmpty():
        raise ValueError("there are no trips to train on")
    save_model(spark, MODELS[args.kind].fit(trips), args.model)
    print(f"stored the {args.kind} model in {args.model}")


def predict(spark: SparkSession, args: Namespace) -> None:
    """Score the dataset's trips with a saved model."""
    _write_or_show(
        load_model(spark, args.model).predict(_read_stored_trips(spark, args)), args
    )


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Compare a saved model's daily accuracy against a constant baseline."""
    accuracy = compute_daily_accuracy(
        load_model(spark, args.model), _read_stored_trips(spark, args)
    )
    _write_or_show(accuracy.orderBy("date"), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on feed files arriving in a directory."""
    feed = _read_file_stream(spark, args, FEED_SCHEMA)
    job_kwargs = {"id_bits": args.id_bits} if args.id_bits else {}
    _run_stream(FEED_JOBS[args.job](feed, args.output, **job_kwargs), args)


def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Write an alert for each incoming trip that is unusually long compared with stored trips."""
    feed = _read_file_stream(spark, args, FEED_SCHEMA)
    dataset = _dataset(spark, args)
    history = TripHistory(dataset).read_published()
    _run_stream(
        live.long_trip_alerts(feed, history, args.output, id_bits=dataset.id_bits), args
    )


def stream_changes(spark: SparkSession, args: Namespace) -> None:
    """Stream change records from a directory and apply them to the dataset."""
    changes = _read_file_stream(spark, args, CHANGE_SCHEMA)
    dataset = _dataset(spark, args)
    _run_stream(
        ingest.apply_corrections(changes, dataset, _open_id_index(dataset, args)), args
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of tables."""
    _write_or_show(get_all_queries()[args.name](spark, args.data), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query with the dataset registered as the temporary view 'trips'."""
    _open_history(spark, args).read_published().createOrReplaceTempView("trips")
    _write_or_show(spark.sql(args.statement), args)


def _read_source(spark: SparkSession, args: Namespace, schema: StructType) -> DataFrame:
    options = dict(args.option) | ({"path": args.source} if args.source else {})
    if not options:
        raise ValueError("name the source with --source or --option")
    if args.format.lower() in _TEXT_FORMATS:
        return read_source(spark, args.format, _STRICT_TEXT_OPTIONS | options, schema)
    return read_source(spark, args.format, options)


def _read_trips_source(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read raw trips, rejecting non-empty CSV or JSON input whose ``start_time`` is all null.

    With an explicit schema a missing column reads as null, so a load would empty its partitions.
    """
    source = _read_source(spark, args, RAW_TRIP_SCHEMA)
    is_text_format = args.format.lower() in _TEXT_FORMATS
    if (
        is_text_format
        and filter_not_null(source, "start_time").isEmpty()
        and not source.isEmpty()
    ):
        raise ValueError("no row of the source has a start_time")
    return source


def _dataset(spark: SparkSession, args: Namespace) -> TripDataset:
    return TripDataset.existing(spark, args.dataset, args.id_bits)


def _open_history(spark: SparkSession, args: Namespace) -> TripHistory:
    return TripHistory(_dataset(spark, args))


def _read_stored_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    return _open_history(spark, args).read_published(_get_day_range(args))


def _get_day_range(args: Namespace) -> DayRange | None:
    return DayRange(*args.days) if args.days else None


def _open_id_index(dataset: TripDataset, args: Namespace) -> IdIndex | None:
    return IdIndex(dataset, args.id_index) if args.id_index else None


def _get_layout_options(args: Namespace) -> dict[str, Any]:
    names = args.partition_names
    return {
        "hourly": not args.daily_folders,
        "id_bits": args.id_bits,
        "partition_names": names,
    }


def _build_loader(spark: SparkSession, args: Namespace) -> TripLoader:
    return TripLoader(
        _read_trips_source(spark, args),
        args.dataset,
        args.table,
        day_offset=args.day_offset,
        all_columns=args.all_columns,
        days_per_job=args.days_per_job,
        max_loss=args.max_loss,
        **_get_layout_options(args),
    )


def _read_file_stream(
    spark: SparkSession, args: Namespace, schema: StructType
) -> DataFrame:
    return read_file_stream(spark, args.arrivals, schema, args.files_per_batch)


def _run_stream(job: StreamJob, args: Namespace) -> None:
    if args.every:
        job.start(args.checkpoint, processingTime=args.every).awaitTermination()
    else:
        _show(job.drain(args.checkpoint), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df, args)


def _show(df: DataFrame, args: Namespace, in_order: bool = False) -> None:
    (df.orderBy(*df.columns) if in_order else df).show(args.rows, truncate=60)


def _print_days(days: Iterable[date], action: str = "replaced") -> None:
    formatted_ranges = [
        (
            str(day_range.first)
            if len(day_range) == 1
            else f"{day_range.first} to {day_range.last}"
        )
        for day_range in group_consecutive_days(days)
    ]
    print(f"{action} {', '.join(formatted_ranges) or 'no day'}")
