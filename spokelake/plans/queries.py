"""Predefined load job queries over a directory of tables.

Each query builds its own dataset in the shared scratch directory and reads the result back. Reloads
start from ``trips_prior``, an earlier source snapshot, and refresh days from ``trips``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokelake.days import DAY_OFFSET, HISTORY, DayRange
from spokelake.operators.tallies import compute_control_totals
from spokelake.operators.trips import cast_ids, filter_for_run_date, with_partition_keys
from spokelake.plans.archive import TripArchive
from spokelake.plans.audit import audit_runs
from spokelake.plans.loads import TripLoader
from spokelake.plans.merges import (
    preview_change_impact,
    merge_changes,
    merge_late_trips,
)
from spokelake.plans.reconciliation import reconcile, refresh_stale_days
from spokelake.plans.rollback import rollback_backfill, backfill_with_backup
from spokelake.plans.validation import load_validated
from spokelake.schema import PARTITION_DATE, PARTITION_HOUR, TEXT_ID_COLUMNS
from spokelake.sources.catalog import register_table
from spokelake.sources.dataset import TripDataset
from spokelake.sources.scratch import materialize, new_scratch_path
from spokelake.sources.tables import (
    read_published_trips,
    read_raw_table,
    read_source_table,
)

RUN_DATE = "2024-04-30"
BACKFILL_RUNS = DayRange.of("2024-05-01", "2024-05-03")
HISTORY_RUNS = HISTORY.shifted(-DAY_OFFSET)


def load_dataset(
    spark: SparkSession, data_dir: str, name: str = "trips_prior", hourly: bool = True
) -> TripDataset:
    """Run a full load of the named source table into a new dataset."""
    loader = TripLoader(
        read_raw_table(spark, data_dir, name),
        new_scratch_path(spark, name),
        hourly=hourly,
    )
    loader.load_all()
    return loader.dataset


def create_trip_loader(
    spark: SparkSession,
    data_dir: str,
    root: str,
    publish: bool = False,
    id_bits: int | None = None,
) -> TripLoader:
    """Create a loader for ``trips``, with a unique catalog table name if ``publish`` is set."""
    table_name = f"trips_{uuid.uuid4().hex}" if publish else None
    return TripLoader(
        read_source_table(spark, data_dir, "trips"), root, table_name, id_bits=id_bits
    )


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source table as read by its connector, with its original schema.

    No casts or filters are applied, so run this first when connecting a new source.
    """
    return read_source_table(spark, data_dir, "trips")


def previous_day_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows extracted by a daily run.

    Selects trips that start on the UTC day before `RUN_DATE`. The date predicate is pushed down to
    avoid scanning the full source history.
    """
    return filter_for_run_date(read_raw_table(spark, data_dir), RUN_DATE)


def lenient_id_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row's three string ids alongside their cast integer values.

    Shows how a load handles dirty ids. Padding and fractional parts are dropped; malformed strings
    and values that overflow 32 bits become null. The cast never drops a row or raises an error.
    """
    raw_ids = {f"raw_{name}": col(name) for name in TEXT_ID_COLUMNS}
    return cast_ids(read_raw_table(spark, data_dir).withColumns(raw_ids)).select(
        *raw_ids, *TEXT_ID_COLUMNS
    )


def partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitions that a full load would write, with their sizes.

    Rows that cannot be assigned to a partition have null keys. Run this before an initial load to
    check the partition count and hourly skew.
    """
    keyed_trips = with_partition_keys(cast_ids(read_raw_table(spark, data_dir)))
    return compute_control_totals(keyed_trips, PARTITION_DATE, PARTITION_HOUR)


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the day before the run date into an empty dataset.

    This is the nightly job. It casts string ids, partitions rows by UTC start date and hour, and
    keeps duplicates. Returns the stored rows.
    """
    loader = create_trip_loader(spark, data_dir, new_scratch_path(spark, "trips"))
    loader.load_day(RUN_DATE)
    return loader.dataset.read()


def daily_load_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two consecutive daily loads, registering the table after each.

    The catalog does not discover new partitions automatically, so a day is visible to reports only
    after the table is re-registered. Returns the table as read from the catalog.
    """
    loader = create_trip_loader(
        spark, data_dir, new_scratch_path(spark, "trips"), publish=True
    )
    for run_date in DayRange.of("2024-04-29", RUN_DATE):
        loader.load_day(run_date)
    return spark.table(loader.table)


def day_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a stored day from the current source, twice to demonstrate idempotency.

    A reload picks up late-arriving rows and deletions. The whole day is overwritten, which removes
    hours no longer in the source; other days' files are untouched. Returns all stored rows.
    """
    loader = create_trip_loader(spark, data_dir, load_dataset(spark, data_dir).root)
    loader.load_day(RUN_DATE)
    loader.load_day(RUN_DATE)
    return loader.dataset.read()


def range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a range of run dates and publish the result.

    A single job covers all `BACKFILL_RUNS`, for use after an outage or an upstream fix. Days and
    hours that are no longer in the source end up empty. Returns the table.
    """
    loader = create_trip_loader(
        spark, data_dir, load_dataset(spark, data_dir).root, publish=True
    )
    loader.backfill(BACKFILL_RUNS.first, BACKFILL_RUNS.last)
    return spark.table(loader.table)


def wide_id_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill with 64-bit ids and read old and new files through one table.

    A default load casts ids that overflow 32 bits to null. Only the affected days need to be
    reloaded, since files with 32-bit and 64-bit ids can coexist.
    """
    root = load_dataset(spark, data_dir).root
    loader = create_trip_loader(spark, data_dir, root, publish=True, id_bits=64)
    loader.backfill(BACKFILL_RUNS.first, BACKFILL_RUNS.last)
    return spark.table(loader.table)


def catch_up_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all missing days in the history and return control totals per partition.

    Use this to bootstrap a dataset or catch up after a pause. Missing days are determined from the
    dataset itself; any day that already has rows is skipped, even if it is stale.
    """
    loader = create_trip_loader(
        spark, data_dir, load_dataset(spark, data_dir).root, publish=True
    )
    loader.catch_up(HISTORY_RUNS.first, HISTORY_RUNS.last)
    return compute_control_totals(loader.dataset.read(), PARTITION_DATE, PARTITION_HOUR)


def failed_run_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry incomplete loads from the run log and return control totals per partition.

    Only the latest attempt for each run date is considered. If it failed, hung or never started,
    the day's data is unreliable and is overwritten, even if an earlier attempt succeeded.
    """
    loader = create_trip_loader(spark, data_dir, load_dataset(spark, data_dir).root)
    loader.retry_failed(read_source_table(spark, data_dir, "load_runs"))
    return compute_control_totals(loader.dataset.read(), PARTITION_DATE, PARTITION_HOUR)


def concurrent_day_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five daily loads concurrently against the same dataset and table.

    This happens when a scheduler works through a backlog. Each run stages its own files and table
    registration is serialized, so the result matches sequential execution.
    """
    loader = create_trip_loader(
        spark, data_dir, load_dataset(spark, data_dir).root, publish=True
    )
    loader.load_concurrently(DayRange.of("2024-04-29", "2024-05-03"))
    return spark.table(loader.table)


def external_table_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register an external table over existing files, twice to demonstrate idempotency.

    This lets analysts query the data by name. The table declares 64-bit ids, derives date and hour
    from the partition paths and does not manage the files. Returns all its rows.
    """
    dataset = load_dataset(spark, data_dir)
    table_name = f"trips_{uuid.uuid4().hex}"
    register_table(dataset, table_name)
    register_table(dataset, table_name)
    return spark.table(table_name)


def partition_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the morning rush hours of two days using partition pruning.

    The date and hour partitioning is designed for this access pattern. The dataset is read by path,
    so no catalog is needed.
    """
    trips = load_dataset(spark, data_dir).read(DayRange.of("2024-04-29", "2024-04-30"))
    return trips.filter(col(PARTITION_HOUR).between(7, 10))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days of the dataset are current, stale or not loaded.

    Matching row counts can hide corrections, so full rows are compared, including duplicates.
    Returns the missing and extra row counts for each day without modifying the dataset.
    """
    return reconcile(
        read_published_trips(spark, data_dir), load_dataset(spark, data_dir).read()
    )


def stale_day_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the stored days that no longer match the source.

    Rows can arrive days late, so a fixed lookback window both misses rows and rewrites unchanged
    files. Returns each stored day with a ``reloaded`` flag and its control totals.
    """
    return refresh_stale_days(
        create_trip_loader(spark, data_dir, load_dataset(spark, data_dir).root)
    )


def trip_change_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge change records into the stored trips.

    The latest change for a trip replaces or deletes all its stored rows, across all dates. Only
    days with added or removed rows are rewritten. Returns all stored rows.
    """
    dataset = load_dataset(spark, data_dir, "trips", hourly=False)
    merge_changes(dataset, read_raw_table(spark, data_dir, "trip_changes"))
    return dataset.read()


def late_trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new trips from the feed and return control totals and added row counts per day.

    Late-arriving trips are added to their date partitions without a reload. The first delivery of
    each id is inserted unless the id already exists, so the merge is idempotent.
    """
    dataset = load_dataset(spark, data_dir, "trips", hourly=False)
    added_counts = merge_late_trips(
        dataset, read_raw_table(spark, data_dir, "trip_feed")
    )
    totals = compute_control_totals(dataset.read(), PARTITION_DATE)
    return totals.join(added_counts, PARTITION_DATE, "left").fillna(0, ["added_rows"])


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows, quarantine invalid ones and return row counts by start date and verdict.

    Invalid rows are excluded from reports but not discarded. Each keeps its raw values and records
    the first check it failed: start time, trip id, stations or duration.
    """
    source = read_source_table(spark, data_dir, "trips")
    dataset = TripDataset(spark, new_scratch_path(spark, "trips"), hourly=False)
    return load_validated(
        source, dataset, new_scratch_path(spark, "quarantine"), HISTORY.first
    )


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List scheduled runs that never started, did not finish or were not published.

    Retries only cover runs in the log. This also finds runs that the scheduler never triggered,
    and reports the number of source rows affected by each.
    """
    run_log = read_source_table(spark, data_dir, "load_runs")
    return audit_runs(read_raw_table(spark, data_dir), run_log, HISTORY_RUNS)


def pending_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how pending changes would affect each day's trip count and mean duration.

    This is a dry run of the merge, for review before published metrics change.
    """
    changes = read_raw_table(spark, data_dir, "trip_changes")
    return preview_change_impact(read_published_trips(spark, data_dir), changes)


def evolving_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill with schema evolution and custom partition column names.

    The feed has additional columns. They are stored automatically, so no reload is needed when
    they are requested later; they read as null for older days. The backfill runs twice to
    demonstrate idempotency. Returns all stored rows.
    """
    root = new_scratch_path(spark, "trips")
    table_name = f"trips_{uuid.uuid4().hex}"
    layout = {"partition_names": ("ride_date", "ride_hour"), "all_columns": True}
    TripLoader(
        read_source_table(spark, data_dir, "trips_prior"), root, **layout
    ).load_all()
    loader = TripLoader(
        read_source_table(spark, data_dir, "trip_feed"), root, table_name, **layout
    )
    for _ in range(2):
        loader.backfill("2024-05-04", "2024-05-13")
    dataset = TripDataset.existing(spark, root)
    renames = dict(zip((PARTITION_DATE, PARTITION_HOUR), layout["partition_names"]))
    return (
        dataset.read()
        .withColumns({new: col(old) for old, new in renames.items()})
        .drop(*renames)
    )


def history_archival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the days before April to a monthly archive in two runs and return the full history.

    Old data is rarely queried by hour, and its many small files slow down file listing. A single
    catalog name covers both live and archived data; ``stored_in`` gives each row's location.
    """
    archive = TripArchive(
        load_dataset(spark, data_dir, "trips"), new_scratch_path(spark, "archive")
    )
    for cutoff in ("2024-02-15", "2024-04-01"):
        archive.take_days_before(cutoff)
    name = f"all_trips_{uuid.uuid4().hex}"
    archive.register(name)
    return spark.table(name)


def backfill_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a backfill after a later daily load and return control totals before and after.

    A backfill from a faulty source overwrites rows that can no longer be re-extracted. The rollback
    restores them and preserves data loaded for other days in the meantime.
    """
    loader = create_trip_loader(
        spark, data_dir, load_dataset(spark, data_dir).root, publish=True
    )

    def compute_stage_totals(stage: str) -> DataFrame:
        totals = compute_control_totals(
            spark.table(loader.table), PARTITION_DATE, PARTITION_HOUR
        )
        return totals.select(lit(stage).alias("stage"), "*")

    backfill_with_backup(loader, "2024-05-02", "2024-05-05", "early-may")
    loader.load_day(RUN_DATE)
    totals_before_rollback = materialize(compute_stage_totals("loaded"))
    rollback_backfill(
        TripDataset.existing(spark, loader.dataset.root), "early-may", loader.table
    )
    return totals_before_rollback.union(compute_stage_totals("undone"))
