"""Backfills with rollback support.

Rows to be overwritten are first backed up to ``<root>/_undo/<name>``, which is hidden from the
table and from dataset readers. The backup remains until your retention policy removes it.
"""

import json
import re
import uuid
from datetime import date

from spokelake.days import DayRange
from spokelake.plans.loads import TripLoader
from spokelake.sources import folders
from spokelake.sources.catalog import register_table
from spokelake.sources.dataset import TripDataset

_MANIFEST_FILE = "backfill.json"
_ROLLBACK_MARKER = "UNDONE"


def backfill_with_backup(
    loader: TripLoader, first_run: str | date, last_run: str | date, name: str
) -> list[date]:
    """Create a named backup of the days covered by a range of run dates, then backfill them.

    Rerunning with the same name, for example after a failure, preserves the original backup.
    """
    dataset = loader.dataset
    spark = loader.dataset.spark
    backup_dir = _folder(dataset, name)
    days = DayRange.of(first_run, last_run).shifted(loader.day_offset)
    date_bounds = [str(days.first), str(days.last)]
    if not folders.exists(spark, f"{backup_dir}/{_MANIFEST_FILE}"):
        dataset.require_writable()
        rows_dir = f"rows-{uuid.uuid4().hex}"
        journal_state = dataset.journal.read()
        dataset.read(days).write.options(**folders.WRITE_OPTIONS).parquet(
            f"{backup_dir}/{rows_dir}"
        )
        manifest = {
            "days": date_bounds,
            "rows": rows_dir,
            "id_bits": [journal_state.bits_of(day) for day in days],
        }
        folders.write_text_atomically(
            spark, f"{backup_dir}/{_MANIFEST_FILE}", json.dumps(manifest)
        )
    elif _read_manifest(dataset, name)["days"] != date_bounds or folders.exists(
        spark, f"{backup_dir}/{_ROLLBACK_MARKER}"
    ):
        raise ValueError(
            f"the name {name} belongs to another backfill of {dataset.root}"
        )
    return loader.replace_days(days)


def rollback_backfill(
    dataset: TripDataset, name: str, table: str | None = None
) -> list[date]:
    """Restore the rows and id widths from before the named backfill, and register ``table``.

    Does not read the source or modify other days' files. Any later writes to the backfilled days
    are also overwritten. The rollback is idempotent. Returns the restored days.
    """
    spark = dataset.spark
    backup_dir = _folder(dataset, name)
    manifest = _read_manifest(dataset, name)
    is_rolled_back = folders.exists(spark, f"{backup_dir}/{_ROLLBACK_MARKER}")
    days = [] if is_rolled_back else list(DayRange.of(*manifest["days"]))
    if days:
        bigint_days = {
            day for day, bits in zip(days, manifest["id_bits"]) if bits == 64
        }
        backup = spark.read.schema(dataset.schema).parquet(
            f"{backup_dir}/{manifest['rows']}"
        )
        dataset.journal.record_width(64, bigint_days)
        dataset.replace(backup, days)
        dataset.journal.record_width(32, set(days) - bigint_days)
        folders.write_text(spark, f"{backup_dir}/{_ROLLBACK_MARKER}", "")
    if table is not None:
        register_table(dataset, table)
    return days


def _folder(dataset: TripDataset, name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(
            f"a backfill is named with letters, digits and _.-, not {name!r}"
        )
    return f"{dataset.root}/_undo/{name}"


def _read_manifest(dataset: TripDataset, name: str) -> dict:
    manifest_path = f"{_folder(dataset, name)}/{_MANIFEST_FILE}"
    if not folders.exists(dataset.spark, manifest_path):
        raise FileNotFoundError(f"{dataset.root} has no backfill named {name}")
    return json.loads(folders.read_text(dataset.spark, manifest_path))
