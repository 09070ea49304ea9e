"""Crash-recovery backups for jobs that rewrite a dataset in place.

Spark overwrites a partition by deleting the old directory and renaming the new one. A load that
fails between those steps can re-read its source, but a merge or compaction cannot. These jobs first
stage the new rows in a hidden directory under the root, so a later run can complete the overwrite.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spokelake.sources import folders

_PREFIX = ".rewrite-"
_KEYS_FILE = "keys.json"
_PENDING_MARKER = "PENDING"
_RESTORED_MARKER = "RESTORED"


class RewriteBackups:
    """Manages the rewrite backups under a dataset's root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._own_folder: str | None = None

    @contextmanager
    def holding(self, df: DataFrame, keys: Sequence[str]) -> Iterator[str]:
        """Back up ``df`` with the partition keys it fully replaces, and yield the data path.

        If the block fails, the backup is retained for recovery.
        """
        backup_dir = f"{self._root}/{_PREFIX}{uuid.uuid4().hex}"
        file_system, backup_path = folders.resolve(self._spark, backup_dir)
        try:
            df.write.options(**folders.WRITE_OPTIONS).parquet(f"{backup_dir}/rows")
        except Exception:
            file_system.delete(backup_path, True)
            raise

        folders.write_text(
            self._spark, f"{backup_dir}/{_KEYS_FILE}", json.dumps(list(keys))
        )
        folders.write_text(self._spark, f"{backup_dir}/{_PENDING_MARKER}", "")
        self._own_folder = backup_dir
        try:
            yield f"{backup_dir}/rows"
        finally:
            self._own_folder = None
        # Delete the marker first so that a partially deleted backup is never restored.
        file_system.delete(backup_path.suffix(f"/{_PENDING_MARKER}"), False)
        file_system.delete(backup_path, True)

    def unfinished(self) -> list[str]:
        """List the backup directories of other in-progress or interrupted rewrites."""
        names = folders.list_names(self._spark, self._root)
        backup_dirs = {
            f"{self._root}/{name}" for name in names if name.startswith(_PREFIX)
        }
        return [
            backup_dir
            for backup_dir in sorted(backup_dirs - {self._own_folder})
            if folders.exists(self._spark, f"{backup_dir}/{_PENDING_MARKER}")
            and not folders.exists(self._spark, f"{backup_dir}/{_RESTORED_MARKER}")
        ]

    @contextmanager
    def restoring(self, backup_dir: str) -> Iterator[tuple[str, list[str]]]:
        """Yield the data path and keys of another run's backup, then mark it as restored."""
        yield f"{backup_dir}/rows", json.loads(
            folders.read_text(self._spark, f"{backup_dir}/{_KEYS_FILE}")
        )
        folders.write_text(self._spark, f"{backup_dir}/{_RESTORED_MARKER}", "")
