"""SparkSession setup for the CLI and local development.

Jobs accept any session and never stop it. Their results do not depend on the session time zone
or ANSI mode.
"""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Split skewed join partitions even if that adds a shuffle downstream.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # With ANSI mode off, string ids can be parsed with a plain cast, which halves scan time.
    "spark.sql.ansi.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    **SKEW_JOIN_SETTINGS,
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SINGLE_MACHINE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
}

_fallback_lock = threading.Lock()
_fallback_holders: list[tuple[SparkSession, str]] = []


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("spokelake").config(map=_SETTINGS)
    if master:
        builder = builder.master(master).config(map=get_machine_settings(master))
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_machine_settings(master: str) -> dict[str, str]:
    """Return single-machine settings for a local master URL, or an empty dict otherwise."""
    return dict(_SINGLE_MACHINE_SETTINGS) if is_single_machine(master) else {}


def is_single_machine(master: str) -> bool:
    """Return whether a master URL runs all tasks on this machine."""
    return master == "local" or master.startswith(("local[", "local-cluster["))


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session.

    Settings are reference-counted across threads and unset when the last overlapping context exits.
    """
    with _fallback_lock:
        acquired_keys = [
            key
            for key in settings
            if (spark, key) in _fallback_holders or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            spark.conf.set(key, settings[key])
            _fallback_holders.append((spark, key))
    try:
        yield
    finally:
        with _fallback_lock:
            for key in acquired_keys:
                _fallback_holders.remove((spark, key))
                if (spark, key) not in _fallback_holders:
                    spark.conf.unset(key)
