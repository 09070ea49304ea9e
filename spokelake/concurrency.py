"""Utilities for running concurrent Spark jobs in a single session."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> list[Result]:
    """Run ``job`` for each item in a thread pool. All jobs finish before any error is raised."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        # Wrap each job separately so it gets its own copy of the local properties. Spark stores the
        # query execution id there, so jobs sharing a copy would clear each other's id.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


class SharedExclusiveLock:
    """Readers-writer lock that allows multiple shared holders or one exclusive holder."""

    def __init__(self) -> None:
        self._state = threading.Condition()
        self._sharers = 0

    @contextmanager
    def shared(self) -> Iterator[None]:
        """Acquire the lock in shared mode."""
        with self._state:
            self._sharers += 1
        try:
            yield
        finally:
            with self._state:
                self._sharers -= 1
                self._state.notify_all()

    @contextmanager
    def exclusive(self) -> Iterator[None]:
        """Acquire the lock in exclusive mode."""
        with self._state:
            self._state.wait_for(lambda: self._sharers == 0)
            yield
