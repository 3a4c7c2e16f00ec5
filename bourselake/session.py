"""SparkSession setup and helpers for running multiple actions on one session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings do not affect results; the jobs run on any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Prevents concurrent threads from restoring each other's value of the setting.
_WRITERS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default settings. Omit `master` to use the one from spark-submit."""
    builder = SparkSession.builder.appName("bourselake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost cache blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def open_writers(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily enable concurrent writers, so a task writing fewer than `count` partitions avoids a sort."""
    with _WRITERS_LOCK:
        previous_limit = spark.conf.get(_MAX_WRITERS_KEY)
        spark.conf.set(_MAX_WRITERS_KEY, max(count, int(previous_limit)))
        try:
            yield
        finally:
            spark.conf.set(_MAX_WRITERS_KEY, previous_limit)
