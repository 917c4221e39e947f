"""SparkSession setup with the library's default configuration, and session helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

STATE_DEFAULTS = {
    # Streaming state keeps one entry per key indefinitely, which would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the row count for progress reports would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and codegen for wide tables easily hits the limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    **STATE_DEFAULTS,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full job generates more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression dominates planning on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tablewright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. SQL settings from the cluster or ``settings`` take precedence."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_DEFAULTS, **(settings or {})}).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for SQL settings that are not already set on the session."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in missing_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently so that small jobs don't leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}
