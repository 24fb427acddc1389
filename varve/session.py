"""Spark session setup, configuration and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Every batch reuses the same few hundred generated classes; Spark caches only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ITEMS = 12


def start_session(
    master: str | None = None, settings: Mapping | None = None
) -> SparkSession:
    """Get or create a Spark session configured for the lake."""
    builder = SparkSession.builder.appName("varve").config(map=_STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    return configure(builder.config(map=dict(settings or {})).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the lake depends on to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in _get_default_settings(spark).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def _get_default_settings(spark: SparkSession) -> dict:
    """Return default settings tuned for the lake's jobs. User settings take precedence."""
    return {
        # The default of one task per directory costs far more than listing a daily batch does.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(
            8, spark.sparkContext.defaultParallelism
        ),
        # Let AQE size the partitions of cached plans as it does for any other plan.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Submit Spark jobs concurrently for a few independent items, such as one per table.

    This lets small tables use the cores that large ones leave idle. All items finish before the
    first failure is raised, so no write is still in progress when a caller retries.
    """
    items = list(items)
    if len(items) <= 1:
        return {item: func(item) for item in items}
    with ThreadPoolExecutor(MAX_CONCURRENT_ITEMS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return {item: future.result() for item, future in zip(items, futures)}
