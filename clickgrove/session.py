"""Helpers for creating a Spark session, shipping this package to executors and running actions concurrently."""

from __future__ import annotations

import operator
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
CONCURRENT_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("clickgrove").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> Iterator[None]:
    """Override session settings within a ``with`` block. A value of None unsets the key."""

    def apply_settings(values: Mapping[str, str | None]) -> None:
        for key, value in values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    original_settings = {key: spark.conf.get(key, None) for key in settings}
    apply_settings(settings)
    try:
        yield
    finally:
        apply_settings(original_settings)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, overlapping Spark jobs to reduce executor idle time."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, operator.call, actions)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per Spark context, so it need not be installed on them.

    The archive is written to the SparkFiles root directory, from which Spark also serves executors added later.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        zip_path = (
            Path(SparkFiles.getRootDirectory())
            / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        with zipfile.ZipFile(zip_path, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        sc.addPyFile(str(zip_path))
        _shipped_contexts.add(sc)
