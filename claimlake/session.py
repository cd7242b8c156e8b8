"""Spark session setup for the CLI, library configuration and concurrent execution of Spark actions."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.claimlake.maxGroupRows"
MAX_INLINE_ROWS = "spark.claimlake.maxPinnedRows"

# Mistyped values create many tiny lake partitions alongside a few large ones. With Spark's default file open cost,
# the small files would occupy most scan tasks, leaving only a few tasks for the large ones.
BALANCED_SCAN_CONF = {"spark.sql.files.openCostInBytes": "512k"}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Allow one sketch per provider or month in each task before Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Capturing the Python call site of every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference counts of the settings applied by active `default_settings` contexts, keyed by session and setting.
_SETTING_REF_COUNTS = Counter()
_SETTING_LOCK = threading.Lock()


def session_builder(app_name: str = "claimlake") -> SparkSession.Builder:
    """Return a builder with the library's defaults; master, memory and parallelism are left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=_SESSION_DEFAULTS)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    They are visible to other threads using the session, so they must not affect query results. Each setting is
    reference-counted and unset when the last context that requested it exits.
    """
    with _SETTING_LOCK:
        acquired_keys = [
            key
            for key in settings
            if _SETTING_REF_COUNTS[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            _SETTING_REF_COUNTS[id(spark), key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _SETTING_LOCK:
            for key in acquired_keys:
                _SETTING_REF_COUNTS[id(spark), key] -= 1
                if not _SETTING_REF_COUNTS[id(spark), key]:
                    del _SETTING_REF_COUNTS[id(spark), key]
                    spark.conf.unset(key)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key for a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "200000"))


def max_inline_rows(spark: SparkSession) -> int:
    """Return the row limit for inlining a summary in the query plan; larger ones are written to the shared directory."""
    return int(spark.conf.get(MAX_INLINE_ROWS, "20000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns results in input order. Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
