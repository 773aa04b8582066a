"""Spark session setup, temporary configuration overrides and concurrent execution of independent actions."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# These settings only affect performance and stability, not results.
SETTINGS = {
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid sorting order lines by using a shuffled hash join when runtime statistics show every orders partition fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Allow tables of only a few megabytes to be read in parallel.
    "spark.sql.files.openCostInBytes": "1m",
}
# Performance and stability settings that can only be set at Spark startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A job with many reports compiles several hundred stages, many of which can reuse cached code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Generated code compiles faster without a per-session class loader, and no job here adds its own JARs.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
}

# Reference count and original value of each temporary setting, keyed by session and config key.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}
_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying ``SETTINGS`` to unset keys. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("cartloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Return a context manager that temporarily applies any of ``settings`` not already set on the session.

    Contexts of concurrent actions may overlap. A setting then keeps its first value until the last context exits.
    """
    return _override_settings(spark, settings, stays=lambda current, requested: True)


def temporary_limits(
    spark: SparkSession, size_limits: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Apply byte-size settings like :func:`temporary_defaults`, also capping larger values until the context exits."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return _override_settings(
        spark,
        size_limits,
        stays=lambda current, limit: "-" in current
        or parse_bytes(current) <= parse_bytes(limit),
    )


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str], stays: Callable[[str, str], bool]
) -> Iterator[None]:
    with _settings_lock:
        current_values = {key: spark.conf.get(key, None) for key in settings}
        preserved_keys = {
            key
            for key, value in current_values.items()
            if value is not None and stays(value, settings[key])
        }
        override_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or key not in preserved_keys
        ]
        for key in override_keys:
            if not _setting_ref_counts[spark, key]:
                spark.conf.set(key, settings[key])
                _original_settings[spark, key] = current_values[key]
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in override_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    if (original_value := _original_settings.pop((spark, key))) is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, original_value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so that small jobs can use cores left idle by large ones.

    The actions inherit the caller's scratch scope, job group and tags. Cancelling the group or a tag cancels them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = {
            item: pool.submit(copy_context().run, inherit_properties(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
