"""Spark session creation and helpers for running independent jobs concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps
from threading import Lock
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect results; every job also runs on an externally created session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every Column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share most of their generated code, so a larger cache avoids recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keeps oversized blocks visible to adaptive skew handling beyond 2,000 shuffle partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

# Number of active ``use_default_setting`` contexts relying on each (session, setting) default.
_setting_ref_counts = Counter()
_setting_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it.

    When called without arguments, return the active session unchanged if there is one.
    """
    if not (master or settings) and (active_session := SparkSession.getActiveSession()):
        return active_session
    builder = SparkSession.builder.appName("duebook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def use_default_setting(
    spark: SparkSession, name: str, value: object
) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    setting_key = (spark._jsparkSession.sessionUUID(), name)
    with _setting_ref_counts_lock:
        is_managed = (
            setting_key in _setting_ref_counts or spark.conf.get(name, None) is None
        )
        if is_managed and setting_key not in _setting_ref_counts:
            spark.conf.set(name, value)
        if is_managed:
            _setting_ref_counts[setting_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _setting_ref_counts_lock:
                _setting_ref_counts[setting_key] -= 1
                if not _setting_ref_counts[setting_key]:
                    del _setting_ref_counts[setting_key]
                    spark.conf.unset(name)


def cache_per_context(build: Callable[[], Result]) -> Callable[[], Result]:
    """Cache a function's Columns for the lifetime of the SparkContext that owns their JVM objects.

    Building a Column takes several calls into the JVM, which adds up in every streaming batch.
    """
    cached_build = lru_cache(maxsize=1)(lambda _: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def run_in_parallel(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order.

    All jobs finish before the first failure, if any, is raised.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
