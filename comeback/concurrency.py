"""Helpers for submitting independent Spark jobs concurrently.

Fitting a boosted model runs many short jobs in sequence, leaving the cluster mostly idle in
between.
"""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Condition
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

CONCURRENCY_CONF_KEY = "spark.comeback.concurrency"
DEFAULT_CONCURRENCY = 8

# Each running fit caches its own binned copy of the training rows; lower this if memory is limited.
FIT_CACHE_CONF_KEY = "spark.comeback.fitCacheBytesPerCore"
DEFAULT_FIT_CACHE_BYTES = 512 * 2**20

_running_fits: list[int] = []
_fit_finished = Condition()


def _get_max_concurrency(spark: SparkSession) -> int:
    return int(spark.conf.get(CONCURRENCY_CONF_KEY, str(DEFAULT_CONCURRENCY)))


@contextmanager
def fit_slot(spark: SparkSession, cached_bytes: int) -> Iterator[None]:
    """Reserve a concurrency slot and cache capacity for the duration of a model fit.

    The limits are shared by all threads, including those in nested pools. A fit reads its cache at
    every level of every tree, so a new fit blocks rather than evict other caches to disk. A fit
    that exceeds the entire cache budget runs alone.
    """
    bytes_per_core = int(
        spark.conf.get(FIT_CACHE_CONF_KEY, str(DEFAULT_FIT_CACHE_BYTES))
    )
    limit = _get_max_concurrency(spark)
    headroom = bytes_per_core * spark.sparkContext.defaultParallelism - cached_bytes

    def can_start() -> bool:
        return not _running_fits or (
            len(_running_fits) < limit and sum(_running_fits) <= headroom
        )

    with _fit_finished:
        _fit_finished.wait_for(can_start)
        _running_fits.append(cached_bytes)
    try:
        yield
    finally:
        with _fit_finished:
            _running_fits.remove(cached_bytes)
            _fit_finished.notify_all()


def map_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Map ``func`` over items in threads that inherit the caller's job tags and scratch context."""
    pool = ThreadPoolExecutor(_get_max_concurrency(spark))
    try:
        # Wrapping per item gives each thread its own copy of Spark's thread-local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run the callables concurrently and return their results in input order."""
    return map_concurrently(spark, lambda func: func(), funcs)
