"""Temporary Spark settings that limit executor disk and memory use across many materialized steps."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from comeback.session import get_byte_setting

CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_BATCH_BYTES = 2 * 2**20


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each query's shuffle files when it ends instead of waiting for garbage collection.

    Once a step is materialized, its shuffle files are not needed, even if an executor is lost. The
    setting applies to the whole session until the context exits.
    """
    return _temporary_conf(spark, CLEANUP_SETTING, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python to a few megabytes, regardless of row size.

    Each batch has several off-heap copies in the JVM and the Python worker, and both retain that
    memory for later tasks. The setting applies to the whole session until the context exits.
    """
    max_bytes = min(get_byte_setting(spark, BATCH_BYTES_SETTING), _BATCH_BYTES)
    return _temporary_conf(spark, BATCH_BYTES_SETTING, str(max_bytes))
