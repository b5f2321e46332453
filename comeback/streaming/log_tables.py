"""Tables that are incrementally updated from a stream of cleaned events."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from comeback.schemas import MERCHANT, PAIR_KEY, USER_KEY
from comeback.sources.stored_table import StoredTable
from comeback.streaming import counters
from comeback.streaming.inbox import once_per_batch
from comeback.streaming.recent_activity import RecentActivity


class LogTable(Protocol):
    """A streaming output table with exactly-once writes that can be read at any time."""

    def sink(self, events: DataFrame) -> DataStreamWriter:
        """Return the writer for a stream of cleaned events."""

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""


class EventTable:
    """An append-only table of events."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = f"{path}/events"

    def sink(self, events: DataFrame) -> DataStreamWriter:
        """Return a writer for Spark's file sink, whose metadata log hides uncommitted files."""
        return events.writeStream.format("parquet").option("path", self._path)

    def read(self) -> DataFrame:
        """Read all committed events."""
        return self._spark.read.parquet(self._path)


class CounterTable:
    """The result of a streaming aggregation, with one row per key."""

    def __init__(
        self,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        spark: SparkSession,
        path: str,
    ):
        self._summary = aggregate_fn
        self._table = StoredTable(spark, f"{path}/counters", keys)

    def sink(self, events: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts only the rows changed by each micro-batch."""
        return once_per_batch(self._summary(events), self._table, self._table.upsert)

    def read(self) -> DataFrame:
        """Read the current counters."""
        return self._table.read()


LOG_TABLES: dict[str, Callable[[SparkSession, str], LogTable]] = {
    "events": EventTable,
    "users": partial(CounterTable, counters.user_counters, USER_KEY),
    "pairs": partial(CounterTable, counters.pair_counters, PAIR_KEY),
    "merchants": partial(CounterTable, counters.merchant_conversion, MERCHANT),
    "recent": RecentActivity,
}
