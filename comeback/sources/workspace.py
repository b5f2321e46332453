"""Manage intermediate tables on the cluster's shared storage.

Materializing a table truncates its lineage, makes it resilient to executor loss, and gives the
optimizer accurate size statistics.
"""

import json
import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from comeback.sources import files

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def resolve_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which also becomes the checkpoint folder.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="comeback-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a folder name that is unique across runs and attempts."""
    return f"{prefix}-{uuid.uuid4().hex}"


def _generate_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder without creating it."""
    return f"{resolve_shared_folder(spark)}/comeback/{generate_unique_name(prefix)}"


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, prefix: str
) -> str:
    """Return ``output_folder`` if provided; otherwise generate and log a new output path."""
    if output_folder:
        return output_folder
    folder = _generate_folder_path(spark, prefix)
    logger.info("Writing to %s", folder)
    return folder


def write_table(df: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fail if ``path`` already exists.

    The partition columns ``by`` allow partition pruning and come last in the returned schema.
    """
    df.write.parquet(path, partitionBy=list(by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(
    spark: SparkSession, folder: str, report: Mapping[str, object]
) -> None:
    """Write a job's report to ``report.json`` in its output folder."""
    files.write_text(spark, f"{folder}/report.json", json.dumps(report, indent=2))


class Scratch:
    """Track the intermediate tables of one scope. Only folders it wrote are ever deleted."""

    def __init__(self, outer: "Scratch | None") -> None:
        self._outer = outer
        self._own_folders: list[tuple[SparkSession, str]] = []

    def store(self, df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` in a new folder owned by this scope."""
        scratch_folder = _generate_folder_path(df.sparkSession, f"scratch-{name}")
        materialized_df = write_table(df, scratch_folder, by)
        file_system, hadoop_path = files.resolve_hadoop_path(
            df.sparkSession, scratch_folder
        )
        file_system.deleteOnExit(hadoop_path)
        self._own_folders.append((df.sparkSession, scratch_folder))
        return materialized_df

    def result(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` in the enclosing scope so that it outlives this one."""
        return self._outer.store(df, name)

    def release(self) -> None:
        """Delete the tables owned by this scope."""
        while self._own_folders:
            file_system, hadoop_path = files.resolve_hadoop_path(
                *self._own_folders.pop()
            )
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


# The root scope is never released; its tables are deleted when the application exits.
_current_scratch = ContextVar("scratch", default=Scratch(outer=None))


@contextmanager
def scratch_scope() -> Iterator[Scratch]:
    """Open a scope whose materialized tables are deleted when the block exits."""
    scratch = Scratch(outer=_current_scratch.get())
    token = _current_scratch.set(scratch)
    try:
        yield scratch
    finally:
        _current_scratch.reset(token)
        scratch.release()


def materialize(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as a table that is deleted on scratch scope or application exit."""
    return _current_scratch.get().store(df, name, by)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, preserving its partitioning and ordering."""
    resolve_shared_folder(df.sparkSession)
    return df.checkpoint()
