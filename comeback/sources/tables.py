"""Read the input tables from Parquet or from CSV with a header row."""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from comeback.concurrency import map_concurrently
from comeback.functions.sql import alias_expressions, quoted
from comeback.schemas import COLUMN_ALIASES, OPTIONAL_COLUMNS, TABLE_SCHEMAS
from comeback.session import get_byte_setting

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

# An event takes about 10 bytes in Parquet, but about 10x that in the sort buffer or hash table of
# the task that reads it.
LOG_SPLIT_SETTING = "spark.comeback.logSplitBytes"
DEFAULT_LOG_SPLIT_BYTES = 16 * 2**20

_LOG_TABLES = ("user_log", "late_log")


@dataclass(frozen=True)
class RawInputs:
    """The four raw input tables of a pipeline run."""

    user_log: DataFrame
    user_info: DataFrame
    train_pairs: DataFrame
    test_pairs: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return {name: getattr(self, name) for name in INPUT_TABLES}


INPUT_TABLES = tuple(field.name for field in fields(RawInputs))


def resolve_source_columns(
    available_columns: Mapping[str, str], table: str
) -> dict[str, str]:
    """Map each schema column to its source expression. Raise if a required column is missing."""
    source_exprs = {}
    for name in TABLE_SCHEMAS[table]:
        if name in available_columns:
            source_exprs[name] = available_columns[name]
        elif COLUMN_ALIASES.get(name) in available_columns:
            source_exprs[name] = available_columns[COLUMN_ALIASES[name]]
        elif (table, name) in OPTIONAL_COLUMNS:
            source_exprs[name] = "NULL"
        else:
            raise ValueError(
                f"{table} lacks the column {name}; it has {sorted(available_columns)}."
            )
    return source_exprs


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the schema columns of ``table`` by name and cast them to their declared types."""
    source_exprs = resolve_source_columns(
        {name: quoted(name) for name in df.columns}, table
    )
    casts = {
        name: f"CAST({source_exprs[name]} AS {dtype})"
        for name, dtype in TABLE_SCHEMAS[table].items()
    }
    return df.selectExpr(*alias_expressions(casts))


def _read_with_bounded_splits(log_df: DataFrame, path: str) -> DataFrame:
    """Re-read ``log_df`` from ``path`` if needed to cap the input split size per task.

    A scan takes its split size at execution time from the session that opened the files.
    A separate session therefore opens them, leaving the caller's configuration unchanged.
    """
    spark = log_df.sparkSession
    max_split_bytes = get_byte_setting(
        spark, LOG_SPLIT_SETTING, DEFAULT_LOG_SPLIT_BYTES
    )
    if get_byte_setting(spark, SPLIT_SETTING) <= max_split_bytes:
        return log_df
    read_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        read_session.conf.set(name, value)
    read_session.conf.set(SPLIT_SETTING, max_split_bytes)
    # A union inherits the session of its left side, so the result stays in the caller's session.
    return log_df.limit(0).union(read_session.read.schema(log_df.schema).parquet(path))


def read_parquet_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or folder and conform it to the schema of ``table``."""
    raw_df = spark.read.parquet(path)
    return conform_to_schema(
        _read_with_bounded_splits(raw_df, path) if table in _LOG_TABLES else raw_df,
        table,
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` from the file or folder ``<data_dir>/<table>.parquet``."""
    return read_parquet_input(spark, f"{data_dir}/{table}.parquet", table)


def read_inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    """Read the four input tables from Parquet."""
    return RawInputs(
        *map_concurrently(spark, partial(read_table, spark, data_dir), INPUT_TABLES)
    )
