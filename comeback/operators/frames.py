"""General-purpose DataFrame helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comeback.functions.sql import array, alias_expressions, quoted, text


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order."""
    return df.selectExpr(*map(quoted, columns))


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns in place and append new ones, in a single projection."""
    return df.selectExpr(
        *alias_expressions(
            {name: quoted(name) for name in df.columns} | dict(expressions)
        )
    )


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def aggregate(
    df: DataFrame, keys: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return df.groupBy(*map(quoted, keys)).agg(
        *map(expr, alias_expressions(expressions))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(sources: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Union the DataFrames, tagging each row with its source name in a leading ``column``."""
    return union_all(
        df.selectExpr(f"{text(name)} AS {column}", "*") for name, df in sources.items()
    )


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``feature_no`` and a double ``value``, retaining the ``keep`` columns.

    ``feature_no`` is the index into ``columns``, which is much faster to group by than a name.
    """
    values_expr = array(f"CAST({quoted(name)} AS DOUBLE)" for name in columns)
    explode_expr = (
        f"posexplode(CAST({values_expr} AS ARRAY<DOUBLE>)) AS (feature_no, value)"
    )
    return df.selectExpr(*map(quoted, keep), explode_expr)


def restore_feature_names(statistics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``feature_no`` with the ``feature`` name. Missing features get a row of nulls."""
    names_expr = f"CAST({array(map(text, columns))} AS ARRAY<STRING>)"
    name_lookup = statistics.sparkSession.sql(
        f"SELECT posexplode({names_expr}) AS (feature_no, feature)"
    )
    return name_lookup.join(statistics, "feature_no", "left").drop("feature_no")


def aggregate_per_feature(
    df: DataFrame, columns: Sequence[str], statistics: Mapping[str, str]
) -> DataFrame:
    """Return one row of aggregates over ``value`` per column. They are null if ``df`` is empty."""
    return restore_feature_names(
        aggregate(melt(df, columns), ["feature_no"], statistics), columns
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a small DataFrame of fitted values via Arrow, so no Python workers are needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def window_clause(keys: Sequence[str], order_by: str = "") -> str:
    """Build an ``OVER`` clause for the whole partition, or a cumulative frame with ``order_by``."""
    partition = f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""
    frame = (
        f"ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        if order_by
        else ""
    )
    return f"OVER ({partition} {frame})"


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], min_partitions: int
) -> DataFrame:
    """Repartition by ``keys`` for work that needs at least ``min_partitions`` to fit in memory.

    Adaptive query execution sizes partitions by compressed bytes, a poor estimate of the memory a
    hash table or vector sort needs. It only picks the count when one partition per core is enough.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if min_partitions <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return df.repartition(*keys)
    # With fewer partitions than configured, a downstream join would add another shuffle.
    return df.repartition(max(min_partitions, shuffle_partitions), *keys)


def slice_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` into similarly sized slices, identified by ``slice_no``.

    A running total within each slice, plus the totals of preceding slices, replaces a window that
    would move a whole group into one task. Range boundaries are sampled, so they are stable only
    within one action: never compare slice numbers across evaluations.
    """
    return df.repartitionByRange(*order_by).selectExpr(
        "*", "spark_partition_id() AS slice_no"
    )
