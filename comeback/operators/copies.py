"""Skew handling for tables with heavily duplicated rows.

Identical rows hash to the same salt, and they compress so well that adaptive query execution (AQE)
does not detect the skew. Instead, they are counted, processed once, and re-expanded in parallel.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from comeback.functions.sql import quoted
from comeback.operators.frames import aggregate

_DUPLICATES_PER_BLOCK = 100_000

# If no row occurs more often than this, duplicates are re-expanded without repartitioning.
_SMALL_DUPLICATE_COUNT = 16


def number_duplicates(
    df: DataFrame, enrich: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Add ``copy_no``, a zero-based index within each group of identical rows.

    ``enrich`` may add columns to the distinct rows, but must preserve its input columns.
    """
    blocks = enrich(aggregate(df, df.columns, {"copies": "count(*)"})).selectExpr(
        "*",
        f"explode(sequence(0L, copies - 1, {_DUPLICATES_PER_BLOCK}L)) AS first_copy",
    )
    indices_expr = (
        f"sequence(first_copy, least(first_copy + {_DUPLICATES_PER_BLOCK}, copies) - 1)"
    )
    repartitioned = blocks.repartition(*map(quoted, df.columns), "first_copy")
    return repartitioned.selectExpr(
        "* EXCEPT (copies, first_copy)", f"explode({indices_expr}) AS copy_no"
    )


def enrich_distinct_rows(
    df: DataFrame, enrich: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``enrich(df)`` by enriching only the distinct rows, then restoring duplicates.

    ``df`` is read twice. The wide, enriched rows are shuffled only if a row is heavily duplicated.
    """
    row_counts = aggregate(df, df.columns, {"copies": "count(*)"})
    if row_counts.filter(f"copies > {_SMALL_DUPLICATE_COUNT}").count():
        return number_duplicates(df, enrich).drop("copy_no")
    explode_expr = "explode(sequence(1L, copies)) AS copy_no"
    return (
        enrich(row_counts).selectExpr("* EXCEPT (copies)", explode_expr).drop("copy_no")
    )
