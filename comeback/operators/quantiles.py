"""Exact quantiles of many columns at once, without loading a whole column into one task.

Spark's ``percentile`` merges all distinct values of a column in a single task. This module instead
range-partitions the value counts into slices, uses the slice sizes to locate the target ranks, and
sorts only the slices that contain them.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from comeback.functions.sql import array, double
from comeback.operators.frames import aggregate, melt, window_clause, slice_by_range


class _Slice(NamedTuple):
    """A range of one column's values, covering ranks ``start`` to ``stop - 1``."""

    feature_no: int
    low: float
    high: float
    start: int
    stop: int


def _count_values(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(long_df, [*keys, "value"], {"copies": "count(*)"})


def _compute_slices(long_df: DataFrame) -> dict[int, list[_Slice]]:
    """Return each column's slices in value order, about one per shuffle partition in total."""
    sliced_df = slice_by_range(
        _count_values(long_df, ["feature_no"]), ["feature_no", "value"]
    )
    stat_exprs = {"low": "min(value)", "high": "max(value)", "size": "sum(copies)"}
    rows = aggregate(sliced_df, ["feature_no", "slice_no"], stat_exprs).collect()
    slices = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.low):
        column_slices = slices[row.feature_no]
        start = column_slices[-1].stop if column_slices else 0
        column_slices.append(
            _Slice(row.feature_no, row.low, row.high, start, start + row.size)
        )
    return dict(slices)


def _values_at_ranks(
    long_df: DataFrame, ranks_by_slice: dict[_Slice, list[int]]
) -> dict[tuple[int, int], float]:
    """Return the value at each requested rank, keyed by ``(feature_no, rank)``."""
    when_clauses = " ".join(
        f"WHEN feature_no = {value_slice.feature_no} "
        f"AND value >= {double(value_slice.low)} AND value <= {double(value_slice.high)} THEN {slice_no}"
        for slice_no, value_slice in enumerate(ranks_by_slice)
    )
    filtered_df = long_df.selectExpr(
        "*", f"CASE {when_clauses} END AS slice_no"
    ).filter("slice_no IS NOT NULL")
    start_ranks = array(f"{value_slice.start}L" for value_slice in ranks_by_slice)
    target_ranks = array(
        array(f"{rank}L" for rank in slice_ranks)
        for slice_ranks in ranks_by_slice.values()
    )
    stop_rank = (
        f"{start_ranks}[slice_no] + sum(copies) {window_clause(['slice_no'], 'value')}"
    )
    matched_df = (
        _count_values(filtered_df, ["feature_no", "slice_no"])
        .selectExpr("*", f"{stop_rank} AS stop")
        .selectExpr("*", f"explode({target_ranks}[slice_no]) AS rank")
        .filter("rank >= stop - copies AND rank < stop")
    )
    return {(row.feature_no, row.rank): row.value for row in matched_df.collect()}


def _interpolate(lower: float, upper: float, weight: Fraction) -> float:
    if math.isinf(lower) or math.isinf(upper):
        return lower + upper
    return float(Fraction(lower) + weight * (Fraction(upper) - Fraction(lower)))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Iterable[Fraction]
) -> dict[str, list[float]]:
    """Compute each column's quantiles using linear interpolation in exact arithmetic.

    Nulls and NaN are ignored, and columns with no other values are omitted. Scans ``df`` twice.
    """
    probabilities = list(probabilities)
    long_df = melt(df, columns).filter("NOT isnan(value) AND value IS NOT NULL")
    slices = _compute_slices(long_df) if columns else {}
    positions = {
        feature_no: [p * (column_slices[-1].stop - 1) for p in probabilities]
        for feature_no, column_slices in sorted(slices.items())
    }
    ranks_by_slice = {}
    for feature_no, column_positions in positions.items():
        ranks = sorted(
            {
                round_fn(pos)
                for pos in column_positions
                for round_fn in (math.floor, math.ceil)
            }
        )
        for value_slice in slices[feature_no]:
            if slice_ranks := [
                rank for rank in ranks if value_slice.start <= rank < value_slice.stop
            ]:
                ranks_by_slice[value_slice] = slice_ranks
    values = _values_at_ranks(long_df, ranks_by_slice) if ranks_by_slice else {}
    return {
        columns[feature_no]: [
            _interpolate(
                values[feature_no, math.floor(pos)],
                values[feature_no, math.ceil(pos)],
                pos % 1,
            )
            for pos in column_positions
        ]
        for feature_no, column_positions in positions.items()
    }


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute each column's median, e.g. 2.5 for 1, 2, 3, 10. Omit columns without values."""
    quantiles = exact_quantiles(df, columns, [Fraction(1, 2)])
    return {name: median for name, (median,) in quantiles.items()}
