"""Imputation of missing and non-finite feature values."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from comeback.functions.sql import double, finite_or_null, nan_as_null, quoted
from comeback.operators.frames import with_columns, melt
from comeback.operators.quantiles import exact_medians


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls and NaN with 0, preserving each column's type."""
    return df.fillna(0, subset=[quoted(name) for name in columns])


def fit_median_fills(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's exact median, or 0 if all its values are missing."""
    return dict.fromkeys(columns, 0.0) | exact_medians(df, columns)


def fill_missing(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace nulls and NaN with each column's fill value. The columns become doubles."""
    fill_exprs = {
        name: f"coalesce({nan_as_null(quoted(name))}, {double(value)})"
        for name, value in fill_values.items()
    }
    return with_columns(df, fill_exprs)


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls and NaN with the column's exact median over ``df``, falling back to 0."""
    return fill_missing(df, fit_median_fills(df, columns))


def replace_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace infinite and missing values with the median of the column's finite values, or 0."""
    non_finite = melt(df, columns).filter(f"{finite_or_null('value')} IS NULL")
    affected_columns = [
        columns[index]
        for (index,) in non_finite.select("feature_no").distinct().collect()
    ]
    if not affected_columns:
        return df
    return fill_median(
        with_columns(
            df, {name: finite_or_null(quoted(name)) for name in affected_columns}
        ),
        affected_columns,
    )
