"""Validation and normalization of column names and types before building a feature matrix."""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from comeback.functions.sql import array, quoted
from comeback.operators.frames import select_columns

# Identifier, label and metadata columns that are never used as model inputs.
NON_FEATURE_COLUMNS = ("user_id", "merchant_id", "label", "origin", "time_stamp")

# Matches runs of characters that are not allowed in model feature names.
_UNSAFE_CHARACTERS = re.compile(r"[^A-Za-z0-9_]+")


def feature_columns(df: DataFrame) -> list[str]:
    """Return all column names except the IDs, label, origin and raw timestamp."""
    return [name for name in df.columns if name not in NON_FEATURE_COLUMNS]


def drop_non_numeric(
    df: DataFrame, exclude: Collection[str] = NON_FEATURE_COLUMNS
) -> DataFrame:
    """Drop non-numeric columns, except those listed in ``exclude``."""
    non_numeric = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    return df.drop(*(name for name in non_numeric if name not in exclude))


def sanitize_name(name: str) -> str:
    """Replace each run of characters outside ``A-Za-z0-9_`` with a single ``_``."""
    return _UNSAFE_CHARACTERS.sub("_", name)


def sanitize_names(df: DataFrame) -> DataFrame:
    """Sanitize all column names, raising ``ValueError`` if any of the results collide."""
    names = [sanitize_name(name) for name in df.columns]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"Several columns would be named {duplicates}.")
    return df if names == df.columns else df.toDF(*names)


def align_features(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Restrict both DataFrames' features to those they share, in the column order of ``train``.

    If no names are shared but the feature counts are equal, features are matched by position.
    """
    train_features = feature_columns(train)
    test_features = feature_columns(test)
    shared = [name for name in train_features if name in test_features]
    if not shared:
        if not train_features or len(train_features) != len(test_features):
            raise ValueError(
                f"Cannot align the features {train_features} and {test_features}."
            )
        test = test.withColumnsRenamed(dict(zip(test_features, train_features)))
        shared = train_features

    def select_aligned(df: DataFrame) -> DataFrame:
        return select_columns(
            df, [*(name for name in df.columns if name in NON_FEATURE_COLUMNS), *shared]
        )

    return select_aligned(train), select_aligned(test)


def assemble_vectors(matrix: DataFrame, input_columns: Sequence[str]) -> DataFrame:
    """Replace the feature columns with ``inputs``, an ``array<double>`` of ``input_columns``."""
    vector_expr = array(f"CAST({quoted(name)} AS DOUBLE)" for name in input_columns)
    metadata_columns = [name for name in matrix.columns if name in NON_FEATURE_COLUMNS]
    return matrix.selectExpr(*metadata_columns, f"{vector_expr} AS inputs")
