"""Filter-based feature selection by variance threshold and ANOVA F score.

Each method aggregates the input once. Subsequent windows run only over per-feature aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from comeback.functions.sql import double, nan_as_null
from comeback.operators.frames import (
    aggregate,
    melt,
    restore_feature_names,
    window_clause,
    aggregate_per_feature,
)
from comeback.operators.imputation import replace_non_finite

VARIANCE_THRESHOLD = 0.01
BEST_K = 100


def select_by_variance(
    train_df: DataFrame, columns: Sequence[str], threshold: float = VARIANCE_THRESHOLD
) -> DataFrame:
    """Return each column's population variance, treating missing values as 0, and a ``kept`` flag.

    A column is kept if its variance exceeds the threshold. If none does, all are kept.
    """
    agg_exprs = {"train_variance": f"var_pop(coalesce({nan_as_null('value')}, 0D))"}
    variances_df = aggregate_per_feature(train_df, columns, agg_exprs)
    above_threshold = f"coalesce(train_variance > {double(threshold)}, false)"
    return variances_df.selectExpr(
        "*",
        f"{above_threshold} OR NOT bool_or({above_threshold}) {window_clause([])} AS kept",
    )


def rank_by_anova(
    train_df: DataFrame, columns: Sequence[str], k: int = BEST_K
) -> DataFrame:
    """Rank columns by one-way ANOVA F score against ``label`` and flag the top ``k`` as ``kept``.

    The score is null for a constant column, a single class or one row per class, and infinite for
    a column that is constant within each class. Nulls rank last and ties are broken by name. Scores
    are rounded to eleven significant digits so that summation order cannot affect ties.
    """
    long_df = melt(replace_non_finite(train_df, columns), columns, keep=["label"])
    stat_exprs = {
        "n": "count(*)",
        "mean": "avg(value)",
        "squares": "var_pop(value) * count(*)",
        "low": "min(value)",
        "high": "max(value)",
    }
    feature_window = window_clause(["feature_no"])
    class_stats = aggregate(long_df, ["feature_no", "label"], stat_exprs).selectExpr(
        "*", f"sum(n * mean) {feature_window} / sum(n) {feature_window} AS grand_mean"
    )
    ms_between = "sum(n * pow(mean - grand_mean, 2)) / (count(*) - 1)"
    ms_within = "sum(squares) / (sum(n) - count(*))"
    f_score = f"""
        CASE WHEN count(*) < 2 OR sum(n) = count(*) OR min(low) = max(high) THEN NULL
             WHEN bool_and(low = high) THEN {double(float("inf"))}
             ELSE CAST(format_string('%.10e', ({ms_between}) / ({ms_within})) AS DOUBLE) END"""
    scores_df = restore_feature_names(
        aggregate(class_stats, ["feature_no"], {"f_score": f_score}), columns
    )
    rank_expr = f"row_number() {window_clause([], 'f_score DESC NULLS LAST, feature')}"
    return scores_df.selectExpr("*", f"{rank_expr} AS f_rank").selectExpr(
        "*", f"f_rank <= {k} AS kept"
    )


def selected_feature_names(selection_df: DataFrame) -> set[str]:
    """Return the names of the features flagged as ``kept``."""
    return {
        row.feature for row in selection_df.filter("kept").select("feature").collect()
    }
