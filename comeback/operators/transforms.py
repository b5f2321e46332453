"""Equal-frequency binning and log transforms for heavy-tailed counts."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame

from comeback.functions.sql import array, double, quoted, text
from comeback.operators.frames import with_columns
from comeback.operators.quantiles import exact_quantiles

BinEdges = Mapping[str, Sequence[float]]

BIN_COUNT = 5

# Features to bin.
BINNED_FEATURES = (
    "user_log_count",
    "um_log_count",
    "m_log_count",
    "user_abs_day_nunique",
)

# Features to log-transform.
LOG_FEATURES = (
    "user_log_count",
    "um_log_count",
    "m_log_count",
    "user_action_type_0_count",
    "user_action_type_1_count",
    "user_action_type_2_count",
    "user_action_type_3_count",
    "user_item_nunique",
    "user_cat_nunique",
    "user_merchant_nunique",
    "user_brand_nunique",
    "um_item_nunique",
    "um_cat_nunique",
    "um_brand_nunique",
    "m_item_nunique",
    "m_cat_nunique",
    "m_brand_nunique",
)

_BIN_SCHEMA = (
    "feature STRING, bin_no INT, lower_edge DOUBLE, upper_edge DOUBLE, row_count BIGINT"
)


def binned_name(feature: str) -> str:
    """Return the name of a feature's binned column."""
    return f"{feature}_binned"


def log_name(feature: str) -> str:
    """Return the name of a feature's log-transformed column."""
    return f"{feature}_log1p"


def fit_bin_edges(
    df: DataFrame, columns: Sequence[str] = BINNED_FEATURES, num_bins: int = BIN_COUNT
) -> dict[str, list[float]]:
    """Compute each column's distinct quantile edges, including the minimum and maximum.

    Missing, empty and constant columns cannot be binned and are skipped.
    """
    existing_cols = [name for name in columns if name in df.columns]
    quantiles = exact_quantiles(
        df, existing_cols, (Fraction(i, num_bins) for i in range(num_bins + 1))
    )
    bin_edges = {name: sorted(set(values)) for name, values in quantiles.items()}
    return {name: edges for name, edges in bin_edges.items() if len(edges) > 1}


def _bin_index_sql(feature: str, edges: Sequence[float]) -> str:
    """Build SQL that counts the inner edges at or below the value, so bins are left-inclusive."""
    column = quoted(feature)
    indicators = [f"CAST({column} >= {double(edge)} AS INT)" for edge in edges[1:-1]]
    return " + ".join(indicators) or f"IF({column} IS NULL, NULL, 0)"


def add_bins(df: DataFrame, bin_edges: BinEdges) -> DataFrame:
    """Add a zero-based ``*_binned`` column for each feature in ``bin_edges``."""
    return with_columns(
        df,
        {
            binned_name(name): _bin_index_sql(name, edges)
            for name, edges in bin_edges.items()
        },
    )


def bin_sizes(df: DataFrame, bin_edges: BinEdges) -> DataFrame:
    """Return the bounds and row count for each feature and bin, including empty bins."""
    bins_expr = array(
        f"struct({text(name)}, {bin_no}, {double(lower)}, {double(upper)}, "
        f"count_if({_bin_index_sql(name, edges)} = {bin_no}))"
        for name, edges in bin_edges.items()
        for bin_no, (lower, upper) in enumerate(pairwise(edges))
    )
    counts_df = df.selectExpr(
        f"CAST({bins_expr} AS ARRAY<STRUCT<{_BIN_SCHEMA}>>) AS bins"
    )
    return counts_df.selectExpr("inline(bins)")


def add_log1p_columns(
    df: DataFrame, columns: Sequence[str] = LOG_FEATURES
) -> DataFrame:
    """Add ``*_log1p`` columns with log(1 + x). Negative values are clipped to 0; nulls stay null."""
    log_exprs = {
        log_name(c): f"log1p(IF({quoted(c)} < 0, 0, {quoted(c)}))" for c in columns
    }
    return with_columns(df, log_exprs)
