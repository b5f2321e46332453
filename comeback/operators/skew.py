"""Skew handling that processes regular users and hot users (too large for one task) separately."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame

from comeback.config import SEED
from comeback.functions.sql import array, alias_expressions, quoted
from comeback.operators.frames import (
    aggregate,
    with_columns,
    repartition_by_keys,
    union_all,
)
from comeback.operators.joins import broadcast_if_small
from comeback.schemas import USER_KEY
from comeback.sources.workspace import materialize

HOT_KEY_ROWS = 10_000

# Bounds task memory: each event can add one hash table entry per dimension.
ROWS_PER_TASK = 300_000

_SAMPLE_FRACTION = 0.001


def sample_user_counts(
    df: DataFrame, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Count each user's rows (``hits``) in a 0.1% sample and materialize the result.

    Unsampled rows are grouped under a null id, so ``extra_aggs`` cover all rows in the same pass.
    """
    sampled_df = with_columns(
        df, {"user_id": f"IF(rand({SEED}) < {_SAMPLE_FRACTION}, user_id, NULL)"}
    )
    counts_df = aggregate(
        sampled_df, USER_KEY, {"hits": "count(user_id)", **(extra_aggs or {})}
    )
    return materialize(counts_df, "user-probe")


@dataclass(frozen=True)
class HotUsers:
    """Users with an estimated ``HOT_KEY_ROWS`` rows or more. ``ids`` is None if there are none.

    Both splits are computed exactly, so a misclassified id never changes a result. Neither does
    ``other_rows``, the estimated row count of the regular users, which only sizes their shuffle.
    """

    ids: DataFrame | None
    other_rows: int = 0

    @classmethod
    def from_probe(cls, counts_df: DataFrame) -> "HotUsers":
        """Identify hot users from the output of :func:`sample_user_counts`."""
        is_hot = f"hits >= {round(HOT_KEY_ROWS * _SAMPLE_FRACTION)}"
        count_exprs = f"count_if({is_hot})", f"coalesce(sum(IF({is_hot}, 0, hits)), 0)"
        hot_count, regular_hits = counts_df.selectExpr(*count_exprs).first()
        ids = (
            broadcast_if_small(counts_df.filter(is_hot).select(*USER_KEY))
            if hot_count
            else None
        )
        return cls(ids, round(regular_hits / _SAMPLE_FRACTION))


def split_by_skew(df: DataFrame, hot_users: HotUsers) -> list[DataFrame]:
    """Return the regular users' rows, partitioned by user, followed by the hot users' rows, if any.

    The partition count scales with the log to keep per-task memory bounded. The regular splits of
    DataFrames split by the same ``hot_users`` are co-partitioned.
    """
    hot_ids = hot_users.ids
    regular_df = (
        df if hot_ids is None else df.join(hot_ids, list(USER_KEY), "left_anti")
    )
    partitioned_df = repartition_by_keys(
        regular_df, USER_KEY, ceil(hot_users.other_rows / ROWS_PER_TASK)
    )
    return (
        [partitioned_df]
        if hot_ids is None
        else [partitioned_df, df.join(hot_ids, list(USER_KEY), "left_semi")]
    )


def _add_row_weights(regular_df: DataFrame, *hot_dfs: DataFrame) -> list[DataFrame]:
    preaggregated_dfs = (
        aggregate(df, df.columns, {"weight": "count(*)"}) for df in hot_dfs
    )
    return [regular_df.selectExpr("*", "1L AS weight"), *preaggregated_dfs]


def shared_skew_splits(df: DataFrame, hot_users: HotUsers) -> list[DataFrame]:
    """Return the skew splits with a ``weight`` column, for reuse across aggregations.

    All columns must be integers. They are packed into one array for the shuffle, since column
    pruning would otherwise cause a separate scan and shuffle for each consumer that needs a subset.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in USER_KEY}
    pack_expr = array(f"CAST({quoted(name)} AS BIGINT)" for name in dtypes)
    unpack_exprs = {
        name: f"CAST(packed[{i}] AS {dtypes[name]})" for i, name in enumerate(dtypes)
    }
    regular_df = split_by_skew(
        df.selectExpr(*USER_KEY, f"{pack_expr} AS packed"), hot_users
    )[0]
    hot_dfs = split_by_skew(df, hot_users)[1:]
    return _add_row_weights(
        regular_df.selectExpr(*USER_KEY, *alias_expressions(unpack_exprs)), *hot_dfs
    )


def aggregate_with_skew_handling(
    df: DataFrame,
    aggregation: Callable[[DataFrame], DataFrame],
    hot_users: HotUsers | None = None,
) -> DataFrame:
    """Apply a chain of aggregations whose grouping keys all include the user.

    ``aggregation`` receives rows with a ``weight``, the number of identical rows each represents.
    Regular users are shuffled once for the whole chain. Hot users' rows are pre-aggregated and then
    distributed by each aggregation's own, finer-grained grouping keys.
    """
    splits = split_by_skew(df, hot_users or HotUsers.from_probe(sample_user_counts(df)))
    return union_all(map(aggregation, _add_row_weights(*splits)))
