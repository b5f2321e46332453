"""Measure definitions for groups of events, and the aggregation that computes them.

No stage moves a large group's events into one task, so crawlers and large merchants cause no skew:

* Counts, spans and day sets have fixed-size state that is partially aggregated before the shuffle.
* Items, categories, brands, merchants and users have high cardinality. They are first aggregated to
  one row per group *and value*, which distributes large groups across the cluster, then counted.
* Non-hot users need no skew handling. Their events go through the same two aggregations after a
  single shuffle by user, which moves less than half as much data.
* A merchant's visitors and buyers grow with the log and rarely repeat within a scan. They are
  deduplicated after the shuffle by user, where task size is bounded, and only counts are reshuffled.
* When both totals and distinct counts are requested, the event fields that the totals need are
  packed into one extra dimension value, so the events are read only once.
"""

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import IntEnum

from pyspark.sql import DataFrame

from comeback.functions import season
from comeback.functions.gaps import gap_statistics
from comeback.functions.small_set import IntegerBitset
from comeback.functions.sql import alias_expressions, smoothed_ratio
from comeback.operators.frames import aggregate, select_columns, union_all
from comeback.operators.skew import HotUsers, aggregate_with_skew_handling
from comeback.schemas import BUY, UNKNOWN_BRAND, USER_KEY


class Dimension(IntEnum):
    """An event attribute whose distinct values are counted. These codes are persisted in tables."""

    ITEM = 0
    CATEGORY = 1
    BRAND = 2
    MERCHANT = 3
    VISITOR = 4
    BUYER = 5
    DAY = 6
    OCCASION = 7

    @property
    def sql(self) -> str:
        """SQL expression for this dimension's value, which is null if unknown or not applicable."""
        return f"CAST({_DIMENSION_VALUES[self]} AS BIGINT)"

    def reads(self, column: str) -> bool:
        """Return whether this dimension's expression references the given event column."""
        return column in re.findall(r"\w+", _DIMENSION_VALUES[self])


_DIMENSION_VALUES = {
    Dimension.ITEM: "item_id",
    Dimension.CATEGORY: "cat_id",
    Dimension.BRAND: f"nullif(brand_id, {UNKNOWN_BRAND})",
    Dimension.MERCHANT: "merchant_id",
    Dimension.VISITOR: "user_id",
    Dimension.BUYER: f"IF(action_type = {BUY}, user_id, NULL)",
    Dimension.DAY: "abs_day",
    Dimension.OCCASION: "(coalesce(action_type, -1L) << 32) | (abs_day << 16) | (time_stamp << 1)"
    " | IF(item_id IS NULL, 0, 1)",
}

USER_DIMENSIONS = frozenset([Dimension.VISITOR, Dimension.BUYER])

# Event columns available to totals, decoded from the bit-packed OCCASION value. For item_id, only
# whether it is null is preserved.
_UNPACKED_EVENT_FIELDS = {
    "action_type": "value >> 32",
    "abs_day": "CAST((value >> 16) & 65535 AS INT)",
    "time_stamp": "CAST((value & 65535) >> 1 AS INT)",
    "month": season.extract_month("((value & 65535) >> 1)"),
    "item_id": "nullif(value & 1, 0)",
    "weight": "occurrences",
}


@dataclass(frozen=True)
class Measure:
    """A per-group metric: ``sql`` evaluated over the intermediate columns the other fields define.

    ``totals`` are single aggregates over the group's rows, each representing ``weight`` identical
    events. ``over_values`` aggregate the output of :func:`distinct_values` for ``dimensions``.
    ``derived`` are computed once from the totals. Measures share intermediate columns by name.
    """

    sql: str
    totals: Mapping[str, str] = field(default_factory=dict)
    over_values: Mapping[str, str] = field(default_factory=dict)
    dimensions: frozenset[Dimension] = frozenset()
    derived: Mapping[str, str] = field(default_factory=dict)


def combine_measures(sql: str, *measures: Measure) -> Measure:
    """Build a measure that evaluates ``sql`` over the intermediate columns of ``measures``."""
    return Measure(
        sql,
        totals={
            name: expr for measure in measures for name, expr in measure.totals.items()
        },
        over_values={
            name: expr
            for measure in measures
            for name, expr in measure.over_values.items()
        },
        dimensions=frozenset().union(*(measure.dimensions for measure in measures)),
        derived={
            name: expr for measure in measures for name, expr in measure.derived.items()
        },
    )


def aggregate_measure(name: str, expr: str) -> Measure:
    """Build a measure from a single aggregate expression over the events."""
    return Measure(name, totals={name: expr})


def count(name: str, condition: str) -> Measure:
    """Build a count of the events that satisfy ``condition``."""
    return aggregate_measure(name, f"sum(IF({condition}, weight, 0L))")


def action_count(action: int) -> Measure:
    """Build a count of the events of one action type, including those with a null item."""
    return count(f"actions_{action}", f"action_type = {action}")


def ratio(numerator: Measure, denominator: Measure) -> Measure:
    """Build the smoothed ratio of two measures."""
    return combine_measures(
        smoothed_ratio(numerator.sql, denominator.sql), numerator, denominator
    )


def small_range_distinct(
    bitset: IntegerBitset, value_expr: str, condition: str = "true"
) -> Measure:
    """Build an exact distinct count for integers in a small range, using a bitset."""
    return Measure(bitset.size(), totals=bitset.collect(value_expr, condition))


def distinct(
    dimension: Dimension, suffix: str = "all", condition: str = "true"
) -> Measure:
    """Build an exact distinct count of known values. ``condition`` may use their ``last_seen`` day."""
    name = f"distinct_{dimension.name.lower()}_{suffix}"
    return Measure(
        f"coalesce({name}, 0L)",
        over_values={name: f"sum(IF(dimension = {dimension:d} AND {condition}, 1, 0))"},
        dimensions=frozenset([dimension]),
    )


def entropy(dimension: Dimension) -> Measure:
    """Build the Shannon entropy, in nats, of the known values; null with fewer than two distinct."""
    distinct_count = distinct(dimension)
    name = f"entropy_{dimension.name.lower()}"
    frequency = f"IF(dimension = {dimension:d}, occurrences, NULL)"
    entropy_expr = (
        f"ln(sum({frequency})) - sum({frequency} * ln({frequency})) / sum({frequency})"
    )
    raw_entropy = Measure(name, over_values={name: entropy_expr})
    return combine_measures(
        f"IF({distinct_count.sql} > 1, {name}, NULL)", distinct_count, raw_entropy
    )


def _day_set(name: str) -> IntegerBitset:
    return IntegerBitset(f"{name}_days", season.FIRST_DAY, season.LAST_DAY)


def gaps(name: str, condition: str = "true") -> dict[str, Measure]:
    """Build statistics of the gaps, in days, between consecutive events that satisfy ``condition``."""
    day_bitset = _day_set(name)
    totals = {
        **count(f"{name}_count", condition).totals,
        **day_bitset.collect("abs_day", condition),
    }
    derived = {f"{name}_steps": day_bitset.steps()}
    return {
        statistic: Measure(sql, totals=totals, derived=derived)
        for statistic, sql in gap_statistics(f"{name}_count", f"{name}_steps").items()
    }


LOG_COUNT = count("logs", "item_id IS NOT NULL")
FIRST_DAY = aggregate_measure("first_day", "min(abs_day)")
LAST_DAY = aggregate_measure("final_day", "max(abs_day)")
ACTIVE_DAYS = small_range_distinct(_day_set("event"), "abs_day")
ACTIVE_STAMPS = small_range_distinct(
    IntegerBitset("stamps", season.FIRST_STAMP, season.LAST_STAMP), "time_stamp"
)
ACTIVE_MONTHS = small_range_distinct(
    IntegerBitset("months", season.FIRST_MONTH, season.LAST_MONTH), "month"
)


def explode_dimensions(events: DataFrame, dimensions: Iterable[Dimension]) -> DataFrame:
    """Explode each event into one row per ``dimension`` with a non-null ``value``."""
    stack_args = [f"{dimension:d}, {dimension.sql}" for dimension in sorted(dimensions)]
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (dimension, value)"
    )
    return events.selectExpr("*", stack_expr).filter("value IS NOT NULL")


def select_required_columns(
    events: DataFrame, keys: Sequence[str], dimensions: Collection[Dimension]
) -> DataFrame:
    """Select only the event columns needed to aggregate ``dimensions`` by ``keys``."""
    required_columns = [
        name
        for name in events.columns
        if name in (*keys, "abs_day")
        or any(dimension.reads(name) for dimension in dimensions)
    ]
    return select_columns(events, required_columns)


def distinct_values(
    events: DataFrame,
    keys: Sequence[str],
    dimensions: Collection[Dimension],
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    skew_splits: Sequence[DataFrame] = (),
    hot_users: HotUsers | None = None,
) -> DataFrame:
    """Return one row per group, dimension and value, with its ``occurrences`` and ``last_seen`` day.

    ``finalize`` may aggregate these rows by ``keys``, which needs no extra shuffle for non-hot users.
    """

    def count_values(
        weighted: DataFrame, group_keys: Sequence[str], dims: Collection[Dimension]
    ) -> DataFrame:
        agg_exprs = {"occurrences": "sum(weight)", "last_seen": "max(abs_day)"}
        return aggregate(
            explode_dimensions(weighted, dims),
            [*group_keys, "dimension", "value"],
            agg_exprs,
        )

    def count_values_by_split(
        group_keys: Sequence[str],
        dims: Collection[Dimension],
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        def aggregate_split(weighted: DataFrame) -> DataFrame:
            return transform(count_values(weighted, group_keys, dims))

        if skew_splits:
            return union_all(map(aggregate_split, skew_splits))
        return aggregate_with_skew_handling(
            select_required_columns(events, group_keys, dims),
            aggregate_split,
            hot_users,
        )

    if "user_id" in keys:
        return count_values_by_split(keys, dimensions, finalize)
    count_dfs = []
    if non_user_dims := set(dimensions) - USER_DIMENSIONS:
        count_dfs.append(
            count_values(events.selectExpr("*", "1L AS weight"), keys, non_user_dims)
        )
    if user_dims := USER_DIMENSIONS.intersection(dimensions):
        count_dfs.append(
            count_values_by_split(
                [*USER_KEY, *keys], user_dims, lambda df: df.drop(*USER_KEY)
            )
        )
    return finalize(union_all(count_dfs))


def compute_measures(
    events: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    skew_splits: Sequence[DataFrame] = (),
    hot_users: HotUsers | None = None,
) -> DataFrame:
    """Aggregate events by ``keys``, returning one row per group and one column per measure.

    Passing ``hot_users`` skips hot key detection and never changes the result. Passing shared
    ``skew_splits`` of the events also reuses their shuffle, and lets callers aggregate users or
    pairs one split at a time. Measures that need no dimensions also support streaming input.
    """
    combined = combine_measures("", *measures.values())
    dimensions = combined.dimensions | {Dimension.OCCASION}

    def aggregate_values(value_counts: DataFrame) -> DataFrame:
        occasion_filter = f"FILTER (WHERE dimension = {Dimension.OCCASION:d})"
        totals = {
            name: f"{expr} {occasion_filter}" for name, expr in combined.totals.items()
        }
        unpacked = value_counts.selectExpr(
            "*", *alias_expressions(_UNPACKED_EVENT_FIELDS)
        )
        return aggregate(unpacked, keys, {**totals, **combined.over_values})

    if combined.dimensions or (skew_splits and "user_id" in keys):
        aggregated = distinct_values(
            events, keys, dimensions, aggregate_values, skew_splits, hot_users
        )
    else:
        weighted = events.selectExpr("*", "1L AS weight")
        aggregated = aggregate(weighted, keys, combined.totals or LOG_COUNT.totals)
    output_exprs = {name: measure.sql for name, measure in measures.items()}
    return aggregated.selectExpr("*", *alias_expressions(combined.derived)).selectExpr(
        *keys, *alias_expressions(output_exprs)
    )
