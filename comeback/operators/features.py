"""Behavioural feature definitions for users, merchants and user-merchant pairs, shared by all jobs.

Each block maps column names to measures. Pass any union of blocks to
:func:`comeback.operators.measures.compute_measures` to compute them together.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from comeback.functions import season
from comeback.functions.small_set import IntegerBitset
from comeback.functions.sql import array, smoothed_ratio
from comeback.operators import measures as m
from comeback.operators.frames import aggregate, with_columns, select_columns, union_all
from comeback.operators.joins import join_lookup
from comeback.operators.measures import Dimension, Measure, compute_measures
from comeback.operators.skew import (
    HotUsers,
    sample_user_counts,
    shared_skew_splits,
    split_by_skew,
)
from comeback.schemas import (
    ACTIONS,
    BUY,
    CART,
    CLICK,
    FAVOURITE,
    MERCHANT,
    PAIR_KEY,
    USER_KEY,
)

FeatureBlock = dict[str, Measure]

# Lengths, in days, of the trailing windows.
WINDOW_DAYS = (7, 15, 30)


def select_features(block: FeatureBlock, *names: str) -> FeatureBlock:
    """Select the named features from a block, in the given order."""
    return {name: block[name] for name in names}


def required_dimensions(block: FeatureBlock) -> set[Dimension]:
    """Return the dimensions whose distinct values the block needs."""
    return {dimension for measure in block.values() for dimension in measure.dimensions}


def _action_counts(prefix: str) -> FeatureBlock:
    return {
        f"{prefix}_action_type_{code}_count": m.action_count(code) for code in ACTIONS
    }


def _action_ratios(prefix: str) -> FeatureBlock:
    return {
        f"{prefix}_action_type_{code}_ratio": m.ratio(m.action_count(code), m.LOG_COUNT)
        for code in ACTIONS
    }


def _event_gaps(prefix: str) -> FeatureBlock:
    return {f"{prefix}_{name}_time_diff": gap for name, gap in m.gaps("event").items()}


USER_ACTIVITY: FeatureBlock = {
    "user_log_count": m.LOG_COUNT,
    "user_item_nunique": m.distinct(Dimension.ITEM),
    "user_cat_nunique": m.distinct(Dimension.CATEGORY),
    "user_merchant_nunique": m.distinct(Dimension.MERCHANT),
    "user_brand_nunique": m.distinct(Dimension.BRAND),
    "user_time_stamp_nunique": m.ACTIVE_STAMPS,
    "user_abs_day_nunique": m.ACTIVE_DAYS,
    "user_month_nunique": m.ACTIVE_MONTHS,
    "user_first_abs_day": m.FIRST_DAY,
    "user_last_abs_day": m.LAST_DAY,
    "user_avg_logs_per_active_day": m.ratio(m.LOG_COUNT, m.ACTIVE_DAYS),
}
USER_ACTION_COUNTS = _action_counts("user")
USER_ACTION_RATIOS = _action_ratios("user")
USER_FUNNEL: FeatureBlock = {
    "user_click_to_addcart_ratio": m.ratio(m.action_count(CART), m.action_count(CLICK)),
    "user_addcart_to_buy_ratio": m.ratio(m.action_count(BUY), m.action_count(CART)),
    "user_fav_to_buy_ratio": m.ratio(m.action_count(BUY), m.action_count(FAVOURITE)),
}
USER_ENTROPY: FeatureBlock = {"user_cat_entropy": m.entropy(Dimension.CATEGORY)}
USER_BUY_INTERVALS: FeatureBlock = {
    f"u_{name}_buy_interval": gap
    for name, gap in m.gaps("buy", f"action_type = {BUY}").items()
    if name in ("mean", "median", "std")
}
USER_GAPS = _event_gaps("u")

PAIR_ACTIVITY: FeatureBlock = {
    "um_log_count": m.LOG_COUNT,
    "um_item_nunique": m.distinct(Dimension.ITEM),
    "um_cat_nunique": m.distinct(Dimension.CATEGORY),
    "um_brand_nunique": m.distinct(Dimension.BRAND),
    "um_abs_day_nunique": m.ACTIVE_DAYS,
    "um_first_abs_day": m.FIRST_DAY,
    "um_last_abs_day": m.LAST_DAY,
}
PAIR_ACTION_COUNTS = _action_counts("um")
PAIR_ACTION_RATIOS = _action_ratios("um")
PAIR_GAPS = _event_gaps("um")

# Pair features that can be updated incrementally, with their previous values as the only state.
PAIR_COUNTERS: FeatureBlock = (
    select_features(PAIR_ACTIVITY, "um_log_count")
    | PAIR_ACTION_COUNTS
    | select_features(PAIR_ACTIVITY, "um_first_abs_day", "um_last_abs_day")
)

# This feature needs both pair-level and user-level aggregates, so it is computed after their join.
ACTIVE_DAY_RATIO = "um_active_days_ratio_in_user"
ACTIVE_DAY_RATIO_TERMS = ("um_abs_day_nunique", "user_abs_day_nunique")

MERCHANT_FEATURES: FeatureBlock = {
    "m_log_count": m.LOG_COUNT,
    "m_user_nunique": m.distinct(Dimension.VISITOR),
    "m_item_nunique": m.distinct(Dimension.ITEM),
    "m_cat_nunique": m.distinct(Dimension.CATEGORY),
    "m_brand_nunique": m.distinct(Dimension.BRAND),
    "m_buy_count": m.action_count(BUY),
    "m_buy_user_nunique": m.distinct(Dimension.BUYER),
    "m_buyer_conversion_rate": m.ratio(
        m.distinct(Dimension.BUYER), m.distinct(Dimension.VISITOR)
    ),
}

USER_SEASON_FEATURES: FeatureBlock = (
    USER_ACTIVITY
    | USER_ACTION_COUNTS
    | USER_ACTION_RATIOS
    | USER_FUNNEL
    | USER_ENTROPY
    | USER_BUY_INTERVALS
    | USER_GAPS
)
PAIR_SEASON_FEATURES: FeatureBlock = (
    PAIR_ACTIVITY | PAIR_ACTION_COUNTS | PAIR_ACTION_RATIOS | PAIR_GAPS
)


def _window_measures(days: int, end_day: int | str) -> FeatureBlock:
    """Build the measures for a trailing ``days``-day window. Assumes no events after ``end_day``."""
    in_window = f"abs_day > {end_day} - {days}"
    seen_in_window = f"last_seen > {end_day} - {days}"
    return {
        "logs": m.count(f"logs_{days}", f"{in_window} AND item_id IS NOT NULL"),
        "buys": m.count(f"buys_{days}", f"{in_window} AND action_type = {BUY}"),
        "cats": m.distinct(Dimension.CATEGORY, str(days), seen_in_window),
        "items": m.distinct(Dimension.ITEM, str(days), seen_in_window),
        "active_days": m.small_range_distinct(
            IntegerBitset(f"ages_{days}", 0, days - 1),
            f"({end_day} - abs_day)",
            in_window,
        ),
    }


def _build_window_features(
    prefix: str, names: Sequence[str], end_day: int | str, null_if_empty: bool
) -> FeatureBlock:
    block = {}
    for days in WINDOW_DAYS:
        for name, measure in select_features(
            _window_measures(days, end_day), *names
        ).items():
            if null_if_empty:
                nullable_expr = (
                    f"IF({m.LAST_DAY.sql} > {end_day} - {days}, {measure.sql}, NULL)"
                )
                measure = m.combine_measures(nullable_expr, measure, m.LAST_DAY)
            block[f"{prefix}_{name}_last_{days}d"] = measure
    return block


def user_window_features(
    end_day: int | str, null_if_empty: bool = False
) -> FeatureBlock:
    """Build user features for the windows ending on ``end_day``, a day number or grouping column."""
    return _build_window_features(
        "u", ("logs", "buys", "cats", "items", "active_days"), end_day, null_if_empty
    )


def pair_window_features(
    end_day: int | str, null_if_empty: bool = False
) -> FeatureBlock:
    """Build pair features for the windows ending on ``end_day``."""
    return _build_window_features("um", ("logs", "buys"), end_day, null_if_empty)


USER_WINDOW_COLUMNS = tuple(user_window_features(season.LAST_DAY))
PAIR_WINDOW_COLUMNS = tuple(pair_window_features(season.LAST_DAY))


@dataclass(frozen=True)
class DaySpan:
    """The first and last day of a set of events."""

    first: int
    last: int


def compute_day_span(events: DataFrame) -> DaySpan:
    """Return the first and last event day. Both default to ``season.FIRST_DAY`` for empty input."""
    bound_exprs = (
        f"coalesce({agg_func}(abs_day), {season.FIRST_DAY})"
        for agg_func in ("min", "max")
    )
    return DaySpan(*events.selectExpr(*bound_exprs).first())


def profile_log(events: DataFrame) -> tuple[DaySpan, HotUsers]:
    """Compute the day span and detect hot users in a single pass over two columns."""
    user_counts = sample_user_counts(
        events, {"ends": "array(min(abs_day), max(abs_day))"}
    )
    return compute_day_span(
        user_counts.selectExpr("explode(ends) AS abs_day")
    ), HotUsers.from_probe(user_counts)


def filter_purchases(events: DataFrame) -> DataFrame:
    """Keep only purchase events."""
    return events.filter(f"action_type = {BUY}")


def filter_recent_events(
    events: DataFrame, end_day: int, days: int = max(WINDOW_DAYS)
) -> DataFrame:
    """Keep events after day ``end_day - days``. The predicate is pushed down to the scan."""
    return events.filter(season.is_after_day("time_stamp", end_day - days))


def user_features(events: DataFrame, end_day: int) -> DataFrame:
    """Compute all 46 features for each user with an event. Undefined statistics are null."""
    return compute_measures(
        events, USER_KEY, USER_SEASON_FEATURES | user_window_features(end_day)
    )


def user_recent_activity(events: DataFrame, end_day: int) -> DataFrame:
    """Compute window features for each user with an event in the longest window."""
    return compute_measures(
        filter_recent_events(events, end_day), USER_KEY, user_window_features(end_day)
    )


def pair_recent_activity(events: DataFrame, end_day: int) -> DataFrame:
    """Compute window features for each pair with an event in the longest window."""
    return compute_measures(
        filter_recent_events(events, end_day), PAIR_KEY, pair_window_features(end_day)
    )


def user_activity_as_of(events: DataFrame, cutoff_days: Sequence[int]) -> DataFrame:
    """Compute point-in-time user window features for all cutoff days in one aggregation."""
    cutoff_expr = f"explode({array(sorted(set(cutoff_days)))}) AS cutoff_day"
    in_window = f"abs_day <= cutoff_day AND abs_day > cutoff_day - {max(WINDOW_DAYS)}"
    window_events = events.selectExpr("*", cutoff_expr).filter(in_window)
    return compute_measures(
        window_events, ["cutoff_day", *USER_KEY], user_window_features("cutoff_day")
    )


def with_active_day_ratio(df: DataFrame) -> DataFrame:
    """Add the fraction of the user's active days on which they visited the merchant."""
    return with_columns(df, {ACTIVE_DAY_RATIO: smoothed_ratio(*ACTIVE_DAY_RATIO_TERMS)})


def pair_activity(events: DataFrame) -> DataFrame:
    """Compute each pair's event count, distinct counts, day span and active-day ratio.

    For non-hot users, the user's active-day count is joined in the task that aggregates the pairs.
    """
    hot_users = HotUsers.from_probe(sample_user_counts(events))
    projected = m.select_required_columns(
        events, PAIR_KEY, required_dimensions(PAIR_ACTIVITY) | {Dimension.OCCASION}
    )
    skew_splits = shared_skew_splits(projected, hot_users)
    pairs, *hot_pairs = (
        compute_measures(events, PAIR_KEY, PAIR_ACTIVITY, [split])
        for split in skew_splits
    )
    user_measures = select_features(USER_ACTIVITY, "user_abs_day_nunique")
    user_days, *hot_user_days = (
        compute_measures(split, USER_KEY, user_measures)
        for split in split_by_skew(events, hot_users)
    )
    hot_joined = (
        join_lookup(*join_sides, USER_KEY)
        for join_sides in zip(hot_pairs, hot_user_days)
    )
    joined = union_all([pairs.join(user_days, list(USER_KEY), "left"), *hot_joined])
    return with_active_day_ratio(joined).drop("user_abs_day_nunique")


def merchant_features_from_pairs(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute merchant features from ``events`` and the action counts of all their ``pairs``.

    Each pair is one unique visitor, which avoids a distinct count of users over the log.
    """
    event_measures = {
        name: measure
        for name, measure in MERCHANT_FEATURES.items()
        if not measure.dimensions & m.USER_DIMENSIONS
    }
    buyers_column = "m_buy_user_nunique"
    visitors_column = "m_user_nunique"
    user_count_exprs = {
        buyers_column: f"count(IF(um_action_type_{BUY}_count > 0, user_id, NULL))",
        visitors_column: "count(user_id)",
    }
    merchants = compute_measures(events, MERCHANT, event_measures)
    joined = merchants.join(
        aggregate(pairs, MERCHANT, user_count_exprs), list(MERCHANT), "left"
    )
    rate_exprs = {
        "m_buyer_conversion_rate": smoothed_ratio(buyers_column, visitors_column)
    }
    return select_columns(
        with_columns(joined.fillna(0, list(user_count_exprs)), rate_exprs),
        [*MERCHANT, *MERCHANT_FEATURES],
    )
