"""Cumulative streaming aggregations over a full season of events.

There is no watermark, because late events must always be counted. Every state row has a fixed
size, so no single user or merchant can exhaust a task's memory.
"""

from pyspark.sql import DataFrame

from comeback.functions.sql import smoothed_ratio
from comeback.operators import features
from comeback.operators.features import select_features
from comeback.operators.frames import aggregate, select_columns
from comeback.operators.measures import Dimension, explode_dimensions, compute_measures
from comeback.schemas import BUY, MERCHANT, PAIR_KEY, USER_KEY

_USER_COUNTERS = (
    select_features(features.USER_ACTIVITY, "user_log_count")
    | features.USER_ACTION_COUNTS
    | select_features(
        features.USER_ACTIVITY,
        "user_abs_day_nunique",
        "user_first_abs_day",
        "user_last_abs_day",
        "user_avg_logs_per_active_day",
    )
)


def user_counters(events: DataFrame) -> DataFrame:
    """Compute action counts, exact distinct active days and activity span per user."""
    return compute_measures(events, USER_KEY, _USER_COUNTERS)


def pair_counters(events: DataFrame) -> DataFrame:
    """Compute action counts and activity span per user-merchant pair."""
    return compute_measures(events, PAIR_KEY, features.PAIR_COUNTERS)


def merchant_conversion(events: DataFrame) -> DataFrame:
    """Compute event counts, exact distinct visitors and buyers, and conversion rate per merchant.

    A deduplication stage keeps one state row per merchant, user and role, and emits only the first
    occurrence. This avoids skew by spreading a large merchant's visitors across all partitions.
    """
    roles_df = explode_dimensions(events, [Dimension.VISITOR, Dimension.BUYER])
    distinct_roles_df = select_columns(
        roles_df, [*MERCHANT, "dimension", "value"]
    ).dropDuplicates()
    actions_df = select_columns(events, [*MERCHANT, "item_id", "action_type"])
    count_exprs = {
        "m_log_count": "count(item_id)",
        "m_buy_count": f"count_if(action_type = {BUY})",
        "m_user_nunique": f"count_if(dimension = {Dimension.VISITOR:d})",
        "m_buy_user_nunique": f"count_if(dimension = {Dimension.BUYER:d})",
    }
    combined_df = actions_df.unionByName(distinct_roles_df, allowMissingColumns=True)
    rate_expr = smoothed_ratio("m_buy_user_nunique", "m_user_nunique")
    return aggregate(combined_df, MERCHANT, count_exprs).selectExpr(
        "*", f"{rate_expr} AS m_buyer_conversion_rate"
    )
