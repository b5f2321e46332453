"""DuckDB reference queries for the feature-table jobs."""

import re
from collections.abc import Iterable

from comeback.jobs import activity_sql
from comeback.jobs.ingestion_sql import CANDIDATE_PAIRS, CLEAN_LOG
from comeback.plans.feature_table import ALL_FEATURES

_WINDOW_FEATURE_PATTERN = re.compile(r"(u|um)_.*_last_(\d+)d")
_OPTIONAL_FEATURE_PATTERN = re.compile(r"_last_\d+d|_to_|_buy_interval|_entropy")
_GAP_FEATURES = [name for name in ALL_FEATURES if name.endswith("_time_diff")]

_JOINED_FEATURES = f"""
    SELECT *, (SELECT min(abs_day) FROM ({CLEAN_LOG})) AS log_start,
              (SELECT max(abs_day) FROM ({CLEAN_LOG})) AS log_end
    FROM ({CANDIDATE_PAIRS})
    LEFT JOIN ({activity_sql.USER_FEATURES}) USING (user_id)
    LEFT JOIN ({activity_sql.PAIR_ACTIVITY}) USING (user_id, merchant_id)
    LEFT JOIN ({activity_sql.PAIR_ACTION_MIX}) USING (user_id, merchant_id)
    LEFT JOIN ({activity_sql.PAIR_EVENT_GAPS}) USING (user_id, merchant_id)
    LEFT JOIN ({activity_sql.PAIR_RECENT_ACTIVITY}) USING (user_id, merchant_id)
    LEFT JOIN ({activity_sql.MERCHANT_FEATURES}) USING (merchant_id)"""

_IS_SHORT_OBSERVATION = (
    "coalesce(origin = 'train' AND user_first_abs_day > log_start + 30, false)"
)
_SHORT_OBSERVATION_FLAG = (
    f"{_IS_SHORT_OBSERVATION}::INT AS is_short_observation_train_user"
)


def _fill_nulls_sql(feature_names: Iterable[str]) -> str:
    return ", ".join(
        f"coalesce({name}, {f'median({name}) OVER (), ' if name in _GAP_FEATURES else ''}0) AS {name}"
        for name in feature_names
    )


FEATURE_TABLE = f"""
    SELECT * EXCLUDE (late_starter) FROM (
        SELECT origin, user_id, merchant_id, label, age_range, gender, {_fill_nulls_sql(ALL_FEATURES)},
               {_IS_SHORT_OBSERVATION} AS late_starter
        FROM ({_JOINED_FEATURES})
    ) WHERE NOT late_starter"""

LEAN_FEATURE_TABLE = f"""
    SELECT origin, user_id, merchant_id, label, age_range, gender,
           {_fill_nulls_sql(name for name in ALL_FEATURES if not _OPTIONAL_FEATURE_PATTERN.search(name))}, {_SHORT_OBSERVATION_FLAG}
    FROM ({_JOINED_FEATURES})"""

CANDIDATE_ENGAGEMENT = f"""
    SELECT origin, user_id, merchant_id,
           {_fill_nulls_sql(["um_log_count", "um_item_nunique"])},
           {_fill_nulls_sql(f"um_action_type_{i}_count" for i in range(4))},
           {_fill_nulls_sql(["m_user_nunique", "m_buy_user_nunique", "m_buyer_conversion_rate"])}
    FROM ({_JOINED_FEATURES})"""

MEDIAN_FILLED_GAPS = f"""
    SELECT origin, user_id, merchant_id, {_fill_nulls_sql(_GAP_FEATURES)},
           (10 - list_count([{", ".join(f"joined.{name}" for name in _GAP_FEATURES)}]))::INT AS filled_count
    FROM ({_JOINED_FEATURES}) AS joined"""

SHORT_OBSERVATION_FLAGS = f"""
    SELECT origin, user_id, merchant_id, label, {_fill_nulls_sql(["user_first_abs_day"])}, {_SHORT_OBSERVATION_FLAG}
    FROM ({_JOINED_FEATURES})"""


def _unfilled_value_sql(name: str) -> str:
    """Build the SQL expression for a feature's value before imputation.

    A time-window feature is null unless the latest event falls within that feature's window.
    """
    if window_match := _WINDOW_FEATURE_PATTERN.fullmatch(name):
        last_day_col = (
            "user_last_abs_day" if window_match[1] == "u" else "um_last_abs_day"
        )
        return f"IF({last_day_col} > log_end - {window_match[2]}, {name}, NULL)::DOUBLE"
    return f"{name}::DOUBLE"


FILL_REPORT = f"""
    SELECT feature, count(*) AS row_count, count(*) - count(value) AS missing,
           IF(feature LIKE '%time_diff', 'median', 'zero') AS fill_rule,
           IF(fill_rule = 'median', coalesce(median(value), 0), 0) AS fill_value,
           min(value) AS min_value, max(value) AS max_value
    FROM (SELECT unnest({list(ALL_FEATURES)}) AS feature,
                 unnest([{", ".join(map(_unfilled_value_sql, ALL_FEATURES))}]) AS value
          FROM ({_JOINED_FEATURES}))
    GROUP BY feature"""
