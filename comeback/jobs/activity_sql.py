"""DuckDB reference queries for the activity jobs, using plain sorts and distinct counts."""

from comeback.jobs.ingestion_sql import CLEAN_LOG

_WINDOW_DAYS = (7, 15, 30)
_GAP_STATISTICS = {
    "mean": "avg",
    "median": "median",
    "std": "stddev_samp",
    "min": "min",
    "max": "max",
}
_PAIR_KEYS = "user_id, merchant_id"


def with_events_cte(query: str, events_sql: str = CLEAN_LOG) -> str:
    """Wrap a query with an ``events`` CTE, which defaults to the cleaned log."""
    return f"WITH events AS ({events_sql}) SELECT * FROM ({query})"


def _action_mix_sql(prefix: str) -> str:
    counts = {
        f"{prefix}_action_type_{i}": f"count(*) FILTER (action_type = {i})"
        for i in range(4)
    }
    return ", ".join(
        [f"{count} AS {name}_count" for name, count in counts.items()]
        + [
            f"{count} / (count(item_id) + 1e-6) AS {name}_ratio"
            for name, count in counts.items()
        ]
    )


def _gap_stats_sql(
    keys: str, alias_template: str, n_stats: int = 5, where: str = "true"
) -> str:
    stats = list(_GAP_STATISTICS.items())[:n_stats]
    return f"""
        SELECT {keys}, {", ".join(f"{agg}(gap) AS {alias_template.format(s)}" for s, agg in stats)}
        FROM (SELECT *, (abs_day - lag(abs_day) OVER (PARTITION BY {keys} ORDER BY abs_day))::DOUBLE
                     AS gap
              FROM events WHERE {where})
        GROUP BY {keys}"""


def _window_features_sql(prefix: str, keys: str, n_measures: int, source: str) -> str:
    counts = [
        ("logs", "count(item_id)"),
        ("buys", "count(IF(action_type = 2, 1, NULL))"),
        ("cats", "count(DISTINCT cat_id)"),
        ("items", "count(DISTINCT item_id)"),
        ("active_days", "count(DISTINCT abs_day)"),
    ][:n_measures]
    columns = ", ".join(
        f"{count} FILTER (age < {days}) AS {prefix}_{name}_last_{days}d"
        for days in _WINDOW_DAYS
        for name, count in counts
    )
    return f"SELECT {keys}, {columns} FROM ({source}) WHERE age BETWEEN 0 AND 29 GROUP BY {keys}"


_EVENTS_WITH_AGE = "SELECT *, max(abs_day) OVER () - abs_day AS age FROM events"
_EVENTS_WITH_MONTH_END_AGE = """
    SELECT *, cutoff_day - abs_day AS age
    FROM (SELECT *, unnest([31, 61, 92, 123, 153, 184]) AS cutoff_day FROM events)"""

_USER_ACTIVITY = """
    SELECT user_id, count(item_id) AS user_log_count,
           count(DISTINCT item_id) AS user_item_nunique,
           count(DISTINCT cat_id) AS user_cat_nunique,
           count(DISTINCT merchant_id) AS user_merchant_nunique,
           count(DISTINCT nullif(brand_id, 0)) AS user_brand_nunique,
           count(DISTINCT time_stamp) AS user_time_stamp_nunique,
           count(DISTINCT abs_day) AS user_abs_day_nunique,
           count(DISTINCT month) AS user_month_nunique,
           min(abs_day) AS user_first_abs_day, max(abs_day) AS user_last_abs_day,
           user_log_count / (user_abs_day_nunique + 1e-6) AS user_avg_logs_per_active_day
    FROM events GROUP BY user_id"""

_USER_ACTION_MIX = f"""
    SELECT user_id, {_action_mix_sql("user")},
        user_action_type_1_count / (user_action_type_0_count + 1e-6) AS user_click_to_addcart_ratio,
        user_action_type_2_count / (user_action_type_1_count + 1e-6) AS user_addcart_to_buy_ratio,
        user_action_type_2_count / (user_action_type_3_count + 1e-6) AS user_fav_to_buy_ratio
    FROM events GROUP BY user_id"""

_USER_ENTROPY = """
    SELECT user_id,
           IF(count(DISTINCT cat_id) > 1, entropy(cat_id) * ln(2), NULL) AS user_cat_entropy
    FROM events GROUP BY user_id"""

_USER_BUY_INTERVALS = _gap_stats_sql(
    "user_id", "u_{}_buy_interval", 3, "action_type = 2"
)
_USER_GAPS = _gap_stats_sql("user_id", "u_{}_time_diff")
_USER_WINDOWS = _window_features_sql("u", "user_id", 5, _EVENTS_WITH_AGE)

USER_FEATURES_FROM_EVENTS = f"""
    SELECT COLUMNS(lambda c: c NOT LIKE 'u\\_%\\_last\\_%' ESCAPE '\\'),
           coalesce(COLUMNS('^u_.*_last_.*'), 0) AS '\\0'
    FROM (SELECT * FROM ({_USER_ACTIVITY})
          JOIN ({_USER_ACTION_MIX}) USING (user_id)
          JOIN ({_USER_ENTROPY}) USING (user_id)
          LEFT JOIN ({_USER_BUY_INTERVALS}) USING (user_id)
          JOIN ({_USER_GAPS}) USING (user_id)
          LEFT JOIN ({_USER_WINDOWS}) USING (user_id))"""

PAIR_ACTIVITY_FROM_EVENTS = """
    SELECT user_id, merchant_id, count(item_id) AS um_log_count,
           count(DISTINCT item_id) AS um_item_nunique, count(DISTINCT cat_id) AS um_cat_nunique,
           count(DISTINCT nullif(brand_id, 0)) AS um_brand_nunique,
           count(DISTINCT abs_day) AS um_abs_day_nunique,
           min(abs_day) AS um_first_abs_day, max(abs_day) AS um_last_abs_day,
           um_abs_day_nunique / (any_value(user_days) + 1e-6) AS um_active_days_ratio_in_user
    FROM events JOIN (
        SELECT user_id, count(DISTINCT abs_day) AS user_days FROM events GROUP BY user_id
    ) USING (user_id)
    GROUP BY user_id, merchant_id"""

PAIR_ACTION_MIX_FROM_EVENTS = (
    f"SELECT {_PAIR_KEYS}, {_action_mix_sql('um')} FROM events GROUP BY {_PAIR_KEYS}"
)

USER_ACTIVITY = with_events_cte(_USER_ACTIVITY)
USER_ACTION_MIX = with_events_cte(_USER_ACTION_MIX)
USER_CATEGORY_ENTROPY = with_events_cte(_USER_ENTROPY)
USER_BUY_INTERVALS = with_events_cte(_USER_BUY_INTERVALS)
USER_EVENT_GAPS = with_events_cte(_USER_GAPS)
USER_RECENT_ACTIVITY = with_events_cte(_USER_WINDOWS)
USER_FEATURES = with_events_cte(USER_FEATURES_FROM_EVENTS)
MONTH_END_ACTIVITY = with_events_cte(
    _window_features_sql("u", "cutoff_day, user_id", 5, _EVENTS_WITH_MONTH_END_AGE)
)
PAIR_ACTIVITY = with_events_cte(PAIR_ACTIVITY_FROM_EVENTS)
PAIR_ACTION_MIX = with_events_cte(PAIR_ACTION_MIX_FROM_EVENTS)
PAIR_EVENT_GAPS = with_events_cte(_gap_stats_sql(_PAIR_KEYS, "um_{}_time_diff"))
PAIR_RECENT_ACTIVITY = with_events_cte(
    _window_features_sql("um", _PAIR_KEYS, 2, _EVENTS_WITH_AGE)
)

MERCHANT_FEATURES = with_events_cte("""
    SELECT merchant_id, count(item_id) AS m_log_count, count(DISTINCT user_id) AS m_user_nunique,
           count(DISTINCT item_id) AS m_item_nunique, count(DISTINCT cat_id) AS m_cat_nunique,
           count(DISTINCT nullif(brand_id, 0)) AS m_brand_nunique,
           count(*) FILTER (action_type = 2) AS m_buy_count,
           count(DISTINCT user_id) FILTER (action_type = 2) AS m_buy_user_nunique,
           m_buy_user_nunique / (m_user_nunique + 1e-6) AS m_buyer_conversion_rate
    FROM events GROUP BY merchant_id""")
