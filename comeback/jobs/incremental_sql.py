"""DuckDB reference queries for the incremental jobs, using a full recompute over all events."""

from comeback.jobs import activity_sql
from comeback.jobs.ingestion_sql import clean_events_sql

_USER_COUNTS = ", ".join(f"user_action_type_{i}_count" for i in range(4))
_PAIR_COUNTS = ", ".join(f"um_action_type_{i}_count" for i in range(4))
_ALL_EVENTS = clean_events_sql("(FROM user_log UNION ALL BY NAME FROM late_log)")

USER_COUNTERS = f"""
    SELECT user_id, user_log_count, {_USER_COUNTS}, user_abs_day_nunique, user_first_abs_day,
           user_last_abs_day, user_avg_logs_per_active_day
    FROM ({activity_sql.USER_ACTIVITY}) JOIN ({activity_sql.USER_ACTION_MIX}) USING (user_id)"""

PAIR_COUNTERS = f"""
    SELECT user_id, merchant_id, um_log_count, {_PAIR_COUNTS}, um_first_abs_day, um_last_abs_day
    FROM ({activity_sql.PAIR_ACTIVITY})
    JOIN ({activity_sql.PAIR_ACTION_MIX}) USING (user_id, merchant_id)"""

MERCHANT_CONVERSION = f"""
    SELECT merchant_id, m_log_count, m_buy_count, m_user_nunique, m_buy_user_nunique,
           m_buyer_conversion_rate
    FROM ({activity_sql.MERCHANT_FEATURES})"""

PAIRS_WITH_LATE_EVENTS = activity_sql.with_events_cte(
    f"""
    SELECT user_id, merchant_id, um_log_count, um_item_nunique, um_cat_nunique, um_brand_nunique,
           um_abs_day_nunique, {_PAIR_COUNTS}, um_first_abs_day, um_last_abs_day, last_batch_no
    FROM ({activity_sql.PAIR_ACTIVITY_FROM_EVENTS})
    JOIN ({activity_sql.PAIR_ACTION_MIX_FROM_EVENTS}) USING (user_id, merchant_id)
    LEFT JOIN (SELECT user_id, seller_id AS merchant_id, max(batch_no) AS last_batch_no
               FROM late_log WHERE time_stamp BETWEEN 500 AND 1199 GROUP BY ALL)
        USING (user_id, merchant_id)""",
    _ALL_EVENTS,
)

USERS_WITH_LATE_EVENTS = activity_sql.with_events_cte(
    f"""
    SELECT * REPLACE (coalesce(late_events, 0) AS late_events)
    FROM ({activity_sql.USER_FEATURES_FROM_EVENTS})
    LEFT JOIN (SELECT user_id, count(*) AS late_events FROM ({clean_events_sql("late_log")}) GROUP BY ALL)
        USING (user_id)""",
    _ALL_EVENTS,
)
