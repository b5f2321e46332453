"""DuckDB reference queries for the training jobs that do not require a model."""

from comeback.jobs.feature_tables_sql import SHORT_OBSERVATION_FLAGS

ROW_ACCOUNT = f"""
WITH train AS (
    SELECT count(*) AS given, count(*) FILTER (label = 1) AS given_positives,
        count(*) FILTER (kept) AS n, count(*) FILTER (kept AND label = 1) AS positives,
        least(positives, n - positives) AS smaller, n - smaller AS larger
    FROM (SELECT *, is_short_observation_train_user = 0 AS kept FROM ({SHORT_OBSERVATION_FLAGS}))
    WHERE origin = 'train'
),
stages(stage, rows_in, rows_out, positives_in, positives_out) AS (
    SELECT 'clean_log', count(*), count(*) FILTER (time_stamp BETWEEN 500 AND 1199), NULL, NULL
    FROM user_log
    UNION ALL SELECT 'clean_profiles', count(*), count(DISTINCT user_id), NULL, NULL FROM user_info
    UNION ALL SELECT 'test_features', count(*), count(*), NULL, NULL FROM test_pairs
    UNION ALL SELECT 'train_features', given, given, given_positives, given_positives FROM train
    UNION ALL SELECT 'observation_filter', given, n, given_positives, positives FROM train
    UNION ALL SELECT 'random_undersample', n, IF(smaller > 0, 2 * smaller, n),
        positives, IF(smaller > 0, smaller, positives) FROM train
    UNION ALL SELECT 'smote', n, IF(smaller > 1, 2 * larger, n),
        positives, IF(smaller > 1, larger, positives) FROM train
)
SELECT *, positives_in / nullif(rows_in, 0) AS positive_share_in,
    positives_out / nullif(rows_out, 0) AS positive_share_out
FROM stages
"""
