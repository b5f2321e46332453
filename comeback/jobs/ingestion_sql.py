"""DuckDB reference queries for the ingestion jobs."""


def clean_events_sql(source: str) -> str:
    """Build a query that selects cleaned events from a log table or subquery."""
    return f"""
        SELECT user_id, item_id, cat_id, seller_id AS merchant_id,
               coalesce(brand_id, 0) AS brand_id, time_stamp, action_type,
               (time_stamp % 100 + [0, 31, 61, 92, 123, 153, 184][time_stamp // 100 - 4])::INT
                   AS abs_day,
               (time_stamp // 100)::INT AS month
        FROM {source} WHERE time_stamp BETWEEN 500 AND 1199"""


CLEAN_LOG = clean_events_sql("user_log")

_CLEAN_PROFILE_COLUMNS = """
    user_id,
    CASE WHEN age_range IN (7, 8) THEN 6 ELSE coalesce(age_range, 0) END AS age_range,
    coalesce(gender, 2) AS gender"""

CLEAN_PROFILES = f"""
    SELECT {_CLEAN_PROFILE_COLUMNS} FROM user_info
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no) = 1"""

STACKED_PAIRS = """
    SELECT 'train' AS origin, user_id, merchant_id, label FROM train_pairs
    UNION ALL SELECT 'test', user_id, merchant_id, NULL FROM test_pairs"""

CANDIDATE_PAIRS = f"""
    SELECT origin, user_id, merchant_id, label,
           coalesce(age_range, 0) AS age_range, coalesce(gender, 2) AS gender
    FROM ({STACKED_PAIRS}) LEFT JOIN ({CLEAN_PROFILES}) USING (user_id)"""

# Each CSV line with its feed's required fields as strings, in a fixed order, and its validation
# status.
_VALIDATED_LINES = r"""
    WITH split AS (
        SELECT *, [nullif(trim(f, ' ' || chr(13)), '') FOR f IN string_split(line_text, ',')]
                      AS cells
        FROM csv_lines
    ), headers AS (
        SELECT feed, file_name, len(cells) AS width,
               CASE feed
                   WHEN 'user_log' THEN ['user_id', 'item_id', 'cat_id',
                       IF(list_contains(cells, 'seller_id'), 'seller_id', 'merchant_id'),
                       'brand_id', 'time_stamp', 'action_type']
                   WHEN 'user_info' THEN ['user_id', 'age_range', 'gender']
                   WHEN 'train' THEN ['user_id', 'merchant_id', 'label']
                   WHEN 'test' THEN ['user_id', 'merchant_id']
               END AS needed,
               [list_position(cells, name) FOR name IN needed] AS places
        FROM split WHERE line_no = 1
    ), picked AS (
        SELECT *, coalesce(list_count(places) = len(places), false) AS header_ok,
               [cells[place] FOR place IN places] AS texts
        FROM split LEFT JOIN headers USING (feed, file_name)
    )
    SELECT feed, file_name, line_no, header_ok, texts,
           [try_cast(split_part(t, '.', 1) AS BIGINT) FOR t IN texts] AS numbers,
           CASE WHEN line_no = 1 THEN NULL
                WHEN NOT header_ok THEN 'bad_header'
                WHEN trim(line_text, ' ' || chr(13)) = '' THEN 'blank'
                WHEN len(cells) <> width THEN 'wrong_width'
                WHEN list_bool_or([needed[i] <> 'label' AND NOT regexp_full_match(texts[i],
                        IF(needed[i] LIKE '%_id', '-?[0-9]{1,18}(\.0+)?', '-?[0-9]{1,9}(\.0+)?'))
                    FOR i IN generate_series(1, len(needed))]) THEN 'bad_number'
                WHEN list_bool_or([texts[i] IS NULL
                        AND needed[i] IN ('user_id', 'seller_id', 'merchant_id', 'action_type')
                    FOR i IN generate_series(1, len(needed))]) THEN 'missing_value'
                ELSE 'accepted' END AS verdict
    FROM picked"""

INGESTED_LOG = f"""
    SELECT file_name, line_no, numbers[1] AS user_id, numbers[2] AS item_id, numbers[3] AS cat_id,
           numbers[4] AS merchant_id, numbers[5] AS brand_id, numbers[6]::INT AS time_stamp,
           numbers[7]::INT AS action_type
    FROM ({_VALIDATED_LINES}) WHERE feed = 'user_log' AND verdict = 'accepted'"""

INGESTED_PROFILES = f"""
    SELECT {_CLEAN_PROFILE_COLUMNS}, file_name, line_no
    FROM (
        SELECT file_name, line_no, numbers[1] AS user_id, numbers[2]::INT AS age_range,
               numbers[3]::INT AS gender
        FROM ({_VALIDATED_LINES}) WHERE feed = 'user_info' AND verdict = 'accepted'
    ) QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_name, line_no) = 1"""

INGESTED_PAIRS = rf"""
    SELECT file_name, line_no, feed AS origin, numbers[1] AS user_id, numbers[2] AS merchant_id,
           CASE WHEN feed = 'test' THEN NULL
                WHEN regexp_full_match(texts[3], '[+-]?[0-9]{{1,9}}(\.[0-9]+)?') THEN numbers[3]
                ELSE 0 END::INT AS label
    FROM ({_VALIDATED_LINES}) WHERE feed IN ('train', 'test') AND verdict = 'accepted'"""

_LINE_STATUSES = (
    "bad_header",
    "blank",
    "wrong_width",
    "bad_number",
    "missing_value",
    "accepted",
)

DELIVERY_REPORT = f"""
    SELECT feed, file_name, bool_or(header_ok) AS header_ok, count(verdict) AS data_lines,
           {", ".join(f"count(*) FILTER (verdict = '{status}') AS {status}" for status in _LINE_STATUSES)}
    FROM ({_VALIDATED_LINES}) GROUP BY feed, file_name"""
