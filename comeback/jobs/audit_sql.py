"""DuckDB reference queries for the audit jobs."""

from comeback.jobs.ingestion_sql import CLEAN_LOG, CLEAN_PROFILES
from comeback.schemas import TABLE_SCHEMAS

_INPUT_TABLES = ("user_log", "user_info", "train_pairs", "test_pairs")
_TABLE_KEYS = {
    "user_info": "user_id",
    "train_pairs": "user_id, merchant_id",
    "test_pairs": "user_id, merchant_id",
}


def _nan_to_null_sql(column: str) -> str:
    return f"IF(isnan({column}::DOUBLE), NULL, {column})"


def _duplicate_counts_sql(table: str) -> str:
    def count_duplicates(columns: str) -> str:
        return f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table}))"

    data_columns = ", ".join(
        _nan_to_null_sql(column)
        for column in TABLE_SCHEMAS[table]
        if column != "line_no"
    )
    duplicate_keys = (
        count_duplicates(_TABLE_KEYS[table]) if table in _TABLE_KEYS else "NULL::BIGINT"
    )
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count,
               {count_duplicates(data_columns)} AS repeated_rows, {duplicate_keys} AS repeated_keys
        FROM {table}"""


DUPLICATE_AUDIT = " UNION ALL ".join(map(_duplicate_counts_sql, _INPUT_TABLES))

LABEL_DISTRIBUTION = """
    SELECT label, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS label_share
    FROM train_pairs WHERE label IS NOT NULL GROUP BY label"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{dtype}' AS data_type,
               count(*) AS row_count, count({_nan_to_null_sql(column)}) AS non_null,
               min({_nan_to_null_sql(column)})::DOUBLE AS min_value,
               max({_nan_to_null_sql(column)})::DOUBLE AS max_value
        FROM {table}"""
    for table in _INPUT_TABLES
    for column, dtype in TABLE_SCHEMAS[table].items()
)

CSV_ROWS_PER_FILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, strlen('{",".join(TABLE_SCHEMAS[table])}') + 1 AS header_bytes,
               avg(strlen(concat({", ',', ".join(TABLE_SCHEMAS[table])})) + 1) AS mean_row_bytes,
               coalesce(floor((103809024 - header_bytes) / mean_row_bytes), 1000000)::BIGINT
                   AS rows_per_file
        FROM {table}"""
    for table in _INPUT_TABLES
)

_DOWNCAST_TABLES = {
    "clean_log": (
        f"({CLEAN_LOG})",
        dict.fromkeys(
            ["user_id", "item_id", "cat_id", "merchant_id", "brand_id"], "bigint"
        )
        | dict.fromkeys(["time_stamp", "action_type", "abs_day", "month"], "int"),
    ),
    "clean_profiles": (
        f"({CLEAN_PROFILES})",
        {"user_id": "bigint", "age_range": "int", "gender": "int"},
    ),
    "train_pairs": ("train_pairs", TABLE_SCHEMAS["train_pairs"]),
    "test_pairs": ("test_pairs", TABLE_SCHEMAS["test_pairs"]),
}

NARROW_COLUMN_TYPES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{dtype}' AS old_type,
               CASE WHEN whole AND low > -128 AND high < 127 THEN 'tinyint'
                    WHEN whole AND low > -32768 AND high < 32767 THEN 'smallint'
                    WHEN whole AND low > -2147483648 AND high < 2147483647 THEN 'int'
                    WHEN whole AND ('{dtype}' <> 'double' OR low > -(2 ** 63) AND high < 2 ** 63)
                        THEN 'bigint'
                    WHEN low > -3.4028234663852886e38 AND high < 3.4028234663852886e38 THEN 'float'
                    ELSE '{dtype}' END AS new_type,
               row_count
        FROM (SELECT min(v) AS low, max(v) AS high, bool_and(v = floor(v)) AS whole,
                     count(*) AS row_count
              FROM (SELECT {_nan_to_null_sql(column)} AS v FROM {source}))"""
    for table, (source, columns) in _DOWNCAST_TABLES.items()
    for column, dtype in columns.items()
)
