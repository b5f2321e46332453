"""Schemas, key columns and category codes of the input tables."""

USER_KEY = ("user_id",)
MERCHANT = ("merchant_id",)
PAIR_KEY = ("user_id", "merchant_id")

# Values of the action_type column.
CLICK, CART, BUY, FAVOURITE = 0, 1, 2, 3
ACTIONS = (CLICK, CART, BUY, FAVOURITE)

# Sentinel values for "unknown".
UNKNOWN_AGE = 0
UNKNOWN_GENDER = 2
UNKNOWN_BRAND = 0

_LOG_SCHEMA = {
    "user_id": "bigint",
    "item_id": "bigint",
    "cat_id": "bigint",
    "seller_id": "bigint",
    "brand_id": "bigint",
    "time_stamp": "int",
    "action_type": "int",
}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "user_log": _LOG_SCHEMA,
    "late_log": {**_LOG_SCHEMA, "batch_no": "int"},
    "user_info": {
        "line_no": "bigint",
        "user_id": "bigint",
        "age_range": "int",
        "gender": "int",
    },
    "train_pairs": {"user_id": "bigint", "merchant_id": "bigint", "label": "int"},
    "test_pairs": {"user_id": "bigint", "merchant_id": "bigint", "prob": "double"},
    "csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "feed": "string",
        "line_text": "string",
    },
    "past_runs": {
        "run_id": "bigint",
        "add_time_window_features": "boolean",
        "add_complex_conversion_rates": "boolean",
        "add_buy_interval_features": "boolean",
        "add_entropy_features": "boolean",
        "process_observation_period": "boolean",
        "filter_short_observation_users": "boolean",
        "apply_feature_binning": "boolean",
        "apply_log_transform": "boolean",
        "apply_variance_threshold": "boolean",
        "apply_k_best": "boolean",
        "apply_rfe": "boolean",
        "do_post_cv_feature_selection": "boolean",
        "do_hyperparam_tuning": "boolean",
        "imbalance_strategy": "string",
        "tuning_method": "string",
    },
    "past_scores": {
        "run_id": "bigint",
        "user_id": "bigint",
        "merchant_id": "bigint",
        "fold": "int",
        "label": "int",
        "prob": "double",
    },
    "past_importances": {
        "run_id": "bigint",
        "feature": "string",
        "fold": "int",
        "importance": "bigint",
    },
}

# A log may use merchant_id instead of seller_id; a test file may omit the placeholder score.
COLUMN_ALIASES = {"seller_id": "merchant_id"}
OPTIONAL_COLUMNS = {("test_pairs", "prob")}


def table_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS[table].items())
