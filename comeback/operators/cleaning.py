"""Cleaning of the action log, user profiles and candidate pairs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from comeback.functions import season
from comeback.functions.sql import quoted
from comeback.operators.frames import aggregate, with_columns, select_columns
from comeback.operators.joins import join_lookup
from comeback.schemas import (
    PAIR_KEY,
    UNKNOWN_AGE,
    UNKNOWN_BRAND,
    UNKNOWN_GENDER,
    USER_KEY,
)

UNKNOWN_PROFILE = {"age_range": UNKNOWN_AGE, "gender": UNKNOWN_GENDER}

# The two oldest age bands are merged into band 6.
MERGED_AGE_BANDS = {7: 6, 8: 6}

CANDIDATE_COLUMNS = ("origin", *PAIR_KEY, "label")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key. The ``order_by`` columns must uniquely order each key's rows.

    Uses an aggregate instead of a window, so rows are partially aggregated before the shuffle.
    """
    sort_key = ", ".join(map(quoted, order_by))
    if len(order_by) > 1:
        sort_key = f"struct({sort_key})"
    value_columns = [name for name in df.columns if name not in keys]
    return aggregate(
        df,
        keys,
        {name: f"min_by({quoted(name)}, {sort_key})" for name in value_columns},
    )


def fill_unknown(df: DataFrame, codes: Mapping[str, int]) -> DataFrame:
    """Replace nulls with each column's "unknown" code."""
    return with_columns(
        df, {name: f"coalesce({quoted(name)}, {code})" for name, code in codes.items()}
    )


def recode(df: DataFrame, column: str, mapping: Mapping[int, int]) -> DataFrame:
    """Replace a column's values using ``mapping``, leaving unmapped values unchanged."""
    return df.replace(dict(mapping), subset=[column])


def normalize_merchant_column(log: DataFrame) -> DataFrame:
    """Rename ``seller_id`` to ``merchant_id``. If both exist, ``seller_id`` takes precedence."""
    if "seller_id" not in log.columns:
        return log
    return log.drop("merchant_id").withColumnRenamed("seller_id", "merchant_id")


def clean_log(log: DataFrame) -> DataFrame:
    """Filter the log to in-season events, fill null brands, and add ``abs_day`` and ``month``.

    Duplicate rows are kept because they are separate actions. Supports batch and streaming input.
    """
    return with_columns(
        normalize_merchant_column(log).filter(season.in_season("time_stamp")),
        {
            "brand_id": f"coalesce(brand_id, {UNKNOWN_BRAND})",
            "abs_day": season.day_of_season("time_stamp"),
            "month": season.extract_month("time_stamp"),
        },
    )


def clean_profiles(
    profiles: DataFrame, order_by: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Keep each user's first profile, fill nulls as "unknown" and merge the oldest age bands."""
    deduplicated = deduplicate_by_key(
        select_columns(profiles, [*USER_KEY, *UNKNOWN_PROFILE, *order_by]),
        USER_KEY,
        order_by,
    )
    return recode(
        fill_unknown(deduplicated, UNKNOWN_PROFILE), "age_range", MERGED_AGE_BANDS
    )


def union_train_test_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test pairs, tagged by ``origin``. Test rows have a null label."""
    tagged_train = train.selectExpr("'train' AS origin", "*")
    tagged_test = test.drop("label").selectExpr("'test' AS origin", "*")
    return tagged_train.unionByName(tagged_test, allowMissingColumns=True).drop("prob")


def split_by_origin(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into train and test rows by ``origin``."""
    return df.filter("origin = 'train'"), df.filter("origin = 'test'")


def join_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each pair to its user's cleaned age band and gender, defaulting to "unknown"."""
    joined = join_lookup(
        pairs, select_columns(profiles, [*USER_KEY, *UNKNOWN_PROFILE]), USER_KEY
    )
    return fill_unknown(
        select_columns(joined, [*pairs.columns, *UNKNOWN_PROFILE]), UNKNOWN_PROFILE
    )


def coerce_label(df: DataFrame) -> DataFrame:
    """Cast ``label`` to an integer, truncating toward zero. Null and invalid values become 0."""
    return with_columns(
        df, {"label": "coalesce(try_cast(try_cast(label AS DOUBLE) AS INT), 0)"}
    )


def binarize_label(df: DataFrame) -> DataFrame:
    """Map every label other than 1, including null, to 0."""
    return with_columns(df, {"label": "IF(label = 1, 1, 0)"})
