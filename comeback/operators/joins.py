"""Many-to-one joins that handle skewed join keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from comeback.functions.sql import quoted
from comeback.operators.frames import aggregate, select_columns, unique_column_name
from comeback.sources.workspace import materialize

SALT_BUCKETS = 256

BROADCAST_BYTES_SETTING = "spark.comeback.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Each key sets a few bits in one 64-bit word of the Bloom filter. The false positive rate is 0.5%
# at the default load and over 50% at the maximum, beyond which the filter is not worth building.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32
_WORDS_PER_ROW = 1024


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, preserving duplicates in ``df``.

    Adaptive query execution splits a skewed partition only if both sides come directly from the
    join's own shuffle, which is skipped for an aggregate already partitioned by the join key. The
    rebalance hint restores that shuffle. It also provides runtime size statistics, so Spark
    broadcasts the lookup exactly when it is small enough.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)


def join_lookup_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per key, salting the keys to reduce skew.

    ``spread_by`` is the expression hashed into the salt and should vary within a key. Lookup rows
    are replicated only for salts that occur, so rare keys stay cheap. ``df`` is read twice.
    """
    salt = unique_column_name("salt", df, lookup)
    salted = df.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {SALT_BUCKETS}) AS {salt}"
    )
    salted_lookup = (
        select_columns(salted, [*keys, salt]).distinct().join(lookup, list(keys))
    )
    return salted.join(salted_lookup, [*keys, salt], "left").drop(salt)


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame, row_bytes: str = "64") -> bool:
    """Check whether a materialized table fits the broadcast limit, given its in-memory row size."""
    limit = _broadcast_limit(df.sparkSession)
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= limit


def broadcast_if_small(df: DataFrame, row_bytes: str = "64") -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits the broadcast limit."""
    return df.hint("broadcast") if fits_broadcast(df, row_bytes) else df


def build_bloom_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free transform that drops most rows not matching the materialized ``keys_df``.

    There are no false negatives. The filter is capped at the broadcast limit, where it holds about
    250 times more keys than a broadcast table could. Beyond that, the transform is a no-op.
    """
    spark = keys_df.sparkSession
    num_keys = keys_df.count()
    num_words = min(
        math.ceil(max(num_keys, 1) / _KEYS_PER_WORD), _broadcast_limit(spark) // 8
    )
    if num_keys >= num_words * _MAX_KEYS_PER_WORD:
        return lambda df: df

    # Hashes are type-dependent, so cast narrower or wider key columns to the same type first.
    cast_exprs = (
        f"try_cast({quoted(name)} AS {dtype})" for name, dtype in keys_df.dtypes
    )
    key_hash = f"xxhash64({', '.join(cast_exprs)})"
    word_index = f"pmod(xxhash64({key_hash}), {num_words})"
    bit_positions = (
        f"CAST(({key_hash} >> {6 * i}) & 63 AS INT)" for i in range(_BITS_PER_KEY)
    )
    mask = " | ".join(f"shiftleft(1L, {bit})" for bit in bit_positions)

    zero_words = spark.range(num_words).selectExpr("id AS word", "0L AS mask")
    word_masks = aggregate(
        zero_words.union(keys_df.selectExpr(word_index, mask)),
        ["word"],
        {"mask": "bit_or(mask)"},
    )
    packed = aggregate(
        word_masks.selectExpr("*", f"word DIV {_WORDS_PER_ROW} AS part"),
        ["part"],
        {"masks": "sort_array(collect_list((word, mask))).mask"},
    )
    packed = materialize(packed, "key-filter")

    def apply_filter(df: DataFrame) -> DataFrame:
        part_column, masks_column = (
            unique_column_name(name, df) for name in packed.columns
        )
        part_matches = f"{part_column} = {word_index} DIV {_WORDS_PER_ROW}"
        all_bits_set = f"(({mask}) & ~{masks_column}[CAST({word_index} % {_WORDS_PER_ROW} AS INT)]) = 0"
        bloom_filter = packed.toDF(part_column, masks_column).hint("broadcast")
        return df.join(
            bloom_filter, expr(f"{part_matches} AND {all_bits_set}"), "left_semi"
        )

    return apply_filter


def build_key_prefilter(
    keys_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free transform that keeps all rows whose keys occur in ``keys_df``.

    Uses a Bloom filter if the keys cannot be broadcast; false-positive keys keep all their rows.
    """
    distinct_keys = materialize(select_columns(keys_df, keys).distinct(), "wanted-keys")
    if fits_broadcast(distinct_keys):
        return lambda df: df.join(
            distinct_keys.hint("broadcast"), list(keys), "left_semi"
        )
    return build_bloom_filter(distinct_keys)


def build_semi_join(
    keys_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that semi-joins a large table to ``keys_df`` on ``keys``.

    The keys are counted first. A small set is broadcast to filter the table during the scan. A
    large set needs a shuffle join, after a Bloom prefilter. That result is materialized, because a
    downstream aggregation would otherwise prevent Spark from splitting skewed partitions.
    """
    distinct_keys = materialize(select_columns(keys_df, keys).distinct(), "wanted-keys")
    if fits_broadcast(distinct_keys):
        return lambda df: df.join(
            distinct_keys.hint("broadcast"), list(keys), "left_semi"
        )
    prefilter = build_bloom_filter(distinct_keys)

    def apply_semi_join(df: DataFrame) -> DataFrame:
        return materialize(
            prefilter(df).join(distinct_keys, list(keys), "left_semi"), "wanted-rows"
        )

    return apply_semi_join


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows of a large table whose keys occur in ``keys_df``; see :func:`build_semi_join`."""
    return build_semi_join(keys_df, keys)(df)
