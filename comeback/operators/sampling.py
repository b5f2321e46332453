"""Class weights, undersampling and stratified folds.

Sample sizes are exact, and results are deterministic for a given seed and input regardless of row
order or partitioning. ``label`` must not be null.
"""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame

from comeback.config import SEED
from comeback.functions.draws import random_bigint
from comeback.functions.sql import double, quoted
from comeback.operators.copies import number_duplicates
from comeback.operators.frames import (
    aggregate,
    window_clause,
    select_columns,
    repartition_by_keys,
)
from comeback.operators.joins import join_lookup_salted, broadcast_if_small
from comeback.sources.workspace import materialize

FOLDS = 5
MAX_CLASSES = 10_000

# Number of duplicate rows that share one replica of their vector in the salted join.
_COPIES_PER_VECTOR = 1_000
_VECTORS_PER_TASK = 100_000

# The leading bits of a row's random sort key select one of 65,536 buckets within its class.
_BUCKET_BITS = 16


def class_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count for each label."""
    class_counts = df.groupBy("label").count().orderBy("label").take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"label has over {MAX_CLASSES} values, so it cannot be a class."
        )
    return dict(class_counts)


def class_distribution(df: DataFrame) -> list[dict[str, float]]:
    """Return the row count (``rows``) and proportion (``share``) of each label, for reporting."""
    class_counts = class_sizes(df)
    total_rows = sum(class_counts.values())
    return [
        {"label": label, "rows": count, "share": count / total_rows}
        for label, count in class_counts.items()
    ]


def positive_weight(class_counts: Mapping[int, int]) -> float:
    """Return the negative-to-positive ratio, or 1 if there are no positives or labels aren't 0/1."""
    if not class_counts.get(1) or set(class_counts) - {0, 1}:
        return 1.0
    return class_counts.get(0, 0) / class_counts[1]


def add_class_weights(df: DataFrame, pos_weight: float) -> DataFrame:
    """Add a ``weight`` column: ``pos_weight`` for label 1, and 1 for all other rows."""
    return df.selectExpr("*", f"IF(label = 1, {double(pos_weight)}, 1D) AS weight")


def shuffle_within_class(df: DataFrame, rng_stream: str, seed: int = SEED) -> DataFrame:
    """Add ``row_no``, the row's 0-based position in a random permutation of its class.

    A window partitioned by label would sort a whole class in one task. Rows are instead numbered
    within buckets of their random sort key, then offset by the sizes of the preceding buckets.
    An ``inputs`` vector must be functionally dependent on the other columns; it is excluded from
    the numbering and joined back afterwards.
    """
    df = df.drop("row_no")
    ids = [quoted(name) for name in df.columns if name != "inputs"]
    sort_key = random_bigint(seed, rng_stream, [*ids, "copy_no"])
    bucketed_df = number_duplicates(df.drop("inputs")).selectExpr(
        "*",
        f"{sort_key} AS draw",
        f"shiftright({sort_key}, {64 - _BUCKET_BITS}) AS bucket",
    )
    bucket_keys = ["label", "bucket"]
    bucket_offsets = aggregate(
        bucketed_df, bucket_keys, {"members": "count(*)"}
    ).selectExpr(
        *bucket_keys,
        f"sum(members) {window_clause(['label'], 'bucket')} - members AS bucket_start",
    )
    row_no = f"bucket_start + row_number() {window_clause(bucket_keys, ', '.join(['draw', *ids]))} - 1"
    numbered_df = bucketed_df.join(bucket_offsets, bucket_keys).selectExpr(
        *ids, "copy_no", f"{row_no} AS row_no"
    )
    if "inputs" in df.columns:
        # Use a struct as a null-safe join key: unlike plain columns, its null fields compare equal.
        join_key = f"struct({', '.join(ids)}) AS identity"
        numbered_df = materialize(numbered_df, "row-numbers").selectExpr("*", join_key)
        numbered_df = _join_vectors(numbered_df, df.selectExpr(join_key, "inputs"))
    return select_columns(numbered_df, [*df.columns, "row_no"])


def _join_vectors(numbered_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Join ``inputs`` onto the materialized rows by ``identity``, shuffling the vectors only once.

    Only skewed keys, those with very many duplicates, have their vectors replicated across tasks.
    """
    is_excess = f"copy_no >= {_COPIES_PER_VECTOR}"
    row_count, excess_count = numbered_df.selectExpr(
        "count(*)", f"count_if({is_excess})"
    ).first()
    if excess_count:
        excess_keys = numbered_df.filter(is_excess).select("identity").distinct()
        skewed_keys = broadcast_if_small(materialize(excess_keys, "crowded-rows"))
        (skewed_rows, skewed_vectors), (numbered_df, vectors_df) = (
            [df.join(skewed_keys, "identity", how) for df in (numbered_df, vectors_df)]
            for how in ("left_semi", "left_anti")
        )
    # Materialized fields are nullable. Cast the key now, as a cast in the join would add a shuffle.
    key_type = numbered_df.schema["identity"].dataType
    vectors_df = vectors_df.withColumn(
        "identity", vectors_df["identity"].cast(key_type)
    )
    partitioned_df = repartition_by_keys(
        vectors_df, ["identity"], ceil(row_count / _VECTORS_PER_TASK)
    )
    joined_df = numbered_df.join(
        partitioned_df.dropDuplicates(["identity"]).hint("merge"), "identity", "left"
    )
    if not excess_count:
        return joined_df
    skewed_vectors = skewed_vectors.dropDuplicates(["identity"])
    salt_expr = f"copy_no DIV {_COPIES_PER_VECTOR}"
    return joined_df.unionByName(
        join_lookup_salted(skewed_rows, skewed_vectors, ["identity"], salt_expr)
    )


def fold_sql(num_folds: int) -> str:
    """Return a SQL expression that assigns 1-based folds round-robin by ``row_no``."""
    return f"CAST(row_no % {num_folds} + 1 AS INT)"


def stratified_folds(
    df: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``row_no`` and a random ``fold``. Within a class, fold sizes differ by at most 1."""
    return shuffle_within_class(df, "folds", seed).selectExpr(
        "*", f"{fold_sql(num_folds)} AS fold"
    )


def random_undersample(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Undersample every class to the size of the minority class, without replacement."""
    minority_size = min(class_sizes(df).values(), default=0)
    shuffled_df = shuffle_within_class(df, "undersample", seed)
    return shuffled_df.filter(f"row_no < {minority_size}").drop("row_no")
