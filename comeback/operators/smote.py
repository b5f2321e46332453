"""SMOTE: synthetic minority oversampling (Chawla et al., JAIR 16, 2002)."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from comeback.config import SEED
from comeback.functions.draws import random_below, random_uniform
from comeback.functions.sql import array
from comeback.operators.neighbors import (
    APPROXIMATE_RECALL,
    NEIGHBORS,
    nearest_neighbors,
)
from comeback.operators.sampling import class_sizes, shuffle_within_class
from comeback.schemas import PAIR_KEY
from comeback.sources.workspace import materialize


def minority_label(class_counts: Mapping[int, int]) -> int:
    """Return the label (0 or 1) with fewer rows, or 1 on a tie."""
    return 1 if class_counts.get(1, 0) <= class_counts.get(0, 0) else 0


def smote(
    df: DataFrame,
    categorical_places: Collection[int] = (),
    k: int = NEIGHBORS,
    recall: float = APPROXIMATE_RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Balance the classes by interpolating new minority rows between nearest neighbours.

    ``df`` must have the pair ids, a 0/1 ``label`` and ``inputs``. Each ``synthetic`` row keeps the
    ids of its base row and is interpolated towards a neighbour by the fraction ``step``. Inputs at
    the indices in ``categorical_places`` are floored to a category code. No rows are added if there
    are fewer than two minority rows.
    """
    original_df = df.selectExpr(
        *(name for name in df.columns if name != "inputs"),
        "false AS synthetic",
        *(f"CAST(NULL AS BIGINT) AS neighbor_{name}" for name in PAIR_KEY),
        "CAST(NULL AS DOUBLE) AS step",
        "inputs",
    )
    class_counts = class_sizes(df)
    label = minority_label(class_counts)
    minority_count = class_counts.get(label, 0)
    synthetic_count = (
        class_counts.get(1 - label, 0) - minority_count if minority_count >= 2 else 0
    )
    if not synthetic_count:
        return original_df

    minority_df = df.filter(f"label = {label}").selectExpr(*PAIR_KEY, "label", "inputs")
    minority_df = materialize(
        shuffle_within_class(minority_df, "smote", seed), "minority"
    )
    k = min(k, minority_count - 1)
    neighbors_df = nearest_neighbors(minority_df, ["row_no"], k, recall=recall)
    neighbors_df = materialize(neighbors_df, "minority-neighbors")
    samples_df = df.sparkSession.range(synthetic_count).selectExpr(
        f"{random_below(minority_count, seed, 'base', ['id'])} AS row_no",
        f"CAST({random_below(k, seed, 'neighbor', ['id'])} + 1 AS INT) AS neighbor_no",
        f"{random_uniform(seed, 'step', ['id'])} AS step",
    )
    neighbor_inputs_df = minority_df.selectExpr(
        *(f"{c} AS neighbor_{c}" for c in ("row_no", *PAIR_KEY, "inputs"))
    )
    base_neighbor_df = neighbors_df.join(neighbor_inputs_df, "neighbor_row_no").join(
        minority_df, "row_no"
    )
    interpolated = "base + step * (neighbor_inputs[place] - base)"
    is_categorical = (
        f"array_contains(CAST({array(categorical_places)} AS ARRAY<INT>), place)"
    )
    synthetic_df = samples_df.join(
        base_neighbor_df, ["row_no", "neighbor_no"]
    ).selectExpr(
        *PAIR_KEY,
        "label",
        "true AS synthetic",
        *(f"neighbor_{name}" for name in PAIR_KEY),
        "step",
        f"transform(inputs, (base, place) -> IF({is_categorical}, floor({interpolated}), {interpolated})) AS inputs",
    )
    return original_df.unionByName(synthetic_df, allowMissingColumns=True)
