"""Export and read the three CSV matrices that feed built-in or external models."""

from pyspark.sql import DataFrame, SparkSession

from comeback.concurrency import map_concurrently
from comeback.functions.sql import quoted
from comeback.operators import columns
from comeback.operators.copies import enrich_distinct_rows
from comeback.operators.frames import select_columns
from comeback.schemas import PAIR_KEY
from comeback.sources.csv_files import scan_csv, scan_csv_as_strings, write_csv

_PAIR_DDL = "user_id bigint, merchant_id bigint"


def export_matrices(
    train_df: DataFrame, test_df: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write ``train_x``, ``train_y`` and ``test_x``, and return them read back from the output.

    Each includes the pair ids as a join key, because row order differs between separate outputs.
    """
    train_df, test_df = columns.align_features(
        *(
            columns.sanitize_names(columns.drop_non_numeric(df))
            for df in (train_df, test_df)
        )
    )
    feature_cols = columns.feature_columns(train_df)
    matrices = {
        "train_x": select_columns(train_df, [*PAIR_KEY, *feature_cols]),
        "train_y": select_columns(train_df, [*PAIR_KEY, "label"]),
        "test_x": select_columns(test_df, [*PAIR_KEY, *feature_cols]),
    }
    written_dfs = map_concurrently(
        train_df.sparkSession,
        lambda name: write_csv(matrices[name], f"{folder}/{name}"),
        matrices,
    )
    return dict(zip(matrices, written_dfs))


def read_training_vectors(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, list[str]]:
    """Return the exported train rows with their ``label`` and ``inputs`` array, and the input names.

    Duplicate pairs have the same inputs but may have different labels, so the inputs are
    deduplicated by pair before being joined to the labels.
    """
    feature_cols = columns.feature_columns(
        scan_csv_as_strings(spark, f"{folder}/train_x")
    )
    ddl = ", ".join([_PAIR_DDL, *(f"{quoted(name)} double" for name in feature_cols)])
    inputs_df = columns.assemble_vectors(
        scan_csv(spark, f"{folder}/train_x", ddl), feature_cols
    )
    labels_df = scan_csv(spark, f"{folder}/train_y", f"{_PAIR_DDL}, label int")
    deduplicated_df = inputs_df.dropDuplicates(list(PAIR_KEY))
    # Distinct rows have no hot key, so the join can reuse the partitioning from deduplication.
    vectors_df = enrich_distinct_rows(
        labels_df, lambda df: df.join(deduplicated_df, list(PAIR_KEY), "left")
    )
    return vectors_df, feature_cols
