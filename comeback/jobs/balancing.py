"""Jobs that handle class imbalance in the repeat-buyer labels."""

from pyspark.sql import DataFrame, SparkSession

from comeback.operators import sampling
from comeback.operators.cleaning import binarize_label, coerce_label
from comeback.operators.neighbors import APPROXIMATE_RECALL, nearest_neighbors
from comeback.operators.smote import minority_label, smote
from comeback.plans.preparation import prepare
from comeback.schemas import PAIR_KEY
from comeback.sources.tables import read_inputs, read_table
from comeback.sources.workspace import resolve_output_folder, write_report, write_table


def _load_labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_label(read_table(spark, data_dir, "train_pairs"))


def _write_resampled(
    before: DataFrame, after: DataFrame, output_dir: str | None
) -> DataFrame:
    """Write the resampled rows and report the class distribution before and after resampling."""
    output_dir = resolve_output_folder(before.sparkSession, output_dir, "resampled")
    written_df = write_table(after, f"{output_dir}/rows")
    distributions = {
        "before": sampling.class_distribution(before),
        "after": sampling.class_distribution(written_df),
    }
    write_report(before.sparkSession, output_dir, distributions)
    return written_df


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a weight to each training pair so that both classes have equal total weight."""
    df = _load_labelled_pairs(spark, data_dir)
    return sampling.add_class_weights(
        df, sampling.positive_weight(sampling.class_sizes(df))
    )


def random_undersample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly undersample the training pairs so that every class matches the smallest in size."""
    df = _load_labelled_pairs(spark, data_dir)
    return _write_resampled(df, sampling.random_undersample(df), output_dir)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training pair to one of five shuffled folds, stratified by label."""
    return sampling.stratified_folds(_load_labelled_pairs(spark, data_dir)).drop(
        "row_no"
    )


def minority_neighbors(
    spark: SparkSession, data_dir: str, recall: float = 1.0
) -> DataFrame:
    """Find each minority-class pair's five nearest same-class neighbors in feature space.

    The search is exact by default.
    """
    train_df = binarize_label(prepare(read_inputs(spark, data_dir)).train_vectors)
    minority_df = train_df.filter(
        f"label = {minority_label(sampling.class_sizes(train_df))}"
    )
    return nearest_neighbors(
        minority_df.dropDuplicates(list(PAIR_KEY)), PAIR_KEY, recall=recall
    )


def approx_minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate minority-class nearest neighbors by searching only the closest cells."""
    return minority_neighbors(spark, data_dir, APPROXIMATE_RECALL)


def smote_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample the minority-class training vectors with SMOTE until the classes are balanced.

    Each synthetic row keeps its base row's IDs and is interpolated towards the recorded neighbor
    by the fraction ``step``.
    """
    prepared = prepare(read_inputs(spark, data_dir))
    recipe = prepared.recipe
    categorical_indices = [
        i for i, name in enumerate(recipe.inputs) if name in recipe.categorical
    ]
    train_df = binarize_label(prepared.train_vectors.drop("origin"))
    return _write_resampled(train_df, smote(train_df, categorical_indices), output_dir)
