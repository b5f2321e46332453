"""Previews of the model jobs that use fewer trees and finish in a few minutes on small datasets.

MLlib runs a Spark job for each level of each tree, so training 3,000 trees is slow regardless of row
count. Each preview sets a lower tree limit; tree counts in hyperparameter searches scale
proportionally. Rows, features, folds and trials are never reduced. The tree counts are also stored in
the metadata of the result's last column. With so few trees at the default learning rate, predictions
stay close to those of the first tree: use previews as smoke tests and full jobs to draw conclusions.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from comeback.jobs import incremental, training
from comeback.models.settings import Effort, TreeSettings


def _run_preview(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    trees: int,
    elimination_trees: int = Effort.elimination_trees,
) -> DataFrame:
    budget = Effort(Fraction(trees, TreeSettings.trees), elimination_trees)
    result_df = job(spark, data_dir, effort=budget)
    metadata = {"tree_limit": trees, "elimination_trees": elimination_trees}
    return result_df.withMetadata(result_df.columns[-1], metadata)


def boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.boosted_trees_fit`` with 150 trees instead of 3,000."""
    return _run_preview(training.boosted_trees_fit, spark, data_dir, trees=150)


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.early_stopping_curve`` with 200 trees instead of 3,000."""
    return _run_preview(training.early_stopping_curve, spark, data_dir, trees=200)


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.out_of_fold_scores`` with 60 trees instead of 3,000."""
    return _run_preview(training.out_of_fold_scores, spark, data_dir, trees=60)


def fold_average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.fold_average_scores`` with 60 trees instead of 3,000."""
    return _run_preview(training.fold_average_scores, spark, data_dir, trees=60)


def fold_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.fold_importances`` with 60 trees instead of 3,000."""
    return _run_preview(training.fold_importances, spark, data_dir, trees=60)


def cross_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.cross_validation_report`` with 60 trees instead of 3,000."""
    return _run_preview(training.cross_validation_report, spark, data_dir, trees=60)


def resume_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.resume_cross_validation`` with 60 trees instead of 3,000."""
    return _run_preview(training.resume_cross_validation, spark, data_dir, trees=60)


def stream_pair_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``incremental.stream_pair_scoring`` with 60 trees instead of 3,000."""
    return _run_preview(incremental.stream_pair_scoring, spark, data_dir, trees=60)


def score_all_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``incremental.score_all_buyers`` with 60 trees instead of 3,000."""
    return _run_preview(incremental.score_all_buyers, spark, data_dir, trees=60)


def late_submission_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``incremental.late_submission_refresh`` with 60 trees instead of 3,000."""
    return _run_preview(incremental.late_submission_refresh, spark, data_dir, trees=60)


def retrain_on_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.retrain_on_selected`` with 40 trees instead of 3,000."""
    return _run_preview(training.retrain_on_selected, spark, data_dir, trees=40)


def repeat_buyer_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.repeat_buyer_submission`` with 40 trees instead of 3,000."""
    return _run_preview(training.repeat_buyer_submission, spark, data_dir, trees=40)


def delivery_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.delivery_submission`` with 40 trees instead of 3,000."""
    return _run_preview(training.delivery_submission, spark, data_dir, trees=40)


def resample_inside_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.resample_inside_folds`` with 30 trees instead of 3,000."""
    return _run_preview(training.resample_inside_folds, spark, data_dir, trees=30)


def imbalance_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.imbalance_strategy_comparison`` with 30 trees instead of 3,000."""
    return _run_preview(
        training.imbalance_strategy_comparison, spark, data_dir, trees=30
    )


def feature_block_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.feature_block_ablation`` with 30 trees instead of 3,000."""
    return _run_preview(training.feature_block_ablation, spark, data_dir, trees=30)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.grid_search`` with each tree count scaled by 1/50."""
    return _run_preview(training.grid_search, spark, data_dir, trees=60)


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.random_search`` with each tree count scaled by 1/50."""
    return _run_preview(training.random_search, spark, data_dir, trees=60)


def tuned_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.tuned_submission`` with 1/100 of the trees and 20 for feature elimination."""
    return _run_preview(
        training.tuned_submission, spark, data_dir, trees=30, elimination_trees=20
    )


def switch_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training.switch_sweep`` with 1/250 of the trees and 20 for feature elimination."""
    return _run_preview(
        training.switch_sweep, spark, data_dir, trees=12, elimination_trees=20
    )
