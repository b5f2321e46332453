"""Jobs that evaluate archived runs using out-of-fold predictions and feature importances."""

from pyspark.sql import DataFrame, SparkSession

from comeback.config import TAG_PARTS, TAG_STRATEGY_PREFIX_LENGTH
from comeback.functions.sql import text
from comeback.operators import estimates, importance, metrics
from comeback.operators.frames import select_columns
from comeback.schemas import TABLE_SCHEMAS
from comeback.sources.tables import read_table

_RUN_KEYS = ("run_id",)


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.clean_scores(read_table(spark, data_dir, "past_scores"))


def _run_tag_expr() -> str:
    """Build the SQL equivalent of ``Switches.tag`` over the ``past_runs`` columns."""

    def format_switch(switch: str) -> str:
        is_string = TABLE_SCHEMAS["past_runs"][switch] == "string"
        return (
            f"left({switch}, {TAG_STRATEGY_PREFIX_LENGTH})"
            if is_string
            else f"IF({switch}, '1', '0')"
        )

    parts = (
        f"{text(prefix)} || {format_switch(switch)}"
        for prefix, switch in TAG_PARTS.items()
    )
    return f"concat_ws('_', {', '.join(parts)})"


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag and five out-of-fold metrics for each run.

    Runs without scores default to 0.5 for AUC and 0 for the other metrics.
    """
    runs_df = read_table(spark, data_dir, "past_runs").selectExpr(
        "run_id", f"{_run_tag_expr()} AS strategy"
    )
    report_df = runs_df.join(
        metrics.compute_metrics(_load_scores(spark, data_dir), _RUN_KEYS),
        "run_id",
        "left",
    )
    default_metrics = dict.fromkeys(metrics.METRIC_NAMES, 0.0) | {
        "oof_auc": metrics.CHANCE_AUC
    }
    return select_columns(
        report_df, ["run_id", "strategy", *metrics.METRIC_NAMES]
    ).fillna(default_metrics)


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run, pooling scores across folds."""
    return metrics.roc_auc(_load_scores(spark, data_dir), _RUN_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC to within 0.002 in a single pass, without sorting the scores."""
    return estimates.roc_auc(_load_scores(spark, data_dir), _RUN_KEYS)


def fold_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by mean fold AUC and report the AUC range across folds."""
    return metrics.rank_by_fold_auc(_load_scores(spark, data_dir), "run_id")


def merchant_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run and merchant."""
    return metrics.roc_auc(_load_scores(spark, data_dir), [*_RUN_KEYS, "merchant_id"])


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each run and class, plus each run's macro F1."""
    return metrics.class_metrics(_load_scores(spark, data_dir), _RUN_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs by true and predicted class for each run."""
    return metrics.confusion_matrix(_load_scores(spark, data_dir), _RUN_KEYS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall and F1 at thresholds from 5% to 95%.

    Use the results to choose a threshold for targeting users.
    """
    return metrics.threshold_sweep(_load_scores(spark, data_dir), _RUN_KEYS)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 features by mean importance for each run."""
    return importance.top_features(
        read_table(spark, data_dir, "past_importances"), _RUN_KEYS
    )


def cumulative_importance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the features within the 99% cumulative importance threshold for each run."""
    return importance.select_by_importance(
        read_table(spark, data_dir, "past_importances"), _RUN_KEYS
    )
