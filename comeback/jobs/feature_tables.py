"""Jobs that join features to the train and test pairs."""

from pyspark.sql import DataFrame, SparkSession

from comeback.concurrency import run_concurrently
from comeback.config import Switches
from comeback.operators import features, imputation, observation
from comeback.operators.cleaning import clean_log, split_by_origin
from comeback.plans import feature_table as plan
from comeback.sources.tables import read_inputs
from comeback.sources.workspace import (
    materialize,
    resolve_output_folder,
    write_report,
    write_table,
)

LEAN_SWITCHES = Switches(
    add_time_window_features=False,
    add_complex_conversion_rates=False,
    add_buy_interval_features=False,
    add_entropy_features=False,
    filter_short_observation_users=False,
)

_ENGAGEMENT_FEATURES = (
    "um_log_count",
    "um_item_nunique",
    *features.PAIR_ACTION_COUNTS,
    "m_user_nunique",
    "m_buy_user_nunique",
    "m_buyer_conversion_rate",
)


def feature_table(
    spark: SparkSession, data_dir: str, switches: Switches = Switches()
) -> DataFrame:
    """Return each candidate pair with its user profile and all 81 features, with nulls imputed.

    Train rows for users with a short observation period are dropped. Duplicate pairs are preserved,
    and only ``label`` can be null. This table is the input to every model job.
    """
    return plan.build_feature_table(read_inputs(spark, data_dir), switches)


def lean_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table without the optional feature blocks.

    Train rows for users with a short observation period are flagged instead of dropped.
    """
    return feature_table(spark, data_dir, LEAN_SWITCHES)


def feature_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's null count after the joins, imputed value and range.

    Covers all pairs, before the observation filter. A time-window feature is null when its window
    contains no events.
    """
    return plan.CandidateFeatures.build(read_inputs(spark, data_dir)).fill_report()


def _load_pairs_with_features(
    spark: SparkSession, data_dir: str, names: tuple[str, ...]
) -> DataFrame:
    inputs = read_inputs(spark, data_dir)
    pairs_df = plan.candidate_pairs(inputs).drop("label")
    return plan.join_features(pairs_df, clean_log(inputs.user_log), names)


def candidate_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-merchant activity and merchant conversion features for each candidate pair."""
    return imputation.fill_zero(
        _load_pairs_with_features(spark, data_dir, _ENGAGEMENT_FEATURES),
        _ENGAGEMENT_FEATURES,
    )


def gap_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten time-gap statistics per candidate pair, imputing nulls with exact medians.

    Medians are computed over the candidate pairs. ``filled_count`` is the number of imputed values
    in each row.
    """
    gaps_df = materialize(
        _load_pairs_with_features(spark, data_dir, plan.MEDIAN_FILLED_FEATURES),
        "candidate-gaps",
    )
    null_count_expr = " + ".join(
        f"CAST({name} IS NULL AS INT)" for name in plan.MEDIAN_FILLED_FEATURES
    )
    with_null_count_df = gaps_df.selectExpr("*", f"{null_count_expr} AS filled_count")
    return imputation.fill_median(with_null_count_df, plan.MEDIAN_FILLED_FEATURES)


def short_observation_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag short-observation train pairs, then write the remaining train pairs and all test pairs.

    Users first seen more than 30 days after the start of the log have had less time to accumulate
    events, so their counts would bias the model.
    """
    output_dir = resolve_output_folder(spark, output_dir, "observed-pairs")
    flagged_df = materialize(
        plan.build_flagged_counts(read_inputs(spark, data_dir)), "flagged-pairs"
    )
    train_df, test_df = split_by_origin(observation.drop_short_observation(flagged_df))
    count_before, count_after, _ = run_concurrently(
        spark,
        lambda: split_by_origin(flagged_df)[0].count(),
        lambda: write_table(train_df, f"{output_dir}/train").count(),
        lambda: write_table(test_df, f"{output_dir}/test"),
    )
    write_report(
        spark,
        output_dir,
        {"train_rows_before": count_before, "train_rows_after": count_after},
    )
    return flagged_df
