"""Tests for the training jobs on sample tables, covering held-out AUC and output files."""

import json
from fractions import Fraction

import pandas as pd
import pytest
from pytest import approx

from comeback.config import Switches
from comeback.jobs import previews, training
from comeback.jobs.ingestion_sql import DELIVERY_REPORT, INGESTED_PAIRS
from comeback.models.settings import Effort
from comeback.plans.preparation import prepare
from comeback.sources.tables import read_inputs
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    compute_rank_auc,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

# The learner itself is tested in test_models.py; one tree per model is enough to exercise the jobs.
SINGLE_TREE_EFFORT = Effort(Fraction(1, 3000), elimination_trees=1)
PAIR_KEYS = ["user_id", "merchant_id"]


@pytest.fixture(scope="module")
def prepared(spark, medium_dir):
    return prepare(read_inputs(spark, medium_dir))


@pytest.fixture(scope="module")
def class_sizes(prepared) -> tuple[int, int]:
    """Return the number of positive and negative training rows."""
    return tuple(
        prepared.train_vectors.selectExpr(
            "count_if(label = 1)", "count_if(label <> 1)"
        ).first()
    )


@pytest.fixture
def run(spark, medium_dir, prepared, monkeypatch):
    """Return a job runner that reuses the module-scoped prepared data."""
    for module in ("jobs.training", "jobs.incremental", "plans.prediction"):
        monkeypatch.setattr(f"comeback.{module}.prepare", lambda *_: prepared)

    def run_job(job, effort: Effort = SINGLE_TREE_EFFORT, **options) -> pd.DataFrame:
        return job(spark, medium_dir, effort=effort, **options).toPandas()

    return run_job


def assert_test_pairs_scored(scores: pd.DataFrame, prepared) -> None:
    test_pdf = (
        prepared.table.where("origin = 'test'")
        .select(*PAIR_KEYS, "um_log_count")
        .toPandas()
    )
    scores, test_pdf = (
        pdf.sort_values(PAIR_KEYS, ignore_index=True) for pdf in (scores, test_pdf)
    )
    assert scores[PAIR_KEYS].equals(test_pdf[PAIR_KEYS])
    assert (
        scores.prob.between(0, 1).all()
        and (scores.groupby(PAIR_KEYS).prob.nunique() == 1).all()
    )
    assert scores.prob.corr(test_pdf.um_log_count) > 0


def test_default_submission_with_multiple_trees(run, prepared, class_sizes, tmp_path):
    effort = Effort(Fraction(5, 3000))
    scores = run(training.repeat_buyer_submission, effort, output_dir=str(tmp_path))
    assert_test_pairs_scored(scores, prepared)
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["strategy"] == "ObsP1_Filt1_Imbsca_Var1_KB1_RFE0_Tune0_PostCV1"
    assert report["settings"]["trees"] == 5 and max(report["best_rounds"][0]) > 1
    assert report["metrics"]["oof_auc"] > 0.55
    stage_counts = pd.read_parquet(tmp_path / "row_account").set_index("stage")
    last_stage = stage_counts.loc["observation_filter"]
    assert (last_stage.positives_out, last_stage.rows_out) == (
        class_sizes[0],
        sum(class_sizes),
    )


def test_preview_records_tree_limit_in_metadata(spark, monkeypatch):
    def stub_job(spark, data_dir, effort):
        return spark.sql(f"SELECT {effort.scaled().trees} AS trees")

    monkeypatch.setattr(training, "out_of_fold_scores", stub_job)
    result = previews.out_of_fold_scores(spark, "unused")
    assert result.first().trees == result.schema["trees"].metadata["tree_limit"] < 3000


def test_unknown_archived_strategy_falls_back_to_none_and_preserves_tag():
    switches = Switches.from_archive(
        vars(Switches()) | {"imbalance_strategy": "adasyn"}
    )
    assert switches.imbalance_strategy == "none" and "_Imbada_" in switches.tag
    assert switches.preparation == Switches()


def test_tuned_submission_writes_report_and_outputs(
    run, prepared, class_sizes, tmp_path
):
    scores = run(training.tuned_submission, output_dir=str(tmp_path))
    assert_test_pairs_scored(scores, prepared)
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["strategy"] == "ObsP1_Filt1_Imbsca_Var1_KB1_RFE1_Tune1_PostCV1"
    assert len(report["inputs"]) == 50 and set(report["final_inputs"]) < set(
        report["inputs"]
    )
    assert (
        min(
            report["metrics"]["oof_auc"], report["refit_auc"], report["search_mean_auc"]
        )
        > 0.55
    )
    assert sum(report["confusion_matrix"].values()) == sum(class_sizes)
    assert len(report["top_inputs"]) == 30 and len(report["audit"]["repeats"]) == 3

    part_files = (tmp_path / f"submission_{report['strategy']}.csv").glob("*.csv")
    assert sorted(pd.concat(map(pd.read_csv, part_files)).prob) == approx(
        sorted(scores.prob)
    )
    exported = pd.read_csv(next((tmp_path / "matrices" / "test_x").glob("*.csv")))
    assert list(exported.columns) == PAIR_KEYS + report["inputs"]
    with pytest.raises(FileExistsError):
        run(training.repeat_buyer_submission, output_dir=str(tmp_path))


def test_cross_validation_report_matches_held_out_scores(run, class_sizes, tmp_path):
    report = run(training.cross_validation_report, output_dir=str(tmp_path)).iloc[0]
    scores = pd.read_parquet(tmp_path / "held_out_scores")
    assert (report.positives, report.row_count) == (class_sizes[0], sum(class_sizes))
    assert report.tp == ((scores.label == 1) & (scores.prob > 0.5)).sum()
    assert 0.55 < report.oof_auc == approx(compute_rank_auc(scores.label, scores.prob))
    assert report.oof_auc < 0.95


def test_saved_model_scores_all_pairs(run, prepared, tmp_path):
    scores = run(training.boosted_trees_fit, output_dir=str(tmp_path))
    train_pdf = scores[scores.origin == "train"]
    test_pdf = scores[scores.origin == "test"]
    assert (
        compute_rank_auc(train_pdf.label, train_pdf.prob) > 0.7
        and test_pdf.label.isna().all()
    )
    assert_test_pairs_scored(test_pdf, prepared)
    assert (
        len(json.loads((tmp_path / "model" / "recipe.json").read_text())["bin_edges"])
        == 4
    )


def test_early_stopping_curve_flags_best_round(run):
    curve = run(training.early_stopping_curve, Effort(Fraction(2, 3000)))
    assert list(curve.round_no) == [1, 2] and list(curve.tree_limit) == [2, 2]
    assert list(curve.index[curve.is_best]) == [curve.valid_auc.idxmax()]


def test_resumed_cross_validation_matches_uninterrupted_run(run, class_sizes):
    sort_keys = [*PAIR_KEYS, "label", "fold"]
    uninterrupted = run(training.out_of_fold_scores).sort_values(
        sort_keys, ignore_index=True
    )
    resumed = run(training.resume_cross_validation).sort_values(
        sort_keys, ignore_index=True
    )
    assert len(uninterrupted) == sum(class_sizes)
    assert 0.55 < compute_rank_auc(uninterrupted.label, uninterrupted.prob) < 0.95
    assert ((resumed.attempt == 1) == (resumed.fold <= 2)).all()
    pd.testing.assert_frame_equal(resumed.drop(columns="attempt"), uninterrupted)


def test_fold_average_scores_equal_mean_of_five_distinct_models(run, prepared):
    scores = run(training.fold_average_scores)
    by_fold = scores.filter(like="prob_")
    assert_test_pairs_scored(scores, prepared)
    assert by_fold.sum().nunique() == 5 and list(scores.prob) == approx(
        list(by_fold.mean(axis=1))
    )


def test_fold_importances_sum_to_split_count(run, prepared):
    for _, fold in run(training.fold_importances).groupby("fold"):
        assert sorted(fold.feature) == prepared.recipe.inputs
        assert set(fold.leaves - fold.trees) == {fold.importance.sum()}
        assert fold.importance[fold.feature.str.startswith("um_")].any()


def test_retraining_selects_features_by_cumulative_importance(run, prepared, tmp_path):
    results = run(training.retrain_on_selected, output_dir=str(tmp_path))
    assert sorted(results.feature) == prepared.recipe.inputs
    assert results.kept.equals(results.running_share.round(12) <= 0.99)
    assert (results[["first_auc", "second_auc"]] > 0.55).all(axis=None)
    assert_test_pairs_scored(pd.read_parquet(tmp_path / "test_scores"), prepared)


def test_rfe_drops_ten_percent_per_round_until_fifty_features_remain(run):
    results = run(training.recursive_feature_elimination)
    *full_steps, last_step = results.dropped_in_round.value_counts().sort_index()
    assert results.kept.sum() == 50 and results.kept.equals(
        results.dropped_in_round.isna()
    )
    assert set(full_steps) == {len(results) // 10} and last_step <= len(results) // 10
    assert results[results.kept].feature.str.startswith("um_").any()


@pytest.mark.parametrize(
    "job, trials", [(training.grid_search, 8), (training.random_search, 10)]
)
def test_hyperparameter_search_selects_single_best_trial(run, job, trials):
    rows = run(job)
    assert len(rows.drop_duplicates(["trees", "learning_rate", "leaves"])) == trials
    assert list(rows.mean_auc) == approx(
        list(rows[["auc_1", "auc_2", "auc_3"]].mean(axis=1))
    )
    assert (
        list(rows[rows.is_best].mean_auc) == [rows.mean_auc.max()]
        and rows.mean_auc.max() > 0.55
    )


def test_imbalance_comparison_reports_class_counts_and_auc_per_strategy(
    run, class_sizes, tmp_path
):
    positives, negatives = class_sizes
    expected = {
        "none": (positives, negatives, 1),
        "scale_pos_weight": (positives, negatives, negatives / positives),
        "random_undersample": (positives, positives, 1),
        "smote": (negatives, negatives, 1),
    }
    results = run(training.imbalance_strategy_comparison, output_dir=str(tmp_path))
    assert sorted(results.imbalance_strategy) == sorted(expected)
    for row in results.itertuples():
        scores = pd.read_parquet(tmp_path / row.imbalance_strategy)
        actual = row.positives, row.negatives, row.positive_weight
        assert actual == expected[row.imbalance_strategy]
        assert 0.55 < row.oof_auc == approx(compute_rank_auc(scores.label, scores.prob))


def test_resampling_inside_folds_preserves_held_out_rows(run, class_sizes):
    positives, negatives = class_sizes
    by_strategy = dict(
        list(run(training.resample_inside_folds).groupby("imbalance_strategy"))
    )
    undersampled = by_strategy["random_undersample"]
    oversampled = by_strategy["smote"]
    for fold_stats, expected_counts in (
        (undersampled, positives - undersampled.held_positives),
        (oversampled, negatives - oversampled.held_negatives),
    ):
        assert (
            fold_stats.held_positives.sum(),
            fold_stats.held_negatives.sum(),
        ) == class_sizes
        assert (
            list(fold_stats.fit_positives)
            == list(fold_stats.fit_negatives)
            == list(expected_counts)
        )
        assert fold_stats.auc.mean() > 0.55


def test_ablation_drops_one_feature_block_at_a_time(run, prepared):
    results = run(training.feature_block_ablation).set_index("dropped_block")
    dropped_counts = dict(len(prepared.recipe.inputs) - results.input_count)
    assert dropped_counts == {
        "none": 0,
        "time_windows": 21,
        "conversion_rates": 2,
        "buy_intervals": 3,
        "entropy": 1,
    }
    assert list(results.auc_change) == approx(
        list(results.oof_auc - results.oof_auc["none"])
    )
    assert (results.oof_auc > 0.55).all()


def test_switch_sweep_deduplicates_identical_configs(spark, odd_dir, tmp_path):
    smote_config = Switches(
        add_time_window_features=False,
        filter_short_observation_users=False,
        do_post_cv_feature_selection=False,
        imbalance_strategy="smote",
    )
    unbinned_config = Switches(apply_feature_binning=False, imbalance_strategy="none")
    past_runs = [
        (run_id, *vars(config).values())
        for run_id, config in enumerate([smote_config, unbinned_config, smote_config])
    ]
    tables = odd_tables.build() | {"past_runs": past_runs}
    data_dir = write_tables(tmp_path / "data", **tables)
    results = collect_sorted_rows(
        training.switch_sweep(spark, data_dir, str(tmp_path), SINGLE_TREE_EFFORT)
    )
    assert [row[:3] for row in results] == [
        (0, smote_config.tag, "run-0"),
        (1, unbinned_config.tag, "run-1"),
        (2, smote_config.tag, "run-0"),
    ]
    features = json.loads((tmp_path / "run-0" / "report.json").read_text())["inputs"]
    assert (
        "is_short_observation_train_user" in features
        and "u_logs_last_7d" not in features
    )
    submission_df = spark.read.csv(
        str(tmp_path / "run-1" / f"submission_{unbinned_config.tag}.csv"), header=True
    )
    assert submission_df.count() == len(tables["test_pairs"])


def test_delivery_submission_scores_valid_lines_and_writes_rejects(
    spark, small_dir, tmp_path
):
    scores = training.delivery_submission(
        spark, small_dir, str(tmp_path), SINGLE_TREE_EFFORT
    )
    test_pairs_sql = (
        f"SELECT user_id, merchant_id FROM ({INGESTED_PAIRS}) WHERE origin = 'test'"
    )
    assert_same_rows(scores.select(*PAIR_KEYS), run_sql(test_pairs_sql, small_dir))
    file_stats = run_sql(DELIVERY_REPORT, small_dir).to_pandas()
    rejected = pd.read_parquet(tmp_path / "rejected_lines")
    assert len(rejected) == (file_stats.data_lines - file_stats.accepted).sum() > 0
