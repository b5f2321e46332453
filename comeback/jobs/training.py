"""Model training jobs.

Each model has up to 3,000 trees. A smaller ``effort`` budget reduces only the tree counts;
:mod:`comeback.jobs.previews` defines a suitable budget for each job.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from comeback.concurrency import map_concurrently, run_concurrently
from comeback.config import Switches
from comeback.functions.sql import double, text
from comeback.models import elimination, tuning
from comeback.models.boosting import Booster, Trainer
from comeback.models.cross_validation import cross_validate, refit_on_selected
from comeback.models.early_stopping import fit_with_early_stopping
from comeback.models.resumable import ResumableRun
from comeback.models.settings import FULL_BUDGET, Effort, TreeSettings
from comeback.models.training_set import RESAMPLING_STRATEGIES, TrainingSet
from comeback.operators import metrics
from comeback.operators.frames import select_columns, create_small_table
from comeback.plans import accounting, experiments, prediction
from comeback.plans.model_inputs import InputRecipe
from comeback.plans.prediction import RunConfig
from comeback.plans.preparation import Prepared, prepare
from comeback.schemas import PAIR_KEY
from comeback.sources.csv_files import resolve_input_paths
from comeback.sources.delivery import ingest_inputs
from comeback.sources.matrices import read_training_vectors
from comeback.sources.tables import read_inputs, read_table
from comeback.sources.workspace import resolve_output_folder, write_table

# A higher learning rate, smaller trees and fewer folds let early stopping end a run much sooner.
FAST_RUN_CONFIG = RunConfig(
    settings=TreeSettings(trees=500, learning_rate=0.05, leaves=20, patience=10),
    folds=3,
)


def _prepared(spark: SparkSession, data_dir: str) -> Prepared:
    return prepare(read_inputs(spark, data_dir))


def _load_weighted_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return _prepared(spark, data_dir).training_set().weighted()


def repeat_buyer_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    effort: Effort = FULL_BUDGET,
    switches: Switches = Switches(),
) -> DataFrame:
    """Run the full pipeline and write a repeat-purchase probability for every test pair.

    Reads Parquet or CSV with a header row. Also writes the three model matrices and a report with
    the input audit, the held-out metrics and the most important features.
    """
    output_dir = resolve_output_folder(spark, output_dir, "run")
    config = RunConfig(switches, effort=effort)
    return prediction.predict_repeat_buyers(
        spark, data_dir, output_dir, config
    ).predictions


def configured_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig = FAST_RUN_CONFIG,
) -> DataFrame:
    """Run the full pipeline with the given config and return one row per saved fold model."""
    output_dir = resolve_output_folder(spark, output_dir, "configured-run")
    paths = resolve_input_paths(spark, data_dir)
    prediction.predict_repeat_buyers(
        spark, paths, output_dir, replace(config, keep_models=True)
    )
    return prediction.describe_kept_models(spark, output_dir)


def run_row_accounting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report row counts and label ratios before and after each stage and resampling strategy."""
    output_dir = resolve_output_folder(spark, output_dir, "row-account")
    inputs = read_inputs(spark, data_dir)
    prepared = prepare(inputs)
    resampled = map_concurrently(
        spark, prepared.training_set().balanced, RESAMPLING_STRATEGIES
    )
    by_strategy = dict(zip(RESAMPLING_STRATEGIES, resampled))
    counts = accounting.count_preparation(inputs, prepared.candidates)
    counts += accounting.count_training(prepared, Switches(), by_strategy)
    return write_table(
        accounting.account_table(spark, counts), f"{output_dir}/row_account"
    )


def tuned_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    effort: Effort = FULL_BUDGET,
) -> DataFrame:
    """Run the full pipeline with recursive feature elimination and random search enabled.

    The report also lists the selected features and the best hyperparameters with their mean AUC.
    """
    switches = Switches(apply_rfe=True, do_hyperparam_tuning=True)
    return repeat_buyer_submission(spark, data_dir, output_dir, effort, switches)


def delivery_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    effort: Effort = FULL_BUDGET,
) -> DataFrame:
    """Run the default pipeline on a raw CSV delivery, quarantining invalid lines."""
    output_dir = resolve_output_folder(spark, output_dir, "delivery-run")
    inputs, rejected = ingest_inputs(read_table(spark, data_dir, "csv_lines"))
    write_table(rejected, f"{output_dir}/rejected_lines")
    return prediction.run(inputs, output_dir, RunConfig(effort=effort)).predictions


def switch_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    effort: Effort = FULL_BUDGET,
) -> DataFrame:
    """Rerun every archived experiment on this season's data and return one metrics row per run.

    Each run writes its predictions, matrices and report to its ``run_folder`` under ``output_dir``.
    """
    output_dir = resolve_output_folder(spark, output_dir, "sweep")
    runs = read_table(spark, data_dir, "past_runs")
    return experiments.sweep_switches(
        read_inputs(spark, data_dir), runs, output_dir, effort
    )


def cross_validation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    effort: Effort = FULL_BUDGET,
) -> DataFrame:
    """Export the matrices, cross-validate using only those files, and write scores and metrics."""
    output_dir = resolve_output_folder(spark, output_dir, "cross-validation")
    matrices_dir = f"{output_dir}/matrices"
    _prepared(spark, data_dir).export(matrices_dir)

    vectors, feature_names = read_training_vectors(spark, matrices_dir)
    categorical = InputRecipe.load(spark, matrices_dir).categorical
    training = TrainingSet.build(vectors, feature_names, categorical).weighted()
    models = cross_validate(training, effort.scaled())
    scores = write_table(
        models.held_out_scores(training), f"{output_dir}/held_out_scores"
    )
    report = metrics.compute_metrics(scores).selectExpr(
        f"{text(Switches(do_post_cv_feature_selection=False).tag)} AS strategy",
        "positives + negatives AS row_count",
        "* EXCEPT (negatives)",
    )
    return write_table(report, f"{output_dir}/metrics")


def boosted_trees_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    effort: Effort = FULL_BUDGET,
) -> DataFrame:
    """Fit one class-weighted model on all training rows, save and reload it, and score all pairs.

    ``model/`` holds the trees, their feature names and the recipe with its bin edges. Training rows
    are scored in-sample; use :func:`out_of_fold_scores` for out-of-sample scores.
    """
    model_dir = f"{resolve_output_folder(spark, output_dir, 'fit')}/model"
    prepared = _prepared(spark, data_dir)
    settings = effort.scaled()
    Trainer(prepared.training_set().weighted()).fit(settings).save(spark, model_dir)
    prepared.recipe.save(spark, model_dir)

    vectors = InputRecipe.load(spark, model_dir).vectors(prepared.table)
    scored = Booster.load(spark, model_dir).score(vectors)
    label_expr = "CAST(label = 1 AS INT) AS label"
    return scored.selectExpr(
        "origin", *PAIR_KEY, label_expr, "prob", f"{settings.trees} AS tree_limit"
    )


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    effort: Effort = FULL_BUDGET,
) -> DataFrame:
    """Return the fold 1 validation AUC per boosting round and save the model at its best round."""
    model_dir = f"{resolve_output_folder(spark, output_dir, 'early-stop')}/model"
    prepared = _prepared(spark, data_dir)
    settings = effort.scaled()
    model = fit_with_early_stopping(
        Trainer(prepared.training_set().weighted()), 1, settings
    )
    model.save(spark, model_dir)
    prepared.recipe.save(spark, model_dir)
    rows = [
        (num_trees, auc, num_trees == model.tree_count, settings.trees)
        for num_trees, auc in enumerate(model.curve, start=1)
    ]
    ddl = "round_no int, valid_auc double, is_best boolean, tree_limit int"
    return create_small_table(spark, rows, ddl)


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, effort: Effort = FULL_BUDGET
) -> DataFrame:
    """Score each training pair with the fold model that was not trained on it."""
    training = _load_weighted_training_set(spark, data_dir)
    return cross_validate(training, effort.scaled()).held_out_scores(training)


def fold_average_scores(
    spark: SparkSession, data_dir: str, effort: Effort = FULL_BUDGET
) -> DataFrame:
    """Return each test pair with the probabilities from all five fold models and their mean."""
    prepared = _prepared(spark, data_dir)
    models = cross_validate(prepared.training_set().weighted(), effort.scaled())
    return models.score(prepared.test_vectors).drop("origin", "label", "inputs")


def fold_importances(
    spark: SparkSession, data_dir: str, effort: Effort = FULL_BUDGET
) -> DataFrame:
    """Return the split-count importance of each feature in each fold model.

    ``trees`` and ``leaves`` give the size of the model, which is truncated at its best round.
    """
    return cross_validate(
        _load_weighted_training_set(spark, data_dir), effort.scaled()
    ).importances(spark)


def retrain_on_selected(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    effort: Effort = FULL_BUDGET,
) -> DataFrame:
    """Refit on the features covering 99% of total importance and compare AUC before and after.

    The written test scores come from the refitted models if there are any, else the initial ones.
    """
    output_dir = resolve_output_folder(spark, output_dir, "refit")
    prepared = _prepared(spark, data_dir)
    settings = effort.scaled()
    training = prepared.training_set().weighted()
    trainer = Trainer(training)
    initial_models = cross_validate(training, settings, wider=trainer)
    refit = refit_on_selected(training, initial_models, settings, trainer)
    test_scores = (refit.models or initial_models).score(prepared.test_vectors)
    first_auc, second_auc, _ = run_concurrently(
        spark,
        lambda: initial_models.pooled_auc(training),
        lambda: refit.models.pooled_auc(training) if refit.models else None,
        lambda: write_table(
            select_columns(test_scores, [*PAIR_KEY, "prob"]),
            f"{output_dir}/test_scores",
        ),
    )
    return refit.selection.selectExpr(
        "*", f"{double(first_auc)} AS first_auc", f"{double(second_auc)} AS second_auc"
    )


def recursive_feature_elimination(
    spark: SparkSession, data_dir: str, effort: Effort = FULL_BUDGET
) -> DataFrame:
    """Report whether each feature is among the 50 selected by RFE, or the round that dropped it."""
    training = _prepared(spark, data_dir).training_set()
    trainer = elimination.plain_trainer(training)
    selected, dropped = elimination.eliminate(training, effort=effort, plain=trainer)
    final_splits = elimination.count_splits(selected, effort, trainer)
    rows = [(name, True, None, splits) for name, splits in final_splits.items()]
    rows += [(name, False, *drop_info) for name, drop_info in dropped.items()]
    ddl = "feature string, kept boolean, dropped_in_round int, last_importance bigint"
    return create_small_table(spark, rows, ddl)


def grid_search(
    spark: SparkSession, data_dir: str, effort: Effort = FULL_BUDGET
) -> DataFrame:
    """Return three-fold AUCs for eight combinations of tree count, learning rate and leaf count.

    ``trees_fitted`` is the tree count after applying the ``effort`` budget.
    """
    trials = tuning.search(
        _load_weighted_training_set(spark, data_dir), tuning.grid_settings(), effort
    )
    return tuning.trial_table(spark, trials, tuning.GRID).drop("trial")


def random_search(
    spark: SparkSession, data_dir: str, effort: Effort = FULL_BUDGET
) -> DataFrame:
    """Return three-fold AUCs for ten hyperparameter combinations sampled from 20,480."""
    trials = tuning.search(
        _load_weighted_training_set(spark, data_dir), tuning.random_settings(), effort
    )
    return tuning.trial_table(spark, trials, tuning.RANDOM_SPACE)


def imbalance_strategy_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    effort: Effort = FULL_BUDGET,
) -> DataFrame:
    """Compare held-out metrics across the four class imbalance strategies.

    Writes each strategy's held-out scores. As in the full pipeline, resampling happens before the
    fold split, so class sizes and metrics describe the resampled rows.
    """
    output_dir = resolve_output_folder(spark, output_dir, "strategy-scores")
    training = _prepared(spark, data_dir).training_set()
    return experiments.compare_imbalance_strategies(
        training, effort.scaled(), output_dir
    )


def resample_inside_folds(
    spark: SparkSession, data_dir: str, effort: Effort = FULL_BUDGET
) -> DataFrame:
    """Return unbiased fold AUCs for undersampling and SMOTE, never resampling held-out rows."""
    training = _prepared(spark, data_dir).training_set()
    return experiments.resample_inside_folds(training, effort.scaled())


def feature_block_ablation(
    spark: SparkSession, data_dir: str, effort: Effort = FULL_BUDGET
) -> DataFrame:
    """Measure each optional feature block's contribution to the held-out AUC."""
    return experiments.ablate_feature_blocks(
        _load_weighted_training_set(spark, data_dir), effort.scaled()
    )


def resume_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    effort: Effort = FULL_BUDGET,
    first_attempt_folds: int = 2,
) -> DataFrame:
    """Cross-validate in two attempts, with the second resuming only from the first's checkpoint.

    If ``output_dir`` holds an interrupted run, skips the first attempt and resumes that run.
    """
    output_dir = resolve_output_folder(spark, output_dir, "resumable")
    first_attempt = ResumableRun(spark, output_dir)
    if not first_attempt.is_prepared:
        first_attempt.prepare(
            _load_weighted_training_set(spark, data_dir), effort.scaled()
        )
        first_attempt.advance(first_attempt_folds)
    resumed = ResumableRun(spark, output_dir)
    resumed.advance()
    return resumed.scores()
