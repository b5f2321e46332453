"""K-fold cross-validation: out-of-fold scores, averaged predictions and feature importances."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from comeback.concurrency import map_concurrently
from comeback.models.boosting import Booster, Trainer, score_with_models
from comeback.models.early_stopping import fit_with_early_stopping
from comeback.models.settings import TreeSettings
from comeback.models.training_set import TrainingSet
from comeback.operators.frames import select_columns, create_small_table, union_all
from comeback.operators.importance import select_by_importance
from comeback.operators.metrics import roc_auc
from comeback.operators.screening import selected_feature_names
from comeback.schemas import PAIR_KEY
from comeback.sources import files

OUT_OF_FOLD_COLUMNS = (*PAIR_KEY, "label", "fold", "prob")


@dataclass(frozen=True)
class FoldModels:
    """Cross-validation models, keyed by their held-out fold."""

    boosters: dict[int, Booster]

    @property
    def inputs(self) -> list[str]:
        """The features used to train the models."""
        return next(iter(self.boosters.values())).layout.used

    @property
    def settings(self) -> TreeSettings:
        """The hyperparameters used to train the models."""
        return next(iter(self.boosters.values())).settings

    def held_out_scores(self, training_set: TrainingSet) -> DataFrame:
        """Return the out-of-fold prediction ``prob`` for every training row."""
        return union_all(
            select_columns(
                booster.score(training_set.held_out(fold)), OUT_OF_FOLD_COLUMNS
            )
            for fold, booster in self.boosters.items()
        )

    def pooled_auc(self, training_set: TrainingSet) -> float:
        """Compute a single AUC over all out-of-fold predictions."""
        return roc_auc(self.held_out_scores(training_set)).first().auc

    def score(self, df: DataFrame) -> DataFrame:
        """Add each model's ``prob_<fold>`` and their mean, ``prob``."""
        boosters_by_column = {
            f"prob_{fold}": booster for fold, booster in self.boosters.items()
        }
        mean_sql = f"({' + '.join(boosters_by_column)}) / {len(boosters_by_column)}"
        return score_with_models(boosters_by_column, df).selectExpr(
            "*", f"{mean_sql} AS prob"
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return split counts per feature and fold, with each model's tree and leaf counts."""
        rows = []
        for fold, booster in self.boosters.items():
            model_size = booster.tree_count, sum(map(len, booster.leaf_margins()))
            rows += [
                (name, fold, splits, *model_size)
                for name, splits in booster.split_counts().items()
            ]
        schema = "feature string, fold int, importance bigint, trees int, leaves bigint"
        return create_small_table(spark, rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the models to a new folder, writing the fold list last as a completion marker."""

        def save_fold(fold: int) -> None:
            self.boosters[fold].save(spark, f"{path}/fold-{fold}")

        map_concurrently(spark, save_fold, self.boosters)
        files.write_text(spark, f"{path}/folds.txt", " ".join(map(str, self.boosters)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FoldModels":
        """Load the models written by :meth:`save`."""
        folds = [
            int(fold) for fold in files.read_text(spark, f"{path}/folds.txt").split()
        ]
        boosters = map_concurrently(
            spark, lambda fold: Booster.load(spark, f"{path}/fold-{fold}"), folds
        )
        return cls(dict(zip(folds, boosters)))


def cross_validate(
    training_set: TrainingSet,
    settings: TreeSettings,
    expected_rounds: int = 0,
    wider: Trainer | None = None,
) -> FoldModels:
    """Fit one model per fold concurrently.

    ``expected_rounds`` estimates the number of boosting rounds. ``wider`` is an existing trainer
    for the same rows with the same features or a superset. Both only save computation and do not
    affect the result.
    """
    trainer = wider.using(training_set.layout.used) if wider else Trainer(training_set)

    def fit_fold(fold: int) -> Booster:
        return fit_with_early_stopping(trainer, fold, settings, expected_rounds)

    boosters = map_concurrently(training_set.spark, fit_fold, training_set.folds)
    return FoldModels(dict(zip(training_set.folds, boosters)))


@dataclass(frozen=True)
class RefitResult:
    """The importance-based ``selection``, and the refitted models if any feature was dropped."""

    selection: DataFrame
    models: FoldModels | None


def refit_on_selected(
    training_set: TrainingSet,
    initial_models: FoldModels,
    settings: TreeSettings,
    trainer: Trainer | None = None,
) -> RefitResult:
    """Repeat cross-validation on the most important features, using the same folds."""
    selection_df = select_by_importance(initial_models.importances(training_set.spark))
    selected_features = selected_feature_names(selection_df)
    if len(selected_features) == len(training_set.layout.used):
        return RefitResult(selection_df, None)
    rounds = max(len(booster.curve) for booster in initial_models.boosters.values())
    return RefitResult(
        selection_df,
        cross_validate(
            training_set.using(selected_features), settings, rounds, trainer
        ),
    )
