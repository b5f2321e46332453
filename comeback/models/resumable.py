"""Cross-validation that saves its progress so an interrupted run can be resumed."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from comeback.concurrency import map_concurrently
from comeback.models.boosting import Booster, Trainer
from comeback.models.cross_validation import FoldModels
from comeback.models.early_stopping import fit_with_early_stopping
from comeback.models.layout import InputLayout
from comeback.models.settings import TreeSettings
from comeback.models.training_set import TrainingSet
from comeback.schemas import PAIR_KEY
from comeback.sources import files
from comeback.sources.workspace import generate_unique_name


class ResumableRun:
    """A cross-validation run that stores all of its state under ``path``.

    Each step writes to a new folder and finishes by writing a table. If Spark has not marked that
    table as complete, the folder is ignored and the step is rerun.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @property
    def is_prepared(self) -> bool:
        """Whether the training data and settings have been saved."""
        return self._finished("setup", "rows") is not None

    def prepare(self, training_set: TrainingSet, settings: TreeSettings) -> None:
        """Save the training data, fold assignments and metadata needed to resume the run."""
        if self.is_prepared:
            raise FileExistsError(f"{self.path} already holds a run.")
        setup = {
            "settings": asdict(settings),
            "layout": asdict(training_set.layout),
            "class_sizes": list(training_set.class_sizes.items()),
            "positive_weight": training_set.positive_weight,
            "fold_count": training_set.fold_count,
        }
        folder = f"{self.path}/{generate_unique_name('setup')}"
        files.write_text(self.spark, f"{folder}/setup.json", json.dumps(setup))
        training_set.rows.write.parquet(f"{folder}/rows")

    def advance(self, max_folds: int | None = None) -> list[int]:
        """Run the pending folds once, up to ``max_folds``, and return the folds processed."""
        training_set, settings = self._load()
        pending = [fold for fold in training_set.folds if not self._fold_folder(fold)][
            :max_folds
        ]
        if not pending:
            return []
        attempt = len(files.glob_paths(self.spark, f"{self.path}/attempt-*.json")) + 1
        files.write_text(
            self.spark, f"{self.path}/attempt-{attempt}.json", json.dumps(pending)
        )
        trainer = Trainer(training_set)

        def run_fold(fold: int) -> None:
            folder = f"{self.path}/{generate_unique_name(f'fold-{fold}')}"
            booster = fit_with_early_stopping(trainer, fold, settings)
            booster.save(self.spark, f"{folder}/model")
            scores_df = booster.score(training_set.held_out(fold))
            scores_df = scores_df.selectExpr(
                *PAIR_KEY, "label", "fold", f"{attempt} AS attempt", "prob"
            )
            scores_df.write.parquet(f"{folder}/scores")

        map_concurrently(self.spark, run_fold, pending)
        return pending

    def scores(self) -> DataFrame:
        """Read the completed folds' out-of-fold scores, with the ``attempt`` that produced them."""
        return self.spark.read.parquet(
            *(f"{folder}/scores" for folder in self._done().values())
        )

    def models(self) -> FoldModels:
        """Load the models of the completed folds."""
        fold_folders = self._done()
        return FoldModels(
            {
                fold: Booster.load(self.spark, f"{fold_folders[fold]}/model")
                for fold in fold_folders
            }
        )

    def _finished(self, step: str, table: str) -> str | None:
        completed_paths = files.list_completed_folders(
            self.spark, f"{self.path}/{step}-*/{table}"
        )
        return completed_paths[0].removesuffix(f"/{table}") if completed_paths else None

    def _fold_folder(self, fold: int) -> str | None:
        return self._finished(f"fold-{fold}", "scores")

    def _setup(self) -> tuple[str, dict]:
        folder = self._finished("setup", "rows")
        if folder is None:
            raise FileNotFoundError(f"{self.path} holds no prepared run.")
        return folder, json.loads(files.read_text(self.spark, f"{folder}/setup.json"))

    def _done(self) -> dict[int, str]:
        _, setup = self._setup()
        folders = {
            fold: self._fold_folder(fold) for fold in range(1, setup["fold_count"] + 1)
        }
        return {fold: folder for fold, folder in folders.items() if folder}

    def _load(self) -> tuple[TrainingSet, TreeSettings]:
        folder, setup = self._setup()
        training_set = TrainingSet(
            self.spark.read.parquet(f"{folder}/rows"),
            InputLayout(**setup["layout"]),
            dict(setup["class_sizes"]),
            setup["positive_weight"],
            setup["fold_count"],
        )
        return training_set, TreeSettings(**setup["settings"])
