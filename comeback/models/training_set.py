"""Materialized training data with fold assignments and class imbalance handling."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from comeback.concurrency import run_concurrently
from comeback.models.layout import InputLayout
from comeback.operators import sampling
from comeback.operators.cleaning import binarize_label
from comeback.operators.frames import with_columns, select_columns
from comeback.operators.smote import smote
from comeback.schemas import PAIR_KEY
from comeback.sources.workspace import materialize

RESAMPLING_STRATEGIES = ("random_undersample", "smote")


def _materialize_by_fold(df: DataFrame, fold_count: int, purpose: str) -> DataFrame:
    """Assign folds and materialize partitioned by fold, so scoring a fold reads only its files."""
    return materialize(sampling.stratified_folds(df, fold_count), purpose, by=["fold"])


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with the pair key, a binary ``label``, ``inputs``, ``row_no`` and ``fold``."""

    rows: DataFrame
    layout: InputLayout
    class_sizes: dict[int, int]
    positive_weight: float = 1.0
    fold_count: int = sampling.FOLDS

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        names: Sequence[str],
        categorical: Collection[str] = (),
        fold_count: int = sampling.FOLDS,
    ) -> "TrainingSet":
        """Materialize labelled vectors in stratified folds. Labels other than 1 become 0."""
        labelled_df = binarize_label(
            select_columns(vectors_df, [*PAIR_KEY, "label", "inputs"])
        )
        df = _materialize_by_fold(labelled_df, fold_count, "training-rows")
        layout, class_sizes = run_concurrently(
            df.sparkSession,
            lambda: InputLayout.fit(df, names, categorical),
            lambda: sampling.class_sizes(df),
        )
        return cls(df, layout, class_sizes, fold_count=fold_count)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.class_sizes.values())

    @property
    def folds(self) -> range:
        """The fold numbers."""
        return range(1, self.fold_count + 1)

    def using(self, inputs: Collection[str]) -> "TrainingSet":
        """Return a training set restricted to the given features, with the same rows and folds."""
        return replace(self, layout=self.layout.using(inputs))

    def refolded(self, fold_count: int) -> "TrainingSet":
        """Reassign the rows to ``fold_count`` folds, keeping the same random order."""
        df = with_columns(self.rows, {"fold": sampling.fold_sql(fold_count)})
        return replace(self, rows=df, fold_count=fold_count)

    def held_out(self, fold: int) -> DataFrame:
        """Return the rows in the given fold."""
        return self.rows.filter(f"fold = {fold}")

    def held_out_sizes(self, fold: int) -> dict[int, int]:
        """Return a fold's class sizes, derived from the round-robin fold assignment."""
        sizes = self.class_sizes.items()
        return {
            label: len(range(fold - 1, size, self.fold_count)) for label, size in sizes
        }

    def without(self, fold: int) -> "TrainingSet":
        """Return the training set excluding ``fold``. The class weight is not recomputed."""
        fold_sizes = self.held_out_sizes(fold)
        sizes = {
            label: n - fold_sizes[label]
            for label, n in self.class_sizes.items()
            if n > fold_sizes[label]
        }
        return replace(
            self, rows=self.rows.filter(f"fold <> {fold}"), class_sizes=sizes
        )

    def weighted(self) -> "TrainingSet":
        """Return the training set with balanced class weights, if both classes are present."""
        return replace(
            self, positive_weight=sampling.positive_weight(self.class_sizes) or 1.0
        )

    def balanced(self, strategy: str) -> "TrainingSet":
        """Apply a class imbalance strategy. Resampled rows are reassigned to folds.

        Splitting after resampling leaks data and inflates the metrics, because synthetic samples
        derived from a held-out row may be used for training. ``without(fold).balanced(...)``
        avoids this bias.
        """
        if strategy == "none":
            return self
        if strategy == "scale_pos_weight":
            return self.weighted()
        df = select_columns(self.rows, [*PAIR_KEY, "label", "inputs"])
        if strategy == "random_undersample":
            df = sampling.random_undersample(df)
        elif strategy == "smote":
            df = select_columns(
                smote(df, self.layout.categorical_places), [*df.columns, "step"]
            )
        else:
            raise ValueError(f"Unknown imbalance strategy {strategy!r}.")
        df = _materialize_by_fold(df, self.fold_count, "resampled-rows")
        return replace(
            self, rows=df, class_sizes=sampling.class_sizes(df), positive_weight=1.0
        )
