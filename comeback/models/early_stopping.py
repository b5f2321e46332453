"""Early stopping for boosted trees, based on validation AUC."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from comeback.config import SEED
from comeback.models.boosting import Booster, Trainer
from comeback.models.settings import TreeSettings
from comeback.operators.metrics import roc_aucs
from comeback.sources.workspace import materialize, scratch_scope

# The first attempt's tree count, as a multiple of the patience.
_INITIAL_PATIENCE_MULTIPLIER = 4

# Rounds are scored in blocks of this size to bound the row count of any stage.
_ROUNDS_PER_BLOCK = 100

# Each round's margins are ranked in slices of about this many rows, with sampled boundaries.
_ROWS_PER_SLICE = 500_000
_SAMPLES_PER_SLICE = 50


class ValidationAucCurve:
    """Tracks the exact, unweighted validation AUC after each boosting round.

    Until ``last_round``, rows are materialized with their cumulative margin so that each tree
    scores each row only once.
    """

    def __init__(self, rows: DataFrame, last_round: int | None = None):
        self.aucs: list[float] = []
        self._last_round = last_round
        self._size = rows.count()
        self._rows = rows.selectExpr("label", "inputs", "0D AS margin")

    def advance(self, booster: Booster) -> None:
        """Score the next block of boosting rounds."""
        scored_rounds = len(self.aucs)
        block = booster.trees_between(
            scored_rounds, min(scored_rounds + _ROUNDS_PER_BLOCK, booster.tree_count)
        )
        leaf_margins = block.leaf_margins()
        flat_margins = np.concatenate(leaf_margins)
        num_rounds = len(leaf_margins)
        tree_offsets = np.cumsum([0, *map(len, leaf_margins[:-1])])

        @arrow_udf("array<double>")
        def accumulate_margins(base_margins: pa.Array, leaves: pa.Array) -> pa.Array:
            leaf_indices = (
                leaves.flatten().to_numpy().reshape(-1, num_rounds).astype(int)
            )
            sums = np.column_stack(
                [base_margins, flat_margins[leaf_indices + tree_offsets]]
            ).cumsum(axis=1)[:, 1:]
            return pa.ListArray.from_arrays(
                np.arange(len(leaves) + 1) * num_rounds, sums.ravel()
            )

        def with_margins(rows: DataFrame) -> DataFrame:
            margins = accumulate_margins("margin", "leaves").alias("margins")
            return block.with_leaves(rows).select("label", "inputs", margins)

        margins_df = with_margins(self._rows)
        if scored_rounds + num_rounds != self._last_round:
            margins_df = materialize(margins_df, "held-out-margins")
        self.aucs += roc_aucs(
            margins_df, "margins", self._cuts(with_margins, num_rounds)
        )
        self._rows = margins_df.selectExpr(
            "label", "inputs", "element_at(margins, -1) AS margin"
        )

    def _cuts(
        self, with_margins: Callable[[DataFrame], DataFrame], num_rounds: int
    ) -> np.ndarray:
        """Estimate per-round margin quantiles that split the rows into slices of similar size."""
        num_slices = ceil(self._size / _ROWS_PER_SLICE)
        if num_slices < 2:
            return np.empty((num_rounds, 0))
        sample_df = self._rows.sample(
            min(num_slices * _SAMPLES_PER_SLICE / self._size, 1.0), SEED
        )
        margins = (
            with_margins(sample_df)
            .select("margins")
            .toArrow()["margins"]
            .combine_chunks()
        )
        sample = margins.flatten().to_numpy().reshape(-1, num_rounds)
        return np.quantile(sample, np.arange(1, num_slices) / num_slices, axis=0).T


def find_stopping_point(
    curve: Sequence[float], patience: int
) -> tuple[int, int | None]:
    """Return the best round and the round that triggers early stopping (or None), both 1-based."""
    best_round = 1
    for current_round, auc in enumerate(curve, start=1):
        if auc > curve[best_round - 1]:
            best_round = current_round
        elif current_round - best_round >= patience:
            return best_round, current_round
    return best_round, None


def fit_with_early_stopping(
    trainer: Trainer, fold: int, settings: TreeSettings, expected_rounds: int = 0
) -> Booster:
    """Fit on the other folds until the AUC on ``fold`` has not improved for ``patience`` rounds.

    The model is truncated to its best round. MLlib can neither monitor AUC nor resume training,
    but its fits are reproducible, so the model is refitted with twice the trees until early
    stopping triggers or the tree limit is reached. The total cost is about twice the final fit.
    Only new rounds are scored, up to the stopping point. ``expected_rounds`` skips attempts that
    would be too short and does not affect the result.
    """
    validation_df = trainer.training.held_out(fold)
    initial_trees = expected_rounds + _INITIAL_PATIENCE_MULTIPLIER * settings.patience
    curve = ValidationAucCurve(validation_df, settings.trees)
    booster = None
    num_trees = 0
    with scratch_scope():
        while True:
            if len(curve.aucs) == num_trees:
                num_trees = min(settings.trees, max(initial_trees, 2 * num_trees))
                previous_booster, booster = booster, trainer.fit(
                    replace(settings, trees=num_trees), fold
                )
                # Floating-point summation order can change how a tie between splits is broken.
                if previous_booster and not booster.begins_with(previous_booster):
                    curve = ValidationAucCurve(validation_df, settings.trees)
            curve.advance(booster)
            best_round, stop_round = find_stopping_point(curve.aucs, settings.patience)
            if stop_round or len(curve.aucs) == settings.trees:
                auc_history = tuple(curve.aucs[:stop_round])
                return replace(
                    booster.first_trees(best_round),
                    settings=settings,
                    curve=auc_history,
                )
