"""Hyperparameters and training budgets for boosted trees."""

import math
from dataclasses import dataclass, replace
from fractions import Fraction

from comeback.config import SEED


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a gradient-boosted tree model.

    MLlib has no leaf regularization, so ``l1`` and ``l2`` are recorded but have no effect.
    ``patience`` is the number of consecutive rounds without improvement before early stopping.
    """

    trees: int = 3000
    learning_rate: float = 0.01
    leaves: int = 42
    column_share: float = 0.7
    row_share: float = 1.0
    l1: float = 0.1
    l2: float = 0.1
    patience: int = 100
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.trees < 1 or self.patience < 1 or self.leaves < 2:
            raise ValueError(
                "A model needs at least one tree, two leaves and a patience of one."
            )


@dataclass(frozen=True)
class Effort:
    """A budget for tree counts. It never reduces rows, features, folds or search trials."""

    tree_share: Fraction = Fraction(1)
    elimination_trees: int = 100

    def __post_init__(self) -> None:
        if not 0 < self.tree_share <= 1 or self.elimination_trees < 1:
            raise ValueError(
                "tree_share must lie in (0, 1] and elimination_trees be positive."
            )

    def scaled(self, settings: TreeSettings = TreeSettings()) -> TreeSettings:
        """Return the settings with the tree count scaled by ``tree_share`` and rounded up."""
        return replace(settings, trees=math.ceil(settings.trees * self.tree_share))


FULL_BUDGET = Effort()
