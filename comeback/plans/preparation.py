"""Data preparation for training: features, fitted transforms and the training set."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from comeback.config import Switches
from comeback.models.training_set import TrainingSet
from comeback.operators.cleaning import split_by_origin
from comeback.operators.sampling import FOLDS
from comeback.plans.feature_table import CandidateFeatures, enabled_feature_names
from comeback.plans.model_inputs import InputRecipe, fit_recipe
from comeback.sources.matrices import export_matrices
from comeback.sources.tables import RawInputs


@dataclass(frozen=True)
class Prepared:
    """Raw features, the imputed feature table, and the recipe that converts it to model inputs."""

    candidates: CandidateFeatures
    table: DataFrame
    recipe: InputRecipe

    @classmethod
    def fit(cls, candidates: CandidateFeatures, switches: Switches) -> "Prepared":
        """Impute and filter the features according to ``switches``, then fit the recipe."""
        features_df = candidates.table(switches)
        return cls(candidates, features_df, fit_recipe(features_df, switches))

    @cached_property
    def vectors(self) -> DataFrame:
        """Origin, ids, label and ``inputs`` of every row."""
        return self.recipe.vectors(self.table)

    @property
    def train_vectors(self) -> DataFrame:
        """Feature vectors for training."""
        return split_by_origin(self.vectors)[0]

    @property
    def test_vectors(self) -> DataFrame:
        """Feature vectors for scoring."""
        return split_by_origin(self.vectors)[1]

    def training_set(self, num_folds: int = FOLDS) -> TrainingSet:
        """Assign the train rows to folds and materialize them."""
        recipe = self.recipe
        return TrainingSet.build(
            self.train_vectors, recipe.inputs, recipe.categorical, num_folds
        )

    def export(self, folder: str) -> dict[str, DataFrame]:
        """Write the three CSV matrices and the recipe to ``folder``."""
        self.recipe.save(self.table.sparkSession, folder)
        return export_matrices(*split_by_origin(self.recipe.matrix(self.table)), folder)


def prepare(
    inputs: RawInputs,
    switches: Switches = Switches(),
    precomputed: CandidateFeatures | None = None,
) -> Prepared:
    """Build the features, or reuse ``precomputed`` ones, and fit the recipe on them."""
    return Prepared.fit(
        precomputed or CandidateFeatures.build(inputs, enabled_feature_names(switches)),
        switches,
    )
