"""Transform and select feature table columns to produce the model inputs."""

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from comeback.config import Switches
from comeback.functions.sql import quoted
from comeback.operators import columns, screening, transforms
from comeback.operators.cleaning import UNKNOWN_PROFILE, split_by_origin
from comeback.operators.frames import create_small_table
from comeback.operators.observation import SHORT_OBSERVATION_FLAG
from comeback.schemas import PAIR_KEY
from comeback.sources import files

INPUT_STATUS = "input"


@dataclass(frozen=True)
class InputRecipe:
    """Fitted preprocessing state that converts features to model inputs.

    ``status`` maps each candidate column to ``input`` or to the reason it was excluded.
    """

    bin_edges: dict[str, list[float]]
    logged: list[str]
    categorical: list[str]
    status: dict[str, str]

    @property
    def inputs(self) -> list[str]:
        """Model input names in sorted order, which is also their order in every vector."""
        return sorted(
            name for name, status in self.status.items() if status == INPUT_STATUS
        )

    def keeping(
        self, selected_cols: Collection[str], drop_reason: str
    ) -> "InputRecipe":
        """Return a copy in which inputs not in ``selected_cols`` have the status ``drop_reason``."""
        dropped = {
            name: drop_reason for name in self.inputs if name not in selected_cols
        }
        return replace(self, status=self.status | dropped)

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop non-numeric features, sanitize names, and add binned and log-transformed columns."""
        numeric_df = columns.sanitize_names(columns.drop_non_numeric(df))
        return transforms.add_log1p_columns(
            transforms.add_bins(numeric_df, self.bin_edges), self.logged
        )

    def matrix(self, df: DataFrame) -> DataFrame:
        """Return the origin, ids, label and one column per input. Null train labels become 0."""
        label_expr = "IF(origin = 'train', coalesce(label, 0), NULL) AS label"
        return self.transform(df).selectExpr(
            "origin", *PAIR_KEY, label_expr, *map(quoted, self.inputs)
        )

    def vectors(self, df: DataFrame) -> DataFrame:
        """Return the matrix with an ``inputs`` array whose metadata lists names and categoricals."""
        categorical_cols = [name for name in self.inputs if name in self.categorical]
        vectors_df = columns.assemble_vectors(self.matrix(df), self.inputs)
        return vectors_df.withMetadata(
            "inputs", {"names": self.inputs, "categorical": categorical_cols}
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return each candidate column's categorical flag, status and vector index."""
        input_indices = {name: i for i, name in enumerate(self.inputs)}
        rows = [
            (name, name in self.categorical, status, input_indices.get(name))
            for name, status in self.status.items()
        ]
        ddl = "feature string, categorical boolean, status string, input_no int"
        return create_small_table(spark, rows, ddl)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the recipe as JSON to a model folder or a matrix export folder."""
        files.write_text(
            spark, f"{folder}/recipe.json", json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "InputRecipe":
        """Load a recipe written by :meth:`save`."""
        return cls(**json.loads(files.read_text(spark, f"{folder}/recipe.json")))


def _fit_transforms(df: DataFrame, switches: Switches) -> InputRecipe:
    """Fit the transforms and return a recipe with every raw and transformed column as an input."""
    raw_cols = columns.feature_columns(
        columns.sanitize_names(columns.drop_non_numeric(df))
    )
    bin_edges = transforms.fit_bin_edges(df) if switches.apply_feature_binning else {}
    log_candidates = transforms.LOG_FEATURES if switches.apply_log_transform else ()
    log_cols = [name for name in log_candidates if name in raw_cols]
    binned_cols = [transforms.binned_name(name) for name in bin_edges]
    categorical_cols = [
        name for name in (*UNKNOWN_PROFILE, SHORT_OBSERVATION_FLAG) if name in raw_cols
    ]
    candidates = [*raw_cols, *binned_cols, *map(transforms.log_name, log_cols)]
    return InputRecipe(
        bin_edges,
        log_cols,
        categorical_cols + binned_cols,
        dict.fromkeys(candidates, INPUT_STATUS),
    )


def _drop_low_variance(recipe: InputRecipe, train_df: DataFrame) -> InputRecipe:
    numeric_cols = [name for name in recipe.inputs if name not in recipe.categorical]
    selected = screening.selected_feature_names(
        screening.select_by_variance(recipe.transform(train_df), numeric_cols)
    )
    return recipe.keeping(selected.union(recipe.categorical), "low_variance")


def _drop_replaced_counts(recipe: InputRecipe) -> InputRecipe:
    """Drop raw counts whose binned or log-transformed version is still an input."""
    inputs = set(recipe.inputs)
    log_cols = {name for name in recipe.logged if transforms.log_name(name) in inputs}
    return recipe.keeping(inputs - log_cols - set(recipe.bin_edges), "replaced")


def fit_recipe(
    df: DataFrame, switches: Switches = Switches(), best_k: int = screening.BEST_K
) -> InputRecipe:
    """Fit the bin edges on the whole feature table and run feature selection on its train rows."""
    train_df, _ = split_by_origin(df)
    recipe = _fit_transforms(df, switches)
    if switches.apply_variance_threshold:
        recipe = _drop_low_variance(recipe, train_df)
    recipe = _drop_replaced_counts(recipe)
    if switches.apply_k_best and len(recipe.inputs) > best_k:
        ranking = screening.rank_by_anova(
            recipe.matrix(train_df), recipe.inputs, best_k
        )
        recipe = recipe.keeping(
            screening.selected_feature_names(ranking), "low_f_score"
        )
    return recipe
