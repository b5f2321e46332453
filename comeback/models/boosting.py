"""Training and scoring of gradient-boosted trees with MLlib."""

import json
import math
import re
from collections import Counter
from collections.abc import Collection, Mapping
from copy import copy
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from comeback.concurrency import fit_slot
from comeback.models.layout import InputLayout
from comeback.models.settings import TreeSettings
from comeback.models.training_set import TrainingSet
from comeback.operators.frames import with_columns
from comeback.operators.sampling import add_class_weights, fold_sql
from comeback.sources import files
from comeback.sources.workspace import checkpoint

MIN_ROWS_PER_LEAF = 20
HISTOGRAM_BINS = 64

# Each task shuffles one histogram per node, which costs about as much as processing this many rows.
_ROWS_PER_HISTOGRAM = 25_000
_MAX_ROWS_PER_TASK = 500_000

# For each row, MLlib caches one integer per feature plus objects holding the label and residuals.
_CACHED_BYTES_PER_INPUT = 4
_CACHED_BYTES_PER_ROW = 220

# MLlib truncates the residuals' lineage this often, which bounds recomputation after executor loss.
_TREES_PER_CHECKPOINT = 20

_SPLIT_PATTERN = re.compile(r" *If \(.*")
_SPLIT_FEATURE_PATTERN = re.compile(r"If \(feature (\d+) ")
_LEAF_VALUE_PATTERN = re.compile(r"Predict: (\S+)")


@dataclass(frozen=True)
class Booster:
    """A fitted model with its input layout and training ``settings``.

    With early stopping, ``curve`` holds the validation AUC of each round up to the stopping round.
    """

    model: GBTClassificationModel
    layout: InputLayout
    settings: TreeSettings
    curve: tuple[float, ...] = ()

    @cached_property
    def _tree_texts(self) -> list[str]:
        """Each tree's MLlib debug string, which is the only view of its nodes from Python."""
        return self.model.toDebugString.split("\n  Tree ")[1:]

    @property
    def tree_count(self) -> int:
        """The number of trees in the ensemble."""
        return len(self._tree_texts)

    def split_counts(self) -> dict[str, int]:
        """Return the number of splits on each feature, including 0 for those never split on."""
        splits = Counter(
            int(idx)
            for tree in self._tree_texts
            for idx in _SPLIT_FEATURE_PATTERN.findall(tree)
        )
        return {name: splits[index] for index, name in enumerate(self.layout.used)}

    def leaf_margins(self) -> list[list[float]]:
        """Return each leaf's contribution to the margin, grouped by tree."""
        return [
            [weight * float(value) for value in _LEAF_VALUE_PATTERN.findall(tree)]
            for tree, weight in zip(
                self._tree_texts, self.model.treeWeights, strict=True
            )
        ]

    def begins_with(self, other: "Booster") -> bool:
        """Return whether this model's first trees have the same splits as those of ``other``."""
        pairs = zip(self._tree_texts, other._tree_texts)
        return all(
            _SPLIT_PATTERN.findall(tree) == _SPLIT_PATTERN.findall(other_tree)
            for tree, other_tree in pairs
        )

    def first_trees(self, num_trees: int) -> "Booster":
        """Return the model truncated to its first ``num_trees`` trees."""
        return self.trees_between(0, num_trees)

    def trees_between(self, start: int, end: int) -> "Booster":
        """Return a model with the trees from ``start`` (inclusive) to ``end`` (exclusive)."""
        if start == 0 and end >= self.tree_count:
            return self
        # PySpark does not wrap the model's constructor, so it is called on the JVM side.
        java_model = self.model._java_obj
        sliced_java_model = self.model._new_java_obj(
            java_model.getClass().getName(),
            java_model.uid(),
            java_model.trees()[start:end],
            java_model.treeWeights()[start:end],
            java_model.numFeatures(),
            java_model.numClasses(),
        )
        model = GBTClassificationModel(
            sliced_java_model.copy(java_model.extractParamMap())
        )
        model._transfer_params_from_java()
        return replace(self, model=model)

    def with_leaves(self, rows: DataFrame) -> DataFrame:
        """Add ``leaves``, the row's predicted leaf index in each tree."""
        leaves_df = _apply_model(
            self.model, self.layout.assemble(rows), leaves="leaves"
        )
        return leaves_df.withColumn("leaves", vector_to_array("leaves")).drop(
            "features"
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``prob``, the probability of label 1."""
        return score_with_models({"prob": self}, rows)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model with its input layout, settings and AUC curve to a new folder."""
        self.model.write().session(spark).save(f"{path}/trees")
        metadata = {"layout": asdict(self.layout), "settings": asdict(self.settings)}
        files.write_text(
            spark, f"{path}/fit.json", json.dumps(metadata | {"curve": self.curve})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Booster":
        """Load a model written by :meth:`save`."""
        metadata = json.loads(files.read_text(spark, f"{path}/fit.json"))
        model = GBTClassificationModel.read().session(spark).load(f"{path}/trees")
        layout = InputLayout(**metadata["layout"])
        settings = TreeSettings(**metadata["settings"])
        return cls(model, layout, settings, tuple(metadata["curve"]))


def _apply_model(
    model: GBTClassificationModel,
    rows: DataFrame,
    probability: str = "",
    leaves: str = "",
) -> DataFrame:
    """Apply the model, adding only the requested output columns."""
    # MLlib warns unless it has a probability column. An unused one is pruned and never computed.
    output_params = {
        model.probabilityCol: probability or "unused_probability",
        model.leafCol: leaves,
        model.rawPredictionCol: "",
        model.predictionCol: "",
    }
    return model.transform(rows, output_params).drop("unused_probability")


def score_with_models(boosters: Mapping[str, Booster], rows: DataFrame) -> DataFrame:
    """Add one probability column per model in a single pass. The models must share a layout."""
    scored_df = next(iter(boosters.values())).layout.assemble(rows)
    for column, booster in boosters.items():
        scored_df = _apply_model(booster.model, scored_df, probability=column)
    return scored_df.withColumns({c: vector_to_array(c)[1] for c in boosters}).drop(
        "features"
    )


def task_count(rows: int) -> int:
    """Return the number of training partitions for a row count.

    MLlib samples per partition, so this must not depend on the cluster size. More tasks mean fewer
    rows per task, but each adds its histograms to the shuffle at every tree level. The square root
    balances the two costs.
    """
    balanced_count = math.ceil(math.sqrt(rows / _ROWS_PER_HISTOGRAM))
    return max(balanced_count, math.ceil(rows / _MAX_ROWS_PER_TASK))


class Trainer:
    """Fits models on a training set that is assembled and checkpointed once, then reused."""

    def __init__(self, training_set: TrainingSet):
        if training_set.size < 2:
            raise ValueError("There are too few training rows to fit a model on.")
        self.training = training_set
        # MLlib samples by partition and position, so fix both to make training reproducible.
        partitioned_df = training_set.rows.repartition(
            task_count(training_set.size), "row_no"
        )
        partitioned_df = partitioned_df.sortWithinPartitions("row_no", "label")
        assembled_df = training_set.layout.assemble(
            add_class_weights(partitioned_df, training_set.positive_weight)
        )
        self._rows = checkpoint(
            assembled_df.selectExpr("features", "label", "weight", "fold", "row_no")
        )

    def using(self, inputs: Collection[str]) -> "Trainer":
        """Return a trainer for a subset of the features, without a shuffle."""
        trainer = copy(self)
        current_features = self.training.layout.used
        trainer.training = self.training.using(inputs)
        if trainer.training.layout.used != current_features:
            indices = [
                current_features.index(name) for name in trainer.training.layout.used
            ]
            slicer = VectorSlicer(
                inputCol="wide", outputCol="features", indices=indices
            )
            sliced_df = slicer.transform(
                self._rows.withColumnRenamed("features", "wide")
            )
            trainer._rows = checkpoint(sliced_df.drop("wide"))
        return trainer

    def refolded(self, fold_count: int) -> "Trainer":
        """Return a trainer with ``fold_count`` folds that reuses the same checkpoint."""
        trainer = copy(self)
        trainer.training = self.training.refolded(fold_count)
        trainer._rows = with_columns(self._rows, {"fold": fold_sql(fold_count)})
        return trainer

    def fit(self, settings: TreeSettings, held_out_fold: int | None = None) -> Booster:
        """Fit ``settings.trees`` trees with log loss, excluding ``held_out_fold`` if given.

        MLlib grows trees level-wise, so the depth is the smallest that allows ``settings.leaves``.
        """
        layout = self.training.layout
        train_df = self._rows
        row_count = self.training.size
        if held_out_fold:
            train_df = train_df.filter(f"fold <> {held_out_fold}")
            row_count -= sum(self.training.held_out_sizes(held_out_fold).values())
        # MLlib rejects fewer rows than categories. Uniform replication does not change the trees.
        repeats = math.ceil(layout.most_categories / max(row_count, 1))
        if repeats > 1:
            train_df = train_df.selectExpr(
                "*", f"explode(sequence(1, {repeats})) AS repeat_no"
            )
        estimator = GBTClassifier(
            weightCol="weight",
            maxIter=settings.trees,
            stepSize=settings.learning_rate,
            maxDepth=math.ceil(math.log2(settings.leaves)),
            minInstancesPerNode=MIN_ROWS_PER_LEAF * repeats,
            featureSubsetStrategy=str(float(settings.column_share)),
            subsamplingRate=settings.row_share,
            maxBins=max(HISTOGRAM_BINS, layout.most_categories),
            checkpointInterval=_TREES_PER_CHECKPOINT,
            seed=settings.seed,
        )
        row_bytes = _CACHED_BYTES_PER_ROW + _CACHED_BYTES_PER_INPUT * len(layout.used)
        with fit_slot(self.training.spark, row_count * row_bytes):
            return Booster(estimator.fit(train_df), layout, settings)
