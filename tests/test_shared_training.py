"""Test that fits on the same rows reuse their partitioning and match independent fits."""

from dataclasses import replace
from fractions import Fraction
from types import SimpleNamespace

import pytest
from comeback.jobs import training as jobs
from comeback.models import boosting
from comeback.models.boosting import Trainer
from comeback.models.layout import InputLayout
from comeback.models.settings import Effort, TreeSettings
from comeback.models.training_set import TrainingSet
from comeback.operators.metrics import METRIC_NAMES

FEATURE_NAMES = ["code", "flat", "signal", "user_cat_entropy"]
SETTINGS = TreeSettings(trees=1, leaves=4)
SINGLE_TREE_EFFORT = Effort(Fraction(1, 3000), elimination_trees=1)


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    vectors = spark.range(0, 400, 1, 2).selectExpr(
        "id AS user_id",
        "1L AS merchant_id",
        "int(pmod(hash(id), 600) < id + 200 * (id % 2)) AS label",
        "array(double(7 * (id % 4)), 1D, double(id), double(hash(id, 1))) AS inputs",
    )
    return TrainingSet.build(vectors, FEATURE_NAMES, ["code"], fold_count=2).weighted()


@pytest.fixture
def arrangements(monkeypatch) -> list[int]:
    """Record the row count of each training set that is repartitioned for a fit."""
    row_counts, task_count = [], boosting.task_count
    monkeypatch.setattr(
        boosting, "task_count", lambda rows: row_counts.append(rows) or task_count(rows)
    )
    return row_counts


def test_trainer_restricted_to_feature_subset_matches_new_trainer(training):
    selected_features = ["code", "signal"]
    subset_trainer = Trainer(training).using(selected_features)
    new_trainer = Trainer(training.using(selected_features))
    assert (
        subset_trainer.fit(SETTINGS, 1).leaf_margins()
        == new_trainer.fit(SETTINGS, 1).leaf_margins()
    )


def test_vectors_are_assembled_without_an_expression_per_input(spark, capsys):
    names = [f"input{i}" for i in range(200)]
    layout = InputLayout(names, names[1:], {"input3": [-1.0, 3.0], "input4": [9.0]})
    df = spark.range(1).selectExpr(
        "CAST(sequence(id, id + 199) AS ARRAY<DOUBLE>) AS inputs"
    )
    assembled = layout.assemble(df.localCheckpoint())
    assembled.explain()
    assert capsys.readouterr().out.count("inputs#") < 10
    assert list(assembled.first().features) == [1, 2, 2, 0, *range(5, 200)]


def test_retraining_shuffles_vectors_once(
    spark, training, arrangements, monkeypatch, tmp_path
):
    prepared = SimpleNamespace(
        training_set=lambda: training, test_vectors=training.rows
    )
    monkeypatch.setattr(jobs, "_prepared", lambda *_: prepared)
    row = jobs.retrain_on_selected(
        spark, "unused", str(tmp_path), SINGLE_TREE_EFFORT
    ).first()
    assert row.second_auc > 0.5 and arrangements == [400]
