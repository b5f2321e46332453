"""Tests for the validation AUC curve when there are too many rows to rank in a single task."""

from pytest import approx

from comeback.models.boosting import Trainer
from comeback.models.early_stopping import ValidationAucCurve
from comeback.models.settings import TreeSettings
from comeback.models.training_set import TrainingSet
from tests.support import compute_rank_auc


def test_auc_curve_is_exact_with_partitioned_ranking(spark, monkeypatch):
    monkeypatch.setattr("comeback.models.early_stopping._ROWS_PER_SLICE", 70)
    label_expr = "int(pmod(hash(id), 300) < id) AS label"
    vectors_df = spark.range(300).selectExpr(
        "id AS user_id", "1L AS merchant_id", label_expr, "array(double(id)) AS inputs"
    )
    training_set = TrainingSet.build(vectors_df, ["number"])
    booster = Trainer(training_set).fit(TreeSettings(trees=2, leaves=4))
    curve = ValidationAucCurve(training_set.rows)
    curve.advance(booster)
    predictions = (
        booster.first_trees(num_trees).score(training_set.rows).toPandas()
        for num_trees in (1, 2)
    )
    assert curve.aucs == approx(
        [compute_rank_auc(pdf.label, pdf.prob) for pdf in predictions], abs=1e-12
    )
