"""Test metrics and feature importance rules against hand-computed and brute-force values."""

import numpy as np
import pytest
from pytest import approx

from comeback.jobs import activity, activity_sql, evaluation, evaluation_sql
from comeback.operators import metrics
from comeback.operators.frames import create_small_table
from comeback.operators.screening import selected_feature_names
from tests.support import compute_rank_auc, collect_sorted_rows, run_sql

SCORES_SCHEMA = "label int, prob double"


def test_metrics_match_hand_computed_values(spark):
    scored = create_small_table(
        spark,
        [(1, 0.9), (0, 0.6), (1, 0.5), (0, 0.5), (0, 0.2), (0, 0.1)],
        SCORES_SCHEMA,
    )
    assert collect_sorted_rows(metrics.compute_metrics(scored)) == [
        (2, 4, 1, 1, 1, 3, 0.8125, 0.5, 0.5, 0.5, 0.625)
    ]
    assert collect_sorted_rows(metrics.confusion_counts(scored, threshold=0.2)) == [
        (2, 2, 0, 2)
    ]


def test_metrics_handle_single_class_and_empty_input(spark):
    scored = create_small_table(spark, [(0, 0.1)] * 3, SCORES_SCHEMA)
    assert collect_sorted_rows(metrics.compute_metrics(scored)) == [
        (0, 3, 0, 0, 0, 3, 0.5, 0, 0, 0, 1)
    ]
    assert collect_sorted_rows(metrics.compute_metrics(scored.limit(0))) == [
        (0, 0, 0, 0, 0, 0, 0.5, 0, 0, 0, 0)
    ]


@pytest.fixture(scope="module")
def runs(spark):
    """Return runs with continuous, tied and near-equal scores, and their brute-force AUCs."""
    rng = np.random.default_rng(5)
    rows, aucs = [], {}
    for run, transform in enumerate(
        [lambda s: s, np.round, lambda s: 0.5 + s * 1e-13, lambda s: s > 1]
    ):
        labels = (rng.random(6000) < 0.3).astype(int)
        scores = transform(rng.normal(size=6000) + labels).astype(float)
        aucs[run] = (
            np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1
        ) / 2
        rows += [(run, label, score) for label, score in zip(labels, scores)]
    return create_small_table(spark, rows, f"run int, {SCORES_SCHEMA}"), aucs


def test_auc_is_exact_when_groups_span_multiple_partitions(runs, session_settings):
    scored, aucs = runs
    with session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = {
            row.run: row.auc for row in metrics.roc_auc(scored, ["run"]).collect()
        }
    assert actual == approx(aucs, rel=1e-12)


def test_approx_auc_is_close_to_exact_on_edge_cases(spark, odd_dir):
    exact = (
        run_sql(f"{evaluation_sql.RUN_AUC} ORDER BY run_id", odd_dir)
        .to_pandas()
        .to_numpy()
    )
    assert np.array(
        collect_sorted_rows(evaluation.approx_roc_auc(spark, odd_dir))
    ) == approx(exact, abs=0.002)


def test_approx_merchant_reach_is_close_to_exact_counts(spark, medium_dir):
    estimated = activity.approx_merchant_reach(spark, medium_dir).toPandas()
    exact = run_sql(activity_sql.MERCHANT_FEATURES, medium_dir).to_pandas()
    joined = exact.merge(estimated, on=["merchant_id", "m_log_count", "m_buy_count"])
    assert len(joined) == len(exact) == len(estimated)
    exact_counts = joined[
        ["m_user_nunique", "m_buy_user_nunique", "m_item_nunique"]
    ].to_numpy()
    estimated_counts = joined[
        ["users_estimate", "buyers_estimate", "items_estimate"]
    ].to_numpy()
    assert (abs(estimated_counts - exact_counts) <= 0.05 * exact_counts).all()


@pytest.mark.parametrize("cuts", [[], [0.5], [-1, 0.2, 0.2, 0.7, 9]])
def test_score_array_aucs_are_exact_for_any_bucket_boundaries(
    spark, session_settings, cuts
):
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=400)
    scores = rng.random((400, 3))
    scores[:, 1], scores[:, 2] = scores[:, 1].round(1), 0.5
    df = create_small_table(
        spark, zip(labels.tolist(), scores.tolist()), "label int, s array<double>"
    )
    cuts = np.array([cuts] * 3)
    with session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = metrics.roc_aucs(df.repartition(3), "s", cuts)
    assert actual == approx(
        [compute_rank_auc(labels, column) for column in scores.T], abs=1e-12
    )
    for degenerate_filter in ("label = 1", "label = 2"):
        assert metrics.roc_aucs(df.where(degenerate_filter), "s", cuts) == [0.5] * 3
