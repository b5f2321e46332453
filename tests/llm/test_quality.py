"""Tests for the quality classifier. The low-quality text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from comeback.llm.quality import (
    QualitySettings,
    featurize,
    fit_quality_model,
    update_ftrl_state,
    score_quality,
)
from comeback.operators.frames import create_small_table
from tests.llm.support import (
    NO_BROADCAST_CONF,
    collect_by_id,
    create_documents_df,
    generate_text,
    add_passthrough_columns,
    generate_words,
)

SETTINGS = QualitySettings(hash_bits=14, epochs=3)
LABELS_SCHEMA = "doc_id long, quality int"


def example(number: int) -> tuple[str, int]:
    low_quality_examples = [
        ("!! ".join(generate_words(number, 60)), 0),
        (" ".join(word for word in generate_words(number, 6) for _ in range(10)), 0),
    ]
    return (
        low_quality_examples[number % 5]
        if number % 5 < 2
        else (generate_text(number, 20 + number % 90), 1)
    )


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(
        spark, {doc_id: example(doc_id)[0] for doc_id in range(600)}
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(doc_id, example(doc_id)[1]) for doc_id in range(400)]
    return create_small_table(
        spark, [*rows, *rows[:9], (None, 1), (401, None), (9999, 0)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_quality_model(docs, labels, SETTINGS, rows_per_shard=150)


def test_classifies_unseen_documents(docs, model):
    rows = score_quality(docs.filter("doc_id >= 400"), model).collect()
    assert (
        np.mean([(row.score >= 0.5) == example(row.doc_id)[1] for row in rows]) > 0.97
    )


def test_model_is_independent_of_partitioning(docs, labels, model, session_settings):
    with session_settings(NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "3"}):
        refit_model = fit_quality_model(
            docs.repartition(7), labels, SETTINGS, rows_per_shard=150
        )
    np.testing.assert_array_equal(refit_model.weights, model.weights)


def test_ftrl_update_matches_published_formula():
    texts, targets = zip(*map(example, range(12)))
    state = np.zeros((2, 2**14))
    features = featurize(pa.array(texts), SETTINGS)
    update_ftrl_state(state, pa.array(texts), np.array(targets), SETTINGS)

    dense = np.zeros((12, 2**14))
    dense[features.text_no, features.buckets] = features.values
    z, n, s = *np.zeros((2, 2**14)), SETTINGS
    for x, y in zip(dense, targets):
        w = (
            -(z - np.sign(z) * s.l1)
            / ((s.beta + n**0.5) / s.alpha + s.l2)
            * (abs(z) > s.l1)
        )
        g = (1 / (1 + np.exp(-w @ x)) - y) * x
        z = z + g - ((n + g * g) ** 0.5 - n**0.5) / s.alpha * w
        n = n + g * g
    np.testing.assert_allclose(state, [z, n], atol=1e-9)


def test_edge_case_texts_are_scored_without_truncation(spark, model):
    text_with_noisy_tail = generate_text(1, 500) + "!! ".join(
        generate_words(2, 300_000)
    )
    edge_cases_df = create_documents_df(
        spark,
        [(1, None), (2, ""), (3, text_with_noisy_tail), (None, generate_text(3, 50))],
    )
    rows = collect_by_id(
        score_quality(add_passthrough_columns(edge_cases_df, "score", "label"), model)
    )
    assert 0 < rows[1].score == rows[2].score < 1
    assert rows[3].score < 0.5 < rows[None].score
    assert rows[1].label == "label"


def test_scores_default_to_one_half_without_labels(spark, docs):
    untrained_model = fit_quality_model(
        docs, create_small_table(spark, [], LABELS_SCHEMA), SETTINGS
    )
    assert {row.score for row in score_quality(docs, untrained_model).collect()} == {
        0.5
    }
