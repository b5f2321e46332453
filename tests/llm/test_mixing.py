"""Tests for source mixing with Poisson sampling."""

import re
from collections import Counter
from math import exp, factorial, nan

import numpy as np
import pytest

from comeback.llm.mixing import (
    mix_sources,
    compute_sampling_rates,
    compute_source_sizes,
    mix_with_temperature,
)
from comeback.operators.frames import create_small_table
from tests.llm.support import NO_BROADCAST_CONF, add_passthrough_columns

RATES_SCHEMA = "source string, rate double"


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id < 16000 THEN 'big' WHEN id < 20000 THEN 'small' END"
    return spark.range(21_000).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source_expr} AS source"
    )


def test_copy_counts_follow_poisson_distribution(spark, docs):
    mixed_df = mix_sources(
        docs, create_small_table(spark, [("big", 1.5), ("small", 0.0)], RATES_SCHEMA)
    )
    doc_ids = mixed_df.toArrow()["doc_id"].to_numpy()
    frequencies = np.bincount(np.bincount(doc_ids, minlength=16_000)) / 16_000
    expected = [exp(-1.5) * 1.5**k / factorial(k) for k in range(6)]
    assert doc_ids.max() < 16_000
    np.testing.assert_allclose(frequencies[:6], expected, atol=0.012)


def test_large_sampling_rate_does_not_underflow(spark, docs):
    mixed_df = mix_sources(
        docs.where("doc_id < 200"),
        create_small_table(spark, [("big", 2000.0)], RATES_SCHEMA),
    )
    counts = np.bincount(mixed_df.toArrow()["doc_id"].to_numpy())
    assert counts.mean() == pytest.approx(2000, abs=10)
    assert counts.var() == pytest.approx(2000, rel=0.3)


def test_source_proportions_match_target_weights(spark, docs):
    weights = [("big", 1.0), ("small", 1.0), ("small", 1.0), (None, 1.0)]
    weights += [("gone", 9.0), ("big", nan)]
    weights_df = create_small_table(spark, weights, "source string, weight double")
    mixed_df = mix_sources(
        docs, compute_sampling_rates(compute_source_sizes(docs), weights_df, epochs=2)
    )
    sizes = dict(mixed_df.groupBy("source").count().collect())
    assert sizes == pytest.approx(
        {"big": 10_500, "small": 21_000, None: 10_500}, rel=0.03
    )


def test_order_is_random_and_independent_of_partitioning(
    docs, session_settings, capsys
):
    mixed_df = mix_with_temperature(docs)
    baseline = mixed_df.toArrow()
    with session_settings(NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "3"}):
        assert mix_with_temperature(docs.repartition(5)).toArrow().equals(baseline)
    assert (np.diff(baseline["shuffle_key"]) >= 0).all()
    assert abs(np.corrcoef(baseline["doc_id"], range(len(baseline)))[0, 1]) < 0.03
    mixed_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_samples_edge_case_rows_like_regular_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "x" * 300_000, "a"), (None, "y", "a")]
    rows += [(4, "z", "a")] * 2
    edge_cases_df = create_small_table(
        spark, rows, "doc_id long, text string, source string"
    )
    edge_cases_df = add_passthrough_columns(
        edge_cases_df, "key", "copies", "poisson", "p", "salt", "copy_no"
    )
    mixed_rows = mix_sources(
        edge_cases_df, create_small_table(spark, [("a", 20.0)], RATES_SCHEMA)
    ).collect()
    counts_by_copy = Counter((row.doc_id, row.copy_no) for row in mixed_rows)
    assert {(doc_id, count) for (doc_id, _), count in counts_by_copy.items()} == {
        (1, 1),
        (2, 1),
        (3, 1),
        (None, 1),
        (4, 2),
    }
    assert {(row.key, row.copies, row.p) for row in mixed_rows} == {
        ("key", "copies", "p")
    }
