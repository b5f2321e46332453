"""Test class weights, undersampling, stratified folds, nearest neighbors and SMOTE."""

import json
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from comeback.jobs import balancing, model_inputs_sql
from comeback.operators import sampling
from comeback.operators.copies import number_duplicates
from comeback.operators.frames import create_small_table
from comeback.operators.neighbors import (
    APPROXIMATE_RECALL,
    nearest_neighbors,
    assign_to_centroid_cells,
)
from comeback.operators.smote import smote
from comeback.plans.preparation import prepare
from comeback.sources.tables import read_inputs
from tests.support import collect_sorted_rows, run_sql

VECTORS_SCHEMA = "user_id long, merchant_id long, label int, inputs array<double>"


@pytest.fixture(scope="module")
def pairs(spark):
    """Return pairs in three classes, where duplicates of one row make up a third of the table."""
    rows = [(user, user % 7, int(user % 5 == 0)) for user in range(2003)]
    rows += [(user, 1, 2) for user in range(301)] + [(-1, -1, 0)] * 1100
    return create_small_table(spark, rows, "user_id long, merchant_id long, label int")


@pytest.mark.parametrize(
    "sizes, weight",
    [({0: 4, 1: 2}, 2), ({0: 4}, 1), ({}, 1), ({0: 4, 1: 2, 2: 1}, 1), ({1: 3}, 0)],
)
def test_positive_weight(sizes, weight):
    assert sampling.positive_weight(sizes) == weight


def test_duplicates_are_numbered_consecutively_across_blocks(spark):
    numbered = number_duplicates(spark.range(250_001).selectExpr("1 AS same"))
    stats = numbered.selectExpr(
        "count(*)", "count(DISTINCT copy_no)", "min(copy_no)", "max(copy_no)"
    )
    assert collect_sorted_rows(stats) == [(250_001, 250_001, 0, 250_000)]


def test_folds_are_balanced_randomized_and_independent_of_partitioning(pairs):
    folds = collect_sorted_rows(sampling.stratified_folds(pairs).drop("row_no"))
    assert [row[:3] for row in folds] == collect_sorted_rows(pairs)
    for label in (0, 1, 2):
        sizes = Counter(fold for *_, row_label, fold in folds if row_label == label)
        assert (
            set(sizes) == {1, 2, 3, 4, 5}
            and max(sizes.values()) - min(sizes.values()) <= 1
        )
    ordered_folds = np.array(
        [fold for user, _, label, fold in folds if user >= 0 and label == 0]
    )
    assert np.bincount(np.diff(ordered_folds) % 5) / len(ordered_folds) == approx(
        [0.2] * 5, abs=0.04
    )

    repartitioned = pairs.orderBy("merchant_id").repartition(5)
    assert (
        collect_sorted_rows(sampling.stratified_folds(repartitioned).drop("row_no"))
        == folds
    )
    assert (
        collect_sorted_rows(sampling.stratified_folds(pairs, seed=1).drop("row_no"))
        != folds
    )


def test_undersampling_is_exact_unbiased_and_deterministic(pairs):
    sampled = collect_sorted_rows(sampling.random_undersample(pairs))
    assert Counter(label for *_, label in sampled) == {0: 301, 1: 301, 2: 301}
    assert not Counter(sampled) - Counter(collect_sorted_rows(pairs))
    assert sampled.count((-1, -1, 0)) == approx(301 * 1100 / 2702, rel=0.2)
    assert (
        collect_sorted_rows(sampling.random_undersample(pairs.repartition(5)))
        == sampled
    )


def generate_mixed_scale_points(count: int) -> np.ndarray:
    """Generate realistically scaled points: one huge discrete axis, a few medium, many small."""
    rng = np.random.default_rng(6)
    points = rng.normal(size=(count, 12)) * ([0, 50, 20, 10] + [1] * 8)
    points[:, 0] = rng.geometric(0.6, count) * 1e6
    points[:2, 0] = 1e10
    return points


def compute_pairwise_distances(points: np.ndarray) -> np.ndarray:
    distances = np.stack([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def get_verified_neighbour_distances(
    spark, points: np.ndarray, **options
) -> np.ndarray:
    """Run the search and return its distances after verifying them against the neighbor IDs."""
    df = create_small_table(
        spark, enumerate(points.tolist()), "id long, inputs array<double>"
    )
    result = np.array(collect_sorted_rows(nearest_neighbors(df, ["id"], **options)))
    result = result.reshape(len(points), -1, 4)
    ids, ranks, neighbors = result[..., :3].astype(int).transpose(2, 0, 1)
    assert (ids == np.arange(len(points))[:, None]).all()
    assert (ranks == np.arange(1, ranks.shape[1] + 1)).all()
    assert all(len(set(row)) == len(row) for row in neighbors)
    np.testing.assert_allclose(
        result[..., 3], compute_pairwise_distances(points)[ids, neighbors], rtol=1e-12
    )
    return result[..., 3]


def test_exact_neighbors_with_multilevel_cells_and_duplicate_points(spark, monkeypatch):
    monkeypatch.setattr("comeback.operators.neighbors._FAN_OUT", 4)
    monkeypatch.setattr("comeback.operators.neighbors._SAMPLE_PER_CELL", 200)
    monkeypatch.setattr("comeback.operators.neighbors._VISITORS_PER_GROUP", 150)
    points = generate_mixed_scale_points(1200)
    points[800:] = points[5]
    expected = np.sort(compute_pairwise_distances(points))[:, :5]
    np.testing.assert_allclose(
        get_verified_neighbour_distances(spark, points, cell_size=64),
        expected,
        rtol=1e-12,
    )


def test_approximate_neighbors_have_high_recall_and_bounded_error(spark):
    points = generate_mixed_scale_points(2000)
    expected = np.sort(compute_pairwise_distances(points))[:, :5] * (1 + 1e-12)
    actual = get_verified_neighbour_distances(spark, points, cell_size=128, slack=1.0)
    assert (actual <= expected[:, [4]]).mean() >= 0.9
    assert (actual <= expected * 2).all()


def test_compared_pair_fraction_decreases_as_isotropic_data_grows(spark):
    pair_fractions = []
    for count in (1000, 16_000):
        points = np.random.default_rng(count).normal(size=(count, 30))
        df = create_small_table(
            spark, enumerate(points.tolist()), "id long, inputs array<double>"
        )
        queries, candidates = assign_to_centroid_cells(
            df, ["id"], 5, APPROXIMATE_RECALL, 2048
        )
        cell_sizes = candidates.groupBy("cell").count()
        pair_fractions.append(
            queries.join(cell_sizes, "cell").groupBy().sum("count").first()[0]
            / count**2
        )
    assert pair_fractions[1] < 0.7 * pair_fractions[0]


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(1).normal(size=(2000, 30)),
        generate_mixed_scale_points(2000),
    ],
)
def test_centroid_search_meets_recall_target(spark, points):
    distances = get_verified_neighbour_distances(
        spark, points, cell_size=50, recall=APPROXIMATE_RECALL
    )
    assert (
        distances <= np.sort(compute_pairwise_distances(points))[:, [4]] * (1 + 1e-12)
    ).mean() >= 0.9


def test_neighbor_search_handles_fewer_than_k_points(spark):
    points = np.array([[0.0], [3.0], [3.0]])
    assert get_verified_neighbour_distances(spark, points).tolist() == [
        [3, 3],
        [0, 3],
        [0, 3],
    ]
    single_point_df = create_small_table(
        spark, [(1, [0.0])], "id long, inputs array<double>"
    )
    assert nearest_neighbors(single_point_df, ["id"]).isEmpty()


@pytest.fixture(scope="module")
def odd_vectors(spark, odd_dir) -> Iterator[pd.DataFrame]:
    """Yield SQL-computed edge-case training vectors; patch jobs to reuse one `prepare` result."""
    prepared = prepare(read_inputs(spark, odd_dir))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("comeback.jobs.balancing.prepare", lambda _: prepared)
        vectors = run_sql(model_inputs_sql.INPUT_VECTORS, odd_dir).to_pandas()
        yield vectors[vectors.origin == "train"].sort_values(["user_id", "merchant_id"])


@pytest.mark.parametrize(
    "job", [balancing.minority_neighbors, balancing.approx_minority_neighbors]
)
def test_neighbors_match_brute_force_on_edge_cases(spark, odd_dir, odd_vectors, job):
    minority = odd_vectors[odd_vectors.label == 1].drop_duplicates(
        ["user_id", "merchant_id"]
    )
    expected = np.sort(compute_pairwise_distances(np.stack(minority.inputs)))[:, :5]
    assert [row[-1] for row in collect_sorted_rows(job(spark, odd_dir))] == approx(
        expected.ravel(), rel=1e-9
    )


def test_oversampling_preserves_original_rows_on_edge_cases(
    spark, odd_dir, odd_vectors, tmp_path
):
    rows = balancing.smote_oversample(spark, odd_dir, str(tmp_path)).collect()
    positives = (odd_vectors.label == 1).sum()
    negatives = (odd_vectors.label != 1).sum()
    assert Counter((row.label, row.synthetic) for row in rows) == {
        (0, False): negatives,
        (1, False): positives,
        (1, True): negatives - positives,
    }
    report = json.loads((tmp_path / "report.json").read_text())
    assert [entry["rows"] for entry in report["before"]] == [negatives, positives]
    assert [entry["share"] for entry in report["after"]] == [0.5, 0.5]


def test_null_labels_default_to_zero_and_unexpected_labels_form_own_class(
    spark, odd_dir, tmp_path
):
    labels = run_sql("SELECT coalesce(label, 0) AS label FROM train_pairs", odd_dir)[
        "label"
    ]
    sizes = Counter(labels.to_pylist())
    assert sampling.class_sizes(balancing.stratified_folds(spark, odd_dir)) == sizes
    sampled_sizes = sampling.class_sizes(
        balancing.random_undersample(spark, odd_dir, str(tmp_path))
    )
    assert sampled_sizes == dict.fromkeys([0, 1, 2], min(sizes.values()))
    report = json.loads((tmp_path / "report.json").read_text())
    reported_sizes = {
        stage: {row["label"]: row["rows"] for row in rows}
        for stage, rows in report.items()
    }
    assert reported_sizes == {"before": sizes, "after": sampled_sizes}


def test_smote_interpolates_between_nearest_neighbors(spark):
    points = generate_mixed_scale_points(700)
    points[:, 11] = np.arange(700) % 4
    df = create_small_table(
        spark,
        [(i, 7, int(i >= 60), p) for i, p in enumerate(points.tolist())],
        VECTORS_SCHEMA,
    )
    rows = smote(df, categorical_places=[11]).collect()
    assert Counter(row.label for row in rows) == {0: 640, 1: 640}
    assert sorted(row.user_id for row in rows if not row.synthetic) == list(range(700))

    synthetic_rows = [row for row in rows if row.synthetic]
    distances = compute_pairwise_distances(points[:60])
    is_neighbor = distances <= np.sort(distances)[:, [4]]
    for row in synthetic_rows:
        base = points[row.user_id]
        neighbor = points[row.neighbor_user_id]
        expected = base + row.step * (neighbor - base)
        expected[11] = np.floor(expected[11])
        assert is_neighbor[row.user_id, row.neighbor_user_id] and 0 <= row.step < 1
        assert row.inputs == approx(expected)
    assert len({row.user_id for row in synthetic_rows}) == 60
    assert np.mean([row.step for row in synthetic_rows]) == approx(0.5, abs=0.05)
    rerun_df = smote(df.repartition(3), categorical_places=[11]).where("synthetic")
    assert collect_sorted_rows(rerun_df) == sorted(map(tuple, synthetic_rows))


def test_smote_adds_no_rows_for_single_minority_sample(spark):
    df = create_small_table(
        spark, [(i, 1, int(i == 0), [float(i)]) for i in range(5)], VECTORS_SCHEMA
    )
    assert [row.synthetic for row in smote(df).collect()] == [False] * 5
