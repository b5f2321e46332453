"""Tests for near-duplicate embedding detection against a brute-force reference."""

from math import inf, nan

import numpy as np
import pytest

from comeback.llm.embedding_dedup import BYTES_PER_PASS, cluster_embeddings
from comeback.llm.shuffles import CLEANUP_SETTING
from comeback.llm.stable_hashing import StableHashing
from comeback.operators.frames import create_small_table
from tests.llm.support import (
    NO_BROADCAST_CONF,
    collect_by_id,
    find_connected_components,
    add_passthrough_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float | np.ndarray, rng
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def find_duplicates_brute_force(vectors: np.ndarray) -> dict[int, tuple[int, int]]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return {
        vec_id: (adjacency[vec_id].sum() - 1, component_ids[vec_id])
        for vec_id in component_ids
    }


@pytest.mark.parametrize("size", [10**3, 10**6])
def test_lsh_index_maintains_recall_across_corpus_sizes(size):
    rng = np.random.default_rng(0)
    unit_vectors = l2_normalize(rng.standard_normal((3000, 48)))
    bucket_fn = StableHashing.cheapest({0.0: size}, 0.9, 0.95, seed=1).bucket_function()
    buckets = bucket_fn(unit_vectors)
    assert (
        buckets == bucket_fn(generate_vectors_at_cosine(unit_vectors, 0.9, rng))
    ).any(axis=1).mean() > 0.92
    assert (buckets == np.roll(buckets, 1, axis=0)).mean() * size < 500


def test_anisotropic_vectors_use_more_projections():
    isotropic, anisotropic = (
        StableHashing.cheapest({c: 10**6}, 0.9, 0.95, seed=1) for c in (0.0, 0.5)
    )
    assert isotropic.projections < anisotropic.projections


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalize(rng.standard_normal((600, 32)))
    neighbors = generate_vectors_at_cosine(
        unit_vectors, np.repeat([[0.900001], [0.899999]], 300, axis=0), rng
    )
    vectors = np.vstack([unit_vectors, neighbors]) * rng.uniform(0.1, 9, (1200, 1))
    rows = collect_by_id(
        cluster_embeddings(
            create_small_table(spark, enumerate(vectors), EMBEDDING_SCHEMA)
        ),
        "vec_id",
    )
    expected = find_duplicates_brute_force(vectors)
    assert all(
        rows[vec_id].n_links <= n_links for vec_id, (n_links, _) in expected.items()
    )
    assert sum(row.n_links for row in rows.values()) >= 0.97 * 600


@pytest.mark.parametrize(
    "pass_bytes", [BYTES_PER_PASS, 2**20], ids=["one pass", "several passes"]
)
def test_counts_each_link_once_across_duplicates_cliques_and_tiles(
    spark, session_settings, pass_bytes
):
    rng = np.random.default_rng(2)
    centroids = l2_normalize(rng.standard_normal((3, 16)))
    clustered = generate_vectors_at_cosine(
        np.repeat(centroids, [250, 60, 40], 0), rng.uniform(0.9, 1, (350, 1)), rng
    )
    clique = generate_vectors_at_cosine(np.repeat(centroids[:1], 150, 0), 0.999, rng)
    noise = l2_normalize(rng.standard_normal((100, 16)))
    vectors = rng.permutation(
        np.vstack([clustered, clique, noise, np.repeat(clustered[:5], 40, 0)])
    )
    with session_settings(NO_BROADCAST_CONF):
        embeddings_df = create_small_table(spark, enumerate(vectors), EMBEDDING_SCHEMA)
        clusters_df = cluster_embeddings(
            embeddings_df, recall=1 - 1e-7, block_size=120, pass_bytes=pass_bytes
        )
        rows = clusters_df.collect()
    assert spark.conf.get(CLEANUP_SETTING) == "false"
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in rows
    } == find_duplicates_brute_force(vectors)
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_invalid_vectors_have_no_links(spark):
    isolated_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
    ] * 2 + [[1.0, 1.0, 0.0]]
    linked_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1.2e-300]),
    ]
    embeddings_df = create_small_table(
        spark,
        [*enumerate(isolated_vectors), *linked_rows, (None, [1.0, 1.0])],
        EMBEDDING_SCHEMA,
    )
    rows = cluster_embeddings(
        add_passthrough_columns(embeddings_df, "node", "usable", "kept")
    ).collect()
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(13)]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert sorted(map(tuple, rows)) == expected
