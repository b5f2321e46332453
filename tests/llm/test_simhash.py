"""Tests that compare SimHash fingerprints and the pigeonhole search with brute-force results."""

import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from comeback.llm.pigeonhole import (
    allocate_thresholds,
    assign_buckets,
    find_close_pairs,
    plan_partitions,
)
from comeback.llm.simhash import drop_near_duplicates, fingerprint, simhash_components
from comeback.operators.frames import create_small_table
from tests.llm.support import (
    NO_BROADCAST_CONF,
    create_documents_df,
    generate_text,
    find_connected_components,
    add_passthrough_columns,
    generate_words,
)

UINT64_MASK = 2**64 - 1


def within(max_distance: int, fingerprints: dict[int, int]) -> set[tuple[int, int]]:
    pairs = itertools.combinations(sorted(fingerprints, reverse=True), 2)
    return {
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count()
        <= max_distance
    }


def generate_clustered_fingerprints(fixed_bits: int = 0) -> dict[int, int]:
    """Generate fingerprints clustered around a few centres. Most share their lowest ``fixed_bits``."""
    rng, fingerprints = random.Random(3), set()
    for cluster_id in range(30):
        centre = rng.getrandbits(64)
        centre = centre if cluster_id < 3 else centre >> fixed_bits << fixed_bits
        variable_bits = rng.sample(range(64), 9)
        for _ in range(200 if cluster_id == 5 else 20):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 4)))
            )
    return dict(
        enumerate(np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist())
    )


@pytest.mark.parametrize(
    "text, shingles",
    [
        ("One\ttwo  THRÉE,\r\nfour", ["one two thrÉe,", "two thrÉe, four"]),
        ("a a a a b", ["a a a", "a a a", "a a b"]),
        (" just\x0btwo\xa0words ", ["just two\xa0words"]),
        (" \n", []),
        ("x " * 900 + "y z", ["x x x"] * 898 + ["x x y", "x y z"]),
    ],
    ids=["case-and-blanks", "repeats", "short", "wordless", "long"],
)
def test_fingerprint_bits_follow_shingle_majority_vote(text, shingles):
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    expected = sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))
    assert fingerprint(text) & UINT64_MASK == expected


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    allocations = allocate_thresholds(costs) + 1
    valid_allocations = [
        units for units in itertools.product(range(5), repeat=3) if sum(units) == 4
    ]
    for column in range(40):
        assert tuple(allocations[:, column]) == min(
            valid_allocations, key=lambda u: costs[range(3), u, column].sum()
        )


def test_correlated_bits_share_rarely_probed_partition(spark):
    fingerprints_df = create_small_table(
        spark,
        generate_clustered_fingerprints(20).items(),
        "node long, fingerprint long",
    )
    partitions = plan_partitions(fingerprints_df, 2)
    assert sorted(np.concatenate([partition.bits for partition in partitions])) == list(
        range(64)
    )
    assert set(range(20)) <= set(partitions[0].bits)

    unclustered_df = spark.range(3000).selectExpr(
        "id AS node", "xxhash64(id) << 22 AS fingerprint"
    )
    assignments_df = assign_buckets(unclustered_df, plan_partitions(unclustered_df, 2))
    assert assignments_df.filter("part = 0 AND probes").isEmpty()
    assert assignments_df.filter("probes AND NOT resides").count() == 3000 * 21


@pytest.mark.parametrize(
    "distance, fixed_bits, crowded_bucket",
    [(2, 0, 1024), (2, 24, 1024), (2, 24, 30), (3, 24, 150)],
)
def test_finds_all_pairs_within_hamming_distance(
    spark, distance, fixed_bits, crowded_bucket
):
    fingerprints = generate_clustered_fingerprints(fixed_bits)
    fingerprints_df = create_small_table(
        spark, fingerprints.items(), "node long, fingerprint long"
    )
    pairs = (
        find_close_pairs(fingerprints_df, distance, crowded_bucket).distinct().collect()
    )
    assert set(map(tuple, pairs)) == within(distance, fingerprints)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    edited_words = generate_words(0, 1500)
    texts_by_id = {
        1: None,
        2: "",
        3: " \n",
        -4: generate_text(4, 200_000),
        5: generate_text(4, 200_000).upper(),
    }
    for doc_id in range(10, 50):
        edited_words[rng.randrange(1500)] = f"edit{doc_id}"
        texts_by_id[doc_id] = " ".join(edited_words)
    return texts_by_id | {
        doc_id: generate_text(doc_id % 20, 80) for doc_id in range(100, 160)
    }


def compute_expected_components(texts: dict) -> dict[int, int]:
    fingerprints = {doc_id: fingerprint(text or "") for doc_id, text in texts.items()}
    return find_connected_components(fingerprints, within(2, fingerprints))


def test_components_include_transitive_near_duplicates(spark, texts):
    rows = simhash_components(create_documents_df(spark, texts)).collect()
    assert {
        row.doc_id: row.component_id for row in rows
    } == compute_expected_components(texts)
    assert len({row.component_id for row in rows}) < len(
        {row.fingerprint for row in rows}
    )


def test_deduplication_keeps_one_row_per_component(spark, texts, session_settings):
    rows = [
        *texts.items(),
        (10, texts[10]),
        (120, texts[120]),
        (None, "x"),
        (None, "x"),
    ]
    docs = add_passthrough_columns(
        create_documents_df(spark, rows), "fingerprint", "is_first", "component_id"
    )
    with session_settings(NO_BROADCAST_CONF):
        deduplicated_df = drop_near_duplicates(docs)
        ids = [row.doc_id for row in deduplicated_df.collect()]
    assert deduplicated_df.columns == docs.columns and ids.count(None) == 2
    assert sorted(filter(None, ids)) == sorted(
        set(compute_expected_components(texts).values())
    )
