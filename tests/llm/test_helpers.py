"""Tests for tokenization, Arrow batch helpers and connected components."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from comeback.llm.batches import (
    iter_chunk_slices,
    group_sorted_batches,
    sum_over_batches,
)
from comeback.llm.components import connected_components
from comeback.llm.tokens import (
    WORD_AND_PUNCTUATION_BYTE_CLASSES,
    hash_ngrams,
    tokenize_texts,
    split_words,
)
from comeback.operators.frames import create_small_table
from tests.llm.support import find_connected_components

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAB1 é語.,\n", max_size=30) | st.text(), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_tokens_match_words_and_map_one_to_one_to_hashes(texts):
    tokens = tokenize_texts(pa.array(texts, pa.string()))
    encoded = [(text or "").encode().lower() for text in texts]
    expected = [re.findall(rb"[0-9a-z\x80-\xff]+", text) for text in encoded]
    spans = zip(tokens.text_no, tokens.starts, tokens.ends)
    actual = [encoded[text_index][start:end] for text_index, start, end in spans]
    assert actual == sum(expected, [])
    assert [split_words(text or "") for text in texts] == expected
    assert (
        len(set(zip(actual, tokens.hashes)))
        == len(set(actual))
        == len(set(tokens.hashes))
    )
    assert len(hash_ngrams(tokens, 3)[0]) == sum(
        max(len(words) - 2, 0) for words in expected
    )


def test_optionally_tokenizes_punctuation_runs():
    assert tokenize_texts(
        pa.array(["so!! it | goes"]), WORD_AND_PUNCTUATION_BYTE_CLASSES
    ).per_text.tolist() == [5]


def test_chunk_slices_cover_every_row_once():
    texts = pa.array(["x" * 3_000_000, None, *["y" * 1000] * 3000])
    chunks = list(iter_chunk_slices(texts))
    assert len(chunks) > 3
    assert [row for chunk in chunks for row in range(chunk.start, chunk.stop)] == list(
        range(3002)
    )


def test_merges_groups_across_batch_boundaries():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [3], [3, 3, 4])
    ]
    groups = [
        group["key"].to_pylist() for group in group_sorted_batches(batches, "key")
    ]
    assert groups == [[1, 1, 1], [2], [3, 3, 3], [4]]


def test_arrays_are_summed_over_all_partitions(spark):
    def count_remainders(batch):
        return np.bincount(batch["id"].to_numpy() % 3, minlength=3)

    assert sum_over_batches(
        spark.range(0, 100, 1, 7), count_remainders, (3,)
    ).tolist() == [34, 33, 33]


def test_finds_connected_components_spanning_many_tasks(spark):
    rng = random.Random(1)
    path = rng.sample(range(-100, 100), 120)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(400, 600))]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    rng.shuffle(edges)
    edges_df = create_small_table(spark, edges, "a long, b long").repartition(5)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = sorted(
        map(tuple, connected_components(edges_df, links_per_task=100).collect())
    )
    assert actual == sorted(pair for pair in expected.items() if pair[0] != pair[1])
