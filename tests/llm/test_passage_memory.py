"""Tests that repeated passage detection keeps Python worker memory usage low."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from comeback.llm import seed_pairs, substring_dedup
from comeback.llm.batches import releasing_memory, scramble
from comeback.llm.seeds import bucket_count
from comeback.llm.shuffles import BATCH_BYTES_SETTING


def test_arrow_batch_size_is_capped_for_long_rows(spark, monkeypatch):
    batch_sizes = []
    original_limit = spark.conf.get(BATCH_BYTES_SETTING)

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def bucket_count_spy(texts_df):
        long_rows_df = spark.range(0, 2000, 1, 1).selectExpr(
            "repeat('x', 5000) AS text"
        )
        batch_sizes.extend(
            size
            for (size,) in long_rows_df.mapInArrow(
                get_batch_sizes, "size long"
            ).collect()
        )
        return bucket_count(texts_df)

    monkeypatch.setattr(substring_dedup, "bucket_count", bucket_count_spy)
    substring_dedup.find_repeated_passages(
        spark.range(1).selectExpr("id AS doc_id", "'a b' AS text")
    )
    assert sum(batch_sizes) > 10**7 and max(batch_sizes) < 3 * 2**20
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_limit


def test_task_releases_memory_after_last_batch(monkeypatch):
    events = []
    pool = SimpleNamespace(release_unused=lambda: events.append("released"))
    for name in ("default_memory_pool", "system_memory_pool"):
        monkeypatch.setattr(pa, name, lambda: pool)
    for batch in releasing_memory(iter)(["first", "last"]):
        events.append(batch)
    assert events == ["first", "last", "released", "released"]


def test_spans_with_same_start_reuse_word_hashing(monkeypatch):
    hashes = scramble(np.random.default_rng(1).integers(1, 30, 300).view(np.uint64))
    start = np.repeat([3, 4, 90], [40, 1, 2])
    end = np.array([*range(60, 100), 70, 150, 290])
    per_span_signatures = [
        seed_pairs.compute_span_signatures(hashes, start[[n]], end[[n]])
        for n in range(len(start))
    ]
    input_lengths = []
    monkeypatch.setattr(
        seed_pairs, "scramble", lambda v: input_lengths.append(len(v)) or scramble(v)
    )
    for batched, per_span in zip(
        seed_pairs.compute_span_signatures(hashes, start, end),
        zip(*per_span_signatures),
    ):
        np.testing.assert_array_equal(batched, np.hstack(per_span))
    assert max(input_lengths) == (99 - 3) + (70 - 4) + (290 - 90)
