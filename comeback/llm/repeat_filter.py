"""Detect candidate duplicate hashes with a pair of Bloom filters.

Each hash sets its bits in ``once``; bits already set there are also set in ``twice``. Every
duplicate hash ends up with all its bits in ``twice``, with a false positive rate of about 1%.
Partial filters from separate tasks are merged by the same rule, in any order.

The filters grow with the number of hashes, so they are stored as a table of fixed-size shards. All
bits of a hash fall in one 64-bit word, so a membership test is one lookup and needs no Python UDF.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from comeback.llm.batches import coalesce_batches, find_run_starts
from comeback.operators.joins import broadcast_if_small
from comeback.sources.workspace import materialize

HASHES_PER_WORD = 4
BITS_PER_HASH = 4
WORDS_PER_SHARD = 16_384

_HASHES_PER_PARTIAL_FILTER = 500_000

# One word of a task's partial filters. Only the words that the task updated are shuffled.
_WORD_UPDATE_DTYPE = np.dtype([("word", "<u2"), ("once", "<i8"), ("twice", "<i8")])


def find_duplicate_candidates(df: DataFrame, hash_expr: str) -> DataFrame:
    """Return all rows with a duplicate 64-bit hash, plus a few false positives.

    ``df`` should be materialized, as it is read more than once. The ``twice`` filter is broadcast
    if it fits the broadcast limit; otherwise the rows are shuffled by filter shard.
    """
    num_shards = max(1, ceil(df.count() / (HASHES_PER_WORD * WORDS_PER_SHARD)))
    position_expr = f"pmod(xxhash64({hash_expr}), {num_shards * WORDS_PER_SHARD}L)"
    bit_exprs = (
        f"CAST(({hash_expr} >> {6 * n}) & 63 AS INT)" for n in range(BITS_PER_HASH)
    )
    mask_expr = " | ".join(f"shiftleft(1L, {bit})" for bit in bit_exprs)

    updates = df.selectExpr(f"{position_expr} AS place", f"{mask_expr} AS mask")
    partial_filters = updates.mapInArrow(
        _build_partial_filters, "shard long, words binary"
    )
    by_shard = partial_filters.repartition("shard").sortWithinPartitions("shard")
    twice = materialize(
        by_shard.mapInArrow(_merge_partial_filters, "shard long, twice array<long>"),
        "twice-seen",
    )

    in_shard = f"shard = {position_expr} DIV {WORDS_PER_SHARD}"
    all_bits_set = f"(({mask_expr}) & ~twice[CAST({position_expr} % {WORDS_PER_SHARD} AS INT)]) = 0"
    filters = broadcast_if_small(twice, f"{8 * WORDS_PER_SHARD}")
    return df.join(filters, expr(f"{in_shard} AND {all_bits_set}"), "left_semi")


def _build_partial_filters(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for updates in coalesce_batches(batches, _HASHES_PER_PARTIAL_FILTER):
        updates = updates.sort_by("place")
        positions = updates["place"].to_numpy()
        masks = updates["mask"].to_numpy()
        starts = find_run_starts(positions)
        shard_idx, word_idx = np.divmod(positions[starts], WORDS_PER_SHARD)
        words = np.zeros(len(starts), _WORD_UPDATE_DTYPE)
        words["word"], words["once"] = word_idx, np.bitwise_or.reduceat(masks, starts)
        for bit in range(64):
            is_repeated = np.add.reduceat(masks >> bit & 1, starts) > 1
            words["twice"] |= is_repeated.astype(np.int64) << bit
        shard_starts = find_run_starts(shard_idx)
        buffers = [chunk.tobytes() for chunk in np.split(words, shard_starts[1:])]
        yield pa.record_batch({"shard": shard_idx[shard_starts], "words": buffers})


def _merge_partial_filters(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        once, twice = np.zeros((2, WORDS_PER_SHARD), np.int64)
        for row in shard_rows:
            words = np.frombuffer(row["words"], _WORD_UPDATE_DTYPE)
            twice[words["word"]] |= words["twice"] | (
                once[words["word"]] & words["once"]
            )
            once[words["word"]] |= words["once"]
        yield pa.record_batch({"shard": [shard], "twice": [twice]})
