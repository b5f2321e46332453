"""A Bloom filter over 64-bit hashes that lets tasks prefilter keys before building rows."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from comeback.operators.frames import aggregate

KeyFilter = Callable[[np.ndarray], np.ndarray]

# Size cap in 64-bit words. Beyond it, additional keys raise the false positive rate.
_MAX_FILTER_WORDS = 2**23
_BIT_SHIFTS = (0, 6, 12, 18)


def hash_range_index(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map each hash to one of ``num_ranges`` equal-width ranges, indexed in unsigned order."""
    return ((hashes.view(np.uint64) >> 32) * num_ranges >> 32).view(np.int64)


def build_bloom_filter(keys: DataFrame, keys_per_word: int = 1) -> KeyFilter:
    """Build a membership test for the ``key`` column of a materialized DataFrame.

    The test has no false negatives and few false positives.
    """
    num_words = min(keys.count() // keys_per_word + 1, _MAX_FILTER_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, CAST((key >> {n}) & 63 AS INT))" for n in _BIT_SHIFTS
    )
    indexed_keys = keys.selectExpr(
        "key", f"CAST(((key >>> 32) * {num_words}) >> 32 AS INT) AS word"
    )
    word_masks = aggregate(
        indexed_keys, ["word"], {"mask": f"bit_or({mask_expr})"}
    ).toArrow()
    bitset = np.zeros(num_words, np.int64)
    bitset[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        hashes, words, all_set = (
            hashes.view(np.int64),
            bitset[hash_range_index(hashes, num_words)],
            1,
        )
        for shift in _BIT_SHIFTS:
            all_set &= words >> (hashes >> shift & 63)
        return all_set.astype(bool)

    return might_contain
