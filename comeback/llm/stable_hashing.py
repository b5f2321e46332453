"""Locality-sensitive hashing for Euclidean distance (Datar et al., SoCG 2004).

A vector is projected onto a Gaussian direction, randomly offset and quantized to a fixed width.
Each table combines several such values into a bucket id. Unit vectors with cosine similarity c are
``sqrt(2 - 2c)`` apart, so their collision probability is known in advance.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np

from comeback.llm.batches import scramble

# Bucket width relative to the maximum match distance; the paper finds 4 to be near optimal.
_RELATIVE_WIDTH = 4.0
# A matrix product verifies about this many candidates in the time that it takes to shuffle a
# vector to one more table.
_TABLE_COST = 1024
_PROJECTIONS = range(6, 33)
# Rounding to this grid makes dot products exact in any order, so buckets match across machines.
_GRID = 2.0**20


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two vectors ``distance`` apart collide under one projection."""
    ratio = width / distance
    return erf(ratio / sqrt(2)) - sqrt(2 / pi) * (1 - exp(-ratio * ratio / 2)) / ratio


@dataclass(frozen=True)
class StableHashing:
    """Parameters of an LSH index. Each task generates the random directions from ``seed``."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def cheapest(
        cls,
        non_match_counts: Mapping[float, float],
        cosine: float,
        recall: float,
        seed: int,
    ) -> "StableHashing":
        """Return the lowest-cost index that finds a pair at ``cosine`` with probability ``recall``.

        ``non_match_counts`` maps each lower cosine to the number of non-matches per vector. More
        projections reduce false positives but need more tables to reach the target recall.
        """
        max_distance = max(sqrt(2 - 2 * cosine), 1e-3)
        width = _RELATIVE_WIDTH * max_distance
        match_prob = collision_probability(max_distance, width)
        non_match_probs = [
            (collision_probability(sqrt(2 - 2 * c), width), n)
            for c, n in non_match_counts.items()
        ]

        def estimate_cost(index: "StableHashing") -> float:
            false_positives = sum(
                count * prob**index.projections for prob, count in non_match_probs
            )
            return index.tables * (_TABLE_COST + false_positives)

        configs = (
            cls(ceil(log(1 - recall, 1 - match_prob**k)), k, width, seed)
            for k in _PROJECTIONS
        )
        return min(configs, key=estimate_cost)

    def bucket_function(self) -> Callable[..., np.ndarray]:
        """Return a function that maps unit vectors of equal dimension to bucket ids.

        The output has one column per table. An optional second argument selects a range of tables.
        """

        @cache
        def generate_hash_params(
            dimensions: int,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            rng = np.random.default_rng([self.seed, dimensions])
            count = self.tables * self.projections
            directions = np.round(rng.standard_normal((dimensions, count)) * _GRID)
            return (
                directions,
                rng.random(count),
                rng.integers(2**64, size=count, dtype="u8"),
            )

        def assign_buckets(
            unit_vectors: np.ndarray, tables: range = range(self.tables)
        ) -> np.ndarray:
            columns = slice(
                tables.start * self.projections, tables.stop * self.projections
            )
            directions, offsets, salts = (
                param[..., columns]
                for param in generate_hash_params(unit_vectors.shape[1])
            )
            projected = np.round(unit_vectors * _GRID) @ directions / _GRID**2
            quantized = (
                np.floor(projected / self.width + offsets)
                .astype(np.int64)
                .view(np.uint64)
            )
            hashes = scramble(quantized + salts).reshape(
                len(unit_vectors), len(tables), self.projections
            )
            return hashes.sum(axis=2).view(np.int64)

        return assign_buckets
