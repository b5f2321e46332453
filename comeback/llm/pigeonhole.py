"""Find all pairs of 64-bit fingerprints within a small Hamming distance (Qin et al., ICDE 2018).

The bits are split into m partitions, each with a threshold of at least -1. If the thresholds sum to
``max_distance - m + 1``, any fingerprint within ``max_distance`` is within the threshold in some
partition. This holds for every such allocation, so each fingerprint uses its lowest-cost one,
skipping partitions where its value is frequent and searching a larger radius where it is rare.
Grouping correlated bits concentrates the frequent values in partitions that can be skipped.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from comeback.functions.sql import array
from comeback.llm.batches import sum_over_batches
from comeback.operators.joins import broadcast_if_small
from comeback.sources.workspace import materialize

FINGERPRINT_BITS = 64
HOT_BUCKET_THRESHOLD = 1024

# Values are counted per slice of a partition, so that the histograms have a fixed size.
_SLICE_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 16
_PROBES_PER_BATCH = 2**20


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints[:, None] >> np.arange(FINGERPRINT_BITS) & 1


def _build_bitmask(bits: Iterable[int]) -> np.int64:
    return np.uint64(sum(1 << int(bit) for bit in bits)).view(np.int64)


def _enumerate_flip_masks(bits: Sequence[int], max_flips: int) -> np.ndarray:
    """Return every mask that flips at most ``max_flips`` of ``bits``, with the zero mask first."""
    subsets = (
        subset for count in range(max_flips + 1) for subset in combinations(bits, count)
    )
    return np.array([_build_bitmask(subset) for subset in subsets], np.int64)


def _split_into_slices(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, ceil(len(bits) / _SLICE_BITS))


def _slice_values(bit_matrix: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return bit_matrix[:, bits] @ (1 << np.arange(len(bits)))


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions and the distribution of their values over ``size`` fingerprints.

    ``rings[slice][d, value]`` is the fraction of fingerprints at Hamming distance d from ``value``
    in that slice.
    """

    bits: np.ndarray
    rings: list[np.ndarray]
    size: int

    def costs(self, bit_matrix: np.ndarray) -> np.ndarray:
        """Estimate each fingerprint's search cost, with one row per threshold (-1, 0, 1, ...)."""
        num_rings = len(self.rings[0])
        distance_pmf = np.eye(num_rings)[:, :1]
        for bits, rings in zip(_split_into_slices(self.bits), self.rings):
            slice_pmf = rings[:, _slice_values(bit_matrix, bits)]
            distance_pmf = np.array(
                [
                    (distance_pmf[: d + 1] * slice_pmf[d::-1]).sum(axis=0)
                    for d in range(num_rings)
                ]
            )
        probe_counts = np.array([[comb(len(self.bits), d)] for d in range(num_rings)])
        cumulative_costs = np.cumsum(
            self.size * distance_pmf + _PROBE_COST * probe_counts, axis=0
        )
        return np.vstack([np.zeros(len(bit_matrix)), cumulative_costs])


def group_correlated_bits(
    cooccurrences: np.ndarray, num_rows: int, num_groups: int
) -> list[np.ndarray]:
    """Split the bits into ``num_groups`` evenly sized groups using their co-occurrence counts.

    Each group starts with the most correlated unassigned bit and greedily adds the bit most
    correlated with the group.
    """
    joint_probs = cooccurrences / max(num_rows, 1)
    means = joint_probs.diagonal()
    # Center the correlation on 0.5 so that near-constant bits are also grouped together.
    affinity = np.abs(1 - 2 * means - 2 * means[:, None] + 4 * joint_probs)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for group_size in map(len, np.array_split(unassigned, num_groups)):
        group = []
        while len(group) < group_size:
            group.append(
                unassigned.pop(
                    affinity[np.ix_(group or unassigned, unassigned)]
                    .sum(axis=0)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def plan_partitions(
    fingerprints_df: DataFrame, max_distance: int
) -> list[BitPartition]:
    """Choose the bit partitions and compute their value distributions over all fingerprints."""
    fingerprints_df, num_rows = (
        fingerprints_df.select("fingerprint"),
        fingerprints_df.count(),
    )

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bit_matrix = _unpack_bits(batch["fingerprint"].to_numpy()).astype(float)
        return (bit_matrix.T @ bit_matrix).astype(np.int64)

    # A partition needs about log2(num_rows) bits for its buckets to stay small.
    num_groups = max(
        2, min(max_distance + 1, round(FINGERPRINT_BITS / log2(num_rows + 2)))
    )
    cooccurrences = sum_over_batches(
        fingerprints_df, count_cooccurrences, (FINGERPRINT_BITS, FINGERPRINT_BITS)
    )
    groups = group_correlated_bits(cooccurrences, num_rows, num_groups)
    slices = [bits for group in groups for bits in _split_into_slices(group)]

    def build_histograms(batch: pa.RecordBatch) -> np.ndarray:
        bit_matrix = _unpack_bits(batch["fingerprint"].to_numpy())
        values_by_slice = (_slice_values(bit_matrix, bits) for bits in slices)
        return np.array(
            [
                np.bincount(values, minlength=2**_SLICE_BITS)
                for values in values_by_slice
            ]
        )

    frequencies = sum_over_batches(
        fingerprints_df, build_histograms, (len(slices), 2**_SLICE_BITS)
    ) / max(num_rows, 1)
    rings = np.zeros((len(slices), max_distance + 1, 2**_SLICE_BITS))
    for mask in _enumerate_flip_masks(range(_SLICE_BITS), max_distance):
        rings[:, int(mask).bit_count()] += frequencies[
            :, np.arange(2**_SLICE_BITS) ^ mask
        ]
    rings_iter = iter(rings)
    return [
        BitPartition(
            group, [next(rings_iter) for _ in _split_into_slices(group)], num_rows
        )
        for group in groups
    ]


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds, ``[partition, fingerprint]``, by dynamic programming.

    ``costs[partition, units, fingerprint]`` is the cost of the threshold ``units - 1``. Thresholds
    are valid if their units sum to ``max_distance + 1``, the last index of that axis.
    """
    num_partitions, num_levels, num_rows = costs.shape
    min_costs = np.full((num_levels, num_rows), np.inf)
    min_costs[0] = 0
    best_units = np.zeros(costs.shape, int)
    for partition in range(num_partitions):
        options = [
            costs[partition, : total + 1] + min_costs[total::-1]
            for total in range(num_levels)
        ]
        best_units[partition] = [option.argmin(axis=0) for option in options]
        min_costs = np.array([option.min(axis=0) for option in options])

    units = np.zeros((num_partitions, num_rows), int)
    remaining = np.full(num_rows, num_levels - 1)
    for partition in reversed(range(num_partitions)):
        units[partition] = best_units[partition, remaining, np.arange(num_rows)]
        remaining -= units[partition]
    return units - 1


def assign_buckets(
    fingerprints_df: DataFrame, partitions: Sequence[BitPartition]
) -> DataFrame:
    """Emit a row per bucket that a fingerprint is indexed in (``resides``), ``probes``, or both."""

    def generate_assignments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            bit_matrix = _unpack_bits(fingerprints)
            allocation = allocate_thresholds(
                np.array([p.costs(bit_matrix) for p in partitions])
            )
            for partition_id, (partition, thresholds) in enumerate(
                zip(partitions, allocation)
            ):
                for threshold in np.unique(thresholds):
                    masks = _enumerate_flip_masks(partition.bits, max(threshold, 0))
                    selected_rows = np.flatnonzero(thresholds == threshold)
                    num_chunks = ceil(
                        len(selected_rows) * len(masks) / _PROBES_PER_BATCH
                    )
                    for chunk in np.array_split(selected_rows, num_chunks):
                        rows = np.repeat(chunk, len(masks))
                        row_masks = np.tile(masks, len(chunk))
                        yield pa.record_batch(
                            {
                                "node": batch["node"].take(rows),
                                "fingerprint": fingerprints[rows],
                                "part": np.full(len(rows), partition_id),
                                "value": fingerprints[rows]
                                & _build_bitmask(partition.bits)
                                ^ row_masks,
                                "resides": row_masks == 0,
                                "probes": np.full(len(rows), threshold >= 0),
                            }
                        )

    schema = "node long, fingerprint long, part long, value long, resides boolean, probes boolean"
    return fingerprints_df.select("node", "fingerprint").mapInArrow(
        generate_assignments, schema
    )


def _join_and_verify(
    probes: DataFrame, indexed: DataFrame, join_keys: list[str], max_distance: int
) -> DataFrame:
    candidates = indexed.selectExpr(
        *join_keys, "node AS other", "fingerprint AS other_print"
    )
    # Every pair is found from both sides, so one direction is enough.
    match_condition = (
        f"other < node AND bit_count(fingerprint ^ other_print) <= {max_distance}"
    )
    return (
        probes.join(candidates, join_keys)
        .filter(match_condition)
        .select("node", "other")
    )


def _meet_in_the_middle_pairs(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Find close pairs by flipping up to half of ``max_distance`` bits on each side of the join.

    The cost is linear in the number of fingerprints, however densely they are clustered.
    """

    def explode_variants(max_flips: int) -> DataFrame:
        masks_expr = array(
            f"{mask}L"
            for mask in _enumerate_flip_masks(range(FINGERPRINT_BITS), max_flips)
        )
        variants = fingerprints_df.selectExpr(
            "node", "fingerprint", f"explode({masks_expr}) AS flip"
        )
        return variants.withColumn("value", expr("fingerprint ^ flip"))

    return _join_and_verify(
        explode_variants(max_distance - max_distance // 2),
        explode_variants(max_distance // 2),
        ["value"],
        max_distance,
    )


def find_close_pairs(
    fingerprints_df: DataFrame,
    max_distance: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return all (``node``, ``other``) pairs within ``max_distance``, possibly with duplicates.

    ``fingerprints_df`` is a materialized table of distinct ``fingerprint`` values, each with a
    ``node`` id. Buckets with more than ``hot_bucket_threshold`` rows use an exact
    meet-in-the-middle search instead of a self-join, so the threshold never changes the pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"distance must be from 0 to {FINGERPRINT_BITS - 1}.")
    bucket_keys = ["part", "value"]
    assignments = materialize(
        assign_buckets(fingerprints_df, plan_partitions(fingerprints_df, max_distance)),
        "bucket-visits",
    )
    hot_buckets = (
        assignments.groupBy(*bucket_keys)
        .count()
        .filter(f"count > {hot_bucket_threshold}")
        .select(*bucket_keys)
    )
    hot_buckets = materialize(hot_buckets, "crowded-buckets")
    if hot_buckets.count() == 0:
        return _join_and_verify(
            assignments.filter("probes"),
            assignments.filter("resides"),
            bucket_keys,
            max_distance,
        )

    hot_buckets = broadcast_if_small(hot_buckets)
    regular_rows = assignments.join(hot_buckets, bucket_keys, "left_anti")
    hot_fingerprints = (
        assignments.join(hot_buckets, bucket_keys, "left_semi")
        .select("node", "fingerprint")
        .distinct()
    )
    pairs = _join_and_verify(
        regular_rows.filter("probes"),
        regular_rows.filter("resides"),
        bucket_keys,
        max_distance,
    )
    return pairs.unionByName(_meet_in_the_middle_pairs(hot_fingerprints, max_distance))
