"""Collinear chaining of the anchors shared by one document and one source.

A chain is a sequence of matches in the same order in both texts. Its score is the number of matched
words minus a gap penalty for each word skipped on either side. The penalty decomposes into one term
per match, so the best predecessor is a prefix maximum, which a Fenwick tree finds in O(log n) time.
"""

from bisect import bisect_left
from collections.abc import Iterable
from math import inf
from typing import NamedTuple

GAP_COST = 0.05


class AnchorRun(NamedTuple):
    """The word span covered by closely spaced anchors with the same offset."""

    start: int
    source_start: int
    length: int


class MaxFenwickTree:
    """A prefix-maximum Fenwick tree over (score, item) pairs. Entries can only increase."""

    def __init__(self, size: int) -> None:
        self._tree = [(-inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Update the zero-based ``index`` to the maximum of its current value and ``entry``."""
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], entry)
            index += index & -index

    def best_before(self, index: int) -> tuple[float, int]:
        """Return the maximum entry before ``index``, with a score of -inf if there is none."""
        best = self._tree[0]
        while index:
            best = max(best, self._tree[index])
            index &= index - 1
        return best


def merge_anchors(
    anchors: Iterable[tuple[int, int]], k: int, max_spacing: int
) -> list[AnchorRun]:
    """Merge nearby anchors (position pairs) at the same offset. An exact copy yields one run."""
    runs: list[AnchorRun] = []
    previous_offset, previous_start = None, 0
    for offset, start in sorted((source - start, start) for start, source in anchors):
        if offset == previous_offset and start - previous_start <= max_spacing:
            runs[-1] = AnchorRun(
                runs[-1].start, runs[-1].source_start, start + k - runs[-1].start
            )
        else:
            runs.append(AnchorRun(start, start + offset, k))
        previous_offset, previous_start = offset, start
    return sorted(runs)


def find_best_predecessors(
    runs: list[AnchorRun], k: int
) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each sorted run and its predecessor index (-1 if none).

    A run can follow another only if it starts after that run's last anchor in both texts.
    """
    last_anchors = [
        (run.start + run.length - k, run.source_start + run.length - k) for run in runs
    ]
    source_positions = sorted(source_last for _, source_last in last_anchors)
    pending = sorted(range(len(runs)), key=last_anchors.__getitem__, reverse=True)
    tree = MaxFenwickTree(len(runs))
    scores, predecessors = [], []
    for run in runs:
        while pending and last_anchors[pending[-1]][0] < run.start:
            index = pending.pop()
            adjusted_score = scores[index] + GAP_COST * (
                sum(last_anchors[index]) + 2 * k
            )
            tree.offer(
                bisect_left(source_positions, last_anchors[index][1]),
                (adjusted_score, index),
            )
        adjusted_score, best_index = tree.best_before(
            bisect_left(source_positions, run.source_start)
        )
        gain = adjusted_score - GAP_COST * (run.start + run.source_start)
        scores.append(run.length + max(gain, 0))
        predecessors.append(best_index if gain > 0 else -1)
    return scores, predecessors


def find_chains(runs: list[AnchorRun], k: int, min_words: int) -> list[list[AnchorRun]]:
    """Return disjoint chains that each match at least ``min_words`` words, best first."""
    scores, predecessors = find_best_predecessors(runs, k)
    visited, chains = {-1}, []
    for index in sorted(range(len(runs)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(runs[index])
            index = predecessors[index]
        if sum(run.length for run in chain) >= min_words:
            chains.append(chain[::-1])
    return chains
