"""Word-level alignment of two texts along a chain of anchors.

Each anchor is extended in both directions with as few edits as possible, until the score drops too
far below its maximum (greedy X-drop; Zhang et al., J. Comput. Biol. 7, 2000). Running time is
nearly linear in the number of matched words.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

# Prune an extension once its score trails the best by more than the cost of this many edits.
_X_DROP_EDITS = 5
# Maximum gap, in words, between aligned segments that can be merged into one passage.
_MAX_MERGE_GAP = 20


class Alignment(NamedTuple):
    """Two aligned word ranges (end-exclusive) and the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def similarity(self) -> float:
        """Normalized edit similarity: one minus the edits per word of the longer range."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


def extend(
    words: Sequence[int],
    source: Sequence[int],
    doc_range: range,
    source_range: range,
    edit_cost: float,
) -> tuple[int, int, int]:
    """Return the best extension along two position ranges as (length, source length, edits).

    Maximizes the mean of the two lengths, in words, minus ``edit_cost`` per edit.
    """
    best, best_score = (0, 0, 0), 0.0
    # Maps each diagonal (source length minus document length) to the longest document length on it.
    frontier, edits = {0: 0}, 0
    while frontier:
        next_frontier: dict[int, int] = {}
        for diagonal, length in frontier.items():
            max_length = min(len(doc_range), len(source_range) - diagonal)
            while (
                length < max_length
                and words[doc_range[length]] == source[source_range[length + diagonal]]
            ):
                length += 1
            score = length + diagonal / 2 - edit_cost * edits
            if length > max_length or score < best_score - _X_DROP_EDITS * edit_cost:
                continue
            if score > best_score:
                best = (length, length + diagonal, edits)
                best_score = score
            for shift, step in ((0, 1), (-1, 1), (1, 0)):
                next_frontier[diagonal + shift] = max(
                    next_frontier.get(diagonal + shift, 0), length + step
                )
        frontier, edits = next_frontier, edits + 1
    return best


def align_chain(
    words: Sequence[int],
    source: Sequence[int],
    runs: Iterable[tuple[int, int, int]],
    min_similarity: float,
) -> list[Alignment]:
    """Return the aligned segments along a chain's runs that meet ``min_similarity``, in order."""
    # With this edit cost, an extension scores zero exactly at the similarity threshold.
    edit_cost = 1 / max(1 - min_similarity, 1 / (len(words) + 1))
    segments: list[Alignment] = []
    end = source_end = 0
    for start, source_start, length in runs:
        offset = source_start - start
        pos = max(start, end, source_end - offset)
        while pos < min(start + length, len(words), len(source) - offset):
            source_pos = pos + offset
            if words[pos] != source[source_pos]:
                pos += 1
                continue
            left_ranges = range(pos - 1, end - 1, -1), range(
                source_pos - 1, source_end - 1, -1
            )
            right_ranges = range(pos, len(words)), range(source_pos, len(source))
            left_len, source_left_len, left_edits = extend(
                words, source, *left_ranges, edit_cost
            )
            right_len, source_right_len, right_edits = extend(
                words, source, *right_ranges, edit_cost
            )
            end = pos + right_len
            source_end = source_pos + source_right_len
            segments.append(
                Alignment(
                    pos - left_len,
                    end,
                    source_pos - source_left_len,
                    source_end,
                    left_edits + right_edits,
                )
            )
            _merge_trailing_segments(segments, min_similarity)
            pos = end
    return segments


def _merge_trailing_segments(segments: list[Alignment], min_similarity: float) -> None:
    """Merge the last segment into its predecessors while the gap and similarity limits hold."""
    while len(segments) > 1:
        first, second = segments[-2:]
        gap = max(second.start - first.end, second.source_start - first.source_end)
        edits = first.edits + gap + second.edits
        merged = Alignment(
            first.start, second.end, first.source_start, second.source_end, edits
        )
        if gap > _MAX_MERGE_GAP or merged.similarity < min_similarity:
            return
        segments[-2:] = [merged]
