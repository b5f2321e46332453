"""Match text spans using the seeds at both ends as a join key.

A common phrase occurs in too many documents to compare pairwise, but few documents contain the same
two seeds a passage's length apart. Not all seed pairs are needed: a run of words shared by two
documents opens with a seed whose preceding word differs between them, and closes with one whose
following word differs. Within a long run, landmark seeds act as both opening and closing seeds.
"""

from collections.abc import Iterable, Iterator
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from comeback.functions.sql import double
from comeback.llm.batches import (
    iter_chunk_slices,
    positions_within_runs,
    releasing_memory,
    find_run_starts,
    scramble,
    stable_argsort,
)
from comeback.llm.key_filter import build_bloom_filter
from comeback.llm.tokens import hash_ngrams, tokenize_texts
from comeback.operators.frames import aggregate
from comeback.operators.joins import broadcast_if_small
from comeback.sources.workspace import materialize

# Each word in a span sets one bit in one of these 64-bit columns, and another for each repeat.
_SKETCH_COLUMNS = [f"sketch{n}" for n in range(8)]
_SPANS_PER_BATCH = 2**11
_HOLDERS_PER_GROUP = 1024
_LEAST_PROBES_PER_PASS = 2**22
_LEAST_STRETCHES_PER_SHARE = 2**21
_MOST_SHARES = 4
_RANGE_COLUMNS = ("anchored", "covered")


def extract_seed_pair_spans(
    texts: DataFrame,
    boundaries: DataFrame,
    k: int,
    min_words: int,
    min_similarity: float,
    probes: DataFrame | None = None,
) -> DataFrame:
    """Extract word spans that run from an opening seed to a closing seed.

    Each span has a ``start``, ``end``, ``key`` and sketch. Spans with identical word sequences have
    the same ``wording`` hash.

    If ``probes`` is given, return all spans that match a probe key, plus a few false positives.
    Otherwise return the probes themselves: spans that begin and end in the ``anchored`` ranges of
    ``boundaries`` and contain an anchored word that is not ``covered``.

    Beyond its minimum length, a passage reaches a closing seed within one gap and one run, each
    shorter than that length. The source span may be shorter or longer, as the similarity allows.
    """
    min_length, max_length, might_contain = max(min_words, k), 3 * min_words, None
    if probes is not None:
        min_length = max(floor(min_length * min_similarity), k)
        max_length = ceil(max_length / max(min_similarity, 1 / min_words))
        might_contain = build_bloom_filter(probes)

    @releasing_memory
    def generate_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            tokens = tokenize_texts(chunk["text"])
            text_ends = np.cumsum(tokens.per_text)
            text_starts = text_ends - tokens.per_text
            starts, closing_starts = (
                _to_global_positions(chunk[side], text_starts, text_ends - k)
                for side in ("opens", "closes")
            )
            if might_contain is None:
                anchored, covered = (
                    _is_in_ranges(chunk[name], text_starts, text_ends)
                    for name in _RANGE_COLUMNS
                )
                cum_uncovered = np.append(0, np.cumsum(anchored & ~covered))
                cum_unanchored = np.append(0, np.cumsum(~anchored))
                starts, closing_starts = (
                    pos[cum_unanchored[pos + k] == cum_unanchored[pos]]
                    for pos in (starts, closing_starts)
                )
            ends = closing_starts + k
            max_ends = np.minimum(
                starts + max_length, text_ends[tokens.text_no[starts]]
            )
            first_end_idx = np.searchsorted(ends, starts + min_length)
            counts = (np.searchsorted(ends, max_ends, "right") - first_end_idx).clip(0)

            hashes, ngram_starts = hash_ngrams(tokens, k)
            seeds = np.zeros_like(tokens.hashes)
            seeds[ngram_starts] = hashes
            batch_starts = find_run_starts(np.cumsum(counts) // _SPANS_PER_BATCH)
            for idx in np.split(np.arange(len(starts)), batch_starts[1:]):
                start = np.repeat(starts[idx], counts[idx])
                end = ends[
                    np.repeat(first_end_idx[idx], counts[idx])
                    + positions_within_runs(counts[idx])
                ]
                keys = scramble(seeds[start]) + seeds[end - k]
                mask = (
                    might_contain(keys)
                    if might_contain
                    else cum_uncovered[end] > cum_uncovered[start]
                )
                start, end, text_idx = (
                    start[mask],
                    end[mask],
                    tokens.text_no[start[mask]],
                )
                span_hashes, sketches = compute_span_signatures(
                    tokens.hashes, start, end
                )
                yield pa.record_batch(
                    {
                        "key": keys[mask].view(np.int64),
                        "wording": span_hashes,
                        "doc_id": chunk["doc_id"].to_numpy()[text_idx],
                        "start": (start - text_starts[text_idx]).astype(np.int32),
                        "end": (end - text_starts[text_idx]).astype(np.int32),
                    }
                    | dict(zip(_SKETCH_COLUMNS, sketches))
                )

    eligible = boundaries.filter(
        f"array_max(closes) + {k} - array_min(opens) >= {min_length}"
    )
    size_exprs = (
        f"{32 if name in _RANGE_COLUMNS else 4} * size({name})"
        for name in boundaries.columns[1:]
    )
    eligible = broadcast_if_small(eligible, f"64 + {' + '.join(size_exprs)}")
    sketch_fields = ", ".join(f"{name} long" for name in _SKETCH_COLUMNS)
    schema = f"key long, wording long, doc_id long, start int, end int, {sketch_fields}"
    return texts.join(eligible, "doc_id").mapInArrow(generate_spans, schema)


def compute_span_signatures(
    hashes: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the ``wording`` hash and sketch columns for spans of word ``hashes``.

    Spans must be sorted by start and end. Those with the same start form a group that is computed
    incrementally: each span only processes the words it adds to the previous one.
    """
    group_starts = find_run_starts(start)
    group_sizes = np.diff(group_starts, append=len(start))
    rank_in_group = positions_within_runs(group_sizes)
    first_in_group = np.repeat(group_starts, group_sizes)
    prev_end = np.where(rank_in_group > 0, np.roll(end, 1), start)
    num_added = end - prev_end
    span_idx = np.repeat(np.arange(len(start)), num_added)
    positions = prev_end[span_idx] + positions_within_runs(num_added)
    word_hashes = hashes[positions]

    positional_hashes = scramble(
        word_hashes + (positions - start[span_idx]).view(np.uint64)
    ).view(np.int64)
    prefix_sums = np.append(0, np.cumsum(positional_hashes))
    end_offsets = np.cumsum(num_added)
    span_hashes = (
        prefix_sums[end_offsets]
        - prefix_sums[(end_offsets - num_added)[first_in_group]]
    )

    word_keys = word_hashes >> 32 << 32 | first_in_group[span_idx].view(np.uint64)
    order = stable_argsort(word_keys)
    word_keys = word_keys[order]
    occurrence_idx = positions_within_runs(
        np.diff(find_run_starts(word_keys), append=len(word_hashes))
    )
    bits = np.zeros((len(start), 64 * len(_SKETCH_COLUMNS)), bool)
    bit_idx = scramble(word_keys >> 32 << 32 | occurrence_idx.view(np.uint64)) & (
        bits.shape[1] - 1
    )
    bits[span_idx[order], bit_idx.view(np.int64)] = True
    sketches = np.packbits(bits, axis=1).view(np.int64)
    for step in 2 ** np.arange(int(rank_in_group.max(initial=0)).bit_length()):
        target_rows = np.flatnonzero(rank_in_group >= step)
        sketches[target_rows] |= sketches[target_rows - step]
    return span_hashes, sketches.T


def _is_in_ranges(
    ranges: pa.Array, text_starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Return a mask over global word positions, true for words within their text's ranges."""
    text_idx = np.repeat(np.arange(len(ranges)), ranges.value_lengths().to_numpy())
    bounds = (
        text_starts[text_idx] + ranges.flatten().flatten().to_numpy().reshape(-1, 2).T
    )
    start_counts, end_counts = (
        np.bincount(side, minlength=text_ends[-1] + 1)
        for side in np.minimum(bounds, text_ends[text_idx])
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _to_global_positions(
    positions: pa.Array, text_starts: np.ndarray, max_positions: np.ndarray
) -> np.ndarray:
    """Convert per-text word positions to sorted offsets into the concatenated texts.

    Out-of-range positions are dropped, since another row with the same id may have a longer text.
    """
    text_idx = np.repeat(
        np.arange(len(positions)), positions.value_lengths().to_numpy()
    )
    global_positions = text_starts[text_idx] + positions.flatten().to_numpy()
    return np.sort(global_positions[global_positions <= max_positions[text_idx]])


def first_holders(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate spans by ``key`` and ``group_cols``, keeping the earliest in each group."""
    agg_exprs = {
        "earliest": f"min((doc_id, start, `end`, {', '.join(_SKETCH_COLUMNS)}))"
    }
    return aggregate(spans, ["key", *group_cols], agg_exprs).select("key", "earliest.*")


def find_candidate_sources(
    probes: DataFrame, spans: DataFrame, min_similarity: float
) -> DataFrame:
    """Join each probe on ``key`` to the potentially similar spans of earlier documents.

    A bit set in only one of two sketches implies a word edit. This gives a lower bound on the edit
    distance, so no pair that meets ``min_similarity`` is filtered out. If both tables have a
    ``part`` column, it is added to the join key.
    """
    join_keys = [name for name in ("key", "part") if name in spans.columns]
    sources = spans.selectExpr(
        *join_keys,
        "doc_id AS source_id",
        *(f"`{name}` AS source_{name}" for name in ("start", "end", *_SKETCH_COLUMNS)),
    )
    length = "(`end` - start)"
    source_length = "(source_end - source_start)"
    added = " + ".join(
        f"bit_count({name} & ~source_{name})" for name in _SKETCH_COLUMNS
    )
    dropped = " + ".join(
        f"bit_count(source_{name} & ~{name})" for name in _SKETCH_COLUMNS
    )
    max_length = f"greatest({length}, {source_length})"
    min_edits = (
        f"{max_length} - least({length} - ({added}), {source_length} - ({dropped}))"
    )
    threshold = double(min_similarity)
    return (
        probes.join(sources, join_keys)
        .filter(
            f"source_id < doc_id AND 1 - abs({length} - {source_length}) / {max_length} >= {threshold}"
        )
        .filter(f"1 - ({min_edits}) / {max_length} >= {threshold}")
        .select("doc_id", "start", "end", "source_id", "source_start", "source_end")
    )


def split_by_key(
    probes: DataFrame, spans: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Shard two materialized tables by key and yield the matching shards one pair at a time.

    Adjacent spans have nearly identical sketches, so they compress well in document order but
    poorly once shuffled by key. Shuffling one shard at a time limits disk usage.
    """
    num_shards = min(spans.count() // _LEAST_STRETCHES_PER_SHARE + 1, _MOST_SHARES)
    for shard_idx in range(num_shards):
        in_shard = f"pmod(key, {num_shards}) = {shard_idx}"
        yield probes.filter(in_shard), spans.filter(in_shard)


def salt_skewed_keys(
    probes: DataFrame, spans: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of the materialized ``spans`` and replicate their probes to every salt."""
    salt_counts = aggregate(
        spans, ["key"], {"parts": f"ceil(count(*) / {_HOLDERS_PER_GROUP})"}
    )
    hot_keys = broadcast_if_small(
        materialize(salt_counts.filter("parts > 1"), "crowded-keys")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.join(hot_keys, "key", "left").fillna({"parts": 1})
        return with_salt_counts.selectExpr("* EXCEPT (parts)", f"{salt_expr} AS part")

    return (
        add_salt(probes, "explode(sequence(0L, parts - 1))"),
        add_salt(spans, "pmod(xxhash64(doc_id), parts)"),
    )


def split_into_passes(
    probes: DataFrame, spans: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Salt two materialized tables and yield them in passes, each salted key in exactly one pass.

    The number of replicated probes is quadratic in a key's frequency. Each pass shuffles about as
    many probes as there are spans, so its disk usage grows only linearly with the corpus.
    """
    salted_probes, salted_spans = salt_skewed_keys(probes, spans)
    num_passes = max(
        ceil(salted_probes.count() / max(spans.count(), _LEAST_PROBES_PER_PASS)), 1
    )
    for pass_idx in range(num_passes):
        in_pass = f"pmod(xxhash64(key, part), {num_passes}) = {pass_idx}"
        yield salted_probes.filter(in_pass), salted_spans.filter(in_pass)
