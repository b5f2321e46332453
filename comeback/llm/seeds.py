"""Find word k-mers shared between documents and match each to its first occurrence.

Matching to the first occurrence yields one anchor per occurrence, whereas all-pairs matching is
quadratic. In each window of ``spacing`` consecutive k-mers, only the minimum hash is a seed
(winnowing; Schleimer et al., SIGMOD 2003), so any ``spacing + k - 1`` shared words share a seed.

A corpus has about as many seeds as words, so seeds are shuffled as binary packets instead of rows.
Each batch of documents sends one query per distinct seed to that seed's hash bucket, and the
responses are shuffled back. This bounds skew: even a hot seed costs at most one query per batch.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame

from comeback.llm.batches import (
    coalesce_batches,
    iter_chunk_slices,
    positions_within_runs,
    releasing_memory,
    find_run_starts,
    scramble,
    group_sorted_batches,
    stable_argsort,
)
from comeback.llm.key_filter import KeyFilter, build_bloom_filter, hash_range_index
from comeback.llm.tokens import hash_ngrams, tokenize_texts
from comeback.sources.workspace import materialize, scratch_scope

# A k-mer that recurs within this many words is part of a tandem repeat.
_TANDEM_REPEAT_WORDS = 40

_MIN_BUCKETS = 512
_TEXT_BYTES_PER_BUCKET = 2**25
_HASHES_PER_SORT = 2**20
_SEEDS_PER_BATCH = 2**18
_REPEATS_PER_FILTER_WORD = 8

_LOCATION_FIELDS = [("doc_id", "<i8"), ("position", "<i4")]
_OCCURRENCE_DTYPE = np.dtype(
    [*_LOCATION_FIELDS, ("question", "<i4"), ("is_echo", "?"), ("is_landmark", "?")]
)
_QUERY_DTYPE = np.dtype(
    [("seed", "<u8"), *_LOCATION_FIELDS, ("before", "<i4"), ("after", "<i4")]
)
_RESPONSE_DTYPE = np.dtype([*_LOCATION_FIELDS, ("opens", "?"), ("closes", "?")])
_PACKET_SCHEMA = "batch long, bucket long, records binary"


class Seeds(NamedTuple):
    """Seeds of a batch of texts, in text order. An echo is a k-mer recurring in a tandem repeat."""

    hashes: np.ndarray
    text_no: np.ndarray
    positions: np.ndarray
    is_echo: np.ndarray


def _minimizer_mask(
    hashes: np.ndarray, text_no: np.ndarray, spacing: int
) -> np.ndarray:
    """Flag hashes that are the minimum of some window of ``spacing`` hashes within their text."""
    mask = np.full(len(hashes), spacing == 1)
    if len(hashes) >= spacing > 1:
        minima, width = hashes, 1
        while step := min(width, spacing - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        # Recompute the minimizer only when the minimum changes or expires, or a new text starts.
        min_expired = np.append(False, hashes[: len(minima) - 1] == minima[:-1])
        starts = find_run_starts(minima, np.cumsum(min_expired), text_no[: len(minima)])
        starts = starts[text_no[starts] == text_no[starts + spacing - 1]]
        mask[starts + sliding_window_view(hashes, spacing)[starts].argmin(axis=1)] = (
            True
        )
    return mask


def _neighbour_hashes(
    hashes: np.ndarray, text_no: np.ndarray, offset: int
) -> np.ndarray:
    """Return the truncated hash of each seed's neighbour at ``offset``, or 0 outside the text."""
    in_text = np.roll(np.append(text_no, -1), -offset)[:-1] == text_no
    return np.where(in_text, np.roll(hashes, -offset), 0).astype(np.int32)


def _count_prior_repeats(
    hashes: np.ndarray, text_no: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Count the earlier occurrences of each k-mer within its tandem repeat."""
    order = stable_argsort(hashes)
    repeats = np.flatnonzero(np.diff(hashes[order]) == 0)
    prev, curr = order[repeats], order[repeats + 1]
    repeats = repeats[
        (text_no[prev] == text_no[curr])
        & (starts[curr] - starts[prev] <= _TANDEM_REPEAT_WORDS)
    ]
    run_starts = find_run_starts(repeats - np.arange(len(repeats)))
    counts = np.zeros_like(hashes)
    counts[order[repeats + 1]] = (
        positions_within_runs(np.diff(run_starts, append=len(repeats))) + 1
    )
    return counts


def extract_seeds(
    texts: pa.Array, k: int, spacing: int, number_echoes: bool = True
) -> Seeds:
    """Extract seeds and their word positions from the texts.

    With ``number_echoes``, the n-th echo of a k-mer matches only another n-th echo, so two tandem
    repeats match in order. Otherwise, no seed is flagged as an echo.
    """
    tokens = tokenize_texts(texts)
    hashes, starts = hash_ngrams(tokens, k)
    text_no = tokens.text_no[starts]
    repeat_counts = (
        _count_prior_repeats(hashes, text_no, starts)
        if number_echoes
        else np.zeros_like(hashes)
    )
    positions = starts - (np.cumsum(tokens.per_text) - tokens.per_text)[text_no]
    seeds = Seeds(
        scramble(hashes + repeat_counts).view(np.int64),
        text_no,
        positions,
        repeat_counts > 0,
    )
    if spacing == 1:
        return seeds
    is_minimizer = _minimizer_mask(seeds.hashes, text_no, spacing)
    return Seeds(*(column[is_minimizer] for column in seeds))


def _iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    )


def bucket_count(texts: DataFrame) -> int:
    """Return the number of hash buckets needed for each to fit comfortably in a task's memory."""
    text_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    return max(text_bytes // _TEXT_BYTES_PER_BUCKET, _MIN_BUCKETS)


def build_repeated_seed_filter(
    texts: DataFrame, k: int, buckets: int = _MIN_BUCKETS
) -> KeyFilter:
    """Build a Bloom filter of the seeds that occur more than once.

    Most k-mers are unique, so only their hashes are shuffled, packed by hash range. Each batch
    emits a hash at most twice, regardless of its frequency.
    """

    def extract_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_text_chunks(batches):
            yield pa.record_batch(
                {"hash": extract_seeds(chunk["text"], k, spacing=1).hashes}
            )

    @releasing_memory
    def pack_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(extract_hashes(batches), _HASHES_PER_SORT):
            hashes = np.sort(batch["hash"].to_numpy().view(np.uint64))
            hashes = np.append(hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]])
            bucket_ids = hash_range_index(hashes, buckets)
            bucket_starts = find_run_starts(bucket_ids)
            packets = [
                _pack_records(part) for part in np.split(hashes, bucket_starts[1:])
            ]
            yield pa.record_batch(
                {"bucket": bucket_ids[bucket_starts], "hashes": packets}
            )

    @releasing_memory
    def find_duplicate_hashes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for packets in group_sorted_batches(batches, "bucket"):
            hashes = np.sort(
                _unpack_records(packets["hashes"].to_pylist(), np.dtype(np.int64))
            )
            duplicates = hashes[1:][hashes[1:] == hashes[:-1]]
            yield pa.record_batch({"key": duplicates[find_run_starts(duplicates)]})

    packets = texts.select("text").mapInArrow(pack_hashes, "bucket long, hashes binary")
    by_bucket = packets.repartition("bucket").sortWithinPartitions("bucket")
    with scratch_scope():
        keys = materialize(
            by_bucket.mapInArrow(find_duplicate_hashes, "key long"), "repeated-seeds"
        )
        return build_bloom_filter(keys, _REPEATS_PER_FILTER_WORD)


def build_span_seed_filter(texts: DataFrame, k: int) -> KeyFilter:
    """Build a Bloom filter of the seeds within each text's ``spans``, without echo numbering."""

    @releasing_memory
    def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_text_chunks(batches):
            seeds = extract_seeds(chunk["text"], k, 1, number_echoes=False)
            spans = chunk["spans"]
            text_no = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
            starts, ends = (
                text_no << 32
            ) + spans.flatten().flatten().to_numpy().reshape(-1, 2).T
            locations = (seeds.text_no << 32) + seeds.positions
            first_idx = np.searchsorted(locations, starts)
            counts = (np.searchsorted(locations, ends - k, "right") - first_idx).clip(0)
            hashes = np.sort(
                seeds.hashes[
                    np.repeat(first_idx, counts) + positions_within_runs(counts)
                ]
            )
            yield pa.record_batch({"key": hashes[find_run_starts(hashes)]})

    with scratch_scope():
        return build_bloom_filter(
            materialize(texts.mapInArrow(extract_keys, "key long"), "seeds-within")
        )


def _pack_records(records: np.ndarray) -> bytes:
    """Serialize records by byte plane (all first bytes, then all second, ...) to compress well."""
    return records.view(np.uint8).reshape(len(records), -1).T.tobytes()


def _unpack_records(packets: list[bytes], dtype: np.dtype) -> np.ndarray:
    planes = [
        np.frombuffer(packet, np.uint8).reshape(dtype.itemsize, -1)
        for packet in packets
    ]
    return np.hstack(planes).T.ravel().view(dtype)


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct hash's first index, in unsigned order, and each element's group id."""
    order = stable_argsort(hashes)
    starts = find_run_starts(hashes[order])
    group_ids = np.empty_like(order)
    group_ids[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    return order[starts], group_ids


def _common_value_per_group(
    values: np.ndarray, first_idx: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Return the value shared by all members of each group, or 0 if they differ."""
    common = values[first_idx]
    common[group_ids[values != common[group_ids]]] = 0
    return common


def build_seed_table(
    texts: DataFrame,
    k: int,
    spacing: int = 1,
    number_echoes: bool = True,
    wanted: KeyFilter | None = None,
    landmark_spacing: int = 1,
    buckets: int = _MIN_BUCKETS,
) -> DataFrame:
    """Build a table of seed packets. If ``wanted`` is given, keep only its matches and echoes.

    Each ``batch`` has one query packet per ``bucket``, plus an occurrence packet under its own
    negative bucket id. Landmarks are the minimizers of windows of ``landmark_spacing`` seeds.
    """

    def extract_seed_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_text_chunks(batches):
            seeds, text_no, positions, is_echo = extract_seeds(
                chunk["text"], k, spacing, number_echoes
            )
            selected = (
                np.flatnonzero(wanted(seeds) | is_echo) if wanted else slice(None)
            )
            yield pa.record_batch(
                {
                    "seed": seeds[selected].view(np.uint64),
                    "doc_id": chunk["doc_id"].to_numpy()[text_no[selected]],
                    "position": positions[selected],
                    "before": _neighbour_hashes(seeds, text_no, -1)[selected],
                    "after": _neighbour_hashes(seeds, text_no, 1)[selected],
                    "is_echo": is_echo[selected],
                    "is_landmark": _minimizer_mask(seeds, text_no, landmark_spacing)[
                        selected
                    ],
                }
            )

    @releasing_memory
    def build_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch_id = TaskContext.get().partitionId() << 32
        for batch_id, batch in enumerate(
            coalesce_batches(extract_seed_batches(batches), _SEEDS_PER_BATCH),
            first_batch_id,
        ):
            seeds, doc_ids, positions, before, after, *flags = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            first_idx, group_ids = _group_hashes(seeds)
            neighbours = (
                _common_value_per_group(side, first_idx, group_ids)
                for side in (before, after)
            )
            queries = _to_structured_array(
                _QUERY_DTYPE,
                seeds[first_idx],
                doc_ids[first_idx],
                positions[first_idx],
                *neighbours,
            )
            bucket_ids = hash_range_index(seeds[first_idx], buckets)
            bucket_starts = find_run_starts(bucket_ids)
            occurrences = _to_structured_array(
                _OCCURRENCE_DTYPE, doc_ids, positions, group_ids, *flags
            )
            yield pa.record_batch(
                {
                    "batch": np.full(len(bucket_starts) + 1, batch_id),
                    "bucket": np.append(-1 - batch_id, bucket_ids[bucket_starts]),
                    "records": list(
                        map(
                            _pack_records,
                            [occurrences, *np.split(queries, bucket_starts[1:])],
                        )
                    ),
                }
            )

    # Sort so that each seed's earliest occurrence comes first and task retries yield the same batches.
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        build_packets, _PACKET_SCHEMA
    )


@releasing_memory
def _resolve_seed_lookups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve each query to its seed's first occurrence and whether the seed's neighbours vary."""
    for packets in group_sorted_batches(batches, "bucket"):
        if packets["bucket"][0].as_py() < 0:
            yield packets
            continue
        records = packets["records"].to_pylist()
        queries = _unpack_records(records, _QUERY_DTYPE)
        first_idx, group_ids = _group_hashes(queries["seed"])
        doc_ids = queries["doc_id"][first_idx]
        positions = np.full(len(first_idx), 2**31 - 1, np.int32)
        np.minimum.at(doc_ids, group_ids, queries["doc_id"].copy())
        earliest_idx = np.flatnonzero(queries["doc_id"] == doc_ids[group_ids])
        np.minimum.at(
            positions, group_ids[earliest_idx], queries["position"][earliest_idx]
        )
        neighbours_vary = (
            _common_value_per_group(queries[side], first_idx, group_ids) == 0
            for side in ("before", "after")
        )
        responses = _to_structured_array(
            _RESPONSE_DTYPE, doc_ids, positions, *neighbours_vary
        ).take(group_ids)
        offsets = np.cumsum(
            [len(packet) // _QUERY_DTYPE.itemsize for packet in records[:-1]]
        )
        response_packets = pa.array(
            map(_pack_records, np.split(responses, offsets)), packets["records"].type
        )
        yield pa.record_batch(
            [*packets.columns[:2], response_packets], schema=packets.schema
        )


def _map_seed_matches(
    seeds: DataFrame,
    func: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each batch's occurrences, in text order, and their lookup responses."""

    @releasing_memory
    def process_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packets in group_sorted_batches(batches, "batch"):
            records = packets["records"].to_pylist()
            occurrences = _unpack_records(records[:1], _OCCURRENCE_DTYPE)
            yield func(
                occurrences,
                _unpack_records(records[1:], _RESPONSE_DTYPE).take(
                    occurrences["question"]
                ),
            )

    by_bucket = seeds.repartition("bucket").sortWithinPartitions("bucket")
    by_batch = by_bucket.mapInArrow(_resolve_seed_lookups, _PACKET_SCHEMA).repartition(
        "batch"
    )
    return by_batch.sortWithinPartitions("batch", "bucket").mapInArrow(
        process_matches, schema
    )


def find_anchors(seeds: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``position`` for every seed that also occurs in an earlier document.

    ``source_id`` and ``source_position`` locate the seed's first occurrence in the corpus.
    """

    def select_anchors(occurrences: np.ndarray, sources: np.ndarray) -> pa.RecordBatch:
        indices = np.flatnonzero(sources["doc_id"] < occurrences["doc_id"])
        columns = [
            side[name][indices]
            for side in (occurrences, sources)
            for name in ("doc_id", "position")
        ]
        return pa.record_batch(
            columns, ["doc_id", "position", "source_id", "source_position"]
        )

    return _map_seed_matches(
        seeds,
        select_anchors,
        "doc_id long, position int, source_id long, source_position int",
    )


def find_shared_ranges(seeds: DataFrame, k: int) -> DataFrame:
    """Find the word ranges each text shares with others. Duplicate rows may appear more than once.

    ``runs`` holds the word ranges (``start`` to ``end``) of consecutive anchors and their ``shift``
    in the source. ``familiar`` holds the ranges where every seed is an anchor or an echo. ``opens``
    and ``closes`` hold the candidate start and end positions of runs shared with any document.
    """

    def summarize_matches(
        occurrences: np.ndarray, sources: np.ndarray
    ) -> pa.RecordBatch:
        doc_ids = occurrences["doc_id"].copy()
        positions = occurrences["position"].copy()
        text_starts = find_run_starts(doc_ids)

        def group_by_text(
            indices: np.ndarray, items: pa.Array | np.ndarray
        ) -> pa.Array:
            offsets = np.append(np.searchsorted(indices, text_starts), len(indices))
            return pa.ListArray.from_arrays(offsets, items)

        def collect_ranges(mask: np.ndarray, **run_keys: np.ndarray) -> pa.Array:
            indices = np.flatnonzero(mask)
            key_columns = (column[indices] for column in (doc_ids, *run_keys.values()))
            run_starts = find_run_starts(
                positions[indices] - np.arange(len(indices)), *key_columns
            )
            first_idx = indices[run_starts]
            lengths = np.diff(run_starts, append=len(indices)).astype(np.int32) + k - 1
            fields = {name: column[first_idx] for name, column in run_keys.items()}
            fields |= {
                "start": positions[first_idx],
                "end": positions[first_idx] + lengths,
            }
            return group_by_text(first_idx, pa.record_batch(fields).to_struct_array())

        def collect_boundaries(side: str) -> pa.Array:
            indices = np.flatnonzero(sources[side] | occurrences["is_landmark"])
            return group_by_text(indices, positions[indices])

        is_anchor = sources["doc_id"] < doc_ids
        shift = sources["position"] - positions
        return pa.record_batch(
            {
                "doc_id": doc_ids[text_starts],
                "runs": collect_ranges(
                    is_anchor, source_id=sources["doc_id"], shift=shift
                ),
                "familiar": collect_ranges(is_anchor | occurrences["is_echo"]),
                "opens": collect_boundaries("opens"),
                "closes": collect_boundaries("closes"),
            }
        )

    schema = (
        "doc_id long, runs array<struct<source_id long, shift int, start int, end int>>, "
        "familiar array<struct<start int, end int>>, opens array<int>, closes array<int>"
    )
    return _map_seed_matches(seeds, summarize_matches, schema)
