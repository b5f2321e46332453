"""Array helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BatchTransform = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Intermediate arrays are many times larger than the input text, so batches are processed in chunks.
_CHUNK_BYTES = 2**20
_CHUNK_ROWS = 2048

_REDUCE_TASKS = 16


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to ``uint64`` values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return the stable argsort of unsigned hashes, presorting with a much faster value sort."""
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order = (packed & (2**index_bits - 1)).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about 1 MB of text each, without splitting any text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy() + _CHUNK_BYTES // _CHUNK_ROWS
    )
    starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // _CHUNK_BYTES)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield the texts as Python strings, replacing nulls with empty strings."""
    for row_slice in iter_chunk_slices(texts):
        yield from texts[row_slice].fill_null("").to_pylist()


def make_text_udf(
    work: Callable[..., object], result_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``work(text, *others)`` per row, passing null text as empty."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *others = columns
        results = [pa.array([], arrow_type)]
        for row_slice in iter_chunk_slices(texts):
            arguments = [
                texts[row_slice].fill_null(""),
                *(other[row_slice] for other in others),
            ]
            values = map(work, *(argument.to_pylist() for argument in arguments))
            results.append(pa.array(list(values), arrow_type))
        return pa.concat_arrays(results)

    return arrow_udf(apply, spark_type)


def releasing_memory(work: BatchTransform) -> BatchTransform:
    """Wrap a batch transform to release unused memory afterward, so idle workers do not hold it."""

    @wraps(work)
    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        # Include the system pool because NumPy uses the same allocator.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches so that all but the last have at least ``min_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by an integer ``key`` into one batch per key."""
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        starts = find_run_starts(batch[key].to_numpy()).tolist()
        yield from (batch[start:end] for start, end in pairwise(starts))
        pending = batch[starts[-1] :] if starts else None
    if pending is not None:
        yield pending


def sum_over_batches(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape integer arrays that ``count_fn`` returns for the batches of ``df``.

    Each partition computes a partial sum and a fixed number of reduce tasks merge them, so the
    amount of data collected to the driver does not depend on the size of ``df``.
    """

    def sum_arrays(arrays: Iterable[np.ndarray]) -> np.ndarray:
        return sum(arrays, np.zeros(shape, np.int64))

    def serialize(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if counts.any():
            yield pa.record_batch({"counts": [counts.tobytes()]})

    def deserialize(blobs: pa.Array) -> Iterator[np.ndarray]:
        return (np.frombuffer(blob.as_py(), np.int64).reshape(shape) for blob in blobs)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return serialize(sum_arrays(map(count_fn, batches)))

    def merge_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return serialize(
            sum_arrays(
                counts for batch in batches for counts in deserialize(batch["counts"])
            )
        )

    partial_sums = df.mapInArrow(sum_partition, "counts binary").repartition(
        _REDUCE_TASKS
    )
    return sum_arrays(
        deserialize(
            partial_sums.mapInArrow(merge_sums, "counts binary").toArrow()["counts"]
        )
    )
