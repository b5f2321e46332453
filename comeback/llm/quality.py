"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with FTRL-Proximal (McMahan et al., KDD 2013). Shards of the training data are
processed in parallel, and their states are averaged after each epoch (McDonald et al., NAACL 2010).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from comeback.config import SEED
from comeback.functions.draws import random_bigint, random_uniform
from comeback.functions.sql import double
from comeback.llm.batches import iter_chunk_slices, find_run_starts
from comeback.llm.tokens import (
    WORD_AND_PUNCTUATION_BYTE_CLASSES,
    hash_ngrams,
    tokenize_texts,
)
from comeback.operators.frames import aggregate
from comeback.operators.joins import broadcast_if_small
from comeback.sources.workspace import checkpoint, materialize, scratch_scope

MAX_TRAINING_ROWS = 50_000
ROWS_PER_SHARD = 8_192

_INTERCEPT_INDEX = 0


@dataclass(frozen=True)
class QualitySettings:
    """Feature hashing settings and training hyperparameters."""

    hash_bits: int = 18
    longest_ngram: int = 2
    alpha: float = 10.0
    beta: float = 0.1
    l1: float = 0.2
    l2: float = 0.01
    epochs: int = 5


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per hash bucket."""

    settings: QualitySettings
    weights: np.ndarray


class SparseRows(NamedTuple):
    """The non-zero features of a batch of texts, ordered by text and bucket."""

    text_no: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def featurize(texts: pa.Array, settings: QualitySettings) -> SparseRows:
    """Hash the n-grams of words and punctuation runs into buckets.

    After its first occurrence in a text, an n-gram is counted in a shared bucket for repeats, so
    repetitive texts get similar features whichever words they repeat. Each value is the square root
    of the bucket's fraction of the text's n-grams, which normalizes for length. Bucket 0 is the
    intercept.
    """
    bits = settings.hash_bits
    num_reserved = settings.longest_ngram + 1
    tokens = tokenize_texts(texts, WORD_AND_PUNCTUATION_BYTE_CLASSES)
    keys = [np.arange(len(texts)) << bits | _INTERCEPT_INDEX]
    ngram_counts = np.zeros(len(texts))
    for n in range(1, num_reserved):
        hashes, ngram_starts = hash_ngrams(tokens, n)
        buckets = (hashes % (2**bits - num_reserved)).view(np.int64) + num_reserved
        ngram_keys = np.sort(tokens.text_no[ngram_starts] << bits | buckets)
        remapped_keys = ngram_keys >> bits << bits | n
        first_occurrences = find_run_starts(ngram_keys)
        remapped_keys[first_occurrences] = ngram_keys[first_occurrences]
        keys.append(remapped_keys)
        ngram_counts += (tokens.per_text - n + 1).clip(0)

    keys = np.sort(np.concatenate(keys))
    starts = find_run_starts(keys)
    text_idx = keys[starts] >> bits
    buckets = keys[starts] & (2**bits - 1)
    term_freqs = np.diff(starts, append=len(keys)) / ngram_counts.clip(1)[text_idx]
    return SparseRows(
        text_idx, buckets, np.where(buckets == _INTERCEPT_INDEX, 1, np.sqrt(term_freqs))
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    """Return the weights that minimize the regularized sum of the linearized losses so far."""
    denominator = (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    return (z.clip(-settings.l1, settings.l1) - z) / denominator


def update_ftrl_state(
    state: np.ndarray, texts: pa.Array, labels: np.ndarray, settings: QualitySettings
) -> None:
    """Update ``state`` (FTRL's z and n as two rows) in place, one example at a time."""
    all_z, all_n = state
    features = featurize(texts, settings)
    splits = find_run_starts(features.text_no)[1:]
    examples = zip(
        np.split(features.buckets, splits), np.split(features.values, splits), labels
    )
    for buckets, values, label in examples:
        z, n = all_z[buckets], all_n[buckets]
        weights = _compute_ftrl_weights(z, n, settings)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        all_n[buckets] = new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / settings.alpha
        all_z[buckets] = z + gradient - sigma * weights


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    max_rows: int = MAX_TRAINING_ROWS,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> QualityModel:
    """Fit ``labels.quality`` (1 good, 0 bad) on the full ``text``, joined by ``doc_id``.

    Labeled ids are downsampled by hash to about ``max_rows`` if there are more. Null labels and ids
    are ignored, and multiple labels for a document are averaged. With no examples, every weight is
    0 and every score is 0.5. The model does not depend on the cluster or the data layout.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    targets = aggregate(
        valid_labels, ["doc_id"], {"label": "avg(CAST(quality AS DOUBLE))"}
    )
    state = np.zeros((2, 2**settings.hash_bits))
    with scratch_scope():
        fraction = double(max_rows / max(targets.count(), 1))
        sampled = targets.filter(
            f"{random_uniform(SEED, 'quality', ['doc_id'])} < {fraction}"
        )
        sampled = materialize(sampled, "quality-labels")
        num_shards = max(1, ceil(sampled.count() / rows_per_shard))
        examples = checkpoint(
            docs.select("doc_id", "text")
            .join(broadcast_if_small(sampled), "doc_id")
            .selectExpr(
                f"{random_bigint(SEED, 'turn', ['doc_id'])} AS turn", "text", "label"
            )
            .repartitionById(num_shards, expr(f"CAST(pmod(turn, {num_shards}) AS INT)"))
            .sortWithinPartitions("turn", "text")
        )
    for _ in range(settings.epochs):
        state = _run_epoch(examples, state, settings)
    return QualityModel(settings, _compute_ftrl_weights(*state, settings))


def _run_epoch(
    examples: DataFrame, state: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    """Train on each shard starting from ``state``, and average the resulting states."""

    def train_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = state.copy()
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"]):
                update_ftrl_state(
                    local_state,
                    batch["text"][rows],
                    batch["label"][rows].to_numpy(),
                    settings,
                )
        yield pa.record_batch({"state": [local_state.astype(np.float32).tobytes()]})

    buffers = (
        examples.mapInArrow(train_shard, "state binary").toArrow()["state"].to_pylist()
    )
    states = [
        np.frombuffer(buffer, np.float32).reshape(state.shape) for buffer in buffers
    ]
    return np.mean(states, axis=0, dtype=float) if states else state


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, without a shuffle.

    Null and empty texts are scored on the intercept alone.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        margins = np.zeros(len(texts))
        for rows in iter_chunk_slices(texts):
            text_idx, buckets, values = featurize(texts[rows], model.settings)
            margins[rows] = np.bincount(text_idx, model.weights[buckets] * values)
        return pa.array(_sigmoid(margins))

    return docs.withColumn("score", arrow_udf(score_batch, "double")("text"))
