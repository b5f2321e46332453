"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram's vector is the element-wise product of
its letter vectors, each rotated by position. A document's profile is the sum of its distinct
trigram vectors, and a language's prototype is the sum of its document profiles. High-dimensional
random vectors are nearly orthogonal, so the cosine similarity of two sums measures trigram overlap.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from comeback.config import SEED
from comeback.functions.draws import random_uniform
from comeback.functions.sql import array, double, text
from comeback.llm.batches import (
    iter_texts,
    find_run_starts,
    scramble,
    sum_over_batches,
    make_text_udf,
)
from comeback.operators.frames import unique_column_name

UNDETERMINED = "und"
DIMENSIONS = 2048
DOCUMENTS_PER_LANGUAGE = 5_000
MAX_LANGUAGES = 2_000

_WORD_SEPARATOR = ord(" ")
_CODE_POINT_BITS = 21
# Bits are summed in one-byte counters, packed eight per machine word, which overflow past 255.
_VECTORS_PER_SUM = 255


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted languages sorted by name, with one L2-normalized prototype row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def extract_trigrams(content: str) -> np.ndarray:
    """Return distinct trigrams of lowercase letters and separators as three rows of code points."""
    code_points = np.frombuffer(f" {content.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(code_points.view("U1"))
    keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
    symbols = np.where(is_letter, code_points, _WORD_SEPARATOR)[keep_mask].astype(
        np.int64
    )
    shifts = _CODE_POINT_BITS * np.array([[2], [1], [0]])
    packed = np.sort(
        symbols[:-2] << shifts[0] | symbols[1:-1] << shifts[1] | symbols[2:]
    )
    return packed[find_run_starts(packed)] >> shifts & (2**_CODE_POINT_BITS - 1)


def encode_letters(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Map each code point to a deterministic, bit-packed random vector. A set bit represents -1."""
    word_indices = np.arange(dimensions // 64, dtype=np.uint64)
    return scramble(scramble(code_points.astype(np.uint64))[:, None] + word_indices)


def bundle_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the sum of the given trigrams' vectors."""
    alphabet, letter_indices = np.unique(trigrams, return_inverse=True)
    vectors = encode_letters(alphabet, dimensions)
    first, second, third = (np.roll(vectors, shift, axis=1) for shift in (2, 1, 0))
    negative_counts = np.zeros(dimensions, np.int64)
    for start in range(0, trigrams.shape[1], _VECTORS_PER_SUM):
        a, b, c = letter_indices.reshape(3, -1)[:, start : start + _VECTORS_PER_SUM]
        trigram_bits = np.unpackbits(
            (first[a] ^ second[b] ^ third[c]).view(np.uint8), axis=1
        )
        negative_counts += trigram_bits.view(np.uint64).sum(axis=0).view(np.uint8)
    return trigrams.shape[1] - 2 * negative_counts


def fit_profiles(
    labelled: DataFrame,
    dimensions: int = DIMENSIONS,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
) -> LanguageProfiles:
    """Fit a prototype for each ``lang`` value from the full ``text`` of its rows.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many by
    hashing ``doc_id``. Rows with a null ``lang`` and languages whose texts contain no letters are
    ignored. ``dimensions`` must be a multiple of 64; higher values improve accuracy on short texts.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 192.")
    labelled = labelled.filter("lang IS NOT NULL")
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; it cannot be a language code."
        )
    if not doc_counts:
        return LanguageProfiles((), np.zeros((0, dimensions)))

    lang_index = (
        f"CAST(array_position({array(map(text, doc_counts))}, lang) AS INT) - 1"
    )
    fractions = array(
        double(documents_per_language / count) for count in doc_counts.values()
    )
    sampled = labelled.filter(
        f"{random_uniform(SEED, 'language', ['doc_id'])} < {fractions}[{lang_index}]"
    )
    shape = (len(doc_counts), dimensions)

    def sum_profiles(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(shape, np.int64)
        for language, content in zip(
            batch["language"].to_pylist(), iter_texts(batch["text"])
        ):
            sums[language] += bundle_trigrams(extract_trigrams(content), dimensions)
        return sums

    sums = sum_over_batches(
        sampled.selectExpr(f"{lang_index} AS language", "text"), sum_profiles, shape
    )
    norms = np.linalg.norm(sums, axis=1)
    languages = tuple(language for language, norm in zip(doc_counts, norms) if norm)
    return LanguageProfiles(languages, sums[norms > 0] / norms[norms > 0, None])


def _predict_language_column(profiles: LanguageProfiles) -> Column:
    def predict(content: str) -> tuple[str, float, int]:
        trigrams = extract_trigrams(content)
        if not trigrams.size or not profiles.languages:
            return UNDETERMINED, 0.0, trigrams.shape[1]
        profile = bundle_trigrams(trigrams, profiles.prototypes.shape[1]).astype(float)
        cosines = np.einsum("ld,d->l", profiles.prototypes, profile) / np.linalg.norm(
            profile
        )
        return (
            profiles.languages[cosines.argmax()],
            cosines.max().clip(0, 1),
            trigrams.shape[1],
        )

    schema = "struct<lang_pred: string, score: double, n_trigrams: long>"
    return make_text_udf(predict, schema)("text")


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the language whose prototype is most similar to the full ``text``.

    ``score`` is the cosine similarity, clipped at 0, and ``n_trigrams`` is the number of distinct
    trigrams. Ties are broken alphabetically. The prediction is ``und`` with score 0 if the text is
    null or has no letters, or if no languages were fitted. Does not require a shuffle.
    """
    temp_col = unique_column_name("found", docs)
    outputs = {
        name: col(temp_col)[name] for name in ("lang_pred", "score", "n_trigrams")
    }
    return (
        docs.withColumn(temp_col, _predict_language_column(profiles))
        .withColumns(outputs)
        .drop(temp_col)
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.07,
    min_trigrams: int = 40,
) -> DataFrame:
    """Drop documents that contain no letters or match none of the fitted languages.

    Unrelated profiles have a cosine similarity near ``1 / sqrt(dimensions)``, and ``min_score``
    should be about three times that. Texts with fewer than ``min_trigrams`` trigrams score low in
    every language, so they skip the score check, as do all texts if no languages were fitted.
    """
    prediction = _predict_language_column(profiles)
    condition = prediction["n_trigrams"] > 0
    if profiles.languages:
        condition &= (prediction["score"] >= min_score) | (
            prediction["n_trigrams"] < min_trigrams
        )
    return docs.filter(condition)
