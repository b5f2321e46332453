"""Vectorized tokenization and token hashing on the raw UTF-8 bytes of a batch of texts.

A word is a run of digits, ASCII letters and non-ASCII characters, with A-Z lower-cased.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from comeback.llm.batches import positions_within_runs, scramble

_SPACE, _WORD, _MARK = range(3)

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_PUNCTUATION_BYTES = string.punctuation.encode() + b"\n"

# Lookup tables from byte value to token class.
WORD_BYTE_CLASSES = bytes(
    _WORD if byte in _WORD_BYTES else _SPACE for byte in range(256)
)
WORD_AND_PUNCTUATION_BYTE_CLASSES = bytes(
    _MARK if byte in _PUNCTUATION_BYTES else WORD_BYTE_CLASSES[byte]
    for byte in range(256)
)

_WORD_NORMALIZATION_TABLE = bytes(
    byte if WORD_BYTE_CLASSES[byte] else ord(" ") for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Tokens(NamedTuple):
    """The tokens of a batch of texts, in order. Byte offsets are relative to each token's text."""

    hashes: np.ndarray
    text_no: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray


def split_words(text: str) -> list[bytes]:
    """Split a single text into normalized words."""
    return text.encode().translate(_WORD_NORMALIZATION_TABLE).split()


def tokenize_texts(texts: pa.Array, byte_classes: bytes = WORD_BYTE_CLASSES) -> Tokens:
    """Split texts into runs of one byte class, each with a 64-bit hash. Nulls yield no tokens."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *encoded, b" " * 8]).lower()
    text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])

    classes = np.frombuffer(joined.translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    token_runs = np.flatnonzero(classes[boundaries] != _SPACE)
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]

    token_counts = np.diff(np.searchsorted(starts, text_starts))
    text_indices = np.repeat(np.arange(len(encoded)), token_counts)
    text_offsets = text_starts[text_indices]
    hashes = _hash_spans(joined, starts, ends)
    return Tokens(
        hashes, text_indices, starts - text_offsets, ends - text_offsets, token_counts
    )


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty spans in 8-byte blocks. ``data`` must end with 8 bytes of padding."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(
        offsets: np.ndarray, remaining: np.ndarray, block_idx: np.ndarray
    ) -> np.ndarray:
        content = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return scramble(content + (block_idx + 1).view(np.uint64) * _HASH_MULTIPLIER)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths, np.zeros(1, np.int64))
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_blocks)
    block_idx = positions_within_runs(extra_blocks) + 1
    extra_hashes = hash_blocks(
        starts[span_idx] + 8 * block_idx, lengths[span_idx] - 8 * block_idx, block_idx
    )
    hashes[long_spans] += np.add.reduceat(
        extra_hashes, np.cumsum(extra_blocks) - extra_blocks
    )
    return hashes


def hash_ngrams(tokens: Tokens, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first token index of every n-gram. N-grams never span two texts."""
    hashes, width = tokens.hashes, 1
    for bit in f"{n:b}"[1:]:
        hashes = hashes[:-width] * pow(_HASH_MULTIPLIER, width, 2**64) + hashes[width:]
        width = 2 * width
        if bit == "1":
            hashes = hashes[:-1] * _HASH_MULTIPLIER + tokens.hashes[width:]
            width = width + 1
    start_indices = np.flatnonzero(
        tokens.text_no[: len(hashes)] == tokens.text_no[n - 1 :]
    )
    return (
        scramble(hashes[start_indices] + n * _HASH_MULTIPLIER**n % 2**64),
        start_indices,
    )
