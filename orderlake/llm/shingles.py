"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from orderlake.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    splitmix64,
    pad_texts,
)

# Words up to this size use vectorized hashing in 8-byte blocks; longer ones are hashed one by one.
_SHORT_WORD_BYTES = 32


def build_fold_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase
    return bytes.maketrans(
        from_chars.encode(), to_chars.ljust(len(from_chars)).encode()
    )


WHITESPACE_FOLD_TABLE = build_fold_table(string.whitespace)
PUNCTUATION_FOLD_TABLE = build_fold_table(string.whitespace + string.punctuation)


@dataclass(frozen=True)
class HashedWords:
    """Word hashes for a batch of texts, with each word's byte range within its text."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(
    texts: pa.Array, fold_table: bytes = WHITESPACE_FOLD_TABLE
) -> HashedWords:
    """Split texts into hashed words using a `build_fold_table` table. A null text has no words."""
    content, text_offsets = flatten_bytes(pad_texts(texts, after=" "))
    folded = content.tobytes().translate(fold_table) + b" " * 8
    edges = np.flatnonzero(
        np.diff(np.frombuffer(folded, np.uint8) != ord(" "), prepend=False)
    )
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]

    uint64_view = np.ndarray(len(folded) - 7, "<u8", folded, strides=(1,))
    hashes = splitmix64(lengths.astype(np.uint64))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        active_idx = np.flatnonzero(lengths > offset) if offset else slice(None)
        excess_bits = (8 * np.maximum(offset + 8 - lengths[active_idx], 0)).astype(
            np.uint64
        )
        block = uint64_view[starts[active_idx] + offset] << excess_bits
        hashes[active_idx] = splitmix64(hashes[active_idx] ^ block)
    for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(folded[starts[i] : starts[i] + lengths[i]])

    word_offsets = np.searchsorted(starts, text_offsets)
    starts = starts - np.repeat(text_offsets[:-1], np.diff(word_offsets))
    return HashedWords(hashes, word_offsets, starts, starts + lengths)


def compute_shingles(words: HashedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in text order, with per-text offsets.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    padded_offsets = lengths_to_offsets(n_words + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes
    factors = splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    sums = sum(
        padded[i : i + padded_offsets[-1]] * factor for i, factor in enumerate(factors)
    )
    return splitmix64(
        sums[concat_ranges(padded_offsets[:-1], counts)]
    ), lengths_to_offsets(counts)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, with per-text offsets.

    Words are split on ASCII whitespace.
    """
    shingles, offsets = compute_shingles(split_words(texts), width)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_idx = np.flatnonzero(
        run_start_mask(shingles) | run_start_mask(offsets_to_row_indices(offsets))
    )
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def permutation_coefficients(count: int, dtype: type) -> np.ndarray:
    """Return deterministic (odd multiplier, offset) pairs for affine permutations of ``dtype``."""
    pairs = splitmix64(
        splitmix64(np.arange(1, 2 * count + 1, dtype=np.uint64))
    ).reshape(count, 2)
    pairs[:, 0] |= 1
    return pairs.astype(dtype)
