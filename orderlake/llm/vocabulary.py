"""Dictionary-encode text so that each distinct word in a batch is tokenized only once."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from orderlake.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    flatten_bytes,
    slice_by_bytes,
    concat_ranges,
)

_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class WordOccurrences:
    """A slice of a batch's ``rows``, with their ``words`` stored as dictionary indices."""

    rows: slice
    words: np.ndarray
    bounds: np.ndarray

    def spelled(
        self, ids: np.ndarray, id_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the distinct words' token ids into ids and offsets for every occurrence."""
        starts = id_offsets[self.words]
        counts = id_offsets[self.words + 1] - starts
        return ids[concat_ranges(starts, counts)], lengths_to_offsets(counts)


def resolve_tokenizer_file(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def dictionary_encode_words(
    texts: pa.Array, find_word_starts: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, list[WordOccurrences]]:
    """Return the distinct words of one or more texts, as bytes, and the dictionary-encoded texts.

    ``find_word_starts`` flags bytes that can never share a token with the preceding byte.
    """
    word_chunks, layouts = [], []
    for rows in slice_by_bytes(texts, _SLICE_BYTES):
        content, offsets = flatten_bytes(texts[rows])
        is_boundary = np.append(find_word_starts(content), True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        word_chunks.append(to_binary_column(content, word_offsets))
        layouts.append((rows, np.searchsorted(word_offsets, offsets)))
    encoded = pa.chunked_array(word_chunks).dictionary_encode().combine_chunks()
    indices = np.split(
        encoded.indices.to_numpy(), np.cumsum([len(words) for words in word_chunks])
    )
    parts = [
        WordOccurrences(rows, words, offsets)
        for (rows, offsets), words in zip(layouts, indices)
    ]
    return encoded.dictionary, parts
