"""Tokenize documents with byte-level BPE and split them to fit a model's context window."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from orderlake.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    split_batches,
    flatten_bytes,
    offsets_to_row_indices,
    concat_ranges,
)
from orderlake.llm.vocabulary import dictionary_encode_words

# Larger chunks have a higher share of duplicate words, which are only tokenized once.
_CHUNK_BYTES = 40 << 20
_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 128
# UTF-8 lead bytes of all characters that may be whitespace.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str | Path, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document's full ``text`` is tokenized and ``end_id`` is appended; null text is treated as
    empty. Longer documents are split into pieces of ``max_length`` tokens, of which only the first
    may be shorter. ``ids`` holds little-endian uint32 token ids. Each input row is a separate
    document, regardless of its ``doc_id``.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level(json.loads(tokenizer_json))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _WordEncoder(tokenizer_json)
        for chunk in split_batches(batches, _CHUNK_BYTES):
            words, parts = dictionary_encode_words(chunk["text"], _word_starts)
            encoded_words = encoder.encode(words)
            for part in parts:
                ids, offsets = part.spelled(*encoded_words)
                ids = np.insert(ids, offsets[part.bounds[1:]], end_id)
                doc_lengths = np.diff(offsets[part.bounds]) + 1
                yield _split_into_pieces(
                    chunk["doc_id"][part.rows], ids, doc_lengths, max_length
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.selectExpr("CAST(doc_id AS long)", "text").mapInArrow(tokenize, schema)


class _WordEncoder:
    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, added_token in self.tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(added_token.content.encode())

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``words`` and the per-word offsets.

        Words are concatenated into one string where the pre-tokenizer will split them again.
        """
        content, offsets = flatten_bytes(words)
        starts_string = ~_word_starts(content)[offsets[:-1]]
        starts_string[::_WORDS_PER_STRING] = True
        strings = to_binary_column(
            content, offsets[np.append(starts_string, True)]
        ).cast(pa.string())
        ids = [np.zeros(0, "<u4")]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [np.array(encoding.ids, "<u4") for encoding in encodings]
        ids = np.concatenate(ids)
        return ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)


def _word_starts(content: np.ndarray) -> np.ndarray:
    """Flag spaces after a visible character, where the byte-level pre-tokenizer always splits."""
    is_start = content == ord(" ")
    spaces = np.flatnonzero(is_start)
    is_start[spaces] = ~_MAY_BE_SPACE[_previous_char_lead_byte(content, spaces)]
    return is_start


def _previous_char_lead_byte(content: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the lead byte of the character (up to three bytes long) before each position."""
    lead_bytes = content.take(positions - 1, mode="clip")
    for lookback in (2, 3):
        continuations = np.flatnonzero(lead_bytes >> 6 == 0b10)
        lead_bytes[continuations] = content.take(
            positions[continuations] - lookback, mode="clip"
        )
    return lead_bytes


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // max_length)
    doc_idx = offsets_to_row_indices(lengths_to_offsets(counts))
    piece_idx = concat_ranges(np.zeros_like(counts), counts)
    ends = doc_lengths[doc_idx] - max_length * (counts[doc_idx] - 1 - piece_idx)
    lengths = np.minimum(ends, max_length)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "ids": to_binary_column(ids, lengths_to_offsets(lengths)),
    }
    return pa.record_batch(columns)


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_whitespace_token = any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    )
    modifies_text = pre_tokenizer.get("add_prefix_space") or config["normalizer"]
    if not is_standard or modifies_text or has_whitespace_token:
        raise ValueError(
            "A byte-level tokenizer that leaves the text as it is is needed"
        )
