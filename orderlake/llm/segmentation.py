"""Encode texts as their n-best SentencePiece segmentations, and decode ids back to text.

A text's lattice splits into independent parts wherever two adjacent bytes never occur together in
a piece. The *words* between these split points are segmented once per batch. A text's n-best paths
can differ from its best path only in the n - 1 words with the smallest score margin between their
best and second-best segmentations, so the search is limited to those words.
"""

from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
    struct,
    transform,
    unhex,
)
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from orderlake.llm.arrays import (
    lengths_to_offsets,
    split_batches,
    to_list_column,
    slice_by_bytes,
    pad_texts,
)
from orderlake.llm.lattice import SCORE_UNIT, Lattice, PieceTrie
from orderlake.llm.vocabulary import WordOccurrences, dictionary_encode_words

_CHUNK_BYTES = 24 << 20
_LATTICE_BYTES = 1 << 20


class PieceModel:
    """The pieces and log probabilities of a SentencePiece model with byte fallback.

    BPE models store ranks rather than probabilities, so their probabilities are estimated with
    Zipf's law. Texts get the usual leading space and are not normalised, so decoding is lossless.
    """

    def __init__(self, model_path: str | Path):
        model = SentencePieceProcessor(model_file=str(model_path))
        piece_ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("A model with byte fallback is needed")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.pieces = {
            model.id_to_piece(piece_id).replace("▁", " ").encode(): piece_id
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self.scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        if np.array_equal(self.scores, np.rint(self.scores)):
            weights = 1 / np.arange(1, len(piece_ids) + 1)
            weights[byte_ids] = weights[-1]
            self.scores = np.log(weights / weights[list(self.pieces.values())].sum())

        id_to_bytes = {piece_id: piece for piece, piece_id in self.pieces.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        self.spellings = [id_to_bytes.get(piece_id, b"") for piece_id in piece_ids]
        self.byte_ids = byte_ids


def encode_nbest(
    docs: DataFrame, model: PieceModel, n: int = 1, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``rank``, ``score`` and ``ids`` of each text's n-best paths.

    Ranks run from 1 to ``n``, or to the number of paths if there are fewer. The score is the log
    probability. Tie-breaking depends only on the text. A null or empty text has one path with no
    ids. Rows are encoded independently, without a shuffle.
    """
    segmenter = Segmenter(model)

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            for row_idx, columns in segmenter.nbest(chunk["text"], n):
                yield pa.record_batch({"kept": chunk["kept"].take(row_idx), **columns})

    path_schema = StructType.fromDDL("rank int, score double, ids array<int>")
    passthrough = struct(
        *(name for name in keep if name not in path_schema.names)
    ).alias("kept")
    inputs = docs.select(passthrough, "text")
    paths = inputs.mapInArrow(
        segment_batches, StructType([inputs.schema["kept"], *path_schema])
    )
    return paths.select("kept.*", *path_schema.names)


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode piece ids to text within the JVM. Null input returns null.

    Control ids, null elements and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes become
    the Unicode replacement character.
    """
    hex_pieces = split(lit(",".join(piece.hex() for piece in model.spellings)), ",")
    hex_text = array_join(
        transform(ids, lambda piece_id: get(hex_pieces, piece_id)), ""
    )
    return make_valid_utf8(unhex(regexp_replace(hex_text, r"\A20", "")).cast("string"))


class Segmenter:
    """Computes the n-best segmentations for a batch of texts."""

    def __init__(self, model: PieceModel):
        self.trie = PieceTrie(model.pieces, model.byte_ids, model.scores)
        self.splits = np.ones((256, 256), bool)
        self.splits[:, 0x80:0xC0] = False
        for pair in {pair for piece in model.pieces for pair in pairwise(piece)}:
            self.splits[pair] = False

    def nbest(self, texts: pa.Array, n: int) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield batches of n-best paths as (input row indices, output columns)."""
        texts = texts.fill_null("")
        is_empty = pc.equal(texts, "")
        texts = pc.if_else(is_empty, "", pad_texts(texts, before=" "))
        words, chunks = dictionary_encode_words(texts, self._word_starts)

        results = [
            self._solve(words[rows]) for rows in slice_by_bytes(words, _LATTICE_BYTES)
        ]
        ids, counts, scores, margins = map(
            np.concatenate, zip(*(results or [self._solve(words)]))
        )
        id_offsets = lengths_to_offsets(counts)
        for chunk in chunks:
            best_scores = np.diff(lengths_to_offsets(scores[chunk.words])[chunk.bounds])
            paths = self._paths(
                chunk, words, margins[chunk.words], *chunk.spelled(ids, id_offsets), n
            )
            row_idx, ranks, score_gaps, path_ids = zip(*paths)
            columns = {
                "rank": pa.array(ranks, pa.int32()),
                "score": (best_scores[list(row_idx)] - score_gaps) * SCORE_UNIT,
                "ids": to_list_column(
                    np.concatenate(path_ids),
                    lengths_to_offsets(list(map(len, path_ids))),
                ),
            }
            yield np.add(row_idx, chunk.rows.start), columns

    def _word_starts(self, content: np.ndarray) -> np.ndarray:
        is_start = np.ones(len(content), bool)
        is_start[1:] = self.splits.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        return is_start

    def _solve(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        lattice = Lattice(self.trie, words)
        return (
            *lattice.best_paths(),
            lattice.forward[lattice.ends],
            lattice.lead[lattice.ends],
        )

    def _paths(
        self,
        chunk: WordOccurrences,
        words: pa.Array,
        margins: np.ndarray,
        best_ids: np.ndarray,
        offsets: np.ndarray,
        n: int,
    ) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield each path's row index, rank, score gap from the best path, and piece ids."""
        spans = list(pairwise(chunk.bounds.tolist()))
        candidates = [
            start + _smallest_k_indices(margins[start:stop], n - 1)
            for start, stop in spans
        ]
        lattice = Lattice(
            self.trie, words.take(chunk.words[np.concatenate(candidates)])
        )
        first = 0
        for row_idx, ((start, stop), word_idx) in enumerate(zip(spans, candidates)):
            last = first + len(word_idx) - 1
            paths = lattice.ranked_paths(first, last) if len(word_idx) else [(0, [])]
            fixed_spans = zip([start, *(word_idx + 1)], [*word_idx, stop])
            fixed_ids = [
                best_ids[offsets[left] : offsets[right]] for left, right in fixed_spans
            ]
            for rank, (score_gap, candidate_ids) in enumerate(islice(paths, n), 1):
                segments = [
                    ids for pair in zip(fixed_ids, candidate_ids) for ids in pair
                ]
                yield row_idx, rank, score_gap, np.concatenate(
                    [*segments, fixed_ids[-1]], dtype=np.int32
                )
            first = last + 1


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values, breaking ties by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:k]])
