"""Word segmentation lattices over a SentencePiece vocabulary, with Viterbi and n-best decoding.

Scores are log probabilities stored as integer millionths, so sums and ties are exact.
"""

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa

from orderlake.llm.arrays import flatten_bytes

SCORE_UNIT = 1e-6
_UNREACHABLE_SCORE = -(1 << 60)
_NO_PATHS = (2 * _UNREACHABLE_SCORE, 1), (_UNREACHABLE_SCORE, 1)
# Vectorisation is only worth its overhead for at least this many words.
_SMALL_BATCH_WORDS = 8
# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF


class PieceTrie:
    """A byte-level trie of the matchable vocabulary pieces, plus the byte-fallback piece ids."""

    def __init__(
        self, pieces: dict[bytes, int], byte_ids: Sequence[int], scores: Sequence[float]
    ):
        nodes, transitions = {b"": 0}, []
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                if piece[:length] not in nodes:
                    transitions.append(
                        nodes[piece[: length - 1]] << 8 | piece[length - 1]
                    )
                    nodes[piece[:length]] = len(nodes)
        # Transition ``i``, a packed (node, byte) pair, leads to node ``i + 1``.
        self.steps = pd.Index(transitions, dtype=np.int64)
        self.node_ids = np.array([pieces.get(prefix, -1) for prefix in nodes], np.int32)
        self.byte_ids = np.array(byte_ids, np.int32)
        # The last score is a sentinel for id -1 (no piece).
        self.scores = np.array(
            [*(round(score / SCORE_UNIT) for score in scores), _UNREACHABLE_SCORE]
        )

    def edges(self, content: np.ndarray) -> np.ndarray:
        """Return matching piece ids (-1 if none), indexed by last byte position and length minus one.

        Characters that are not in the vocabulary fall back to byte pieces.
        """
        is_continuation = np.append(content >> 6 == 0b10, False)
        char_indices = np.cumsum(~is_continuation[:-1])
        is_piece = np.zeros(len(content) + 1, bool)
        ends = np.flatnonzero(~is_continuation[:-1])
        nodes, columns = np.zeros(len(ends), np.int64), []
        content = np.append(content, np.uint8(_SEPARATOR))
        while len(ends) or not columns:
            nodes = self.steps.get_indexer(nodes << 8 | content[ends]) + 1
            ends, nodes = ends[nodes > 0], nodes[nodes > 0]
            piece_ids = self.node_ids[nodes]
            single_char_ends = ends[
                (piece_ids >= 0)
                & (char_indices[ends] == char_indices[ends - len(columns)])
            ]
            is_piece[char_indices[single_char_ends]] = True
            columns.append(np.full(len(char_indices), -1, np.int32))
            columns[-1][ends] = piece_ids
            ends = ends + 1
        fallback_positions = np.flatnonzero(~is_piece[char_indices])
        columns[0][fallback_positions] = self.byte_ids[content[fallback_positions]]
        return np.stack(columns, axis=1)


class Lattice:
    """The matching pieces for a batch of words, with the forward Viterbi score at every position.

    The words are concatenated, each preceded by a separator. Position ``p`` is the boundary after
    byte ``p``, so a word spans from its separator's position to that of its last byte.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        content, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        self.starts = offsets[:-1] + np.arange(len(lengths))
        self.ends = self.starts + lengths
        content = np.insert(content, offsets[:-1], _SEPARATOR)
        self.is_start = np.zeros(len(content), bool)
        self.is_start[self.starts] = True
        self.edges = trie.edges(content)
        self.scores = trie.scores
        self.forward = np.zeros(len(content), np.int64)
        # The length of the best path's last piece, and that path's score margin over the second best.
        self.last_length = np.zeros(len(content), np.int64)
        self.lead = np.full(len(content), -_UNREACHABLE_SCORE)

        longest_first = np.argsort(-lengths, kind="stable")
        starts = self.starts[longest_first]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        batch_sizes = active_counts[active_counts >= _SMALL_BATCH_WORDS].tolist()
        for step, num_words in enumerate(batch_sizes, 1):
            self._advance(starts[:num_words] + step, min(step, self.edges.shape[1]))
        for word_index in longest_first[:_SMALL_BATCH_WORDS]:
            self._finish(
                range(
                    self.starts[word_index] + len(batch_sizes) + 1,
                    self.ends[word_index] + 1,
                )
            )

    def _advance(self, positions: np.ndarray, max_length: int) -> None:
        """Run one vectorised Viterbi step across words. Ties go to the longer last piece."""
        lengths = np.arange(max_length, 0, -1)
        rows = np.arange(len(positions))
        path_scores = self.scores[self.edges[positions, max_length - 1 :: -1]]
        path_scores += self.forward[positions[:, None] - lengths]
        best_indices = path_scores.argmax(axis=1)
        best_scores = np.maximum(path_scores[rows, best_indices], _UNREACHABLE_SCORE)
        path_scores[rows, best_indices] = 2 * _UNREACHABLE_SCORE
        self.forward[positions], self.last_length[positions] = (
            best_scores,
            lengths[best_indices],
        )
        prev_margins = self.lead[positions - lengths[best_indices]]
        self.lead[positions] = np.minimum(
            best_scores - path_scores.max(axis=1), prev_margins
        )

    def _finish(self, positions: range) -> None:
        """Run scalar Viterbi steps over the remaining positions of one word."""
        forward, margins, scores = map(
            memoryview, (self.forward, self.lead, self.scores)
        )
        for position in positions:
            candidates = [
                (forward[position - length] + scores[piece_id], length)
                for length, piece_id in enumerate(self.edges[position].tolist(), 1)
                if piece_id >= 0
            ]
            (second_score, _), (best_score, length) = sorted([*candidates, *_NO_PATHS])[
                -2:
            ]
            forward[position], self.last_length[position] = best_score, length
            margins[position] = min(
                best_score - second_score, margins[position - length]
            )

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids of every word's best segmentation, and the piece count per word."""
        is_on_path = np.zeros(len(self.forward), bool)
        positions = self.ends
        while len(positions := positions[~self.is_start[positions]]):
            is_on_path[positions] = True
            positions = positions - self.last_length[positions]
        ends = np.flatnonzero(is_on_path)
        counts = np.diff(np.searchsorted(ends, self.ends, "right"), prepend=0)
        return self.edges[ends, self.last_length[ends] - 1], counts

    def ranked_paths(
        self, first_word: int, last_word: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield segmentations of words ``first_word`` through ``last_word``, best first.

        Each result holds the score loss relative to the best path and the piece ids of each word.

        Uses A* search backwards from the end. The forward score is an exact heuristic for the rest
        of the path, so each partial path is ranked by the loss of its best completion.
        """
        goal = int(self.starts[first_word])
        tie_breaker = count()
        frontier = [(0, int(self.ends[last_word]), 0, None)]
        edge_cache = {}
        while frontier:
            path_loss, position, _, path = heappop(frontier)
            if position == goal:
                yield path_loss, _path_to_words(path)
                continue
            if position not in edge_cache:
                edge_cache[position] = self._steps_back(position)
            for edge_loss, prev_position, piece_id in edge_cache[position]:
                heappush(
                    frontier,
                    (
                        path_loss + edge_loss,
                        prev_position,
                        next(tie_breaker),
                        (piece_id, path),
                    ),
                )

    def _steps_back(self, position: int) -> list[tuple[int, int, int | None]]:
        if self.is_start[position]:
            return [(0, position - 1, None)]
        best_score = self.forward.item(position)
        incoming_edges = []
        for length, piece_id in enumerate(self.edges[position].tolist(), 1):
            if (
                piece_id >= 0
                and (prev_score := self.forward.item(position - length))
                > _UNREACHABLE_SCORE
            ):
                incoming_edges.append(
                    (
                        best_score - prev_score - self.scores.item(piece_id),
                        position - length,
                        piece_id,
                    )
                )
        return incoming_edges


def _path_to_words(path: tuple | None) -> list[list[int]]:
    words = [[]]
    while path:
        piece_id, path = path
        if piece_id is None:
            words.append([])
        else:
            words[-1].append(piece_id)
    return words
