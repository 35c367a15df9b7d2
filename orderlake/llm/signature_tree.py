"""Set-similarity self-join for a few thousand sets, using dual-tree traversal of a signature tree.

Each token shared by at least two sets is assigned its own bit. A node stores the bitwise OR of its
sets' bitmaps and their size range, which bound the overlap of any two sets under a pair of nodes.
At the leaves, the bitmaps give exact intersection sizes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from orderlake.llm.arrays import offsets_to_row_indices

_LEAF_SIZE = 16


@dataclass(frozen=True)
class _Node:
    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    # The maximum size excludes tokens unique to one set, since they cannot contribute to overlap.
    largest: int
    children: tuple["_Node", ...]


class SignatureTree:
    """A tree index over sorted sets, for finding pairs that meet a Jaccard similarity threshold."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction):
        self.above, self.below = threshold.as_integer_ratio()
        self.sizes = np.diff(offsets)
        self.bitmaps = _build_bitmaps(tokens, offsets)
        self.shared = _popcount(self.bitmaps)
        self.leaf_visits = 0
        is_candidate = (self.shared > 0) & (
            self.shared * self.below >= self.sizes * self.above
        )
        members = np.flatnonzero(is_candidate)
        # Similar sets are close in size and usually have the same minimum token.
        order = np.lexsort(
            (tokens[offsets[members]], np.log2(self.sizes[members]).astype(int))
        )
        self.root = self._build(members[order]) if len(members) > 1 else None

    def merge_labels(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each set's connected component.

        Sets are connected if they are similar or share a label. Node pairs whose sets all have the
        same label are skipped, so a cluster of near-duplicates needs a linear rather than
        quadratic number of comparisons.
        """
        labels = labels.copy()

        def have_same_label(node_a: _Node, node_b: _Node) -> bool:
            label = labels[node_a.members[0]]
            return all(
                (labels[node.members] == label).all() for node in (node_a, node_b)
            )

        for left_idx, right_idx, _ in self._links(have_same_label):
            while len(
                unmerged := np.flatnonzero(labels[left_idx] != labels[right_idx])
            ):
                min_label, max_label = sorted(
                    (labels[left_idx[unmerged[0]]], labels[right_idx[unmerged[0]]])
                )
                labels[labels == max_label] = min_label
        return labels

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of similar pairs with their Jaccard similarity. Each pair appears once."""
        for left_idx, right_idx, overlaps in self._links(lambda *_: False):
            yield left_idx, right_idx, overlaps / (
                self.sizes[left_idx] + self.sizes[right_idx] - overlaps
            )

    def _links(self, should_skip: Callable[[_Node, _Node], bool]) -> Iterator[tuple]:
        """Run the dual-tree traversal, yielding similar pairs and their overlaps per leaf pair."""
        stack = [(self.root, self.root)] if self.root else []
        while stack:
            node_a, node_b = sorted(stack.pop(), key=lambda node: -len(node.members))
            if should_skip(node_a, node_b):
                continue
            max_overlap = min(
                node_a.largest, node_b.largest, _popcount(node_a.bitmap & node_b.bitmap)
            )
            if not self._suffices(max_overlap, node_a.smallest + node_b.smallest):
                continue
            if not node_a.children:
                yield self._compare(node_a.members, node_b.members)
            elif node_a is node_b:
                left, right = node_a.children
                stack += [(left, right), (right, right), (left, left)]
            else:
                stack += [(child, node_b) for child in node_a.children]

    def _build(self, members: np.ndarray) -> _Node:
        if len(members) > _LEAF_SIZE:
            children = tuple(map(self._build, np.array_split(members, 2)))
            bitmap = children[0].bitmap | children[1].bitmap
        else:
            children = ()
            bitmap = np.bitwise_or.reduce(self.bitmaps[members])
        min_size = self.sizes[members].min()
        max_shared = self.shared[members].max()
        return _Node(members, bitmap, min_size, max_shared, children)

    def _suffices(self, overlap, total_size):
        return overlap * self.below >= (total_size - overlap) * self.above

    def _compare(self, left_idx: np.ndarray, right_idx: np.ndarray) -> tuple:
        self.leaf_visits += 1
        overlaps = _popcount(self.bitmaps[left_idx, None] & self.bitmaps[right_idx])
        is_similar = self._suffices(
            overlaps, self.sizes[left_idx, None] + self.sizes[right_idx]
        )
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if left_idx is right_idx else is_similar
        )
        return left_idx[rows], right_idx[columns], overlaps[rows, columns]


def _build_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    token_mask = is_shared[token_ids]
    bit_idx = (np.cumsum(is_shared) - 1)[token_ids[token_mask]]
    n_words = is_shared.sum() // 64 + 1
    bitmaps = np.zeros((len(offsets) - 1) * n_words, np.uint64)
    word_idx = offsets_to_row_indices(offsets)[token_mask] * n_words + bit_idx // 64
    np.add.at(bitmaps, word_idx, np.uint64(1) << (bit_idx % 64).astype(np.uint64))
    return bitmaps.reshape(-1, n_words)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64)
