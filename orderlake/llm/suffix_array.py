"""Suffix arrays via SA-IS (Nong, Zhang and Chan, 2009) and longest common prefix (LCP) arrays.

A text is an array of small non-negative integers, terminated by a unique 0 sentinel.
A suffix is *S-type* if it sorts before the next suffix and *L-type* otherwise. An S-type suffix
preceded by an L-type one is *leftmost S-type* (LMS). The order of the LMS suffixes induces the
order of all others.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderlake.llm.arrays import lengths_to_offsets, concat_ranges

_MAX_COMPARISON_WIDTH = 1024


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms).astype(np.int32)
    buckets = _Buckets(text, is_s_type)

    # Induced sorting orders the LMS substrings regardless of the seed order within each bucket.
    order = buckets.induce(lms_starts[np.argsort(text[lms_starts], kind="stable")])
    lms_order = np.cumsum(is_lms, dtype=np.int32)[order[is_lms[order]]] - 1
    ranks = _rank_lms_substrings(text, lms_starts, lms_order)
    are_distinct = ranks.max() + 1 == len(ranks)
    return buckets.induce(
        lms_starts[lms_order if are_distinct else build_suffix_array(ranks)]
    )


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and their LCP length, in text order.

    If the same symbol precedes both suffixes, the LCP is one less than at the previous position.
    Only the remaining (irreducible) values are computed by direct comparison (Kärkkäinen, Manzini
    and Puglisi, 2009).
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    positions = np.arange(len(text), dtype=np.int32)
    pending = positions[text[positions - 1] != text[predecessors - 1]]
    padded = np.append(text, np.zeros(_MAX_COMPARISON_WIDTH, text.dtype))
    match_ends, offset, width = positions.copy(), 0, 8
    while len(pending):
        windows = sliding_window_view(padded[offset:], width)
        differs = windows[pending] != windows[predecessors[pending]]
        match_ends[pending] = pending + offset + differs.argmax(axis=1)
        pending = pending[~differs.any(axis=1)]
        offset = offset + width
        width = min(2 * width, _MAX_COMPARISON_WIDTH)
    return predecessors, np.maximum.accumulate(match_ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type_run = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1)), True)


class _Buckets:
    """Suffix array slots bucketed by first symbol, with L-type before S-type in each bucket."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self.text, self.is_smaller = text, is_s_type
        sizes = np.bincount(text)
        s_type_counts = np.bincount(text[is_s_type], minlength=len(sizes))
        self.bounds = lengths_to_offsets(sizes)
        type_counts = np.column_stack([sizes - s_type_counts, s_type_counts]).ravel()
        self.takes_smaller = np.repeat(np.tile([False, True], len(sizes)), type_counts)

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Place sorted LMS seeds at their bucket tails, then induce the L- and S-type suffixes."""
        order = np.zeros(len(self.text), np.int32)
        symbols = self.text[seeds]
        seed_ends = np.cumsum(np.bincount(symbols))
        order[self.bounds[1:][symbols] - seed_ends[symbols] + np.arange(len(seeds))] = (
            seeds
        )
        self._sweep(
            order, ~self.is_smaller, self.bounds[:-1].copy(), ~self.takes_smaller
        )
        reversed_heads = len(order) - self.bounds[1:]
        self._sweep(
            order[:0:-1], self.is_smaller, reversed_heads, self.takes_smaller[:0:-1]
        )
        return order

    def _sweep(
        self,
        order: np.ndarray,
        is_target_type: np.ndarray,
        heads: np.ndarray,
        is_empty: np.ndarray,
    ) -> None:
        """Scan ``order`` once, bucketing each suffix's text predecessor if it has the target type.

        All suffixes up to the next empty slot are already placed, so they are processed as a batch.
        """
        follows_target = np.append(False, is_target_type[:-1])
        is_empty = np.append(is_empty, True)
        indices, start = np.arange(len(order)), 0
        while start < len(order):
            stop = start + is_empty[start:].argmax()
            placed = order[start:stop]
            induced = placed[follows_target.take(placed)] - 1
            symbols = self.text.take(induced)
            by_symbol = symbols.argsort(kind="stable")
            symbols = symbols.take(by_symbol).astype(np.intp)
            slots = (
                heads[symbols] + indices[: len(symbols)] - symbols.searchsorted(symbols)
            )
            order[slots], is_empty[slots], heads[symbols] = (
                induced[by_symbol],
                False,
                slots + 1,
            )
            start = stop


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    starts = lms_starts[order]
    lengths = (np.diff(lms_starts, append=lms_starts[-1]) + 1)[order]
    is_new = np.append(False, lengths[1:] != lengths[:-1])
    ties = np.flatnonzero(~is_new)[1:]
    idx = concat_ranges(starts[ties], lengths[ties])
    differs = (
        text[idx]
        != text[idx + np.repeat(starts[ties - 1] - starts[ties], lengths[ties])]
    )
    is_new[ties] = np.logical_or.reduceat(
        differs, lengths_to_offsets(lengths[ties])[:-1]
    )
    ranks = np.empty(len(order), np.min_scalar_type(is_new.sum() + 1))
    ranks[order] = np.cumsum(is_new)
    return ranks
