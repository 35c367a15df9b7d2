"""Detect license notices at any position in a text.

Each template is split into *fragments* of 1, 2, 4, 8 or 16 shingles, using the largest size that
fits. For each size, the text is scanned with sliding windows of twice that length and 50% overlap,
so a copied fragment is fully contained in at least one window. MinHash LSH over the windows
retrieves candidate templates, which are then verified by exact containment in a span of the text.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, sort_array

from orderlake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_by_bytes,
    concat_ranges,
)
from orderlake.llm.license_templates import TEMPLATES
from orderlake.llm.shingles import (
    PUNCTUATION_FOLD_TABLE,
    permutation_coefficients,
    compute_shingles,
    split_words,
)

# Use word bigrams, since a notice can be as short as three words.
SHINGLE_WORDS = 2
_ROWS_PER_BAND = 2
_MAX_FRAGMENT_SIZE = 16
# Maximum length of a match relative to its template.
_MAX_SPAN_RATIO = 1.5
_SLICE_BYTES = 1 << 20
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def min_band_count(similarity: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the fewest LSH bands with a false negative rate <= ``miss_rate`` at ``similarity``."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**rows_per_band)))


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    containment: float = 0.85,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Add the sorted ``licenses`` and supporting ``matches`` for each ``text``, without a shuffle.

    Each match holds the license, containment and byte range of a template's highest-containment
    span, with ties going to the shortest. Matching ignores case and punctuation, and overlaps are
    resolved in favour of the better match. Null and empty texts get empty arrays. Existing columns
    with the same names are overwritten.
    """
    index = TemplateIndex(templates, containment, miss_rate)

    @arrow_udf(
        "array<struct<license string, containment double, start long, end long>>"
    )
    def find_notices(texts: pa.Array) -> pa.Array:
        batches = (
            index.scan(texts[rows]) for rows in slice_by_bytes(texts, _SLICE_BYTES)
        )
        return pa.array(
            [matches for batch in batches for matches in batch], pa.list_(_MATCH_TYPE)
        )

    scanned = docs.withColumn("matches", find_notices("text"))
    return scanned.withColumn("licenses", sort_array(array_distinct("matches.license")))


class TemplateIndex:
    """LSH index holding each template's shingle set and the band keys of its fragments."""

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        containment: float,
        miss_rate: float,
    ):
        self.containment = containment
        self.licenses = [name for name, texts in templates.items() for _ in texts]
        texts = pa.array(
            [text for texts in templates.values() for text in texts], pa.string()
        )
        words = split_words(texts, PUNCTUATION_FOLD_TABLE)
        if not self.licenses or np.diff(words.bounds).min() < SHINGLE_WORDS:
            raise ValueError(f"Templates of {SHINGLE_WORDS} or more words are needed")
        shingles, bounds = compute_shingles(words, SHINGLE_WORDS)
        sequences = np.split(shingles, bounds[1:-1])
        self.sets = [np.unique(sequence) for sequence in sequences]
        self.reaches = (np.diff(bounds) * _MAX_SPAN_RATIO).tolist()

        fragment_groups = [
            _split_fragments(sequence.astype(np.uint32)) for sequence in sequences
        ]
        fragments = [fragment for group in fragment_groups for fragment in group]
        self.fragment_templates = offsets_to_row_indices(
            lengths_to_offsets([len(group) for group in fragment_groups])
        )
        self.sizes = {len(fragment) for fragment in fragments}
        # Lower bound on window-to-fragment Jaccard similarity at the containment threshold.
        distinct_ratio = min(
            len(set(fragment)) / len(fragment) for fragment in fragments
        )
        self.similarity = (
            containment * distinct_ratio / (2 + (1 - containment) * distinct_ratio)
        )
        n_bands = min_band_count(self.similarity, _ROWS_PER_BAND, miss_rate)
        self.bands = permutation_coefficients(
            n_bands * _ROWS_PER_BAND, np.uint32
        ).reshape(n_bands, _ROWS_PER_BAND, 2)

        factors = self.bands[..., :1]
        offsets = self.bands[..., 1:]
        minhashes = np.stack(
            [(fragment * factors + offsets).min(axis=2) for fragment in fragments],
            axis=2,
        )
        sizes = np.array([len(fragment) for fragment in fragments], np.uint32)
        self.keys = np.array([_band_keys(rows, sizes) for rows in minhashes])

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the matches for each text, sorted by start offset."""
        words = split_words(texts, PUNCTUATION_FOLD_TABLE)
        shingles, bounds = compute_shingles(words, SHINGLE_WORDS)
        matches = [[] for _ in range(len(texts))]
        for text_idx, template_idx in self.candidates(shingles, bounds).tolist():
            if span := self.verify(
                shingles[bounds[text_idx] : bounds[text_idx + 1]], template_idx
            ):
                containment, first, last = span
                start = words.starts[words.bounds[text_idx] + first]
                end = words.ends[words.bounds[text_idx] + last + SHINGLE_WORDS - 1]
                matches[text_idx].append(
                    (self.licenses[template_idx], containment, int(start), int(end))
                )
        return [
            _resolve_overlaps(group) if len(group) > 1 else group for group in matches
        ]

    def candidates(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return (text, template) index pairs where a window and a fragment collide in any band."""
        # Pad each text with its last shingle so window alignment is independent of the batch.
        counts = np.diff(bounds)
        padded_counts = np.where(
            counts > 0, (counts // _MAX_FRAGMENT_SIZE + 2) * _MAX_FRAGMENT_SIZE, 0
        )
        text_indices = offsets_to_row_indices(lengths_to_offsets(padded_counts))
        positions = concat_ranges(bounds[:-1], padded_counts)
        last_positions = bounds[text_indices + 1] - 1
        padded_shingles = shingles[np.minimum(positions, last_positions)].astype(
            np.uint32
        )

        is_candidate = np.zeros((len(counts), len(self.licenses)), bool)
        for band, fragment_keys in zip(self.bands, self.keys):
            prefilter = np.zeros(1 << 16, bool)
            prefilter[fragment_keys.astype(np.uint16)] = True
            for size, keys in self._window_keys(padded_shingles, band):
                windows = np.flatnonzero(prefilter.take(keys.astype(np.uint16)))
                hits, fragments = np.nonzero(keys[windows, None] == fragment_keys)
                starts = windows[hits] * size
                in_bounds = positions[starts] <= last_positions[starts]
                is_candidate[
                    text_indices[starts[in_bounds]],
                    self.fragment_templates[fragments[in_bounds]],
                ] = True
        return np.argwhere(is_candidate)

    def verify(
        self, shingles: np.ndarray, template_idx: int
    ) -> tuple[float, int, int] | None:
        """Return the best span's (containment, first, last index), or None if below threshold."""
        template_set = self.sets[template_idx]
        positions = np.flatnonzero(
            template_set.take(template_set.searchsorted(shingles), mode="clip")
            == shingles
        )
        if len(positions) / len(template_set) < self.containment:
            return None
        matched = shingles[positions].tolist()
        positions = positions.tolist()
        counts, left, best = Counter(), 0, (0.0, 0, 0)
        for shingle, pos in zip(matched, positions):
            counts[shingle] += 1
            while (
                pos - positions[left] >= self.reaches[template_idx]
                or counts[matched[left]] > 1
            ):
                counts[matched[left]] -= 1
                if not counts[matched[left]]:
                    del counts[matched[left]]
                left += 1
            span = len(counts) / len(template_set), positions[left], pos
            best = max(best, span, key=lambda s: (s[0], s[1] - s[2]))
        return best if best[0] >= self.containment else None

    def _window_keys(self, shingles: np.ndarray, band: np.ndarray):
        """Yield each fragment size with the band keys of the sliding windows at that stride."""
        minhashes, size = [shingles * factor + offset for factor, offset in band], 1
        for target_size in sorted(self.sizes):
            while size < target_size:
                minhashes, size = [
                    np.minimum(row[::2], row[1::2]) for row in minhashes
                ], 2 * size
            yield size, _band_keys(
                [np.minimum(row[:-1], row[1:]) for row in minhashes], size
            )


def _split_fragments(shingles: np.ndarray) -> list[np.ndarray]:
    size = min(1 << (len(shingles).bit_length() - 1), _MAX_FRAGMENT_SIZE)
    starts = [*range(0, len(shingles) - size, size), len(shingles) - size]
    return [shingles[start : start + size] for start in starts]


def _band_keys(minhashes: Sequence[np.ndarray], size: np.ndarray | int) -> np.ndarray:
    keys = minhashes[0] + size
    for row in minhashes[1:]:
        keys = keys * 0x9E3779B1 + row
    return keys


def _resolve_overlaps(matches: list[tuple]) -> list[tuple]:
    """Select non-overlapping matches, preferring higher containment and then longer spans."""
    selected = []
    for match in sorted(matches, key=lambda m: (-m[1], m[2] - m[3], m[0])):
        if all(match[3] <= start or end <= match[2] for _, _, start, end in selected):
            selected.append(match)
    return sorted(selected, key=lambda m: m[2])
