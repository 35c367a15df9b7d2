"""MinHash text fingerprints (Broder, 1997) and near-duplicate detection.

A signature stores the minimum word-shingle hash of a text under each of many hash permutations.
The fraction of matching positions in two signatures estimates the Jaccard similarity of the texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    collect_set,
    explode,
    lit,
    lower,
    transform,
    xxhash64,
    zip_with,
)

from orderlake.llm.arrays import (
    split_batches,
    matrix_to_column,
    slice_by_bytes,
    splitmix64,
)
from orderlake.llm.linking import (
    SimilarityConfig,
    find_text_components,
    assign_class_ids,
    assign_node_ids,
    text_key,
)
from orderlake.llm.shingles import (
    permutation_coefficients,
    compute_shingle_sets,
    compute_shingles,
    split_words,
)
from orderlake.sources.scratch import Scratch

NUM_PERMUTATIONS = 128
# Small enough for a slice's shingles to stay in the CPU cache across all permutations.
_SLICE_BYTES = 256 << 10


def minhash(
    text: Column, shingle_size: int = 5, size: int = NUM_PERMUTATIONS
) -> Column:
    """Compute the MinHash signature of the full text as an array of ``size`` integers.

    Shingles are defined as in `SimilarityConfig`. Identical texts have identical signatures. Null
    texts and texts without words all have the same signature.
    """

    @arrow_udf("array<int>")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        chunks = (
            split_words(texts[rows]) for rows in slice_by_bytes(texts, _SLICE_BYTES)
        )
        signatures = [
            compute_signatures(*compute_shingles(chunk, shingle_size), size)
            for chunk in chunks
        ]
        return matrix_to_column(np.concatenate(signatures).view(np.int32))

    return minhash_udf(text)


def signature_similarity(signature: Column, other: Column) -> Column:
    """Return the fraction of positions, from 0 to 1, at which two signatures match."""
    matches = zip_with(
        signature, other, lambda left, right: (left == right).cast("int")
    )
    return aggregate(matches, lit(0), lambda acc, x: acc + x) / F.size(signature)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a string with eight hex digits per value."""

    def to_hex(value: Column) -> Column:
        return F.right(F.hex(value.cast("long") + (1 << 36)), lit(8))

    return lower(array_join(transform(signature, to_hex), ""))


def max_rows_per_band(threshold: float, size: int, miss_rate: float) -> int:
    """Return the largest LSH band size that meets ``miss_rate`` at the threshold, or 1 if none does."""
    valid_band_sizes = (
        n for n in range(1, size + 1) if (1 - threshold**n) ** (size // n) <= miss_rate
    )
    return max(valid_band_sizes, default=1)


def minhash_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    size: int = NUM_PERMUTATIONS,
    miss_rate: float = 0.002,
) -> DataFrame:
    """Group documents into near-duplicate classes using MinHash LSH.

    Returns ``doc_id``, ``text_key``, ``n_shingles``, ``class_id`` and ``class_key`` for every row.

    Texts that collide in a signature band are compared exactly, so there are no false positives.
    The false-negative rate is ``miss_rate`` at the threshold and much lower for more similar pairs.
    ``class_id`` is the minimum id in the class. Every row counts as a document, even if its id is
    null or duplicated.
    """
    docs = docs.selectExpr("CAST(doc_id AS long)", "text")
    shingle_size = similarity.words
    rows_per_band = max_rows_per_band(similarity.threshold, size, miss_rate)

    def compute_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _SLICE_BYTES):
            shingles, offsets = compute_shingle_sets(chunk["text"], shingle_size)
            keys = _band_keys(
                compute_signatures(shingles, offsets, size), rows_per_band
            )
            new_columns = {
                "n_shingles": np.diff(offsets),
                "bands": matrix_to_column(keys.view(np.int64)),
            }
            yield pa.record_batch(
                {name: chunk[name] for name in ("doc_id", "text_key")} | new_columns
            )

    schema = "doc_id long, text_key binary, n_shingles long, bands array<long>"
    bucket = explode("bands").alias("bucket")
    with Scratch() as scratch:
        keyed_docs = docs.select("doc_id", text_key(), "text")
        doc_bands = scratch.save(keyed_docs.mapInArrow(compute_bands, schema))
        exploded = doc_bands.filter("n_shingles > 0").select("text_key", bucket)
        has_collision = F.min(xxhash64("text_key")) != F.max(xxhash64("text_key"))
        shared_buckets = scratch.save(
            exploded.groupBy("bucket").agg(has_collision.alias("mixed")).filter("mixed")
        )
        collisions = exploded.join(shared_buckets, "bucket", "semi").groupBy("text_key")
        candidates = scratch.save(collisions.agg(collect_set("bucket").alias("bands")))
        texts = scratch.save(assign_node_ids(docs, candidates))
        buckets = texts.select(bucket, "node", "weight")
        return assign_class_ids(
            doc_bands.drop("bands"),
            find_text_components(texts, buckets, similarity, scratch),
        )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return one row per text: the low 32 bits of its minimum hash per multiply-add permutation."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty_rows]
    permuted = np.empty_like(shingles)
    minima = np.zeros((size, len(offsets) - 1), np.uint64)
    for min_hashes, (multiplier, increment) in zip(
        minima, permutation_coefficients(size, np.uint64)
    ):
        np.multiply(shingles, multiplier, out=permuted)
        permuted += increment
        min_hashes[non_empty_rows] = np.minimum.reduceat(permuted, starts)
    return np.ascontiguousarray(minima.T, np.uint32)


def _band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    num_bands = signatures.shape[1] // rows_per_band
    keys = splitmix64(np.arange(num_bands, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = splitmix64(keys + signatures[:, row * num_bands : (row + 1) * num_bands])
    return keys
