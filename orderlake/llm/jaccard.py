"""Exact Jaccard similarity join of documents on their word shingles.

Signature trees find the links (pairs of similar texts). Two filters, neither of which causes false
negatives, select the texts that share a tree. The first prunes texts with too many singleton
shingles, which occur in no other document. The second is a prefix filter: it buckets the remaining
texts by their rarest shingles, at least one of which is shared by any two similar sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, octet_length, row_number

from orderlake.llm.arrays import (
    to_binary_column,
    split_batches,
    flatten_bytes,
    to_list_column,
    offsets_to_row_indices,
    run_start_mask,
)
from orderlake.llm.linking import (
    SimilarityConfig,
    deduplicate_by_class,
    count_links,
    find_similar_pairs,
    find_text_components,
    assign_class_ids,
    assign_node_ids,
    text_key,
)
from orderlake.llm.shingles import compute_shingle_sets
from orderlake.sources.scratch import Scratch, save

# A chunk of this size has at most 2**15 rows, so row indices fit in 16 bits with room for a sentinel.
_CHUNK_BYTES = 4 << 20
_MULTIPLE_OWNERS = 0xFFFF
_DOCUMENT_SCHEMA = "doc_id long, text_key binary, n_shingles long"
_RESPONSE_SCHEMA = f"source long, chunk binary, owners binary, roster array<struct<{_DOCUMENT_SCHEMA}>>"


def jaccard_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into near-duplicate classes by exact Jaccard similarity.

    Returns ``doc_id``, ``text_key``, ``n_shingles``, ``class_id`` and ``class_key`` for every row.

    ``class_id`` is the minimum id in the document's connected component. Every row counts as a
    document, even if its id is null or duplicated. Only ``doc_id`` and ``text`` are read.
    """
    with Scratch() as scratch:
        doc_metadata, texts, buckets = _generate_candidates(docs, similarity, scratch)
        return assign_class_ids(
            doc_metadata, find_text_components(texts, buckets, similarity, scratch)
        )


def jaccard_link_counts(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `jaccard_classes` plus ``n_links``, the number of other rows similar to each row.

    Exact duplicates count as links and need no comparison. Rows without words have no links. Pairs
    are not materialised, but unlike `jaccard_classes`, this compares all distinct texts in a class.
    """
    with Scratch() as scratch:
        doc_metadata, texts, buckets = _generate_candidates(docs, similarity, scratch)
        components = scratch.save(
            find_text_components(texts, buckets, similarity, scratch)
        )
        by_text = doc_metadata.filter("n_shingles > 0").groupBy("text_key")
        copy_counts = scratch.save(by_text.agg(count("*").alias("copies")))
        near_counts = count_links(
            texts, components.join(copy_counts, "text_key"), similarity, scratch
        )
        exact_counts = copy_counts.filter("copies > 1").selectExpr(
            "text_key", "copies - 1 AS n_links"
        )
        link_counts = save(
            near_counts.union(exact_counts)
            .groupBy("text_key")
            .agg(F.sum("n_links").alias("n_links"))
        )
        classes = assign_class_ids(doc_metadata, components)
    classes_with_counts = classes.join(link_counts, "text_key", "left").fillna(
        {"n_links": 0}
    )
    return classes_with_counts.select(*classes.columns, "n_links")


def jaccard_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``text_key``, ``other_key`` and ``similarity`` for each similar pair of distinct texts.

    Use `jaccard_classes` to map keys to documents. A large group of near duplicates produces very
    many pairs; if only group membership matters, computing the classes is much cheaper.
    """
    with Scratch() as scratch:
        _, texts, buckets = _generate_candidates(docs, similarity, scratch)
        node_keys = texts.select("node", "text_key")
        pairs = find_similar_pairs(texts, buckets, similarity, scratch)
        keyed_pairs = pairs.join(node_keys, "node").join(
            node_keys.toDF("other", "other_key"), "other"
        )
        return save(keyed_pairs.select("text_key", "other_key", "similarity"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate by `jaccard_classes`, keeping the full row with the minimum id in each class.

    Identical rows are reduced to one. Rows without words match nothing, so all of them are kept.
    """
    return deduplicate_by_class(docs, jaccard_classes(docs, similarity))


def _generate_candidates(
    docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return metadata for all documents, the distinct candidate texts, and their buckets."""
    docs = docs.selectExpr("CAST(doc_id AS long)", "text")
    numerator, denominator = similarity.ratio.as_integer_ratio()
    doc_metadata = scratch.save(_with_singleton_shingle_counts(docs, similarity.words))
    is_candidate = f"n_shingles > 0 AND (n_shingles - n_lone) * {denominator} >= n_shingles * {numerator}"
    texts = scratch.save(
        assign_node_ids(
            docs, doc_metadata.filter(is_candidate).select("text_key").distinct()
        )
    )
    return (
        doc_metadata.drop("n_lone"),
        texts,
        scratch.save(_prefix_filter_buckets(texts, similarity, scratch)),
    )


def _with_singleton_shingle_counts(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return each document's metadata with ``n_lone``, a lower bound on its singleton shingle count.

    Each chunk of texts hash-partitions its distinct shingles into slots, at six bytes per shingle.
    Each slot then reports the owners of its singletons, so a frequent shingle is shuffled only once
    per chunk.

    Collisions between truncated hashes can only lower the count. The same holds for a retried task
    with different chunk boundaries: the document lists (``roster``) of a ``source`` partition stay
    together through both shuffles, so they all come from one task attempt, and responses for the
    chunks of other attempts are ignored.
    """
    num_slots = (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _CHUNK_BYTES + 1

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for chunk_index, chunk in enumerate(split_batches(batches, _CHUNK_BYTES)):
            chunk_id = xxhash.xxh3_128_digest(
                flatten_bytes(chunk["text_key"])[0], seed=chunk_index
            )
            yield _partition_shingles(
                chunk, partition_id, chunk_id, shingle_size, num_slots
            )

    keyed_docs = docs.select("doc_id", text_key(), "text")
    requests = keyed_docs.mapInArrow(
        emit_shingles, f"slot long, shingles binary, {_RESPONSE_SCHEMA}"
    )
    responses = requests.groupBy("slot").applyInArrow(
        _find_singleton_shingle_owners, _RESPONSE_SCHEMA
    )
    by_chunk = responses.repartition("source").groupBy("source", "chunk")
    return by_chunk.applyInArrow(_count_by_owner, f"{_DOCUMENT_SCHEMA}, n_lone long")


def _partition_shingles(
    chunk: pa.RecordBatch,
    partition_id: int,
    chunk_id: bytes,
    shingle_size: int,
    num_slots: int,
) -> pa.RecordBatch:
    """Partition a chunk's shingles into one row per non-empty slot, then append a metadata row."""
    shingles, offsets = compute_shingle_sets(chunk["text"], shingle_size)
    packed = np.sort(
        shingles >> 16 << 16 | offsets_to_row_indices(offsets).astype(np.uint64)
    )
    run_starts = np.flatnonzero(run_start_mask(packed >> 16))
    is_singleton = np.diff(run_starts, append=len(packed)) == 1
    packed = packed[run_starts]
    owners = np.where(
        is_singleton, packed.astype(np.uint16), np.uint16(_MULTIPLE_OWNERS)
    )

    slot_ids = ((packed >> 32) * num_slots >> 32).astype(np.int64)
    slot_starts = np.flatnonzero(run_start_mask(slot_ids))
    slot_offsets = np.append(slot_starts, [len(slot_ids)] * 2)
    doc_metadata = chunk.drop_columns("text").append_column(
        "n_shingles", pa.array(np.diff(offsets))
    )
    columns = {
        "slot": np.append(slot_ids[slot_starts], partition_id % num_slots),
        "shingles": to_binary_column((packed >> 16).astype(np.uint32), slot_offsets),
        "source": [partition_id] * (len(slot_starts) + 1),
        "chunk": [chunk_id] * (len(slot_starts) + 1),
        "owners": to_binary_column(owners, slot_offsets),
        "roster": to_list_column(
            doc_metadata.to_struct_array(), [0] * (len(slot_starts) + 1) + [len(chunk)]
        ),
    }
    return pa.record_batch(columns)


def _find_singleton_shingle_owners(
    parcels: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find a slot's singleton owners, compacting incrementally to store each shingle only once."""
    buffered = [next(parcels)]
    shared = np.zeros(0, np.uint32)
    for batch in parcels:
        if sum(map(len, buffered)) >= 2 * len(buffered[0]):
            singletons, shared = _remove_shared_shingles(
                pa.concat_batches(buffered), shared
            )
            buffered = [singletons]
        buffered.append(batch)
    singletons, _ = _remove_shared_shingles(pa.concat_batches(buffered), shared)
    yield singletons.drop_columns(["slot", "shingles"])


def _remove_shared_shingles(
    parcels: pa.RecordBatch, shared: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Move shingles with multiple owners to ``shared`` and drop any rows left empty."""
    shingles, offsets = flatten_bytes(parcels["shingles"], np.uint32)
    owners, _ = flatten_bytes(parcels["owners"], np.uint16)
    shingles = np.append(shingles, shared)
    owners = np.pad(owners, (0, len(shared)), constant_values=_MULTIPLE_OWNERS)
    packed = np.sort(
        shingles.astype(np.uint64) << 32 | np.arange(len(shingles), dtype=np.uint64)
    )
    run_starts = np.flatnonzero(run_start_mask(packed >> 32))
    first_indices = packed[run_starts].astype(np.uint32)
    is_singleton = (np.diff(run_starts, append=len(packed)) == 1) & (
        owners[first_indices] != _MULTIPLE_OWNERS
    )

    singleton_indices = np.sort(first_indices[is_singleton])
    offsets = np.searchsorted(singleton_indices, offsets)
    columns = dict(zip(parcels.column_names, parcels.columns))
    columns["shingles"] = to_binary_column(shingles[singleton_indices], offsets)
    columns["owners"] = to_binary_column(owners[singleton_indices], offsets)
    is_non_empty = np.diff(offsets) + parcels["roster"].value_lengths().to_numpy() > 0
    return (
        pa.record_batch(columns).filter(is_non_empty),
        shingles[first_indices[~is_singleton]],
    )


def _count_by_owner(answers: pa.Table) -> pa.Table:
    doc_metadata = pc.list_flatten(answers["roster"].combine_chunks())
    counts = np.bincount(
        flatten_bytes(answers["owners"], np.uint16)[0], minlength=len(doc_metadata)
    )
    return pa.Table.from_struct_array(doc_metadata).append_column(
        "n_lone", [counts[: len(doc_metadata)]]
    )


def _prefix_filter_buckets(
    texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Bucket each text by all but its most frequent shingles, which alone cannot meet the threshold."""
    shingle_size, (numerator, denominator) = (
        similarity.words,
        similarity.ratio.as_integer_ratio(),
    )

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            shingles, offsets = compute_shingle_sets(chunk["text"], shingle_size)
            shingle_sets = to_list_column(shingles.view(np.int64), offsets)
            yield chunk.drop_columns("text").append_column("shingles", shingle_sets)

    schema = "node long, weight int, shingles array<long>"
    shingle_sets = texts.select("node", "weight", "text").mapInArrow(
        extract_shingles, schema
    )
    size = F.size("shingles").alias("size")
    bucket = explode("shingles").alias("bucket")
    exploded = shingle_sets.select("node", "weight", size, bucket)
    shared_buckets = scratch.save(
        exploded.groupBy("bucket").count().filter("count > 1")
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "bucket")
    )
    ranked = exploded.join(shared_buckets, "bucket").withColumn("rank", rank)
    return ranked.filter(f"rank * {denominator}L >= size * {numerator}L").select(
        "bucket", "node", "weight"
    )
