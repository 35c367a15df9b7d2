"""Cluster near-duplicate texts by verifying candidate buckets and finding connected components.

Identical texts share one *node* in the similarity graph. Buckets with the same minimum node id are
merged into a *block*, so near-duplicates are compared a few times rather than once per shared
bucket. Large blocks are partitioned into *tiles*, and each task loads at most two tiles. When
clustering, tasks emit only the edges that merge components, never all similar pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from orderlake.llm.shingles import compute_shingle_sets
from orderlake.llm.signature_tree import SignatureTree
from orderlake.operators.components import connected_components
from orderlake.operators.topk import top_k
from orderlake.sources.scratch import Scratch, save

# Fixed overhead added to each text's byte size, to bound the number of texts per tile.
_TEXT_WEIGHT = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets have Jaccard similarity >= ``threshold``.

    Texts are split on ASCII whitespace, and A-Z are lower-cased. Each shingle has ``words`` words;
    a shorter text forms a single shingle. Null or blank texts never match. Shingles are compared
    by 64-bit hash. ``tile_bytes`` limits memory per task and does not affect results.
    """

    words: int = 5
    threshold: float = 0.8
    tile_bytes: int = 2 << 20

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def text_key() -> Column:
    """Return the 16-byte MD5 digest of ``text``, treating null as an empty string."""
    return unhex(md5(coalesce("text", lit("")))).alias("text_key")


def assign_node_ids(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``text``, ``node`` and ``weight`` to rows with distinct text keys.

    Node ids are non-deterministic, so the caller must materialise the result.
    """
    texts = docs.select(text_key(), "text").dropDuplicates(["text_key"])
    weight = octet_length("text") + _TEXT_WEIGHT
    node_columns = {"node": monotonically_increasing_id(), "weight": weight}
    return texts.join(candidates, "text_key").withColumns(node_columns)


def find_text_components(
    texts: DataFrame, buckets: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return ``text_key`` and ``component`` for each text that has a near-duplicate.

    ``texts`` comes from `assign_node_ids`. ``buckets`` has the columns ``bucket``, ``node`` and
    ``weight``. Similar texts that share a bucket always end up in the same component.
    """
    members, blocks = _build_blocks(buckets, config, scratch)
    edges = _verify_candidates(
        _pair_adjacent_tiles(members.join(blocks, "block")), texts, config
    )
    components = connected_components(edges, scratch.save)

    # With up to three tiles, the ring pass has already compared every pair of tiles.
    large_blocks = blocks.filter("tiles > 3")
    if not large_blocks.isEmpty():
        members = members.join(large_blocks, "block", "semi").join(
            components, "node", "left"
        )
        members = scratch.save(
            members.withColumn("label", coalesce("component", "node"))
        )
        new_edges = _verify_candidates(
            _pair_unmerged_members(members, config, scratch), texts, config
        )
        known_edges = components.withColumnRenamed("component", "other")
        components = connected_components(
            new_edges.unionByName(known_edges), scratch.save
        )
    return texts.select("node", "text_key").join(components, "node").drop("node")


def find_similar_pairs(
    texts: DataFrame, buckets: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return every similar pair in ``buckets`` as ``node`` < ``other``, with its ``similarity``."""
    shingle_size = config.words
    threshold = config.ratio

    def find_tile_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = pa.Table.from_batches(batches)
        nodes = tiles["label"].to_numpy()
        tree = SignatureTree(
            *compute_shingle_sets(tiles["text"], shingle_size), threshold
        )
        for left, right, scores in tree.pairs():
            min_nodes, max_nodes = np.sort([nodes[left], nodes[right]], axis=0)
            yield pa.record_batch(
                {"node": min_nodes, "other": max_nodes, "similarity": scores}
            )

    members, blocks = _build_blocks(buckets, config, scratch)
    members = _pair_all_tiles(members.join(blocks, "block")).withColumn(
        "label", col("node")
    )
    tile_pairs = _group_tile_pairs(members, texts)
    return tile_pairs.applyInArrow(
        find_tile_matches, "node long, other long, similarity double"
    ).distinct()


def count_links(
    texts: DataFrame, components: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return each linked text's ``text_key`` and ``n_links``, the total copies of its neighbours.

    ``components`` is the output of `find_text_components` with a ``copies`` count per text. Each
    pair of tiles in a component is compared once, and tasks emit per-text counts instead of pairs.
    """
    shingle_size = config.words
    threshold = config.ratio

    def count_tile_links(tiles: pa.Table) -> pa.Table:
        keys, copies, tile_ids = tiles["label"].flatten()
        copies = copies.to_numpy()
        tile_ids = tile_ids.to_numpy()
        is_same_tile = tiles["low"][0] == tiles["high"][0]
        counts = np.zeros(len(tiles), np.int64)
        for left, right, _ in SignatureTree(
            *compute_shingle_sets(tiles["text"], shingle_size), threshold
        ).pairs():
            edges = np.stack([left, right])[
                :, (tile_ids[left] != tile_ids[right]) | is_same_tile
            ]
            np.add.at(counts, edges, copies[edges[::-1]])
        return pa.table({"text_key": keys, "n_links": counts})

    components = scratch.save(
        components.join(texts.select("text_key", "node", "weight"), "text_key")
    )
    buckets = components.selectExpr("component AS bucket", "node", "weight")
    members, blocks = _build_blocks(buckets, config, scratch)
    members = _pair_all_tiles(members.join(blocks, "block")).join(
        components.drop("weight"), "node"
    )
    labelled = members.withColumn("label", struct("text_key", "copies", "tile"))
    counts = _group_tile_pairs(labelled, texts).applyInArrow(
        count_tile_links, "text_key binary, n_links long"
    )
    return counts.groupBy("text_key").agg(F.sum("n_links").alias("n_links"))


def assign_class_ids(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``class_id`` and ``class_key``, the id and text key of each class's lowest-id document.

    ``docs`` has the ``doc_id``, ``text_key`` and ``n_shingles`` of every document. Null ids sort
    last, and a document without shingles forms a singleton class.
    """
    group_key = coalesce(col("component").cast("string"), F.hex("text_key"))
    group_key = when(col("n_shingles") > 0, group_key).alias("group")
    grouped = save(
        docs.join(components, "text_key", "left").select(*docs.columns, group_key)
    )
    first_doc = F.min(struct(isnull("doc_id").alias("lacks_id"), "doc_id", "text_key"))
    representatives = grouped.groupBy("group").agg(
        first_doc.alias("first"), count("group").alias("n")
    )
    return grouped.join(save(representatives.filter("n > 1")), "group", "left").select(
        *docs.columns,
        coalesce("first.doc_id", "doc_id").alias("class_id"),
        coalesce("first.text_key", "text_key").alias("class_key"),
    )


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the lowest-id row of ``docs``, unchanged, for each class from `assign_class_ids`."""
    has_words = coalesce(col("text").rlike(r"[^\x20\x09-\x0D]"), lit(False))
    keyed_docs = docs.filter(has_words).select(
        struct("*").alias("row"), "doc_id", text_key()
    )
    unique_docs = top_k(keyed_docs, ["text_key"], [asc_nulls_last("doc_id")], 1, "rank")
    duplicate_keys = (
        classes.filter("text_key != class_key").select("text_key").distinct()
    )
    deduplicated = unique_docs.join(duplicate_keys, "text_key", "anti").select("row.*")
    return deduplicated.union(docs.filter(~has_words))


def _build_blocks(
    buckets: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return block members and ``tiles`` per block. Each text's weight is capped at one tile."""
    bucket_blocks = buckets.groupBy("bucket").agg(
        F.min("node").alias("block"), count("*").alias("n")
    )
    buckets = buckets.join(
        scratch.save(bucket_blocks.filter("n > 1").drop("n")), "bucket"
    )
    weight = least("weight", lit(config.tile_bytes)).alias("weight")
    members = scratch.save(buckets.select("block", "node", weight).distinct())
    n_tiles = _tile_count(F.sum("weight"), config).alias("tiles")
    return members, scratch.save(members.groupBy("block").agg(n_tiles))


def _tile_indices(n_tiles: Column) -> Column:
    return sequence(lit(0), n_tiles - 1)


def _tile_count(weight: Column, config: SimilarityConfig) -> Column:
    return ceil(weight / config.tile_bytes)


def _assign_tile(n_tiles: Column) -> Column:
    return pmod(xxhash64("block", "node"), n_tiles)


def _pair_all_tiles(members: DataFrame) -> DataFrame:
    """Pair each tile with every tile in its block, including itself."""
    n_tiles = col("tiles")
    return members.withColumns(
        {"tile": _assign_tile(n_tiles), "meets": _tile_indices(n_tiles)}
    )


def _pair_adjacent_tiles(members: DataFrame) -> DataFrame:
    """Pair each tile with its ring neighbours in the block, to connect near-identical texts."""
    tile = _assign_tile(col("tiles"))
    paired_tiles = array_distinct(
        array(*(pmod(tile + step, col("tiles")) for step in (-1, 1)))
    )
    return members.withColumns(
        {"label": col("node"), "tile": tile, "meets": paired_tiles}
    )


def _pair_unmerged_members(
    members: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Re-tile each block to pair members outside its highest-weight component with all members."""
    component_weights = members.groupBy("block", "label").agg(
        F.sum("weight").alias("weight")
    )
    blocks = component_weights.groupBy("block").agg(
        F.max(struct("weight", "label"))["label"].alias("main"),
        _tile_count(F.max("weight"), config).alias("main_tiles"),
        _tile_count(F.sum("weight") - F.max("weight"), config).alias("stray_tiles"),
    )
    members = members.join(scratch.save(blocks.filter("stray_tiles > 0")), "block")
    is_unmerged = expr("label != main")
    n_unmerged_tiles = col("stray_tiles")
    n_main_tiles = col("main_tiles")
    tile = when(is_unmerged, _assign_tile(n_unmerged_tiles)).otherwise(
        n_unmerged_tiles + _assign_tile(n_main_tiles)
    )
    paired_tiles = _tile_indices(
        when(is_unmerged, n_unmerged_tiles + n_main_tiles).otherwise(n_unmerged_tiles)
    )
    return members.withColumns({"tile": tile, "meets": paired_tiles})


def _verify_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare the texts in each tile pair and return the edges that merge their labels."""
    shingle_size = config.words
    threshold = config.ratio

    def find_merge_edges(tiles: pa.Table) -> pa.Table:
        labels = tiles["label"].to_numpy()
        merged = SignatureTree(
            *compute_shingle_sets(tiles["text"], shingle_size), threshold
        ).merge_labels(labels)
        changed = np.flatnonzero(merged != labels)
        return pa.table({"node": labels[changed], "other": merged[changed]})

    return _group_tile_pairs(members, texts).applyInArrow(
        find_merge_edges, "node long, other long"
    )


def _group_tile_pairs(members: DataFrame, texts: DataFrame) -> GroupedData:
    """Group labels and texts by tile pair, replicating each row for every tile in ``meets``."""
    members = members.join(texts.select("node", "text"), "node")
    tile_pairs = members.withColumn("met", explode("meets")).selectExpr(
        "block",
        "least(tile, met) AS low",
        "greatest(tile, met) AS high",
        "label",
        "text",
    )
    return tile_pairs.groupBy("block", "low", "high")
