"""Cosine nearest-neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A rotation learned by iterative quantisation (ITQ) maps each vector to a binary code. The code is
split into ``m`` substrings, each with its own hash table. Two codes within Hamming distance ``r``
differ by at most ``r // m`` bits in some substring, so probing each table to that distance finds
every code within the radius. Candidates are then reranked by exact cosine similarity.

The index is hash-partitioned into shards by id, which spreads duplicate vectors evenly. Every
query block is searched against every shard.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from orderlake.llm.arrays import (
    column_to_matrix,
    lengths_to_offsets,
    matrix_to_column,
    concat_ranges,
)
from orderlake.llm.sampling import sample_distinct
from orderlake.operators.topk import top_k

SUBSTRING_BITS = 12
_ROTATION_ITERATIONS = 20
_QUERY_BATCH_SIZE = 64
_UNVISITED = np.iinfo(np.uint16).max
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes a query block and a shard, and yields the candidate row indices to score for each query.
ShortlistFn = Callable[[pa.Table, pa.Table], Iterator[np.ndarray]]


@dataclass(frozen=True)
class Rotation:
    """Encodes unit vectors as binary codes using the signs of ``(vector - centre) @ matrix``."""

    centre: np.ndarray
    matrix: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as a row of substring values."""
        bits = (_l2_normalise(vectors) - self.centre) @ self.matrix > 0
        bit_weights = 1 << np.arange(SUBSTRING_BITS, dtype=np.int16)
        return bits.reshape(len(vectors), -1, SUBSTRING_BITS) @ bit_weights


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero norm.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are dropped.
    """
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x)
    return typed_vectors.filter(
        col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )


def fit_rotation(
    vectors: DataFrame, n_substrings: int = 24, sample_rows: int = 4096
) -> Rotation:
    """Fit an ITQ rotation on a hash-based sample of up to ``sample_rows`` distinct vectors.

    The rotation uses the most common vector dimension in the sample.
    """
    sample_df = sample_distinct(filter_valid_vectors(vectors), "embedding", sample_rows)
    sample = [row.embedding for row in sample_df.collect()]
    n_bits = n_substrings * SUBSTRING_BITS
    if not sample:
        return Rotation(np.zeros(0), np.zeros((0, n_bits)))
    dim = np.bincount([len(vector) for vector in sample]).argmax()
    points = _l2_normalise(
        np.array([vector for vector in sample if len(vector) == dim])
    )
    centre = points.mean(axis=0)
    points -= centre

    matrix = _nearest_rotation(np.random.default_rng(0).normal(size=(dim, n_bits)))
    for _ in range(_ROTATION_ITERATIONS):
        matrix = _nearest_rotation(points.T @ np.sign(points @ matrix))
    return Rotation(centre, matrix)


def encode_vectors(vectors: DataFrame, rotation: Rotation) -> DataFrame:
    """Return the distinct valid vectors of the rotation's dimension, with their binary ``code``.

    Store the result to use it as the index. See `filter_valid_vectors` for the validity rules.
    """

    @arrow_udf("array<smallint>")
    def encode_batch(embeddings: pa.Array) -> pa.Array:
        return matrix_to_column(rotation.codes(column_to_matrix(embeddings)))

    valid_vectors = filter_valid_vectors(vectors).filter(
        size("embedding") == len(rotation.centre)
    )
    return valid_vectors.distinct().withColumn("code", encode_batch("embedding"))


def nearest_neighbours(
    queries: DataFrame,
    index: DataFrame,
    k: int = 5,
    shortlist: int = 256,
    shard_rows: int = 16384,
    block_rows: int = 16384,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and cosine ``score`` for the approximate top ``k``.

    Both inputs come from `encode_vectors`. For each query and shard, the Hamming radius grows until
    it covers ``shortlist + k`` codes, and all codes within it are scored. The query's own id is
    excluded, ties go to the smaller id, and duplicate ids keep only their highest score.
    """

    def shortlist_by_radius(
        query_block: pa.Table, shard: pa.Table
    ) -> Iterator[np.ndarray]:
        shard_index = MultiIndex(column_to_matrix(shard["code"]))
        codes = column_to_matrix(query_block["code"])
        for start in range(0, len(codes), _QUERY_BATCH_SIZE):
            masks = shard_index.search(
                codes[start : start + _QUERY_BATCH_SIZE], shortlist + k
            )
            yield from map(np.flatnonzero, masks)

    return _search(queries, index, k, shortlist_by_radius, shard_rows, block_rows)


def exact_neighbours(queries: DataFrame, index: DataFrame, k: int = 5) -> DataFrame:
    """Find neighbours by brute force, as ground truth for the recall of `nearest_neighbours`."""

    def shortlist_all_rows(
        query_block: pa.Table, shard: pa.Table
    ) -> Iterator[np.ndarray]:
        return (np.arange(len(shard)) for _ in range(len(query_block)))

    return _search(queries, index, k, shortlist_all_rows, 4096, 4096)


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    pairs = exact.select("query_id", "vec_id").join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    n_hits, n_expected = pairs.agg(count("rank"), count("*")).first()
    return n_hits / n_expected if n_expected else 1.0


class MultiIndex:
    """Index over one shard's binary codes, with a value-to-rows lookup table per substring."""

    def __init__(self, codes: np.ndarray):
        self.words = _pack_codes(codes)
        self.rows = [np.argsort(values, kind="stable") for values in codes.T]
        self.bounds = [
            lengths_to_offsets(np.bincount(values, minlength=1 << SUBSTRING_BITS))
            for values in codes.T
        ]

    def search(self, codes: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return a row mask per code for the smallest Hamming radius with ``min_candidates`` rows.

        Radius ``r`` adds the probes that flip ``r // m`` bits of substring ``r % m``. Any row still
        unvisited after that step has a Hamming distance greater than ``r``.
        """
        n_rows = len(self.rows[0])
        n_tables = len(self.rows)
        query_words = _pack_codes(codes)
        popcounts = np.bitwise_count(np.arange(1 << SUBSTRING_BITS))
        n_radii = n_tables * SUBSTRING_BITS + 1
        distances = np.full((len(codes), n_rows), _UNVISITED, np.uint16)
        distance_counts = np.zeros((len(codes), n_radii), np.int64)
        radii = np.zeros(len(codes), np.uint16)
        active_queries = np.arange(len(codes))
        for radius in range(n_radii):
            n_flips, table = divmod(radius, n_tables)
            probes = codes[active_queries, table, None] ^ np.flatnonzero(
                popcounts == n_flips
            )
            starts = self.bounds[table][probes]
            sizes = self.bounds[table][probes + 1] - starts
            rows = self.rows[table][concat_ranges(starts.ravel(), sizes.ravel())]
            query_indices = np.repeat(active_queries, sizes.sum(axis=1))
            unvisited = np.flatnonzero(
                distances.take(query_indices * n_rows + rows) == _UNVISITED
            )
            query_indices = query_indices[unvisited]
            rows = rows[unvisited]

            hamming_distances = np.zeros(len(rows), np.uint16)
            for query_word, index_word in zip(query_words, self.words):
                hamming_distances += np.bitwise_count(
                    query_word[query_indices] ^ index_word[rows]
                )
            distances[query_indices, rows] = hamming_distances
            np.add.at(
                distance_counts.reshape(-1),
                query_indices * n_radii + hamming_distances,
                1,
            )
            radii[active_queries] = radius
            n_candidates = distance_counts[active_queries, : radius + 1].sum(axis=1)
            active_queries = active_queries[n_candidates < min(min_candidates, n_rows)]
            if not len(active_queries):
                break
        return distances <= radii[:, None]


def _search(
    queries: DataFrame,
    index: DataFrame,
    k: int,
    shortlist_fn: ShortlistFn,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    def rerank(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard):
            return _RESULT_SCHEMA.empty_table()
        ids = shard["vec_id"].to_numpy()
        vectors = column_to_matrix(shard["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        results = []
        query_rows = zip(
            query_block["vec_id"].to_numpy(), column_to_matrix(query_block["embedding"])
        )
        for (query_id, query), rows in zip(
            query_rows, shortlist_fn(query_block, shard)
        ):
            rows = rows[ids[rows] != query_id]
            scores = (vectors[rows] * query).sum(axis=1) / (
                norms[rows] * np.linalg.norm(query)
            )
            order = np.lexsort((ids[rows], -scores))
            best = order[np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:k]]
            results.append(
                (np.full(len(best), query_id), ids[rows[best]], scores[best])
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], _RESULT_SCHEMA
        )

    n_partitions = {
        "shard": index.count() // shard_rows + 1,
        "block": queries.count() // block_rows + 1,
    }

    def partition_and_replicate(df: DataFrame, partition_col: str, replicate_col: str):
        df = df.withColumn(
            partition_col,
            pmod(xxhash64("vec_id"), lit(n_partitions[partition_col])).cast("int"),
        )
        replica_ids = explode(sequence(lit(0), lit(n_partitions[replicate_col] - 1)))
        return df.withColumn(replicate_col, replica_ids).groupBy("shard", "block")

    cogrouped = partition_and_replicate(queries, "block", "shard").cogroup(
        partition_and_replicate(index, "shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        rerank, "query_id long, vec_id long, score double"
    )
    pairs = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = top_k(pairs, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _pack_codes(codes: np.ndarray) -> np.ndarray:
    """Pack four substrings per 64-bit word, returning an array of shape (n_words, n_codes)."""
    padded = np.pad(codes.astype(np.uint16), ((0, 0), (0, -codes.shape[1] % 4)))
    return padded.view(np.uint64).T.copy()
