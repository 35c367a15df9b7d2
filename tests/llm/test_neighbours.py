"""Tests that multi-index probing is exact within its radius and nearest-neighbour search has high recall."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderlake.llm import neighbours, queries
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.corpus import with_conflicting_columns
from tests.shop import table


def build_index(rows):
    vectors_df = with_conflicting_columns(
        table("vec_id bigint, embedding array<float>", rows)
    )
    return neighbours.encode_vectors(vectors_df, neighbours.fit_rotation(vectors_df))


@pytest.mark.parametrize(
    "substrings, wanted", [(1, 3), (6, 1), (6, 40), (24, 10), (3, 900)]
)
def test_multi_index_search_matches_full_scan(substrings, wanted):
    codes = np.random.default_rng(0).integers(
        4096, size=(520, substrings), dtype=np.int16
    )
    indexed_codes = codes[:500]
    query_codes = codes[490:]
    distances = np.bitwise_count(query_codes[:, None] ^ indexed_codes).sum(axis=2)
    radii = np.sort(distances)[:, min(wanted, 500) - 1]
    candidate_mask = neighbours.MultiIndex(indexed_codes).search(query_codes, wanted)
    assert (candidate_mask == (distances <= radii[:, None])).all()


def test_recall_and_scores_on_sample(spark, dataset):
    sample = pq.read_table(f"{dataset('sf0.1')}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(sample["embedding"].to_pylist())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T - 9 * np.eye(len(vectors))
    results = collect_sorted(queries.embedding_neighbours(spark, dataset("sf0.1")))
    expected_keys = [
        (query_id, rank)
        for query_id in range(0, len(vectors), 50)
        for rank in range(1, 6)
    ]
    assert [row[:2] for row in results] == expected_keys
    assert [row[3] for row in results] == pytest.approx(
        [similarities[q, v] for q, _, v, _ in results]
    )
    assert (
        np.mean([v in np.argsort(-similarities[q])[:5] for q, _, v, _ in results])
        >= 0.95
    )


def test_recall_with_multiple_shards_and_blocks(spark):
    index_df = build_index(
        enumerate(np.random.default_rng(1).normal(size=(900, 12)).tolist())
    )
    query_df = index_df.filter("vec_id % 20 = 0")
    search_options = {"shortlist": 10, "shard_rows": 300, "block_rows": 20}
    neighbours_df = neighbours.nearest_neighbours(query_df, index_df, **search_options)
    assert (
        neighbours.compute_recall(
            neighbours_df, neighbours.exact_neighbours(query_df, index_df)
        )
        >= 0.95
    )


def test_handles_edge_cases_ties_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 0, 0],
    ]
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 0]),
        (2, [4, 0]),
        (4, [0, 1]),
        (4, [-1, 0]),
    ]
    index_df = build_index(
        [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = neighbours.nearest_neighbours(
        index_df.filter("vec_id % 10 = 0"), index_df
    )
    assert_same_rows(neighbours_df, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, 0.0)])
    assert neighbours_df.dtypes[1] == ("rank", "int")
    assert (
        neighbours.nearest_neighbours(empty_df := build_index([]), empty_df).collect()
        == []
    )
