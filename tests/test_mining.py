"""Tests for market basket analysis on edge-case rows and large baskets that skip pair expansion."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from orderlake.mining import baskets, queries, sql
from orderlake.sources.datasets import read_table
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted
from tests.shop import item, items


def assert_exact_centrality(result_df, line_items: pd.DataFrame) -> None:
    incidence = pd.crosstab(line_items.transaction_id, line_items.sku).clip(upper=1)
    cooccurrence = incidence.to_numpy(float).T @ incidence.to_numpy(float)
    np.fill_diagonal(cooccurrence, 0)
    has_edges = cooccurrence.any(axis=0)
    cooccurrence = cooccurrence[has_edges][:, has_edges]
    num_nodes = has_edges.sum()
    coefficients = np.eye(num_nodes) - 0.85 * cooccurrence / cooccurrence.sum(axis=0)

    skus, degrees, scores = zip(*collect_sorted(result_df))
    assert list(skus) == list(incidence.columns[has_edges])
    assert list(degrees) == list(np.count_nonzero(cooccurrence, axis=0))
    assert scores == pytest.approx(
        np.linalg.solve(coefficients, np.full(num_nodes, 0.15 / num_nodes)), rel=1e-8
    )


def test_copurchase_pagerank_matches_exact_solution(spark, odd_shop):
    line_items = pd.read_parquet(f"{odd_shop}/staged_items.parquet")
    assert_exact_centrality(
        queries.product_copurchase_rank(spark, odd_shop), line_items
    )


def test_skipping_pair_expansion_preserves_results(spark, dataset):
    data_dir = dataset("sf0.001")
    items_df = read_table(spark, data_dir, "staged_items")
    assert_matches_sql(
        baskets.compute_product_affinities(items_df), sql.PRODUCT_AFFINITIES, data_dir
    )
    assert_exact_centrality(
        baskets.compute_product_pagerank(items_df), items_df.toArrow().to_pandas()
    )


def test_handles_basket_with_billions_of_pairs(spark):
    basket_size = 100_000
    large_basket_df = spark.range(basket_size).selectExpr(
        "'unknown' AS transaction_id", "string(id) AS sku"
    )
    items_df = items(item("A", sku="1"), item("A", sku="2")).unionByName(
        large_basket_df, True
    )
    assert collect_sorted(baskets.compute_product_affinities(items_df)) == [
        ("1", "2", 2, 2, 2, 1.0)
    ]
    assert baskets.find_frequent_itemsets(items_df, min_orders=2).first().skus == [
        "1",
        "2",
    ]
    ranked = baskets.compute_product_pagerank(items_df).toArrow().to_pandas()
    assert len(ranked) == basket_size and (ranked.neighbours == basket_size - 1).all()
    assert ranked.score.sum() == pytest.approx(1)
    assert set(ranked.nlargest(2, "score").sku) == {"1", "2"}


def test_two_large_baskets_expand_pairs_only_for_shared_items(spark, left_in_scratch):
    first_df = spark.range(60_000).selectExpr(
        "'unknown' AS transaction_id", "string(id) AS sku"
    )
    second_df = spark.range(59_997, 130_000).selectExpr(
        "'?' AS transaction_id", "string(id) AS sku"
    )
    items_df = first_df.union(second_df)
    shared_skus = ["59997", "59998", "59999"]
    pair_counts = collect_sorted(
        baskets.compute_product_affinities(items_df),
        "sku_a",
        "sku_b",
        "orders_together",
    )
    assert pair_counts == [(*pair, 2) for pair in combinations(shared_skus, 2)]
    ranked = baskets.compute_product_pagerank(items_df).toArrow().to_pandas()
    assert dict(ranked.neighbours.value_counts()) == {
        59_999: 59_997,
        70_002: 70_000,
        129_999: 3,
    }
    assert sorted(ranked.nlargest(3, "score").sku) == shared_skus
    assert ranked.score.sum() == pytest.approx(1) and left_in_scratch() == 2


def test_pagerank_excludes_products_without_copurchases(spark):
    items_df = items(
        item("A", sku="x"), item("A", sku="y"), item("B", sku="z"), item("B", sku="z")
    )
    assert_same_rows(
        baskets.compute_product_pagerank(items_df), [("x", 1, 0.5), ("y", 1, 0.5)]
    )
