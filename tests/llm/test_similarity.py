"""Tests for shingling, signature trees, the Jaccard join and MinHash against brute-force references."""

from fractions import Fraction
from hashlib import md5
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from orderlake.llm import fingerprints, queries, sql
from orderlake.llm.jaccard import (
    drop_near_duplicates,
    jaccard_classes,
    jaccard_link_counts,
    jaccard_pairs,
)
from orderlake.llm.linking import SimilarityConfig
from orderlake.llm.shingles import compute_shingle_sets
from orderlake.llm.signature_tree import SignatureTree
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    brute_force_clusters,
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    edge_case_texts,
    random_text,
    shingle_set,
    similarity_components,
    with_conflicting_columns,
)
from tests.shop import table

CLUSTER_COLUMNS = ["doc_id", "n_shingles", "class_id"]


def near_duplicate_texts(rng: Random) -> list[str]:
    """Generate near-duplicates of varying similarity, an edit chain with dissimilar ends, and overlapping texts."""
    base_texts = [random_text(rng, length) for length in (12, 40, 100, 100, 300)]
    texts = [
        apply_random_edits(base, rng, rng.randrange(5))
        for base in base_texts
        for _ in range(24)
    ]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], rng, 3))
    return texts + [
        f"{base_texts[1]} {random_text(rng, length)}" for length in range(1, 25)
    ]


def build_signature_tree(
    texts: list[str], width: int, threshold_pct: int
) -> SignatureTree:
    return SignatureTree(
        *compute_shingle_sets(pa.array(texts), width), Fraction(threshold_pct, 100)
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_hashing_preserves_intersection_sizes(width):
    texts = [*edge_case_texts(), "a b", "b a", "ab", "a\x0bb", "É", "é"]
    texts += ["x" * 33, "x" * 32, "x" * 32 + "\0"]
    shingles, offsets = compute_shingle_sets(pa.array(texts), width)
    hashed_sets = [set(hashes.tolist()) for hashes in np.split(shingles, offsets[1:-1])]
    reference_sets = [shingle_set(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, reference_sets))
    for hashed_set, reference_set in zip(hashed_sets, reference_sets):
        assert [len(hashed_set & s) for s in hashed_sets] == [
            len(reference_set & s) for s in reference_sets
        ]


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_tree_traversal_matches_brute_force_components(percent):
    texts = [*near_duplicate_texts(Random(percent)), ""]
    components = similarity_components(
        [shingle_set(text, 3) for text in texts], percent
    )
    labels = build_signature_tree(texts, 3, percent).merge_labels(np.arange(len(texts)))
    assert labels.tolist() == list(map(min, components))


@pytest.mark.parametrize("n_families", [1, 512])
def test_tree_traversal_prunes_leaf_comparisons(n_families):
    rng = Random(3)
    base_texts = [random_text(rng, 100) for _ in range(n_families)]
    tree = build_signature_tree(
        [apply_random_edits(base_texts[n % n_families], rng, 1) for n in range(1024)],
        3,
        80,
    )
    assert len(set(tree.merge_labels(np.arange(1024)))) == n_families
    assert tree.leaf_visits < 3 * 64


def test_jaccard_join_is_exact_across_multiple_tiles(spark):
    words = random_text(Random(5), 13).split()
    threshold_texts = [" ".join(words[:12]), " ".join(words[:11]), " ".join(words[1:])]
    rows = [
        *edge_case_rows(),
        *enumerate(near_duplicate_texts(Random(4)) + threshold_texts, 100),
    ]
    docs_df = with_conflicting_columns(make_documents_df(rows)).repartition(3)
    clusters_df = jaccard_classes(docs_df, SimilarityConfig(3, 0.9, tile_bytes=4000))
    assert_same_rows(
        clusters_df.select(CLUSTER_COLUMNS), brute_force_clusters(rows, 3, 90)
    )


def test_jaccard_join_is_exact_across_multiple_arrow_batches(configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rng = Random(11)
    texts = (
        [random_text(rng, 30)] * 40
        + near_duplicate_texts(rng)[::2]
        + [random_text(rng, 30) for _ in range(9)]
    )
    rows = [*enumerate(texts, 100), *edge_case_rows()]
    clusters_df = jaccard_classes(make_documents_df(rows))
    assert_same_rows(
        clusters_df.select(CLUSTER_COLUMNS), brute_force_clusters(rows, 5, 80)
    )


def test_jaccard_pairs_returns_all_similar_pairs_of_distinct_texts(spark):
    texts = near_duplicate_texts(Random(9))[::2]
    sets = {md5(text.encode()).digest(): shingle_set(text, 5) for text in texts}
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a in sets
        for b in sets
    )
    pairs_df = jaccard_pairs(
        make_documents_df(enumerate([*texts, None])), SimilarityConfig(tile_bytes=5000)
    )
    actual = [
        (*sorted(map(bytes, keys)), similarity)
        for *keys, similarity in pairs_df.collect()
    ]
    assert_same_rows(
        actual,
        [
            (a, b, similarity)
            for a, b, similarity in scored_pairs
            if a < b and similarity >= 0.8
        ],
    )


def test_links_are_counted_once_across_tiles_and_duplicates(spark):
    texts = near_duplicate_texts(Random(10))[::2]
    rows = [*edge_case_rows(), *enumerate(texts + texts[::5] * 2, 100)]
    sets = [shingle_set(text, 5) for _, text in rows]
    link_counts = [
        sum(5 * len(a & b) >= 4 * len(a | b) for b in sets) - 1 if a else 0
        for a in sets
    ]
    docs_df = with_conflicting_columns(make_documents_df(rows))
    link_counts_df = jaccard_link_counts(docs_df, SimilarityConfig(tile_bytes=5000))
    expected = [
        (*row, n) for row, n in zip(brute_force_clusters(rows, 5, 80), link_counts)
    ]
    assert_same_rows(link_counts_df.select(*CLUSTER_COLUMNS, "n_links"), expected)


def test_sample_clusters_match_reference_sql(spark, dataset):
    clusters_df = queries.similar_documents(spark, dataset("sf0.01"))
    assert_matches_sql(clusters_df, sql.SHINGLE_COMPONENTS, dataset("sf0.01"))


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    rng = Random(6)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    expected_rows = [
        (1, None),
        (2, None),
        (3, " "),
        (4, apply_random_edits(text, rng, 1)),
        (None, other_text),
    ]
    duplicate_rows = [
        (5, text),
        (5, text),
        (None, text),
        (6, text.upper()),
        expected_rows[3],
        (None, other_text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(duplicate_rows + expected_rows))
    )
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(make_documents_df(expected_rows))
    )


def test_minhash_lsh_clusters_match_brute_force(spark):
    rows = [*edge_case_rows(), *enumerate(near_duplicate_texts(Random(7)), 100)]
    clusters_df = fingerprints.minhash_classes(
        with_conflicting_columns(make_documents_df(rows))
    )
    assert_same_rows(
        clusters_df.select(CLUSTER_COLUMNS), brute_force_clusters(rows, 5, 80)
    )


@pytest.mark.parametrize(
    "classes_of", [jaccard_classes, jaccard_link_counts, fingerprints.minhash_classes]
)
def test_empty_input_produces_no_clusters(spark, classes_of):
    assert classes_of(make_documents_df([])).collect() == []


def test_signature_similarity_estimates_jaccard_similarity(spark):
    rng = Random(8)
    pairs = [
        (text := random_text(rng, 300), apply_random_edits(text, rng, n_edits))
        for n_edits in range(150)
    ]
    pairs += [(text, text or "") for text in edge_case_texts()]
    left_sig, right_sig = (fingerprints.minhash(col(name)) for name in ("one", "other"))
    similarity_df = table("one string, other string", pairs).select(
        fingerprints.signature_similarity(left_sig, right_sig),
        fingerprints.signature_to_hex(left_sig),
        left_sig,
    )
    estimates, hex_signatures, signatures = zip(*similarity_df.collect())
    sets = [[shingle_set(text, 5) or {()} for text in pair] for pair in pairs]
    errors = np.subtract(estimates, [len(a & b) / len(a | b) for a, b in sets])
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.045 and not errors[150:].any()
    assert hex_signatures[0] == np.array(signatures[0], ">i4").tobytes().hex()
