"""Tests for suffix arrays and repeated-span detection against brute-force references."""

from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from orderlake.llm import queries, sql
from orderlake.llm.repeats import mark_repeats, remove_repeats
from orderlake.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def brute_force_spans(rows: list[tuple], min_length: int):
    encoded_texts = [(text or "").encode() for _, text in rows]
    windows = [
        [data[n : n + min_length] for n in range(len(data) - min_length + 1)]
        for data in encoded_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), doc_windows in zip(rows, windows):
        spans = []
        for start in (
            offset for offset, window in enumerate(doc_windows) if counts[window] > 1
        ):
            span_start = spans.pop()[0] if spans and start <= spans[-1][1] else start
            spans.append((span_start, start + min_length))
        yield doc_id, spans


def repeat_edge_case_rows(min_length: int) -> list[tuple]:
    rng = Random(min_length)
    sizes = 3 * min_length, min_length, min_length - 1, min_length
    passage, at_threshold, below_threshold, split_text = (
        random_text(rng, min_length)[:size] for size in sizes
    )
    texts = [
        f"{random_text(rng, n % 9)} {passage} {random_text(rng, n % 4)}"
        for n in range(25)
    ]
    texts += [apply_random_edits(passage, rng, 1) for _ in range(10)]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
    ]
    texts += [split_text[:9], split_text[9:], split_text]
    # Periodic texts have repeats within one document; some repeat only a single window.
    for period in (1, 2, 7, min_length // 2, min_length - 1):
        for extra_length in (period - 1, period, 3 * min_length):
            pattern = "".join(
                rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=period)
            )
            texts.append((pattern * 4 * min_length)[: min_length + extra_length])
    return [*edge_case_rows(), *enumerate(texts, 100)]


@pytest.mark.parametrize("symbols", [1, 2, 3, 200])
def test_suffix_array_and_lcp_match_brute_force(symbols):
    rng = np.random.default_rng(symbols)
    for size in [*range(40), 700]:
        text = np.append(np.tile(rng.integers(symbols, size=size) + 1, size % 3 + 1), 0)
        suffixes = [bytes(text[start:-1].tolist()) for start in range(len(text))]
        suffix_array = build_suffix_array(text)
        assert [suffixes[start] for start in suffix_array] == sorted(suffixes)
        predecessors, lcp = compute_permuted_lcp(text, suffix_array)
        adjacent_pairs = zip(suffixes, (suffixes[start] for start in predecessors))
        assert lcp.tolist() == [len(commonprefix(pair)) for pair in adjacent_pairs]


@pytest.mark.parametrize(
    "length, shard_runs", [(400, 2048), (30, 4)], ids=["roomy", "crowded"]
)
def test_spans_match_brute_force(spark, length, shard_runs):
    rows = repeat_edge_case_rows(length)
    marked_df = mark_repeats(
        with_conflicting_columns(make_documents_df(rows)), length, shard_runs
    )
    assert_same_rows(
        marked_df.select("doc_id", "spans"), brute_force_spans(rows, length)
    )


def test_sample_repeats_match_reference_sql(spark, dataset):
    repeats_df = queries.repeated_passages(spark, dataset("sf0.01"))
    assert_matches_sql(repeats_df, sql.REPEATED_BYTES, dataset("sf0.01"))


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    passage = "a passage that is repeated"
    # The accented letters share a UTF-8 lead byte, so the repeated span ends mid-character.
    rows = [
        (1, f"one{passage}é!"),
        (2, f"two{passage}è?"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    cleaned_df = remove_repeats(with_conflicting_columns(make_documents_df(rows)), 20)
    expected_df = with_conflicting_columns(
        make_documents_df([(1, "one!"), (2, "two?"), *rows[3:]])
    )
    assert cleaned_df.dtypes == expected_df.dtypes
    assert_same_rows(cleaned_df, expected_df)


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents_df([])).collect() == []
