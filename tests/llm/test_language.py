"""Tests for language identification: automaton parsing against substring search, and held-out accuracy."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderlake.llm import language, queries
from orderlake.llm.arrays import lengths_to_offsets
from tests.compare import collect_sorted
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    n_phrases, start = 1, 0
    for end in range(2, len(text) + 1):
        if text[start:end] not in reference:
            n_phrases, start = n_phrases + 1, end - 1
    return n_phrases


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rng = Random(6)
    labelled_rows = [
        (0, random_text(rng, 40, lang), lang) for lang in SYLLABLES for _ in range(40)
    ]
    return language.train_language_model(
        with_conflicting_columns(make_documents_df(labelled_rows + edge_case_rows()))
    )


def test_phrase_counts_match_greedy_substring_search():
    rng = Random(7)
    references = {lang: random_text(rng, 300, lang) for lang in SYLLABLES}
    model = language.build_language_model(references)
    texts = [
        f" {random_text(rng, n, lang)} zz ".encode()
        for lang in SYLLABLES
        for n in (1, 9, 90)
    ]
    symbols = np.frombuffer(b"".join(texts).translate(model.alphabet), np.uint8)
    phrase_counts = language.count_phrases(
        model.moves, symbols, lengths_to_offsets(list(map(len, texts)))
    )
    padded_refs = [f" {reference} ".encode() for reference in references.values()]
    assert phrase_counts.tolist() == [
        [count_greedy_phrases(text, ref) for ref in padded_refs] for text in texts
    ]


def test_held_out_accuracy(spark, dataset):
    sample = pq.read_table(f"{dataset('sf0.01')}/documents.parquet").to_pydict()
    labels = dict(zip(sample["doc_id"], sample["lang"]))
    predictions = queries.document_languages(spark, dataset("sf0.01")).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def test_scores_full_text_and_returns_undetermined_without_letters(model):
    rng = Random(8)
    mixed_text = f"{random_text(rng, 3000, 'aa')} {random_text(rng, 30_000, 'bb')}"
    texts = [None, "", "12 ?! 😀", mixed_text, random_text(rng, 20, "cc").upper()]
    predictions_df = language.identify_languages(
        with_conflicting_columns(make_documents_df(enumerate(texts))), model
    )
    predictions = [
        (row.lang_pred, round(row.score))
        for row in predictions_df.orderBy("doc_id").collect()
    ]
    assert predictions == [("und", 0)] * 3 + [("bb", 1), ("cc", 1)]


def test_filter_keeps_known_language_rows_unchanged(model):
    known_row = (None, random_text(Random(9), 30))
    docs_df = with_conflicting_columns(
        make_documents_df(
            [known_row, known_row, (1, None), (2, "7"), (3, "世界你好" * 9)]
        )
    )
    assert (
        collect_sorted(language.filter_known_languages(docs_df, model))
        == collect_sorted(docs_df)[:2]
    )


def test_filter_keeps_language_with_one_short_training_example(spark):
    docs_df = make_documents_df(
        [
            (1, random_text(Random(1), 4, "bb"), "bb"),
            (2, random_text(Random(2), 200, "bb")),
        ]
    )
    assert (
        language.filter_known_languages(
            docs_df, language.train_language_model(docs_df)
        ).count()
        == 2
    )


def test_noisy_labels_with_little_text_do_not_affect_other_predictions(spark):
    rng = Random(3)
    clean_rows = [
        (n, random_text(rng, 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    noisy_rows = [(100, "a", "xx"), (101, "ok", "yy"), (102, "1" * 100_000 + "z", "zz")]
    model = language.train_language_model(make_documents_df(clean_rows + noisy_rows))
    filtered_df = language.filter_known_languages(make_documents_df(clean_rows), model)
    assert (
        collect_sorted(
            language.identify_languages(filtered_df, model),
            "doc_id",
            "text",
            "lang_pred",
        )
        == clean_rows
    )


def test_untrained_model_predicts_undetermined(spark, model):
    untrained_model = language.train_language_model(make_documents_df([]))
    predictions_df = language.identify_languages(
        make_documents_df([(1, "some words")]), untrained_model
    )
    assert collect_sorted(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert language.identify_languages(make_documents_df([]), model).collect() == []


def test_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = make_documents_df([(1, "some words"), (2, None), (3, "12 ?!")])
    filtered_df = language.filter_known_languages(
        docs_df, language.train_language_model(docs_df)
    )
    assert collect_sorted(filtered_df, "doc_id") == [(1,)]
