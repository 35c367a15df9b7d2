"""Tests that each corpus pipeline stage removes only the content it targets."""

from random import Random

import corpus_pipeline
from orderlake.sources.scratch import save
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)


def test_removes_injected_defects_and_keeps_clean_documents(spark):
    rng = Random(1)
    clean_rows = [
        (n, random_text(rng, 150, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 8)
    ]
    clean_rows += [
        (None, random_text(rng, 50), None),
        (30, random_text(rng, 20_000), None),
    ]
    unknown_lang_rows = [
        (40, None, "aa"),
        (41, "", "aa"),
        (42, "123 !!!", "bb"),
        (43, "世界" * 40, None),
    ]
    duplicate_rows = [
        clean_rows[0],
        (50, *clean_rows[1][1:]),
        (51, apply_random_edits(clean_rows[2][1], rng, 1), "cc"),
    ]
    passage, prefix, suffix = (random_text(rng, 51) for _ in range(3))
    overlapping_rows = [
        (60, f"{prefix}.{passage}", "aa"),
        (61, f"{passage}!{suffix}", "aa"),
    ]
    expected_by_stage = [
        clean_rows + duplicate_rows + overlapping_rows,
        clean_rows + overlapping_rows,
        [*clean_rows, (60, f"{prefix}.", "aa"), (61, f"!{suffix}", "aa")],
    ]

    docs_df = input_df = with_conflicting_columns(
        make_documents_df(
            clean_rows + unknown_lang_rows + duplicate_rows + overlapping_rows
        )
    )
    for (_, stage), expected_rows in zip(
        corpus_pipeline.PIPELINE_STAGES, expected_by_stage
    ):
        docs_df = save(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(docs_df.select("doc_id", "text", "lang"), expected_rows)
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
    packed_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, "")
    assert collect_sorted(packed_df.filter("piece = 0"), "doc_id") == collect_sorted(
        docs_df, "doc_id"
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_documents_df([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
