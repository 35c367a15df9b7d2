"""Tests that license notices are detected at any offset and LSH banding misses no verified match."""

from random import Random

import pyarrow as pa
import pytest

from orderlake.llm import queries
from orderlake.llm.license_templates import TEMPLATES
from orderlake.llm.licenses import TemplateIndex, scan_licenses
from orderlake.llm.shingles import PUNCTUATION_FOLD_TABLE, compute_shingles, split_words
from tests.compare import collect_sorted, run_sql
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

INDEX = TemplateIndex(TEMPLATES, containment=0.85, miss_rate=1e-4)


def detect_licenses(text: str) -> list[str]:
    return [match[0] for match in INDEX.scan(pa.array([text]))[0]]


def test_lsh_bands_meet_target_miss_rate():
    n_bands, rows_per_band, _ = INDEX.bands.shape
    assert (1 - INDEX.similarity**rows_per_band) ** n_bands <= 1e-4


def test_detects_every_template_at_every_alignment():
    rng = Random(4)
    notices = [(name, text) for name, texts in TEMPLATES.items() for text in texts] * 17
    texts = [
        f"{random_text(rng, i % 17)} {text}. {random_text(rng, i % 3)}"
        for i, (_, text) in enumerate(notices)
    ]
    for (name, _), matches in zip(notices, INDEX.scan(pa.array(texts))):
        assert [match[:2] for match in matches] == [(name, 1.0)]


def test_candidate_retrieval_has_full_recall_and_prunes_most_pairs():
    rng = Random(5)
    notices = [
        " ".join(text.split()) for texts in TEMPLATES.values() for text in texts
    ] * 4
    texts = [
        f"{random_text(rng, 40)} {apply_random_edits(text, rng, n % 3)}"
        for n, text in enumerate(notices)
    ]
    shingles, offsets = compute_shingles(
        split_words(pa.array(texts), PUNCTUATION_FOLD_TABLE), 2
    )
    pairs = [
        (text, template)
        for text in range(len(texts))
        for template in range(len(INDEX.sets))
    ]
    verified = {
        (t, n)
        for t, n in pairs
        if INDEX.verify(shingles[offsets[t] : offsets[t + 1]], n)
    }
    candidates = set(map(tuple, INDEX.candidates(shingles, offsets).tolist()))
    assert verified and verified <= candidates and len(candidates) < len(pairs) / 5


def test_match_reports_byte_offsets_regardless_of_case_and_punctuation():
    text = "café\n/* ALL  rights\n * reserved. */"
    ((_, _, start, end),) = INDEX.scan(pa.array(["earlier text", text]))[1]
    assert text.encode()[start:end] == b"ALL  rights\n * reserved"


def test_distinguishes_similar_licenses_and_ignores_scattered_words():
    assert detect_licenses(
        "under the GNU Lesser General Public License, version 3"
    ) == ["LGPL"]
    assert detect_licenses("CC BY-NC-SA 4.0 or CC BY 4.0") == [
        "CC-BY-NC-SA-4.0",
        "CC-BY-4.0",
    ]
    assert detect_licenses("all rights are yours, with no rights reserved") == []


def test_rejects_single_word_template():
    with pytest.raises(ValueError, match="or more words"):
        TemplateIndex({"Short": ["word"]}, 0.85, 1e-4)


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        *edge_case_rows(),
        (99, random_text(Random(1), 200_000) + " All rights reserved"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(rows))
    results = collect_sorted(scan_licenses(docs_df), "doc_id", "licenses")
    assert results.pop() == (99, ("All-Rights-Reserved",))
    assert [licenses for _, licenses in results] == [()] * len(edge_case_rows())
    assert scan_licenses(make_documents_df([])).collect() == []


def test_detects_all_notices_in_sample(spark, dataset):
    pattern = "(?i)all rights reserved|the MIT License"
    reference_sql = (
        f"SELECT doc_id FROM documents WHERE regexp_matches(text, '{pattern}')"
    )
    licenses_df = queries.document_licenses(spark, dataset("sf0.01"))
    licenses_df = licenses_df.filter(
        "arrays_overlap(licenses, array('MIT', 'All-Rights-Reserved'))"
    )
    assert (
        collect_sorted(licenses_df, "doc_id")
        == collect_sorted(run_sql(reference_sql, dataset("sf0.01"))[1])
        != []
    )
