"""Tests for n-best segmentation against exhaustive search, and for encode/decode round trips."""

from collections import defaultdict
from functools import cache
from heapq import nlargest
from random import Random

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from orderlake.llm import queries
from orderlake.llm.segmentation import PieceModel, decode, encode_nbest
from orderlake.llm.vocabulary import resolve_tokenizer_file
from tests.compare import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.shop import table

MODEL_FILE = resolve_tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(MODEL_FILE)


def best_scores(model: PieceModel, text: str, n: int) -> list[float]:
    """Return the top ``n`` path scores in the segmentation lattice of the full text."""

    @cache
    def score_suffix(suffix: str) -> list[float]:
        if not suffix:
            return [0.0]
        prefix_ids = {
            end: model.pieces.get(suffix[:end].encode())
            for end in range(1, len(suffix) + 1)
        }
        edges = {
            end: [piece_id]
            for end, piece_id in prefix_ids.items()
            if piece_id is not None
        }
        edges.setdefault(1, [model.byte_ids[byte] for byte in suffix[0].encode()])
        scores = {end: model.scores[ids].sum() for end, ids in edges.items()}
        return nlargest(
            n,
            (
                scores[end] + tail_score
                for end in scores
                for tail_score in score_suffix(suffix[end:])
            ),
        )

    return score_suffix(text and f" {text}")


@pytest.mark.parametrize("n", [1, 3, 12])
def test_nbest_paths_are_optimal_and_distinct(spark, model, n):
    rng = Random(n)
    texts = [
        "",
        "7",
        "a",
        "aaaaaaaaaaaa",
        "the the the the",
        "Hello,   wörld\n🦩 世界!",
    ]
    texts += [
        random_text(rng, n_words, lang)
        for n_words in (1, 2, 9)
        for lang in ("aa", "bb", "cc")
    ]
    paths = defaultdict(list)
    for doc_id, rank, score, ids in collect_sorted(
        encode_nbest(make_documents_df(enumerate(texts)), model, n)
    ):
        assert rank == len(paths[doc_id]) + 1 and ids not in paths[doc_id]
        assert score == pytest.approx(model.scores[list(ids)].sum(), abs=1e-3)
        paths[doc_id].append(ids)
    for doc_id, text in enumerate(texts):
        scores = [model.scores[list(ids)].sum() for ids in paths[doc_id]]
        assert scores == pytest.approx(best_scores(model, text, n), abs=1e-4)


def test_all_paths_round_trip_for_edge_case_texts(spark, model):
    docs_df = with_conflicting_columns(make_documents_df(edge_case_rows()))
    paths_df = encode_nbest(docs_df, model, 4, keep=["text", "rank", "kept"])
    decoded_rows = collect_sorted(
        paths_df.select("rank", "text", decode(col("ids"), model))
    )
    assert sum(rank == 1 for rank, _, _ in decoded_rows) == len(edge_case_rows())
    assert all(decoded == (text or "") for _, text, decoded in decoded_rows)
    assert encode_nbest(make_documents_df([]), model, 4).collect() == []
    assert collect_sorted(
        encode_nbest(make_documents_df([(None, None)]), model, 4)
    ) == [(None, 1, 0.0, ())]


def test_token_ids_are_compatible_with_sentencepiece(spark, model):
    processor = SentencePieceProcessor(model_file=str(MODEL_FILE))
    text = "Naïve  text,\n🦩 and all."
    assert (
        processor.decode(
            encode_nbest(make_documents_df([(1, text)]), model).first().ids
        )
        == text
    )
    token_id_lists = [
        [1, *processor.encode(text), 2, None, -1, 10**6],
        None,
        [],
        [model.byte_ids[0xC3]],
    ]
    decoded_df = table("ids array<int>", zip(token_id_lists)).select(
        decode(col("ids"), model)
    )
    assert [row[0] for row in decoded_df.collect()] == [text, None, "", "\ufffd"]


def test_sample_documents_round_trip(spark, dataset):
    paths_df = queries.document_segmentations(spark, dataset("sf0.001")).filter(
        "rank = 1"
    )
    assert collect_sorted(paths_df.groupBy("round_trip").count()) == [(True, 200)]
