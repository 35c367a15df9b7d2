"""Tests that chunks match the tokenizer's ids and evolutionary packing beats best-fit decreasing."""

from collections import defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from orderlake.llm import queries
from orderlake.llm.packing import (
    EvolutionConfig,
    Island,
    assemble_sequences,
    pack_sequences,
)
from orderlake.llm.tokens import tokenize_documents
from orderlake.llm.vocabulary import resolve_tokenizer_file
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.corpus import make_documents_df, edge_case_rows, with_conflicting_columns
from tests.shop import table

VOCABULARY = resolve_tokenizer_file("byte_bpe_50k.json")


def reference_chunks(rows, capacity: int):
    tokenizer = Tokenizer.from_file(str(VOCABULARY))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def assert_gapless(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def perfect_fit_lengths(n_bins: int) -> np.ndarray:
    """Return lengths that exactly fill ``n_bins`` bins of size 1000, a packing that best fit misses."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return -np.sort(-np.concatenate([first, second, 1000 - first - second]))


def test_edge_case_chunks_match_full_text_tokenization(spark):
    rng = Random(1)
    fragments = [*"  \n\ta'sé.7\u00a0\u2003\u3000\x85\x1c世😀", "'ll", "<|endoftext|>"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(fuzz_texts),
        (0, " a" * 15),
        (0, " a" * 16),
        (0, " a" * 31),
    ]
    chunks_df = tokenize_documents(
        with_conflicting_columns(make_documents_df(rows)), VOCABULARY, 16, end_id=0
    )
    assert_same_rows(chunks_df, reference_chunks(rows, 16))


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_documents(
            make_documents_df([]),
            resolve_tokenizer_file("word_bpe_49k.json"),
            16,
            end_id=0,
        )


def test_crossover_produces_valid_packings():
    island = Island(perfect_fit_lengths(40), 1000, [0])
    packing = island.founder(0)
    donor = island.founder(0.3)
    for _ in range(50):
        packing = island.crossover(packing, donor)
        loads = island.loads(packing)
        assert loads.sum() == 40_000 and 0 < loads.min() and loads.max() <= 1000


def test_evolution_beats_best_fit_decreasing(spark):
    lengths = perfect_fit_lengths(100)
    chunks_df = with_conflicting_columns(table("length bigint", zip(lengths.tolist())))
    packed_df = pack_sequences(chunks_df, 1000, EvolutionConfig(shard_pieces=200))
    assert_same_rows(packed_df.drop("sequence_id", "offset"), chunks_df.drop("offset"))
    assert (
        assert_gapless(packed_df, 1000)
        <= Island(lengths, 1000, [0]).founder(0).max() - 5
    )


def test_sequences_concatenate_chunks_in_order(spark):
    chunks = [(1, 2, b"aaaaAAAA"), (2, 1, b"bbbb"), (3, 3, b"ccccCCCCcccc")]
    packed_df = pack_sequences(
        table("doc_id bigint, length bigint, ids binary", chunks),
        3,
        EvolutionConfig(epochs=1),
    )
    assert collect_sorted(
        assemble_sequences(packed_df), "ids", "doc_ids", "offsets"
    ) == [
        (b"aaaaAAAAbbbb", (1, 2), (0, 2)),
        (b"ccccCCCCcccc", (3,), (0,)),
    ]


def test_chunk_payload_is_shuffled_once(as_if_large, configure):
    def count_payload_shuffles(node) -> int:
        is_payload_shuffle = (
            node.nodeName() == "Exchange"
            and "ids:binary" in node.schema().catalogString()
        )
        return is_payload_shuffle + sum(
            count_payload_shuffles(node.children().apply(n))
            for n in range(node.children().size())
        )

    configure("spark.sql.adaptive.enabled", False)
    chunks_df = table(
        "length bigint, ids binary", [(n % 7 + 1, b"ids") for n in range(60)]
    )
    packed_df = pack_sequences(
        chunks_df, 10, EvolutionConfig(shard_pieces=20, epochs=1)
    )
    assert count_payload_shuffles(packed_df._jdf.queryExecution().executedPlan()) == 1
    assert assert_gapless(packed_df, 10) < 30


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(PySparkException, match="between 1 and 10"):
        pack_sequences(table("length bigint", [(length,)]), 10)


def test_handles_empty_input_and_null_text(spark):
    assert queries.tokenize_and_pack(make_documents_df([])).collect() == []
    assert collect_sorted(
        queries.tokenize_and_pack(make_documents_df([(1, None)])), "length", "offset"
    ) == [(1, 0)]


def test_sample_packing_is_near_optimal(spark, dataset):
    sample = pq.read_table(f"{dataset('sf0.01')}/documents.parquet").to_pydict()
    chunks = reference_chunks(zip(sample["doc_id"], sample["text"]), 2048)
    expected = [(*metadata, crc32(ids)) for *metadata, ids in chunks]
    packed_df = queries.packed_documents(spark, dataset("sf0.01"))
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        assert_gapless(packed_df, 2048)
        <= 1.01 * sum(chunk[3] for chunk in expected) / 2048
    )
