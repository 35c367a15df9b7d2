"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text. The
phrase count times the logarithm of the reference length estimates the bits needed to encode the
text in that language. A suffix automaton of the reference finds the phrases in one step per byte.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    desc,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from orderlake.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_row_indices,
    slice_by_bytes,
    concat_ranges,
    pad_texts,
)
from orderlake.llm.sampling import sample_prefilter
from orderlake.llm.shingles import build_fold_table
from orderlake.operators.topk import top_k

UNDETERMINED = "und"

_LETTERS_ONLY_TABLE = build_fold_table(
    string.whitespace + string.punctuation + string.digits
)
# Texts are split into blocks for vectorised parsing. Each split adds at most one phrase per language.
_BLOCK_BYTES = 2048
_SLICE_BYTES = 8 << 20
# The automata are broadcast, so training rejects models that exceed these limits.
_MAX_LANGUAGES = 512
_MAX_MODEL_BYTES = 1 << 30


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, in descending order of language frequency."""

    languages: list[str]
    # Maps bytes to symbols; bytes absent from all reference texts map to 0.
    alphabet: bytes
    # Transition table, indexed by language, state and symbol.
    moves: np.ndarray
    # Cost in bits of encoding one phrase in each language.
    phrase_bits: np.ndarray


def train_language_model(
    labelled_df: DataFrame, sample_rows: int = 256, excerpt_chars: int = 128
) -> LanguageModel:
    """Train a language identification model on a DataFrame with ``text`` and ``lang`` columns.

    Each language's reference text is a bounded sample: an excerpt of ``excerpt_chars`` characters
    from each of ``sample_rows`` distinct texts. Both are selected by text hash, so row order and
    duplicates do not affect the model. Rows with a null language or no letters are skipped.
    """
    labelled_df = labelled_df.filter(col("lang").isNotNull() & _has_letter(col("text")))
    text_hash = xxhash64("text")
    counts_df = labelled_df.groupBy("lang").agg(
        approx_count_distinct(text_hash).alias("texts")
    )
    language_counts = dict(
        counts_df.orderBy(desc("texts"), "lang").take(_MAX_LANGUAGES + 1)
    )
    if len(language_counts) > _MAX_LANGUAGES:
        raise ValueError(f"A model holds {_MAX_LANGUAGES} languages at most")
    if not language_counts:
        return build_language_model({})

    count_map = map_from_arrays(
        lit(list(language_counts)), lit(list(language_counts.values()))
    )
    labelled_df = labelled_df.filter(
        sample_prefilter(text_hash, sample_rows, count_map[col("lang")])
    )
    start = pmod(text_hash, greatest(F.length("text") - excerpt_chars, lit(0)) + 1) + 1
    excerpt = substring("text", start.cast("int"), excerpt_chars)
    excerpts = labelled_df.select(
        "lang", text_hash.alias("lot"), excerpt.alias("excerpt")
    ).distinct()
    samples = {language: [] for language in language_counts}
    for row in sorted(
        top_k(excerpts, ["lang"], ["lot"], sample_rows, "rank").collect()
    ):
        samples[row.lang].append(row.excerpt)
    return build_language_model(
        {language: " ".join(texts) for language, texts in samples.items()}
    )


def build_language_model(references: dict[str, str]) -> LanguageModel:
    """Build a suffix automaton from each language's reference text."""
    content, offsets = _normalise_texts(pa.array(references.values(), pa.string()))
    unique_bytes = np.unique(content)
    alphabet = np.zeros(256, np.uint8)
    num_symbols = len(unique_bytes) + 1
    alphabet[unique_bytes] = np.arange(1, num_symbols)

    num_states = num_symbols + 2 * int(np.diff(offsets).max(initial=0))
    shape = (len(references), num_states, num_symbols)
    dtype = np.min_scalar_type(num_states)
    if np.prod(shape) * dtype.itemsize > _MAX_MODEL_BYTES:
        raise ValueError(
            "The automata are too large to broadcast; take a smaller sample"
        )
    transitions = np.zeros(shape, dtype)
    for table, start, stop in zip(transitions, offsets, offsets[1:]):
        parser = _add_restart_transitions(
            _build_suffix_automaton(alphabet[content[start:stop]].tolist(), num_symbols)
        )
        table[: len(parser)] = parser
    # Floor the phrase cost at one literal byte; otherwise a very short reference would always win.
    phrase_bits = np.log2(np.maximum(np.diff(offsets), len(alphabet)))
    return LanguageModel(list(references), alphabet.tobytes(), transitions, phrase_bits)


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``match_length`` for the full text.

    The score, from 0 to 1, is the confidence relative to the other languages; ties go to the more
    frequent language. The match length is the mean phrase length in bytes, which is near 1 for a
    script not seen in training. Null texts and texts without letters return ``und`` with zeros, as
    do all texts if the model has no languages.
    """
    schema = "struct<lang_pred string, score double, match_length double>"
    unknown = struct(lit(UNDETERMINED), lit(0.0), lit(0.0)).cast(schema)
    if not model.languages:
        return unknown
    languages = model.languages
    alphabet = model.alphabet
    phrase_bits = model.phrase_bits
    broadcast_transitions = spark.sparkContext.broadcast(model.moves)

    def predict_batch(texts: pa.Array) -> pa.Array:
        content, offsets = _normalise_texts(texts)
        symbols = np.frombuffer(content.tobytes().translate(alphabet), np.uint8)
        phrase_counts = count_phrases(broadcast_transitions.value, symbols, offsets)
        bits = phrase_counts * phrase_bits
        best = bits.argmin(axis=1)
        excess_cost = (bits - bits.min(axis=1, keepdims=True)) / phrase_bits.mean()
        score = 1 / np.exp(-excess_cost).sum(axis=1)
        match_length = np.diff(offsets) / phrase_counts[np.arange(len(best)), best]
        columns = [pa.array(languages).take(best), score, match_length]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "match_length"]
        )

    @arrow_udf(schema)
    def cross_parse_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [predict_batch(texts[rows]) for rows in slice_by_bytes(texts, _SLICE_BYTES)]
        )

    return when(_has_letter(text), cross_parse_udf(text)).otherwise(unknown)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the `predict_language` fields as columns, replacing any with the same names."""
    prediction = predict_language(docs.sparkSession, model, col("text"))
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "match_length")}
    )


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    min_match_length: float = 1.3,
) -> DataFrame:
    """Return the rows whose ``text`` is in one of the model's languages, unchanged.

    Null texts and texts without letters are dropped. A model with no languages keeps all other
    rows, so an unlabelled corpus is not filtered out entirely.
    """
    if not model.languages:
        return docs.filter(_has_letter(col("text")))

    def is_known_language(prediction: Column) -> Column:
        is_confident = (prediction["score"] >= min_score) & (
            prediction["match_length"] >= min_match_length
        )
        return (prediction["lang_pred"] != UNDETERMINED) & is_confident

    return docs.filter(
        is_known_language(predict_language(docs.sparkSession, model, col("text")))
    )


def count_phrases(
    transitions: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the phrases in each text for each language."""
    num_languages, num_states, num_symbols = transitions.shape
    num_blocks = -(-np.diff(offsets) // _BLOCK_BYTES)
    text_indices = offsets_to_row_indices(lengths_to_offsets(num_blocks))
    starts = offsets[text_indices] + _BLOCK_BYTES * concat_ranges(
        np.zeros_like(num_blocks), num_blocks
    )
    lengths = np.minimum(offsets[text_indices + 1] - starts, _BLOCK_BYTES)
    longest_first = np.argsort(-lengths)
    starts = starts[longest_first]
    text_indices = text_indices[longest_first]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]

    language_offsets = np.arange(num_languages)[:, None] * num_states
    states = np.zeros((num_languages, len(starts)), transitions.dtype)
    counts = np.zeros(states.shape, np.uint16)
    for step, num_active in enumerate(active_counts.tolist()):
        flat_indices = states[:, :num_active] + language_offsets
        flat_indices *= num_symbols
        flat_indices += symbols[step:].take(starts[:num_active])
        states = transitions.take(flat_indices)
        counts[:, :num_active] += states < num_symbols
    phrase_counts = np.zeros((len(offsets) - 1, num_languages), np.int64)
    np.add.at(phrase_counts, text_indices, counts.T)
    return phrase_counts


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts, remove ASCII digits and punctuation, and surround words with single spaces."""
    content, offsets = flatten_bytes(pc.utf8_lower(pad_texts(texts, " ", " ")))
    content = np.frombuffer(content.tobytes().translate(_LETTERS_ONLY_TABLE), np.uint8)
    keep_mask = content != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    return content[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def _build_suffix_automaton(reference: list[int], num_symbols: int) -> np.ndarray:
    """Build the suffix automaton's transition table. 0 means the initial state or no transition."""
    transitions = [[0] * num_symbols]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(row: list[int], suffix_link: int, length: int) -> int:
        transitions.append(row)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in reference:
        state = last
        last = add_state([0] * num_symbols, 0, lengths[last] + 1)
        while state >= 0 and not transitions[state][symbol]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                transitions[target].copy(), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return np.array(transitions, np.int32)


def _add_restart_transitions(automaton: np.ndarray) -> np.ndarray:
    """Make missing transitions start a new phrase. State ``s`` marks a restart on symbol ``s``."""
    num_symbols = automaton.shape[1]
    restart_rows = automaton[automaton[0]] * (automaton[0] > 0)[:, None]
    transitions = np.concatenate([restart_rows, automaton])
    return np.where(
        transitions > 0,
        transitions + num_symbols,
        np.arange(num_symbols, dtype=np.int32),
    )
