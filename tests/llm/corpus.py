"""Synthetic test corpus builders and reference implementations of the operators."""

import re
from collections.abc import Iterable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.shop import table

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {
    "aa": "ka ko mi na ru to shi ya me".split(),
    "bb": "sch ung ein der ä keit ver lich".split(),
    "cc": "eau oi que é ment elle aux tre".split(),
}
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    row rank node weight bucket block label group count shard anchor start end origin others kept
    text_key text_hash id_hash class_id n_shingles spans score lang_pred matches licenses ids piece
    serial pos col offset code host path rule verdict word name first
""".split()


def random_text(rng: Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    syllable_counts = (rng.randint(2, 5) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices(syllables, k=count)) for count in syllable_counts
    )


def apply_random_edits(text: str, rng: Random, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    rng = Random(1)
    base_text = random_text(rng, 120)
    return [
        *(
            None,
            "",
            " \n\t",
            "12 34 !?",
            "one",
            "ONE",
            "two words",
            base_text,
            base_text.upper(),
        ),
        "naïve 😀 世界\u00a0\u2003 x ▁ \x00 it's  <|endoftext|>\r\n  end  ",
        "x" * 3000,
        random_text(rng, 20_000),
    ]


def edge_case_rows() -> list[tuple]:
    """Return edge-case rows, including null ids, a reused id with different text and a duplicate row."""
    rows = list(enumerate(edge_case_texts()))
    other_text = random_text(Random(2), 90)
    return [
        *rows,
        (None, other_text),
        (None, None),
        (4, random_text(Random(3), 80)),
        (-5, other_text),
        rows[7],
    ]


def make_documents_df(rows: Iterable[tuple]) -> DataFrame:
    return table(DOCUMENTS, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def similarity_components(
    shingle_sets: Sequence[set], threshold_pct: int
) -> list[set[int]]:
    """Return each set's connected component, as indices, in the Jaccard similarity graph."""
    components = [{index} for index in range(len(shingle_sets))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and j not in components[i]
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return components


def brute_force_clusters(
    rows: Sequence[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    """Return (id, shingle count, minimum id in the cluster) for each (id, text) row."""
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    member_ids = (
        [rows[i][0] for i in component]
        for component in similarity_components(shingle_sets, threshold_pct)
    )
    cluster_ids = (
        min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for ids in member_ids
    )
    return [
        (row[0], len(shingles), cluster_id)
        for row, shingles, cluster_id in zip(rows, shingle_sets, cluster_ids)
    ]
