"""Allow or block URLs using explicit rules and a word-based classifier.

Host names concatenate words, as in ``bestonlinecasino.com``. A unigram Viterbi search segments
them, and multinomial naive Bayes scores the words in the host and path.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

from orderlake.sources.scratch import saved

ALLOW, BLOCK = "allow", "block"

# Seed terms that indicate a gambling, adult, pharma spam, advertising or piracy host.
BLOCKED_TERMS = """
    casino casinos poker bet bets betting gambling slots jackpot roulette blackjack lottery
    porn porno xxx escort escorts nude nudes hentai
    pills viagra cialis steroids payday
    ads adserver popunder clickbait
    warez keygen torrents phishing malware
""".split()

# Seed terms that are common in benign host names.
BENIGN_TERMS = """
    www web site blog news mail shop store online free best top cheap my the home page example
    wiki docs forum help support cloud data code open source software tech science health school
    university library book books music video photo art sport game games travel food daily world
    city club market bank play live buy get
""".split()

# Words below this relative frequency are treated as unknown, capping the vocabulary at a million.
MIN_WORD_SHARE = 1e-6
_MAX_WORD_LENGTH = 24
_UNKNOWN_WORD_COST = -math.log(MIN_WORD_SHARE)
_UNKNOWN_LETTER_COST = math.log(10)
# At this frequency, a seed term is split from an unknown span only if it has over four letters.
_LISTED_TERM_SHARE = 5e-5
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching a host, including subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """A segmentation lexicon plus the prior and per-word log odds that a URL is blocked."""

    word_costs: Mapping[str, float]
    prior: float
    weights: Mapping[str, float]


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    The result is empty if the URL is null or has no ``://``.
    """
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """Return the cost (negative log frequency) of the words in ``text`` and of the seed terms."""
    words = regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)
    counts, total = _collect_frequent_words(
        texts.select(explode(words).alias("word")).groupBy("word")
    )
    frequencies = {row.word: row.n / total for row in counts}
    for term in BLOCKED_TERMS + BENIGN_TERMS:
        frequencies[term] = max(frequencies.get(term, 0), _LISTED_TERM_SHARE)
    return {word: -math.log(frequency) for word, frequency in frequencies.items()}


def segment(text: str, word_costs: Mapping[str, float]) -> list[str]:
    """Find the minimum-cost segmentation into known words and unknown spans, in linear time."""
    costs, backpointers = [0.0], [0]
    best_unknown = (math.inf, 0)
    for end in range(1, len(text) + 1):
        cost, start = min(best_unknown, (costs[-1] + _UNKNOWN_WORD_COST, end - 1))
        best = best_unknown = (cost + _UNKNOWN_LETTER_COST, start)
        for start in range(max(end - _MAX_WORD_LENGTH, 0), end):
            if (cost := word_costs.get(text[start:end])) is not None:
                best = min(best, (costs[start] + cost, start))
        costs.append(best[0])
        backpointers.append(best[1])
    words, end = [], len(text)
    while end:
        words.append(text[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def segment_words(text: Column, word_costs: Mapping[str, float]) -> Column:
    """Segment a host or path column into an array of words."""

    @arrow_udf("array<string>")
    def segment_names(names: pa.Array) -> pa.Array:
        return pa.array(_segment_names(names, word_costs), pa.list_(pa.string()))

    return segment_names(text)


def label_by_terms(urls: DataFrame, word_costs: Mapping[str, float]) -> DataFrame:
    """Weakly label URLs as ``blocked`` if the segmented host contains one of `BLOCKED_TERMS`."""
    words = segment_words(extract_host(col("url")), word_costs)
    return urls.select(
        "url", arrays_overlap(words, lit(BLOCKED_TERMS)).alias("blocked")
    )


def train_url_model(
    labelled_urls: DataFrame, word_costs: Mapping[str, float]
) -> UrlModel:
    """Train a naive Bayes model on rows with a non-null ``url`` and boolean ``blocked`` label.

    URLs that differ only in digits or query string are deduplicated so large sites do not
    dominate. Each seed term counts as one extra example, so an empty input is valid.
    """
    normalized_url = regexp_replace(_host_and_path(col("url")), "[0-9]+", "0").alias(
        "name"
    )
    labelled_urls = labelled_urls.dropna(subset=["url", "blocked"])
    with saved(labelled_urls.select(normalized_url, "blocked").distinct()) as examples:
        class_counts = dict(examples.groupBy("blocked").count().collect())
        words = examples.select(
            "blocked", explode(segment_words(col("name"), word_costs)).alias("word")
        )
        frequent_words, _ = _collect_frequent_words(words.groupBy("word", "blocked"))

    counts = {
        True: dict.fromkeys(BLOCKED_TERMS, 1),
        False: dict.fromkeys(BENIGN_TERMS, 1),
    }
    prior = math.log(class_counts.get(True, 0) + len(BLOCKED_TERMS))
    prior -= math.log(class_counts.get(False, 0) + len(BENIGN_TERMS))
    for word, blocked, n in frequent_words:
        counts[blocked][word] = counts[blocked].get(word, 0) + n
    totals = {
        blocked: sum(word_counts.values()) for blocked, word_counts in counts.items()
    }

    def compute_weight(word: str) -> float:
        allowed_likelihood = counts[False].get(word, 0) / totals[False] + MIN_WORD_SHARE
        # Blocked sites also use ordinary words, so smooth their sparse counts with allowed ones.
        blocked_likelihood = (
            counts[True].get(word, 0) / totals[True] + allowed_likelihood
        ) / 2
        return math.log(blocked_likelihood / allowed_likelihood)

    weights = {word: compute_weight(word) for word in counts[True] | counts[False]}
    return UrlModel(word_costs, prior, weights)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Iterable[Rule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to rows with a ``url``.

    The longest matching rule applies, with block rules taking precedence on ties. If none matches,
    ``rule`` is null and URLs scoring above 0.5 are blocked. URLs without words, including nulls,
    score 0. Rows are classified independently, without a shuffle. Existing columns with the same
    names are overwritten.
    """
    rules_by_host = defaultdict(list)
    for rule in rules:
        rules_by_host[rule.host].append(rule)
    max_host_labels = max((host.count(".") + 1 for host in rules_by_host), default=0)

    @arrow_udf("rule string, verdict string")
    def match_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = [
            _longest_matching_rule(
                host.split(".")[-max_host_labels:], path, rules_by_host
            )
            for host, path in zip(hosts.to_pylist(), paths.to_pylist())
        ]
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    @arrow_udf("double")
    def score_urls(names: pa.Array) -> pa.Array:
        return pa.array(
            [
                _block_probability(words, model)
                for words in _segment_names(names, model.word_costs)
            ]
        )

    host = extract_host(col("url"))
    path = extract_path(col("url"))
    rule_match = match_rule(host, path)
    score = score_urls(_host_and_path(col("url")))
    verdict = coalesce(rule_match["verdict"], when(score > 0.5, BLOCK).otherwise(ALLOW))
    new_columns = {
        "host": host,
        "path": path,
        "rule": rule_match["rule"],
        "verdict": verdict,
    }
    return pages.withColumns({**new_columns, "block_score": score})


def _host_and_path(url: Column) -> Column:
    return concat(extract_host(url), extract_path(url))


def _collect_frequent_words(grouped) -> tuple[list, int]:
    """Return the groups reaching `MIN_WORD_SHARE`, with counts ``n``, and the total row count."""
    with saved(grouped.agg(count("*").alias("n"))) as counts:
        total = counts.agg(F.sum("n")).first()[0] or 0
        return counts.filter(col("n") >= total * MIN_WORD_SHARE).collect(), total


def _segment_names(names: pa.Array, word_costs: Mapping[str, float]) -> list[list[str]]:
    segment_cached = cache(lambda text: segment(text, word_costs))
    return [
        [
            word
            for text in _LETTERS_PATTERN.findall(name.lower())
            for word in segment_cached(text)
        ]
        for name in names.fill_null("").to_pylist()
    ]


def _block_probability(words: Sequence[str], model: UrlModel) -> float:
    log_odds = model.prior + sum(model.weights.get(word, 0) for word in words)
    return (1 + math.tanh(log_odds / 2)) / 2 if words else 0.0


def _longest_matching_rule(
    host_labels: Sequence[str], path: str, rules_by_host: Mapping[str, list[Rule]]
) -> tuple[str | None, str | None]:
    matches = (
        (rule.host + rule.path, rule.verdict)
        for start in range(len(host_labels))
        for rule in rules_by_host.get(".".join(host_labels[start:]), ())
        if path.startswith(rule.path)
    )
    return max(
        matches,
        key=lambda match: (len(match[0]), match[1] == BLOCK),
        default=(None, None),
    )
