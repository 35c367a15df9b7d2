"""Tests for host segmentation and rule precedence over the classifier. All URLs are synthetic."""

import math
from itertools import combinations, pairwise
from random import Random

import pytest

from orderlake.llm import queries, urls
from tests.compare import collect_sorted
from tests.llm.corpus import with_conflicting_columns
from tests.shop import table


@pytest.fixture(scope="module")
def lexicon(spark) -> dict[str, float]:
    words = "lucky spins bonus garden recipes history physics winter paper river"
    return urls.learn_lexicon(table("text string", [(words,), (None,), ("",)]))


@pytest.fixture(scope="module")
def untrained(lexicon) -> urls.UrlModel:
    return urls.train_url_model(
        urls.label_by_terms(table("url string", []), lexicon), lexicon
    )


def collect_url_verdicts(model, page_urls, *columns: str, rules=()) -> list[tuple]:
    pages_df = with_conflicting_columns(
        table("page_id bigint, url string", enumerate(page_urls))
    )
    return [
        row[1:]
        for row in collect_sorted(
            urls.classify_urls(pages_df, model, rules), "page_id", *columns
        )
    ]


def test_segment_returns_minimum_cost_split():
    rng = Random(1)
    costs = {
        "".join(rng.choices("abc", k=n % 4 + 1)): rng.uniform(2, 14) for n in range(14)
    }

    def compute_cost(words: list[str]) -> float:
        return sum(costs.get(word, math.log(1e6 * 10 ** len(word))) for word in words)

    for _ in range(60):
        name = "".join(rng.choices("abcx", k=8))
        split_points = (
            offsets
            for count in range(8)
            for offsets in combinations(range(1, 8), count)
        )
        splits = (
            [name[a:b] for a, b in pairwise([0, *offsets, 8])]
            for offsets in split_points
        )
        words = urls.segment(name, costs)
        assert "".join(words) == name and compute_cost(words) == pytest.approx(
            min(map(compute_cost, splits))
        )


def test_segment_splits_known_words_and_preserves_unknown_words(lexicon):
    assert urls.segment("bestonlinecasino", lexicon) == ["best", "online", "casino"]
    assert urls.segment("zorgpoker", lexicon) == ["zorg", "poker"]
    assert all(urls.segment(name, lexicon) == [name] for name in ("alphabet", "roads"))


def test_longest_matching_rule_takes_precedence(untrained):
    cases = {
        "http://WWW.Example.COM/en/1?x#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://casino.example.com/EN/": (
            "casino.example.com",
            "/EN/",
            "com/",
            "allow",
        ),
        "x://net/fr/?u=http://a.com/": ("net", "/fr/", "net/fr/", "block"),
        "http://É.com?/en/": ("É.com", "", None, "allow"),
        "http://freepokerbets.example/en/": (
            "freepokerbets.example",
            "/en/",
            None,
            "block",
        ),
        "http://" + "a" * 20_000: ("a" * 20_000, "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    columns = "host", "path", "rule", "verdict"
    actual = collect_url_verdicts(
        untrained, [*cases] * 2, *columns, rules=queries.URL_RULES
    )
    assert actual == [*cases.values()] * 2
    assert collect_url_verdicts(untrained, []) == []


def test_trained_model_classifies_unseen_urls(lexicon):
    rng = Random(2)
    words_by_label = {
        True: "lucky spins bonus free".split(),
        False: "garden recipes history free".split(),
    }
    labeled_urls = {
        f"http://{''.join(rng.choices(words, k=3))}.example/{words[n % 3]}": blocked
        for n in range(90)
        for blocked, words in words_by_label.items()
    }
    examples = [*labeled_urls.items(), (None, True), ("http://x.example", None)]
    model = urls.train_url_model(
        table("url string, blocked boolean", examples[40:]), lexicon
    )
    holdout_urls, labels = zip(*examples[:40])
    verdicts = collect_url_verdicts(model, holdout_urls, "verdict")
    assert [verdict == "block" for (verdict,) in verdicts] == list(labels)


def test_sample_block_scores_match_host_keywords(spark, dataset):
    scored_df = queries.url_classifications(spark, dataset("sf0.1"))
    outcomes_df = scored_df.selectExpr(
        "host RLIKE 'casino|bets|pills|ads-|xxx|porn'", "block_score > 0.5"
    )
    assert collect_sorted(outcomes_df.distinct()) == [(False, False), (True, True)]
