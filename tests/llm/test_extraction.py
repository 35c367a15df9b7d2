"""Tests for HTML parsing, the tree model and main-text extraction. All pages are synthetic."""

import re
from html import unescape
from itertools import product
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderlake.llm import extraction, queries, tree_model
from orderlake.llm.html_tree import parse_page
from orderlake.llm.page_features import build_forest
from orderlake.llm.page_layouts import generate_labelled_page
from tests.compare import collect_sorted
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.shop import table

ONE, TWO, THREE, OTHER = (random_text(Random(seed), 45) for seed in range(4))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>Yes.</p><p>{THREE}</p>"
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a><li><a href=/c>Contact</a></ul>"
LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header>
        <main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{OTHER * 9}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer>Imprint</footer>""",
    "class names": f"""<div class="cookie-bar">{OTHER}<button>OK</button></div>
        <div id="page" class="has-sidebar"><div class="postBody">{ARTICLE_HTML}
        <div class="share-buttons">Share this</div></div>
        <div class="sidebar">{OTHER}</div></div>""",
    "no marks": f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div><div>© Us</div>",
    "insets": f"""<article><header><h1>Title</h1></header><p>{ONE}<div class="ad-slot">{OTHER}</div>
        <blockquote>{TWO}</blockquote><form><p>Subscribe now<button>Go</button></form>
        <ul><li>Yes.</ul><aside>{OTHER}</aside><p>{THREE}</article>""",
    "layout table": f"""<table><tr><td colspan=2>{NAV_LINKS_HTML}<tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}
        <tr><td>&copy; 2020 Us</table>""",
    "nothing else": ARTICLE_HTML,
}


def extract_text_blocks(html: str) -> list[str]:
    return [node.text for node in parse_page(html) if node.text]


def make_pages_df(*html_pages: str | None):
    return table("page_id bigint, html string", enumerate(html_pages))


@pytest.fixture(scope="module")
def weights(spark) -> np.ndarray:
    pages_df = make_pages_df(
        *(f"<p>{random_text(Random(seed), 300)}" for seed in range(5)), None
    )
    return extraction.train_extractor(extraction.synthesize_labelled_pages(pages_df))


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>a <b>b</b>c\n &amp;&nbsp;&#233;<p>d<br>e", ["a bc & é", "d", "e"]),
        ('<script>x = "</p>"</script><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        ('<p title="a > b">1 < 2 &lt;p&gt;</P>', ["1 < 2 <p>"]),
        (
            'a<span hidden>b</span>c<div style="display: none"><p>d</div><svg/>e',
            ["ac", "e"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div></b>d<a href='", ["a", "b", "c", "d"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=["text", "unseen", "brackets", "hidden", "unclosed", "huge reference"],
)
def test_parses_text_blocks_from_malformed_html(html, expected):
    assert extract_text_blocks(html) == expected


def test_belief_propagation_matches_brute_force():
    forest = build_forest(
        [parse_page("<div><p>a b<p>c</div><nav>d</nav>"), parse_page("e")]
    )
    weights = np.random.default_rng(0).normal(size=(forest.features.shape[1], 3))
    potentials = tree_model.compute_log_potentials(forest, weights)
    nodes = np.arange(len(forest.parents))
    states = np.array(list(product((0, 1), repeat=len(nodes))))
    parent_states = np.where(forest.parents >= 0, states[:, forest.parents], 0)
    unnormalized_probs = np.exp(potentials[nodes, parent_states, states].sum(axis=1))
    marginals = tree_model.content_marginals(forest, weights)
    assert marginals == pytest.approx(
        unnormalized_probs @ states / unnormalized_probs.sum()
    )

    loss, gradient = tree_model.log_loss(forest, states[300], weights)
    assert loss == pytest.approx(
        -np.log(unnormalized_probs[300] / unnormalized_probs.sum())
    )
    perturbation = np.random.default_rng(1).normal(size=weights.shape) * 1e-7
    loss_delta = (
        tree_model.log_loss(forest, states[300], weights + perturbation)[0] - loss
    )
    assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_accuracy_on_held_out_layouts(weights):
    html_pages = [
        generate_labelled_page([random_text(Random(seed), 500, "bb")], seed)
        for seed in range(1000, 1200)
    ]
    expected_blocks = (
        [n.text for n in parse_page(html) if n.text and n.is_labelled_main]
        for html in html_pages
    )
    unlabelled_pages = [
        re.sub(' data-main-text="[a-z]+"', "", html) for html in html_pages
    ]
    predictions = extraction.predict_main_texts(unlabelled_pages, weights)
    assert (
        np.mean(
            [
                text == "\n".join(blocks)
                for text, blocks in zip(predictions, expected_blocks)
            ]
        )
        >= 0.85
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(weights, layout):
    (text,) = extraction.predict_main_texts(
        [f"<html><body>{LAYOUTS[layout]}</body></html>"], weights
    )
    assert text.split("\n") == ["Title", ONE, TWO, "Yes.", THREE]


def test_handles_edge_cases_and_empty_input(weights):
    long_html = f"<article>{f'<p>{ONE}' * 3000}"
    nested_html = "<article><h1>Title</h1>" + "<div>" * 3000
    pages_df = with_conflicting_columns(
        make_pages_df(
            None, "", f"<nav>{NAV_LINKS_HTML}</nav>", long_html, long_html, nested_html
        )
    )
    extracted_df = extraction.extract_main_text(pages_df, weights)
    texts = [text for _, text in collect_sorted(extracted_df, "page_id", "text")]
    assert texts == ["", "", "", *["\n".join([ONE] * 3000)] * 2, "Title"]
    untrained_weights = extraction.train_extractor(
        extraction.synthesize_labelled_pages(make_pages_df())
    )
    assert (
        extraction.extract_main_text(make_pages_df(), untrained_weights).collect() == []
    )


def test_extracts_article_from_every_sample_page(spark, dataset):
    def extract_article(html: str) -> str:
        parts = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
        )
        return "\n".join(filter(None, texts))

    sample = pq.read_table(f"{dataset('sf0.1')}/pages.parquet").to_pylist()
    expected = [
        (p["page_id"], p["url"], text := extract_article(p["html"]), len(text))
        for p in sample
    ]
    assert collect_sorted(queries.page_texts(spark, dataset("sf0.1"))) == sorted(
        expected
    )
