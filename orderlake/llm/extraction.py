"""Extract the main text of web pages with a graphical model over their element trees."""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from orderlake.llm.arrays import slice_by_bytes
from orderlake.llm.html_tree import parse_page
from orderlake.llm.page_features import build_forest
from orderlake.llm.page_layouts import generate_labelled_page
from orderlake.llm.sampling import sample_distinct
from orderlake.llm.tree_model import content_marginals, fit_weights
from orderlake.sources.scratch import save

_SLICE_BYTES = 1 << 20


def synthesize_labelled_pages(
    pages: DataFrame, sample_pages: int = 32, num_layouts: int = 512
) -> DataFrame:
    """Generate labelled training pages by rendering text from an unlabelled crawl in many layouts.

    ``sample_pages`` pages are sampled by hash and assigned round-robin to ``num_layouts`` layouts,
    so the layouts do not depend on the size of the crawl.
    """

    def generate_pages(batches):
        sample = [html for batch in batches for html in batch["html"].to_pylist()]
        texts = [[node.text for node in parse_page(html)] for html in sample]
        if texts:
            generated = [
                generate_labelled_page(texts[seed % len(texts)], seed)
                for seed in range(num_layouts)
            ]
            yield pa.record_batch({"html": generated})

    sampled_df = sample_distinct(pages, "html", sample_pages)
    return save(sampled_df.coalesce(1).mapInArrow(generate_pages, "html string"))


def train_extractor(labelled_df: DataFrame, sample_pages: int = 512) -> np.ndarray:
    """Fit the model weights on at most ``sample_pages`` labelled pages, sampled by hash.

    In the ``html`` column, ``data-main-text="yes"`` marks the article element and ``"no"`` marks
    boilerplate nested inside it. Null pages are skipped.
    """
    sampled_df = sample_distinct(labelled_df, "html", sample_pages)
    sample = [parse_page(row.html) for row in sampled_df.collect()] or [parse_page("")]
    labels = np.array([node.is_labelled_main for page in sample for node in page], int)
    return fit_weights(build_forest(sample), labels)


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add or replace a ``text`` column with the main text extracted from the full ``html``.

    Blocks with a main-text probability above 0.5 are joined with newlines in document order. Null
    pages and pages without an article produce an empty string. No shuffle is required.
    """

    @arrow_udf("string")
    def main_text_udf(htmls: pa.Array) -> pa.Array:
        chunks = (
            htmls[rows].to_pylist() for rows in slice_by_bytes(htmls, _SLICE_BYTES)
        )
        return pa.concat_arrays(
            [pa.array(predict_main_texts(chunk, weights)) for chunk in chunks]
        )

    return pages.withColumn("text", main_text_udf("html"))


def predict_main_texts(htmls: list[str | None], weights: np.ndarray) -> list[str]:
    """Return the main text of each page in a small batch."""
    pages = [parse_page(html) for html in htmls]
    predictions = iter((content_marginals(build_forest(pages), weights) > 0.5).tolist())
    classified_pages = (zip(page, islice(predictions, len(page))) for page in pages)
    return [
        "\n".join(node.text for node, is_main in page if is_main and node.text)
        for page in classified_pages
    ]
