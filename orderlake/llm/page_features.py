"""Extract tree model features from each DOM node's tag, class/id/role names, text and context."""

import re
from collections.abc import Sequence
from functools import cache

import numpy as np

from orderlake.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from orderlake.llm.html_tree import HEADING_TAGS, TEXT_TAG, Node
from orderlake.llm.tree_model import Forest

# Tags grouped by semantic role. All other tags are treated as generic containers.
_TAG_GROUPS = {
    "text": [TEXT_TAG],
    "page": ["body"],
    "article": ["article"],
    "main": ["main"],
    "aside": ["nav", "menu", "aside", "footer", "dialog", "search"],
    "header": ["header"],
    "form": ["form", "fieldset"],
    "control": ["button", "label", "legend"],
    "paragraph": ["p", "pre", "blockquote"],
    "heading": HEADING_TAGS,
    "list": ["ul", "ol", "dl"],
    "item": ["li", "dt", "dd", "figure", "figcaption", "caption"],
    "table": ["table", "thead", "tbody", "tfoot", "tr", "td", "th"],
}
_TAG_TO_GROUP = {
    tag: group_id for group_id, tags in enumerate(_TAG_GROUPS.values()) for tag in tags
}

# Keywords in class, id or role attributes that identify each page section.
PART_NAMES = {
    "article": "article content main post entry story text body prose".split(),
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar".split(),
    "header": "header masthead topbar logo".split(),
    "footer": "footer foot contentinfo copyright legal colophon".split(),
    "sidebar": "sidebar side aside complementary widget rail related recommended popular".split(),
    "notice": "cookie cookies consent notice gdpr alert popup modal dialog disclaimer".split(),
    "advert": "ad ads advert advertisement adsbygoogle banner sponsor sponsored promo".split(),
    "sharing": "share sharing social tags".split(),
    "form": "form newsletter subscribe signup login search".split(),
    "comments": "comment comments reply replies respond responses discussion disqus".split(),
}
_BOILERPLATE_NAMES = {
    name
    for part in PART_NAMES.keys() - {"article", "header"}
    for name in PART_NAMES[part]
}
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*", re.IGNORECASE)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def build_forest(pages: Sequence[list[Node]]) -> Forest:
    """Build a `Forest` with per-node features from one or more pages, preserving node order."""
    parents, depths, tags, names, texts, link_chars, _ = zip(
        *(node for page in pages for node in page)
    )
    bounds = lengths_to_offsets([len(page) for page in pages])
    roots = bounds[offsets_to_row_indices(bounds)]
    depths = np.array(depths)
    parents = np.where(depths > 0, np.array(parents) + roots, -1)
    levels = np.split(
        np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
    )

    def sum_subtree(values: np.ndarray) -> np.ndarray:
        totals = values.astype(float)
        for nodes in levels[:0:-1]:
            np.add.at(totals, parents[nodes], totals[nodes])
        return totals

    def sum_children(values: np.ndarray) -> np.ndarray:
        return np.bincount(parents + 1, values, len(parents) + 1)[1:]

    def has_ancestor(flags: np.ndarray) -> np.ndarray:
        inherited = np.zeros(len(flags), bool)
        for nodes in levels[1:]:
            inherited[nodes] = inherited[parents[nodes]] | flags[parents[nodes]]
        return inherited

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[roots]

    group_ids = np.array([_TAG_TO_GROUP.get(tag, -1) for tag in tags])
    tag_masks = {
        group: group_ids == group_id for group_id, group in enumerate(_TAG_GROUPS)
    }
    has_main_hint, has_header_hint, has_boilerplate_hint = np.array(
        list(map(cache(_extract_name_hints), names))
    ).T
    own_chars = np.array([len(text) for text in texts])
    link_chars = np.array(link_chars)
    own_non_link_chars = own_chars - link_chars
    chars, non_link_chars, n_blocks = map(
        sum_subtree, (own_chars, own_non_link_chars, tag_masks["text"])
    )
    link_density = (chars - non_link_chars) / np.maximum(chars, 1)
    page_non_link_chars = np.maximum(non_link_chars[roots], 1)

    is_title = (np.array(tags) == "h1") & (link_density < 0.5)
    contains_title = sum_subtree(is_title) > 0
    is_landmark = tag_masks["article"] | tag_masks["main"]
    contains_landmark = sum_subtree(is_landmark) > is_landmark
    # A page-level wrapper may have a name such as "sidebar-left" without being boilerplate.
    wraps_article = contains_title & (
        contains_landmark | (sum_subtree(has_main_hint) > 0) | is_landmark
    )
    is_boilerplate = tag_masks["aside"] | (has_boilerplate_hint & ~wraps_article)
    in_boilerplate = has_ancestor(is_boilerplate)
    is_content = ~is_boilerplate & ~in_boilerplate
    is_body_text = tag_masks["text"] | tag_masks["paragraph"] | tag_masks["heading"]
    body_chars = (
        sum_children(non_link_chars * (is_body_text & is_content)) * ~is_body_text
    )
    max_body_chars = np.maximum(np.maximum.reduceat(body_chars, bounds[:-1]), 1)[
        offsets_to_row_indices(bounds)
    ]
    content_chars = sum_subtree(own_non_link_chars * is_content)
    is_main_section = (is_landmark | has_main_hint) & is_content & (non_link_chars > 0)
    in_main_section = has_ancestor(is_main_section)
    n_main_sections = sum_subtree(is_main_section)
    is_header = tag_masks["header"] | has_header_hint

    features = [
        np.ones(len(parents)),
        *tag_masks.values(),
        has_main_hint & is_content,
        has_boilerplate_hint,
        is_boilerplate,
        in_boilerplate,
        is_header & ~contains_title,
        is_header & contains_title,
        has_ancestor(is_header),
        link_density,
        link_density * ~is_body_text,
        (link_density > 0.6) & (n_blocks > 1),
        np.log1p(non_link_chars / np.maximum(n_blocks, 1)).clip(max=6) / 6,
        non_link_chars / page_non_link_chars,
        content_chars / np.maximum(content_chars[roots], 1),
        body_chars / max_body_chars,
        body_chars == max_body_chars,
        body_chars / np.maximum(non_link_chars, 1),
        contains_title,
        sum_children(contains_title & (is_title | is_header)) > 0,
        sum_preceding(is_title) > 0,
        sum_preceding(own_non_link_chars * is_content)
        / np.maximum(content_chars[roots], 1),
        contains_landmark,
        n_main_sections > is_main_section,
        (n_main_sections[roots] > 0) & ~is_main_section & ~in_main_section,
        is_header & ~in_main_section,
        is_header & (n_blocks > 1),
        tag_masks["page"] * body_chars / np.maximum(content_chars, 1),
        sum_children(tag_masks["control"]) > 0,
        sum_children(is_boilerplate) > 0,
        n_blocks <= 1,
        sum_subtree(np.array(["©" in text for text in texts]))
        / np.maximum(n_blocks, 1)
        * ~is_body_text,
    ]
    char_fractions = own_chars / np.maximum(chars[roots], 1)
    return Forest(parents, levels, np.array(features, float).T, char_fractions)


def _extract_name_hints(names: str) -> tuple[bool, bool, bool]:
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
    }
    keyword_groups = PART_NAMES["article"], PART_NAMES["header"], _BOILERPLATE_NAMES
    return tuple(not words.isdisjoint(keywords) for keywords in keyword_groups)
