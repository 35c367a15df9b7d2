"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

TEXT_TAG = "#text"
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# In a labelled page, this attribute ("yes" or "no") marks whether an element is main text.
# Descendants inherit the label unless they override it.
LABEL_ATTRIBUTE = "data-main-text"

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(HEADING_TAGS).union(
    """address article aside blockquote button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form header hgroup label legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as text.
_IGNORED_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Open elements implicitly closed by each start tag. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
    **{tag: set(HEADING_TAGS) for tag in (*HEADING_TAGS, "p")},
}

_TOKEN_PATTERN = re.compile(
    r"""(?P<text>[^<]+|<(?![a-z/!?]))
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
      (?:[^>]*/>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z))
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node(NamedTuple):
    """An element or a text block. Nodes are listed in document order, so parents come first."""

    parent: int
    depth: int
    tag: str
    # The element's class, id and role attributes, space-separated.
    names: str = ""
    text: str = ""
    linked_chars: int = 0
    is_labelled_main: bool = False


def parse_page(html: str | None) -> list[Node]:
    """Parse a page into a list of nodes, root first. A null or empty page has only the root.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Scripts, styles, comments and hidden elements produce no text. A ``<br>`` ends a block.
    """
    builder = _TreeBuilder()
    for text, _, closing, tag, attributes in _TOKEN_PATTERN.findall(
        (html or "").removeprefix("\ufeff")
    ):
        if text:
            builder.add_text(text)
        elif closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.end_block()
    return builder.nodes


@dataclass
class _OpenElement:
    """An open element, with the node index and stack level of its nearest block (possibly itself)."""

    tag: str
    node: int
    level: int
    is_link: bool = False
    is_hidden: bool = False


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, 0, "body")]
        self._stack = [_OpenElement("", 0, 0)]
        self._levels = defaultdict(list)
        self._texts, self._linked_chars = [], 0

    def add_text(self, text: str) -> None:
        current = self._stack[-1]
        if not current.is_hidden:
            self._texts.append(_decode_entities(text))
            if current.is_link:
                self._linked_chars += len(self._texts[-1].strip())

    def start(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if (is_block or tag in ("br", "hr")) and not self._stack[-1].is_hidden:
            self.end_block()
        if tag in _VOID_TAGS or (tag in _IGNORED_TAGS and raw_attributes.endswith("/")):
            return
        while is_block and self._is_ended_by(tag):
            self._close(self._stack[-1].level)

        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if tag in ("html", "body"):
            self.nodes[0] = Node(
                -1, 0, "body", is_labelled_main=attributes.get(LABEL_ATTRIBUTE) == "yes"
            )
            return
        parent = self._stack[-1]
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        is_hidden = parent.is_hidden or tag in _IGNORED_TAGS or _is_hidden(attributes)
        element = _OpenElement(tag, parent.node, parent.level, is_link, is_hidden)
        if is_block:
            element.node, element.level = len(self.nodes), len(self._stack)
            names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
            self._add_node(tag, names, label=attributes.get(LABEL_ATTRIBUTE))
        self._levels[tag].append(len(self._stack))
        self._stack.append(element)

    def end(self, tag: str) -> None:
        if levels := self._levels[tag]:
            # An inline end tag does not close blocks that were left open inside the element.
            if (
                tag in _BLOCK_TAGS
                or tag in _IGNORED_TAGS
                or levels[-1] > self._stack[-1].level
            ):
                self._close(levels[-1])
        elif tag in ("p", "br"):
            self.end_block()

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self._add_node(TEXT_TAG, "", text, min(self._linked_chars, len(text)))
            self._texts, self._linked_chars = [], 0

    def _is_ended_by(self, tag: str) -> bool:
        block_tag = self.nodes[self._stack[-1].node].tag
        return block_tag == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ())

    def _close(self, level: int) -> None:
        if level <= self._stack[-1].level:
            self.end_block()
        while len(self._stack) > level:
            self._levels[self._stack.pop().tag].pop()

    def _add_node(
        self,
        tag: str,
        names: str,
        text: str = "",
        linked_chars: int = 0,
        label: str | None = None,
    ) -> None:
        parent_index = self._stack[-1].node
        parent = self.nodes[parent_index]
        is_main = parent.is_labelled_main if label is None else label == "yes"
        self.nodes.append(
            Node(
                parent_index, parent.depth + 1, tag, names, text, linked_chars, is_main
            )
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integer strings with thousands of digits, and no valid code point is that long.
    return unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))
