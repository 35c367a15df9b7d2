"""Generate synthetic labelled pages from an unlabelled crawl.

Each page's text is inserted into a random layout in which the article's location is known. Sections
are identified by a semantic tag, by a CSS class or not at all, so a model trained on these pages
learns to use both markup and text features.
"""

import re
from collections.abc import Sequence
from html import escape
from random import Random

from orderlake.llm.html_tree import LABEL_ATTRIBUTE
from orderlake.llm.page_features import PART_NAMES

# Semantic HTML tags for the page sections that have one.
_PART_TAGS = {
    "article": ["article", "article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "form": ["form"],
}
_WRAPPER_NAMES = ["page", "container", "row", "content", "main", "with-sidebar"]


def generate_labelled_page(blocks: Sequence[str], seed: int) -> str:
    """Generate a labelled HTML page from the words in ``blocks``, deterministically per seed."""
    # Split long strings without whitespace into several words to bound the page size.
    words = re.findall(r"\S{1,24}", " ".join(blocks))
    return _LayoutGenerator(words or ["text"], Random(seed)).page()


class _LayoutGenerator:
    def __init__(self, words: list[str], rng: Random):
        self.words, self.random = words, rng
        self.marking = rng.choice(["tags", "tags", "names", "names", "none"])

    def page(self) -> str:
        if self.chance(0.1):
            top = self.some(0.3, self.header, self.menu)
            bottom = self.some(0.3, self.footer)
            return f'<body {LABEL_ATTRIBUTE}="yes">{top}{self.story()}{bottom}</body>'
        if self.marking != "none" and self.chance(0.06):
            return self.body(
                self.some(0.4, self.menu, self.advert, self.sidebar, self.footer)
            )
        has_article = self.marking == "none" or self.chance(0.96)
        column = self.part("article", self.story(), "yes") if has_article else ""
        column = self.wrapped(
            column + self.some(0.35, self.sharing, self.comments, self.form)
        )
        columns = [column, self.some(0.5, self.sidebar)]
        self.random.shuffle(columns)
        top = self.some(0.55, self.notice, self.header, self.menu, self.advert)
        bottom = self.some(0.25, self.advert, self.notice) + self.some(
            0.85, self.footer
        )
        return self.body(self.wrapped(top + self.wrapped("".join(columns)) + bottom))

    def body(self, content: str) -> str:
        return (
            f"<body><form>{content}</form>"
            if self.chance(0.04)
            else f"<body>{content}</body>"
        )

    def story(self) -> str:
        tag = "h1" if self.chance(0.85) else "h2"
        title = f"<{tag}>{self.text(1, 10)}</{tag}>" if self.chance(0.85) else ""
        if title and self.chance(0.2):
            title = self.part("header", title, "yes")
        min_blocks = 2 if self.marking == "none" else 1
        n_blocks = self.random.choice([min_blocks, min_blocks, 3, 5, 8])
        body = self.paragraph() + "".join(
            self.story_block() for _ in range(n_blocks - 1)
        )
        if self.chance(0.25):
            body = f'<div class="{self.random.choice(["entry-content", "x1"])}">{body}</div>'
        return title + body + self.inset(0.15, self.sharing, self.footer, self.comments)

    def story_block(self) -> str:
        builders = [
            lambda: f"<h2>{self.text(1, 8)}</h2>{self.paragraph()}",
            lambda: f"<section><h2>{self.text(1, 8)}</h2>{self.paragraph()}</section>",
            lambda: f"<ul>{self.several(lambda: f'<li>{self.text(1, 15)}</li>')}</ul>",
            lambda: f"<table><tr>{self.several(lambda: f'<td>{self.text(1, 3)}')}</table>",
            lambda: f"<blockquote>{self.paragraph()}</blockquote>",
            lambda: f"<figure><figcaption>{self.text(2, 12)}</figcaption></figure>",
            lambda: f"<div>{self.text(1, 60)}</div>",
            lambda: f"{self.text(1, 60)}<br>",
        ]
        block = self.paragraph() if self.chance(0.6) else self.random.choice(builders)()
        boilerplate = self.inset(
            0.04, self.advert, self.sidebar, self.form, self.notice, self.menu
        )
        return boilerplate + block

    def paragraph(self) -> str:
        min_words, max_words = self.random.choice([(1, 4), (5, 30), (30, 120)])
        if self.marking == "none":
            max_words += 40
        return f"<p>{self.text(min_words, max_words)} {self.some(0.2, self.link)}</p>"

    def menu(self) -> str:
        return self.part("menu", self.links())

    def sharing(self) -> str:
        return self.part("sharing", self.links())

    def header(self) -> str:
        tag = self.random.choice(["h1", "h1", "div", "p"])
        site_name = (
            self.link()
            if self.marking == "none" or self.chance(0.5)
            else self.text(1, 4)
        )
        tagline = (
            f"<p>{self.text(2, 9)}</p>"
            if self.marking != "none" and self.chance(0.3)
            else ""
        )
        return self.part(
            "header", f"<{tag}>{site_name}</{tag}>{tagline}{self.some(0.5, self.menu)}"
        )

    def footer(self) -> str:
        line = self.random.choice(["&copy; ", ""]) + self.text(2, 25)
        return self.part("footer", self.some(0.4, self.links) + self.line(line))

    def advert(self) -> str:
        return self.part(
            "advert", self.line(self.text(1, 30)) + self.some(0.3, self.link)
        )

    def notice(self) -> str:
        button = self.some(0.6, lambda: f"<button>{self.text(1, 2)}</button>")
        return self.part("notice", self.line(self.text(8, 40)) + button)

    def form(self) -> str:
        fields = (
            f"<label>{self.text(1, 3)}</label><input><button>{self.text(1, 2)}</button>"
        )
        return self.part(
            "form", self.some(0.6, lambda: self.line(self.text(4, 25))) + fields
        )

    def sidebar(self) -> str:
        def build_teaser() -> str:
            return self.item(f"<h3>{self.link()}</h3><p>{self.text(5, 30)}</p>")

        builder = self.random.choice(
            [self.links, lambda: self.several(build_teaser), self.paragraph]
        )
        if self.marking == "none" and builder == self.paragraph:
            builder = self.links
        return self.part("sidebar", f"<h3>{self.text(1, 3)}</h3>{builder()}")

    def comments(self) -> str:
        def build_comment() -> str:
            author = self.link() if self.chance(0.5) else self.text(1, 3)
            return self.item(
                f"{self.some(0.7, lambda: f'<div>{author}</div>')}{self.paragraph()}"
            )

        return self.part(
            "comments", f"<h3>{self.text(1, 2)}</h3>{self.several(build_comment)}"
        )

    def part(self, kind: str, content: str, label: str = "no") -> str:
        tag = self.random.choice(["div", "div", "section"])
        css_class = "x1"
        if self.marking == "tags" and kind in _PART_TAGS:
            tag = self.random.choice(_PART_TAGS[kind])
        elif self.marking != "none":
            css_class = self.random.choice(PART_NAMES[kind])
            if label == "no" and "<" not in content and self.chance(0.4):
                tag = "p"
        if kind == "article" and self.chance(0.12):
            tag, css_class = "div", "x1"
        return (
            f'<{tag} class="{css_class}" {LABEL_ATTRIBUTE}="{label}">{content}</{tag}>'
        )

    def inset(self, probability: float, *builders) -> str:
        """Generate boilerplate to embed in the article.

        Without tag or class hints, only links and forms are distinguishable from article text.
        """
        if self.marking == "none":
            builders = [
                build
                for build in builders
                if build in (self.menu, self.sharing, self.form)
            ]
        return self.some(probability * (2 if self.marking == "none" else 1), *builders)

    def wrapped(self, content: str) -> str:
        if self.chance(0.55):
            return content
        if self.marking == "tags" and "<main" not in content and self.chance(0.4):
            return f"<main>{content}</main>"
        css_class = (
            "x1" if self.marking == "none" else self.random.choice(_WRAPPER_NAMES)
        )
        if (
            self.marking != "none"
            and f'{LABEL_ATTRIBUTE}="yes"><h1>' in content
            and self.chance(0.1)
        ):
            css_class = "sidebar-left"
        return f'<div class="{css_class}">{content}</div>'

    def item(self, content: str) -> str:
        tag = "article" if self.marking == "tags" and self.chance(0.5) else "div"
        return f"<{tag}>{content}</{tag}>"

    def links(self) -> str:
        if self.chance(0.5):
            return f"<ul>{self.several(lambda: f'<li>{self.link()}</li>')}</ul>"
        return self.several(self.link)

    def link(self) -> str:
        return f'<a href="/">{self.text(1, 5)}</a> '

    def line(self, text: str) -> str:
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def text(self, min_words: int, max_words: int) -> str:
        start = int(self.random.random() * len(self.words))
        n_words = self.random.randint(min_words, max_words)
        return escape(
            " ".join(self.words[(start + i) % len(self.words)] for i in range(n_words))
        )

    def several(self, builder) -> str:
        return "".join(builder() for _ in range(self.random.randint(2, 4)))

    def some(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self.chance(probability))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
