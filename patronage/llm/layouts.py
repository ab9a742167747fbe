"""Synthetic labelled pages in common layouts, for training the main-text model when no labelled data is available.

The text is random, so the model learns from the structure: semantic tags, descriptive class names or neither, with
menus, notices, adverts, forms, sidebars and reader comments around and inside the article.
"""

import random
import string
from collections.abc import Callable

from patronage.llm.block_features import NAME_HINTS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_BOILERPLATE_NOTICES = (
    "We use cookies.",
    "See our privacy policy.",
    "© All rights reserved.",
    "Subscribe to read more.",
    "",
)


class _PageGenerator:
    """Generates one page and records its main-text blocks in ``main``."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._semantic, self._telling = self._random.choice(
            [0, 0, 0.6, 1]
        ), self._random.choice([0, 0.5, 1, 1])
        self._vocabulary = [self._word() for _ in range(40)]
        self._terse = self._chance(0.2)
        self.main: list[str] = []

    def page(self) -> str:
        rng = self._random
        top = self._some(
            self._notice, self._masthead, self._menu, self._advert, chance=0.6
        )
        content = self._article() if self._chance(0.97) else ""
        content += self._some(
            self._share, self._sidebar, self._comments, self._form, chance=0.4
        )
        if self._chance(0.5):
            content = (
                f"<main>{content}</main>"
                if self._chance(self._semantic)
                else self._box("content", content)
            )
        columns = rng.sample([content, self._some(self._sidebar, self._advert)], 2)
        if self._chance(0.08):
            middle = (
                f"<table><tr><td>{columns[0]}</td><td>{columns[1]}</td></tr></table>"
            )
        else:
            middle = (
                self._box(None, "".join(columns))
                if self._chance(0.5)
                else "".join(columns)
            )
        body = (
            top
            + middle
            + self._some(self._advert, self._form, self._notice, chance=0.2)
            + self._footer()
        )
        wrapper = rng.choice(
            ["{}"] * 6
            + ['<div id="page">{}</div>', '<div class="has-sidebar">{}</div>']
        )
        return f"<html><head><title>{self._words(3, 8)}</title></head><body>{wrapper.format(body)}</body></html>"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _word(self) -> str:
        return "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(3, 8))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._vocabulary, k=self._random.randint(min_words, max_words)
            )
        )

    def _prose(self) -> str:
        max_words = self._random.choice(
            [3, 8, 15] if self._terse else [4, 15, 40, 80, 120]
        )
        return self._words(1, max_words) + self._random.choice("......?! ").strip()

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/{self._word()}">{self._words(1, max_words)}</a>'

    def _several(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, *builders: Callable[[], str], chance: float = 0.5) -> str:
        return "".join(builder() for builder in builders if self._chance(chance))

    def _name(self, role: str | None) -> str:
        return (
            self._random.choice(NAME_HINTS[role].split())
            if role and self._chance(self._telling)
            else self._word()
        )

    def _box(self, role: str | None, inner_html: str) -> str:
        if role in _SEMANTIC_TAGS and self._chance(self._semantic):
            return f"<{_SEMANTIC_TAGS[role]}>{inner_html}</{_SEMANTIC_TAGS[role]}>"
        tag = "section" if self._chance(self._semantic / 4) else "div"
        return f'<{tag} class="{self._name(role)}">{inner_html}</{tag}>'

    def _line(self, text: str) -> str:
        return f"<p>{text}</p>" if self._chance(0.6) else f"{text} "

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.3):
            return self._line(
                self._several(lambda: f"{self._link(max_words)} | ", 2, 6)
            )
        return f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 1, 7)}</ul>"

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _masthead(self) -> str:
        tag = self._random.choice(["h1", "div", "span"])
        brand = self._random.choice([self._link(), self._words(1, 3)])
        tagline = self._line(self._words(2, 12))
        return self._box(
            "header",
            f"<{tag}>{brand}</{tag}> {self._some(lambda: tagline, self._menu)}",
        )

    def _notice(self) -> str:
        text = self._line(
            f"{self._random.choice(_BOILERPLATE_NOTICES)} {self._prose()}"
        )
        return self._box(
            "notice",
            text
            + self._some(lambda: f"<button>{self._words(1, 2)}</button>", self._link),
        )

    def _advert(self) -> str:
        label = self._random.choice(
            ["", "", "<span>Advertisement</span> ", "<div>Sponsored</div>"]
        )
        return self._box(
            "advert",
            label + self._line(self._link(12) if self._chance(0.4) else self._prose()),
        )

    def _share(self) -> str:
        return self._box("share", self._links(1))

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 4)}</label><input><button>{self._words(1, 2)}</button>"
        inner_html = (
            self._some(
                lambda: f"<h3>{self._words(1, 4)}</h3>",
                lambda: f"<p>{self._prose()}</p>",
            )
            + fields
        )
        return (
            f"<form>{inner_html}</form>"
            if self._chance(0.8)
            else self._box("form", inner_html)
        )

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            return f"<{tag}><h4>{self._link(8)}</h4><p>{self._prose()}</p></{tag}>"

        def build_widget() -> str:
            contents = [
                self._links(8),
                f"<p>{self._prose()}</p>",
                self._several(build_teaser, 2, 3),
            ]
            return self._some(
                lambda: f"<{heading_tag}>{self._words(1, 3)}</{heading_tag}>"
            ) + self._random.choice(contents)

        tag = "article" if self._chance(self._semantic / 2) else "div"
        heading_tag = self._random.choice(["h2", "h3", "h4"])
        return self._box("sidebar", self._several(build_widget, 1, 3))

    def _comments(self) -> str:
        rng = self._random
        tag = (
            "article" if self._chance(self._semantic / 2) else rng.choice(["div", "li"])
        )
        class_name = self._name("comment")
        author_template = rng.choice(
            ["<div>{}</div>", "<b>{}</b>", "<p><b>{}</b> says:</p>", "<h4>{}</h4>", ""]
        )
        reply_link = rng.choice(["", '<a href="#">Reply</a>'])

        def build_comment() -> str:
            text = self._several(lambda: f"<p>{self._prose()}</p>", 1, 2)
            return f'<{tag} class="{class_name}">{author_template.format(self._words(1, 3))}{text}{reply_link}</{tag}>'

        thread = self._several(build_comment, 1, 6)
        heading_tag = rng.choice(["h2", "h3"])
        heading = self._some(
            lambda: f"<{heading_tag}>{rng.choice(['Comments', self._words(1, 2)])}</{heading_tag}>"
        )
        return self._box(
            "comment", heading + (f"<ol>{thread}</ol>" if tag == "li" else thread)
        )

    def _footer(self) -> str:
        legal_notice = self._line(
            f"{self._random.choice(_BOILERPLATE_NOTICES)} {self._prose()}"
        )
        return self._box(
            "footer",
            self._some(self._links, lambda: f"<p>{self._prose()}</p>") + legal_notice,
        )

    def _kept(self, tag: str, text: str) -> str:
        self.main.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _passage(self, tag: str, mixed_content: bool) -> str:
        """Generate the next element of the article body, which may be embedded boilerplate rather than main text."""
        kind = self._random.randrange(24) if mixed_content else None
        if kind in (0, 1):
            return self._kept(
                self._random.choice(["h2", "h3"]), self._words(1, 7)
            ) + self._kept(tag, self._prose())
        if kind == 2:
            return f"<ul>{self._several(lambda: self._kept('li', self._prose()), 1, 5)}</ul>"
        if kind == 3:
            return f"<blockquote>{self._kept('p', self._prose())}</blockquote>"
        if kind == 4:
            return self._kept(self._random.choice(["pre", "blockquote"]), self._prose())
        if kind == 5:
            return (
                f"<figure><img>{self._kept('figcaption', self._words(2, 12))}</figure>"
            )
        if kind == 6:
            return f"<table>{self._several(self._table_row, 1, 3)}</table>"
        if kind in (7, 8):
            return self._random.choice(
                [self._advert, self._advert, self._share, self._sidebar, self._form]
            )()
        if kind == 9:
            attribute = self._random.choice(
                ["hidden", 'class="ad"', 'class="notice"', 'class="comment"']
            )
            return f"<{tag} {attribute}>{self._prose()}</{tag}>"
        if kind in (10, 11):
            before = self._words(1, 20)
            link_text = self._words(1, 6)
            after = self._prose()
            self.main.append(f"{before} {link_text} {after}")
            return f'<{tag}>{before} <a href="/">{link_text}</a> {after}</{tag}>'
        boilerplate = (
            self._random.choice(_BOILERPLATE_NOTICES) if self._chance(0.05) else ""
        )
        return self._kept(tag, f"{self._prose()} {boilerplate}".strip())

    def _table_row(self) -> str:
        return f"<tr>{self._kept('td', self._words(1, 4))}{self._kept('td', self._words(1, 8))}</tr>"

    def _article(self) -> str:
        title = (
            self._kept("h1" if self._chance(0.85) else "h2", self._words(1, 12))
            if self._chance(0.9)
            else ""
        )
        title += self._some(
            lambda: f'<p class="byline">{self._words(2, 6)}</p>', chance=0.2
        )
        is_semantic = self._chance(self._semantic)
        if is_semantic and "<h1>" in title and self._chance(0.3):
            title = f"<header>{title}</header>"
        tag = "p" if self._chance(0.85) else "div"
        mixed_content = self._chance(0.6)

        def build_passages() -> str:
            max_passages = self._random.choice([0, 3, 8, 16])
            return self._kept(tag, self._prose()) + self._several(
                lambda: self._passage(tag, mixed_content), 0, max_passages
            )

        def build_section() -> str:
            heading = self._some(lambda: self._kept("h2", self._words(1, 6)))
            return (
                f"<{section_tag}>{heading}{build_passages()}</{section_tag}>"
                + self._some(self._advert, chance=0.2)
            )

        section_tag = "section" if is_semantic else "div"
        body = (
            self._several(build_section, 2, 4)
            if self._chance(0.2)
            else build_passages()
        )
        body = self._box("content", body) if self._chance(0.4) else body
        inner_html = (
            title
            + body
            + self._some(self._share, self._footer, self._comments, chance=0.15)
        )
        return (
            f"<article>{inner_html}</article>"
            if is_semantic
            else self._box("content", inner_html)
        )


def generate_page(seed: int) -> tuple[str, str]:
    """Return a page's HTML and its main text, one block per line. The output is deterministic for a given seed."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.main)
