"""Parse HTML into leaf blocks: runs of text between block-level tags, each with its position in the DOM tree.

Like a browser, the parser tolerates unclosed, repeatedly closed and truncated tags. It runs in linear time.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Inline elements, void elements, and elements whose content is not rendered as text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base col embed hr input link meta param track".split())
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in "audio canvas iframe noscript object script select style svg template textarea title video".split()
}
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?""",
    re.DOTALL,
)


class Element(NamedTuple):
    """A block-level element. Its parent always has a lower index, and index 0 is the document root."""

    tag: str
    attributes: str
    parent: int


class Block(NamedTuple):
    """Unescaped, whitespace-normalized text with the index of its element and its link density."""

    text: str
    element: int
    link_share: float


@dataclass(frozen=True)
class Page:
    """A page's elements and non-empty blocks, both in document order."""

    elements: list[Element]
    blocks: list[Block]


class _PageBuilder:
    def __init__(self):
        self.page = Page([Element("", "", 0)], [])
        self._open, self._open_tags = [0], Counter()
        self._parts = []
        self._linked = 0
        self._link_depth = 0

    def add_text(self, text: str) -> None:
        self._parts.append(unescape(text))
        if self._link_depth:
            self._linked += len(self._parts[-1].strip())

    def add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._link_depth = (
                len(self._open)
                if not is_end_tag and "href" in attributes.lower()
                else 0
            )
        elif tag == "br":
            self._parts.append(" ")
        elif tag not in _INLINE_TAGS:
            self.end_block()
            if is_end_tag:
                while self._open_tags[tag] and self._close() != tag:
                    pass
            elif tag not in _VOID_TAGS:
                self._start(tag, attributes)

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.page.blocks.append(
                    Block(text, self._open[-1], min(self._linked / len(text), 1.0))
                )
            self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        elements = self.page.elements
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            current_tag := elements[self._open[-1]].tag
        ) == "p" or current_tag in tags_to_close:
            self._close()
        elements.append(Element(tag, attributes, self._open[-1]))
        self._open.append(len(elements) - 1)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag = self.page.elements[self._open.pop()].tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML into blocks, skipping scripts, styles, comments and other non-rendered content."""
    builder, position = _PageBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in _NON_RENDERED_END_PATTERNS:
            builder.add_tag(tag, bool(closing_slash), attributes)
        elif not closing_slash and not attributes.endswith("/"):
            position = _NON_RENDERED_END_PATTERNS[tag].search(html, position).end()
    builder.add_text(html[position:])
    builder.end_block()
    return builder.page
