"""Block features for the main-text extraction model, derived from each block's ancestors, text and layout position."""

import re
from bisect import bisect_right
from collections import Counter
from functools import lru_cache
from itertools import compress

import numpy as np

from patronage.llm.dom import Block, Page

# Keywords in class names, ids and roles, grouped by the page region they usually indicate.
NAME_HINTS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar tabs",
    "header": "header masthead topbar hdr logo",
    "footer": "footer foot ftr contentinfo colophon copyright legal imprint",
    "sidebar": "sidebar side aside complementary rail widget related recommended popular trending teaser",
    "notice": "notice cookie cookies consent gdpr alert modal popup dialog overlay disclaimer paywall",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle banner promo sponsor sponsored",
    "form": "form newsletter subscribe signup login search",
    "comment": "comment comments cmt reply replies respond responses discussion feedback reactions",
    "share": "share sharing social byline meta tags",
    "content": "article content entry main post story text body prose",
}
# Phrases that are typical of notices, adverts, forms and comment threads.
_BOILERPLATE_PATTERN = re.compile(
    r"©|cookie|all rights reserved|privacy|terms of|subscribe|newsletter|sign (?:in|up)|log ?in|advertis|sponsored"
    r"|comment|reply|\bsa(?:ys|id):|wrote:|posted|related|read more|share"
)
_TAG_GROUPS = {
    **{
        tag: tag
        for tag in "article main section nav header footer aside form table blockquote figure pre".split()
    },
    **dict.fromkeys(["ul", "ol", "dl"], "list"),
    **dict.fromkeys(["button", "label", "fieldset"], "form"),
    "menu": "nav",
    "dialog": "aside",
}
_BLOCK_TAG_GROUPS = {
    **{tag: tag for tag in ("p", "h1")},
    **dict.fromkeys(["h2", "h3", "h4", "h5", "h6"], "heading"),
    **dict.fromkeys(
        ["li", "dt", "dd", "td", "th", "blockquote", "pre", "figcaption", "caption"],
        "item",
    ),
}
_WORD_COUNT_THRESHOLDS = (2, 4, 8, 16, 32, 64)
_LINK_DENSITY_THRESHOLDS = (0.01, 0.4, 0.8)
_SHORT_TEXT_LENGTH = 200
_LABEL_TEXT_LENGTH = 60

FEATURES = (
    "always",
    *(f"in_{group}" for group in dict.fromkeys(_TAG_GROUPS.values())),
    *(f"named_{region}" for region in NAME_HINTS),
    *(f"is_{group}" for group in dict.fromkeys(_BLOCK_TAG_GROUPS.values())),
    *(f"words_{bucket}" for bucket in range(len(_WORD_COUNT_THRESHOLDS) + 1)),
    *(f"links_{bucket}" for bucket in range(len(_LINK_DENSITY_THRESHOLDS) + 1)),
    "is_other",
    "in_nested_article",
    "hidden",
    "in_margin",
    "ends_sentence",
    "stock_phrase",
    "in_repeated_item",
    "is_headline",
    "before_headline",
    "beside_headline",
    "before_core",
    "in_core",
    "directly_in_core",
    "plain_in_core",
    "after_core",
    "plain_in_article",
    "plain_beside_headline",
)
# Edge types relate a block to the previous one. Adverts and forms interrupt articles, so a transition into or out of
# a boilerplate region ("margin") is less informative about the labels than one to another part of the DOM tree.
NUM_EDGE_TYPES = 4
_ELSEWHERE, _SIBLING, _LIKE_SIBLING, _ACROSS_MARGIN = range(NUM_EDGE_TYPES)

FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}
_HINT_BITS = {
    word: FEATURE_BITS[f"named_{region}"]
    for region, words in NAME_HINTS.items()
    for word in words.split()
}
_HEADER_MASK = FEATURE_BITS["in_header"] | FEATURE_BITS["named_header"]
_CONTENT_MASK = (
    FEATURE_BITS["in_article"] | FEATURE_BITS["in_main"] | FEATURE_BITS["named_content"]
)
_BOILERPLATE_MASK = sum(
    FEATURE_BITS[name]
    for name in [
        "hidden",
        "in_nav",
        "in_header",
        "in_footer",
        "in_aside",
        "in_form",
        "in_nested_article",
    ]
    + [f"named_{region}" for region in NAME_HINTS if region != "content"]
)
_LAYOUT_HINT_MASK = FEATURE_BITS["in_form"] | sum(
    FEATURE_BITS[f"named_{region}"]
    for region in ("menu", "header", "footer", "sidebar", "form")
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUOTED_STRING_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")


@lru_cache(maxsize=4096)
def _get_element_flags(tag: str, attributes: str) -> int:
    """Return the feature flags that an element's tag and attributes set for its whole subtree."""
    flags = FEATURE_BITS[f"in_{_TAG_GROUPS[tag]}"] if tag in _TAG_GROUPS else 0
    if tag not in ("html", "body"):
        for word in _NAME_TOKEN_PATTERN.findall(
            " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
        ):
            flags |= _HINT_BITS.get(word.lower(), 0)
    if re.search(r"display\s*:\s*none", attributes) or re.search(
        r"\shidden\b", _QUOTED_STRING_PATTERN.sub("", attributes)
    ):
        flags |= FEATURE_BITS["hidden"]
    return flags


def _prose(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


class _Layout:
    """Per-element layout data: the range of blocks it contains, their non-link text length, and its inherited flags."""

    def __init__(self, page: Page):
        self.elements, self.blocks = elements, blocks = page.elements, page.blocks
        self.first = [len(blocks)] * len(elements)
        self.end = [0] * len(elements)
        self.prose = [0.0] * len(elements)
        contains_title = [element.tag in ("h1", "main") for element in elements]
        for block_index, block in enumerate(blocks):
            self._include(block.element, block_index, block_index + 1, _prose(block))
        for element_index in range(len(elements) - 1, 0, -1):
            parent = elements[element_index].parent
            self._include(
                parent,
                self.first[element_index],
                self.end[element_index],
                self.prose[element_index],
            )
            contains_title[parent] |= contains_title[element_index]

        self.marks = [0] * len(elements)
        for element_index, (tag, attributes, parent) in enumerate(elements):
            own_flags = _get_element_flags(tag, attributes)
            inherited_flags = self.marks[parent]
            if own_flags & inherited_flags & FEATURE_BITS["in_article"]:
                own_flags |= FEATURE_BITS["in_nested_article"]
            # A wrapper around the whole page, or around the title and most of the text, is not boilerplate even
            # if its name suggests so. Likewise, an article's own header is not the site header.
            if self.size(element_index) == len(blocks):
                own_flags &= ~_LAYOUT_HINT_MASK
            elif contains_title[element_index]:
                is_wrapper = (
                    self.prose[element_index] > self.prose[0] / 2
                    and self.size(element_index) > len(blocks) / 3
                )
                own_flags &= ~(
                    _BOILERPLATE_MASK & ~_HEADER_MASK if is_wrapper else 0
                ) & ~(
                    _HEADER_MASK if (own_flags | inherited_flags) & _CONTENT_MASK else 0
                )
            self.marks[element_index] = inherited_flags | own_flags

    def _include(
        self, element_index: int, start: int, end: int, prose_length: float
    ) -> None:
        self.first[element_index], self.end[element_index] = min(
            self.first[element_index], start
        ), max(self.end[element_index], end)
        self.prose[element_index] += prose_length

    def size(self, element_index: int) -> int:
        return max(self.end[element_index] - self.first[element_index], 0)

    def container(self, block: Block) -> int:
        """Return the index of the block's element, or of its parent if the element contains no other block."""
        return (
            self.elements[block.element].parent
            if self.size(block.element) == 1
            else block.element
        )

    def repeated_items(self) -> list[bool]:
        """Flag elements within repeated items: similar siblings that each start with a short label, such as comments."""
        signatures = {}
        for element_index, (tag, _, parent) in enumerate(self.elements):
            if self.size(element_index) > 1 and tag != "tr":
                first_block = self.blocks[self.first[element_index]]
                first_element = self.elements[first_block.element]
                if len(
                    first_block.text
                ) < _LABEL_TEXT_LENGTH and first_element.tag not in (
                    "h1",
                    "h2",
                    "h3",
                    "li",
                ):
                    signatures[element_index] = (
                        parent,
                        tag,
                        first_element.tag,
                        first_element.attributes,
                        self._class_of(element_index),
                    )
        signature_counts = Counter(signatures.values())
        in_repeated_item = [False] * len(self.elements)
        for element_index, element in enumerate(self.elements):
            in_repeated_item[element_index] = in_repeated_item[element.parent] or (
                element_index in signatures
                and signature_counts[signatures[element_index]] > 1
            )
        return in_repeated_item

    def _class_of(self, element_index: int) -> str | None:
        class_match = re.search(
            r"""class\s*=\s*["']?([^\s"'\d]*)""",
            self.elements[element_index].attributes,
        )
        return class_match and class_match[1]

    def headline(self, is_plain: list[bool]) -> int | None:
        """Return the block index of the plain ``h1`` with the most plain text before the next one, else of the first plain ``h2``."""
        prose_by_heading, subheadings = {}, []
        for block_index, block in compress(enumerate(self.blocks), is_plain):
            tag = self.elements[block.element].tag
            if tag == "h1":
                prose_by_heading[block_index] = 0
            elif prose_by_heading:
                prose_by_heading[next(reversed(prose_by_heading))] += _prose(block)
            elif tag == "h2":
                subheadings.append(block_index)
        return max(
            prose_by_heading,
            key=prose_by_heading.get,
            default=min(subheadings, default=None),
        )

    def around(self, block_index: int, is_plain: list[bool]) -> int:
        """Return the index of the lowest common ancestor of a block and the next plain block."""
        next_plain_index = next(
            (i for i in range(block_index + 1, len(is_plain)) if is_plain[i]),
            block_index,
        )
        element_index = self.blocks[block_index].element
        while self.end[element_index] <= next_plain_index:
            element_index = self.elements[element_index].parent
        return element_index

    def core(self, is_plain: list[bool], boosted_range: range) -> int | None:
        """Return the index of the element that directly contains the most plain text, upweighting boosted and content-flagged blocks."""
        scores = Counter()
        for block_index, block in enumerate(self.blocks):
            if is_plain[block_index]:
                weight = (4 if block_index in boosted_range else 1) * (
                    4 if self.marks[block.element] & _CONTENT_MASK else 1
                )
                scores[self.container(block)] += weight * (
                    _prose(block) + _LABEL_TEXT_LENGTH
                )
        return max(scores, key=scores.get, default=None)


def _get_text_flags(block: Block, tag: str) -> int:
    text = block.text
    flags = (
        FEATURE_BITS["always"]
        | FEATURE_BITS[f"is_{_BLOCK_TAG_GROUPS.get(tag, 'other')}"]
    )
    flags |= FEATURE_BITS["words_0"] << bisect_right(
        _WORD_COUNT_THRESHOLDS, text.count(" ") + 1
    )
    flags |= FEATURE_BITS["links_0"] << bisect_right(
        _LINK_DENSITY_THRESHOLDS, block.link_share
    )
    if text[-1] in ".!?。…":
        flags |= FEATURE_BITS["ends_sentence"]
    if len(text) < _SHORT_TEXT_LENGTH and _BOILERPLATE_PATTERN.search(text.lower()):
        flags |= FEATURE_BITS["stock_phrase"]
    return flags


def extract_block_features(page: Page) -> tuple[list[int], list[int]]:
    """Return each block's ``FEATURES`` bitmask and the type of its edge to the previous block."""
    layout = _Layout(page)
    in_repeated_item = layout.repeated_items()
    is_plain = [
        not (
            layout.marks[block.element] & _BOILERPLATE_MASK
            or in_repeated_item[block.element]
            or block.link_share >= 0.5
        )
        for block in page.blocks
    ]
    headline_index = layout.headline(is_plain)
    headline_range = range(0)
    if headline_index is not None:
        headline_range, is_plain[headline_index] = (
            range(headline_index, layout.end[layout.around(headline_index, is_plain)]),
            False,
        )
    core = layout.core(is_plain, headline_range)

    feature_masks = []
    edge_types = []
    previous = (None, None)
    for block_index, block in enumerate(page.blocks):
        element = page.elements[block.element]
        container = layout.container(block)
        flags = layout.marks[block.element] | _get_text_flags(block, element.tag)
        flags |= (
            FEATURE_BITS["in_margin"] * bool(flags & _BOILERPLATE_MASK)
            | FEATURE_BITS["in_repeated_item"] * in_repeated_item[block.element]
        )
        flags |= FEATURE_BITS["is_headline"] * (
            block_index == headline_index
        ) | FEATURE_BITS["before_headline"] * (block_index < headline_range.start)
        flags |= FEATURE_BITS["beside_headline"] * (
            block_index in headline_range
        ) | FEATURE_BITS["directly_in_core"] * (container == core)
        flags |= FEATURE_BITS["plain_in_core"] * (
            container == core and is_plain[block_index]
        )
        if is_plain[block_index]:
            flags |= FEATURE_BITS["plain_in_article"] * bool(
                flags & FEATURE_BITS["in_article"]
            )
            flags |= FEATURE_BITS["plain_beside_headline"] * (
                block_index in headline_range
            )
        if core is not None:
            is_before_core = block_index < layout.first[core]
            is_after_core = block_index >= layout.end[core]
            flags |= FEATURE_BITS[
                (
                    "before_core"
                    if is_before_core
                    else "after_core" if is_after_core else "in_core"
                )
            ]
        sibling_key = (container, flags & _BOILERPLATE_MASK)
        if sibling_key == previous[0]:
            edge_types.append(_LIKE_SIBLING if element[:2] == previous[1] else _SIBLING)
        else:
            edge_types.append(
                _ACROSS_MARGIN
                if feature_masks
                and (flags ^ feature_masks[-1]) & FEATURE_BITS["in_margin"]
                else _ELSEWHERE
            )
        feature_masks.append(flags)
        previous = (sibling_key, element[:2])
    return feature_masks, edge_types


def build_feature_matrix(feature_masks: list[int]) -> np.ndarray:
    """Unpack feature bitmasks into a binary matrix with one row per block and one column per feature."""
    mask_bytes = np.array(feature_masks, "<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(mask_bytes, axis=1, count=len(FEATURES), bitorder="little")
