"""Synthetic test pages whose layouts were written independently of the extractor's training layouts.

In a layout, ``[N]`` is a placeholder for one block of N article words, and ``(N)`` for N boilerplate words.
"""

import re
from itertools import count

from tests.llm.samples import prose

_MENU_HTML = '<a href="/a">(1)</a> <a href="/b">(2)</a> <a href="/c">(1)</a>'
_LINKS_HTML = '<ul><li><a href="/a">(5)</a></li><li><a href="/b">(7)</a></li></ul>'

LAYOUTS = {
    "bare_divs": f"<div>{_MENU_HTML}</div><div><h1>[7]</h1><div>[60]</div><div>[9]</div><div>[45]</div></div>"
    f"<div>{_LINKS_HTML}</div><div>&copy; (8)</div>",
    "opaque_classes": f'<div class="x1">{_LINKS_HTML}</div><div class="x2"><div class="x3"><h1>[6]</h1><p>[50]</p><p>[70]</p>'
    '</div><div class="x4"><h3>(2)</h3><div class="x5"><a href="/u">(1)</a><p>(30)</p></div>'
    '<div class="x5"><a href="/v">(1)</a><p>(45)</p></div></div></div><div class="x6">(9)</div>',
    "table": f"<table><tr><td colspan=2>{_MENU_HTML}<tr><td>{_LINKS_HTML}<td><h2>[6]</h2><p>[40]<p>[55]<p>[12]"
    "<tr><td colspan=2>&copy; (7)</table>",
    "comments_inside": f"<nav>{_MENU_HTML}</nav><article><h1>[8]</h1><p>[35]</p><p>[20]</p><section id=comments><h2>(1)</h2>"
    "<article><p>(90)</p></article><article><p>(120)</p><p>(60)</p></article></section></article>",
    "headline_in_header": f"<header><h1>(2)</h1>{_MENU_HTML}</header><main><article><header><h1>[8]</h1></header>"
    "<p>[40]</p><p>[30]</p><footer>(6)</footer></article></main><footer><p>(40)</p></footer>",
    "interrupted": '<div class="cookie-notice"><p>(45)</p><button>(1)</button></div><main><h1>[6]</h1><p>[40]</p>'
    '<div class="advert"><p>(35)</p></div><p>[30]</p><aside><p>(50)</p></aside><p>[3]</p>'
    "<form><p>(25)</p><label>(2)</label><input></form><p>[25]</p></main>",
    "rich": f"<nav>{_LINKS_HTML}</nav><article><h1>[5]</h1><p>[30]</p><h2>[3]</h2><ul><li>[2]<li>[4]<li>[1]</ul>"
    "<blockquote><p>[20]</p></blockquote><pre>[8]</pre><table><tr><th>[1]<th>[1]<tr><td>[2]<td>[1]</table>"
    "<p>[2]</p></article><footer>(9)</footer>",
    "sections": '<div role="navigation">(9)</div><div role="main"><h1>[5]</h1><section><h2>[3]</h2><p>[40]</p></section>'
    '<section><h2>[4]</h2><p>[90]</p><p>[20]</p></section></div><div role="complementary"><p>(60)</p></div>',
    "inside_a_form": f'<form id="page"><div class="menu">{_MENU_HTML}</div><div id="content"><h1>[6]</h1><p>[50]</p>'
    '<p>[40]</p></div><div id="footer">(9)</div></form>',
    "wrapper_names_a_margin": f'<div class="page has-sidebar"><nav>{_MENU_HTML}</nav><article class="post comments-open">'
    '<h1>[6]</h1><p>[50]</p><p>[40]</p></article><div class="sidebar"><p>(40)</p></div></div>',
    "short_article": f'<nav>{_MENU_HTML}</nav><div class="story"><h1>[3]</h1><p>[6]</p></div>'
    '<div class="sidebar"><p>(80)</p><p>(70)</p></div><div class="comments"><p>(100)</p></div>',
    "no_headline": f'<div id="top">{_MENU_HTML}</div><div id="text"><p>[40]</p><p>[60]</p></div><div id="bottom">(8)</div>',
    "teasers": "<main><article><h1>[6]</h1><p>[60]</p><p>[50]</p></article><section><h2>(2)</h2><article><h3>"
    '<a href="/a">(6)</a></h3><p>(22)</p></article><article><h3><a href="/b">(5)</a></h3><p>(25)</p></article></section>',
    "no_article": f"<header>(4)</header><nav>{_LINKS_HTML}</nav><aside><p>(30)</p></aside><footer>(12)</footer>",
}


def handwritten_page(layout: str, seed: int) -> tuple[str, str]:
    """Render a page in the named layout and return its HTML and expected main text."""
    seeds, article_blocks = count(1000 * seed), []

    def fill_placeholder(match: re.Match) -> str:
        word_count = int(match[2])
        text = prose(next(seeds), word_count).rstrip(",") + "." * (word_count > 8)
        if match[1] == "[":
            article_blocks.append(text)
        return text

    body = re.sub(r"([\[(])(\d+)[\])]", fill_placeholder, LAYOUTS[layout])
    return (
        f"<!DOCTYPE html><html><head><title>A page</title></head><body>{body}</body></html>",
        "\n".join(article_blocks),
    )
