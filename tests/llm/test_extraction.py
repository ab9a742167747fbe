"""Main-text extraction tests: HTML parsing, the CRF against brute-force enumeration, and accuracy on held-out pages."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from patronage.llm import extraction, jobs
from patronage.llm.corpus import read_table
from patronage.llm.crf import LabelledSequence, LinearChainCrf, CrfLogLikelihood
from patronage.llm.dom import parse_page
from patronage.llm.layouts import generate_page
from tests.llm import handwritten_pages
from tests.llm.samples import collect_by_key, make_pages_df, prose

# Synthetic pages with handwritten layouts, none of which appear in the training data.
FIRST, SECOND, THIRD, OTHER = (f"{prose(seed, 35)}." for seed in range(4))
BODY_HTML = f"<p>{FIRST}</p><p>Yes.</p><h2>Later on</h2><p>{SECOND}<p>{THIRD}"
ARTICLE_TEXT = "\n".join(["A title", FIRST, "Yes.", "Later on", SECOND, THIRD])
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>World news</a><li><a href=/b>About</a></ul>"
COMMENTS_HTML = f"<div class=c1><span>ann_72</span><p>{OTHER}</p></div>" * 4
LAYOUTS = {
    "semantic": f"<header><h1><a href=/>Site</a></h1><nav>{NAV_LINKS_HTML}</nav></header><main><article><header><h1>A title</h1>"
    f"</header>{BODY_HTML}</article><section id=comments><h2>Comments</h2>{COMMENTS_HTML}</section></main>"
    f"<aside><p>{OTHER}</aside><footer><p>{OTHER}</footer>",
    "class names": f"<div class=cookie-bar>We use cookies. {OTHER}</div><div id=topMenu>{NAV_LINKS_HTML}</div>"
    f"<div class='post'><h1>A title</h1><div class=ad-slot>{OTHER}</div>{BODY_HTML}</div>"
    f"<div class=user-comments><p>{OTHER}<p>{OTHER}</div><div id=sidebar><p>{OTHER}</div><div class=foot>{OTHER}</div>",
    "no hints": f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2><div class=x3><h1>A title</h1>{BODY_HTML}</div>"
    f"<div class=x4>{COMMENTS_HTML}</div></div><div class=x5><h3>More</h3>{NAV_LINKS_HTML}</div><div class=x6>© Site. {OTHER}</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>A title</h1>{BODY_HTML}<td><a href=/buy>{OTHER}</a><tr><td>© Site</table>",
    "one form": f"<form><div class=with-sidebar><nav>{NAV_LINKS_HTML}</nav><div><h1>A title</h1>{BODY_HTML}</div></div></form>",
    "inserts": f"<article><h1>A title</h1><aside>{OTHER}</aside>{BODY_HTML}<form><p>{OTHER}<button>Send</button></form>"
    f"<div class=comments>{COMMENTS_HTML}</div></article>",
}


@pytest.fixture(scope="module")
def model(spark):
    return extraction.bootstrap_extractor(make_pages_df(spark, []))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("a<b>b</b> c<br>d<p>e\n\t f<div>g</div>h", ["ab c d", "e f", "g", "h"]),
        (
            "&lt;p&gt; &amp;amp; &eacute;&#233;&#xE9; &am 1 < 2",
            ["<p> &amp; ééé &am 1 < 2"],
        ),
        ('<title>t</title><script>"</p>"</SCRIPT >a<!-- <p> -->b<style>p{}', ["ab"]),
        (
            '<p title="a > b" x=\'>\'>c</span></div></p></p>d<svg/>e<a href="',
            ["c", "de"],
        ),
    ],
)
def test_parses_malformed_html_like_a_browser(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_viterbi_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    model = LinearChainCrf(rng.normal(size=3), rng.normal(size=(2, 2, 2)))
    sequences = [
        LabelledSequence(rng.normal(size=(n, 3)), *rng.integers(0, 2, (2, n)))
        for n in (1, 7, 4, 6)
    ]

    def count_features(sequence, labels):
        transition_counts = np.zeros((2, 2, 2))
        np.add.at(transition_counts, (sequence.edges[1:], labels[:-1], labels[1:]), 1)
        return np.concatenate([labels @ sequence.features, transition_counts.ravel()])

    log_likelihood, gradient = 0, 0
    for sequence in sequences:
        labellings = np.array(list(product([0, 1], repeat=len(sequence.labels))))
        feature_counts = np.array(
            [count_features(sequence, labels) for labels in labellings]
        )
        potentials = np.exp(
            feature_counts @ np.concatenate([model.weights, model.transitions.ravel()])
        )
        assert (
            model.decode(sequence.features, sequence.edges)
            == labellings[potentials.argmax()].tolist()
        )
        log_likelihood += np.log(
            potentials[(labellings == sequence.labels).all(axis=1)] / potentials.sum()
        )
        gradient += (
            count_features(sequence, sequence.labels)
            - potentials @ feature_counts / potentials.sum()
        )
    np.testing.assert_allclose(
        np.append(*CrfLogLikelihood(sequences).at(model)),
        np.append(log_likelihood, gradient),
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_handwritten_layouts(model, layout):
    assert extraction.predict_main_text(LAYOUTS[layout], model) == ARTICLE_TEXT


@pytest.mark.parametrize("layout", handwritten_pages.LAYOUTS)
def test_extracts_varied_articles_in_full_without_boilerplate(model, layout):
    for seed in range(10):
        html, article = handwritten_pages.handwritten_page(layout, seed)
        assert extraction.predict_main_text(html, model) == article


def test_accuracy_on_held_out_generated_pages(model):
    predicted, expected = set(), set()
    for seed in range(10_000, 10_300):
        html, main_text = generate_page(seed)
        predicted |= {
            (seed, line)
            for line in extraction.predict_main_text(html, model).splitlines()
        }
        expected |= {(seed, line) for line in main_text.splitlines()}
    assert len(predicted & expected) > 0.98 * max(len(predicted), len(expected))


def test_job_extracts_article_from_every_sample_page(spark, medium_dir):
    result = collect_by_key(jobs.page_main_texts(spark, medium_dir))
    pages = read_table(spark, medium_dir, "pages").collect()
    assert len(result) == len(pages)
    for page_id, url, html in pages:
        parts = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        assert result[page_id] == (page_id, url, text, len(text))


def test_edge_case_pages(spark, model):
    paragraphs = [f"{prose(seed, 12)}." for seed in range(5000)]
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{NAV_LINKS_HTML}</nav>"),
        (4, "u", "<div>" * 20_000 + f"<h1>A title</h1>{BODY_HTML}"),
        (5, "u", f"<article><p>{'<p>'.join(paragraphs)}"),
        *[(6, None, LAYOUTS["table"])] * 2,
        (None, "u", LAYOUTS["table"]),
    ]
    result = collect_by_key(
        extraction.extract_main_text(make_pages_df(spark, rows), model)
    )
    assert [result[page_id].text for page_id in sorted(result)] == [
        "",
        "",
        "",
        ARTICLE_TEXT,
        "\n".join(paragraphs),
        ARTICLE_TEXT,
    ]
    assert result[6].url is None
    assert extraction.extract_main_text(make_pages_df(spark, []), model).collect() == []
