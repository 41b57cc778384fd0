"""Tests for HTML block parsing, the min-cut solver and main text extraction."""

import random
import re
import time
from html import unescape
from itertools import combinations, product

import pytest

from aerotally.llm import queries
from aerotally.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from aerotally.llm.html_blocks import parse_blocks
from aerotally.llm.min_cut import solve_min_cut
from aerotally.llm.tables import read_pages
from tests.llm.corpus import random_text
from tests.support import multiset, frame, rows

LINES = [
    "A headline",
    random_text(1, 60) + ".",
    "Yes.",
    "A subheading",
    random_text(2, 40) + ".",
    "The end",
]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(*LINES)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
    + "</ul>"
)
BOILERPLATE = f"<p>{random_text(3, 150)}.</p>"
PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{BOILERPLATE}</header><nav>{MENU}</nav><main><article>{ARTICLE}
        <footer>By someone</footer></article><section id="comments"><h2>Replies</h2>
        <article>{BOILERPLATE}</article></section></main><aside>{BOILERPLATE}</aside><footer>{BOILERPLATE}""",
    "classes": f"""<div class="cookie-notice">{BOILERPLATE}</div><div id="topMenu">{MENU}</div>
        <div class="post tag-social"><div class="entry-content">{ARTICLE}
        <div class="ad-slot">{BOILERPLATE}</div></div></div><div class="sidebar">{BOILERPLATE}</div>
        <div class="comment-content">{BOILERPLATE}</div>""",
    "main only": f"<div>{BOILERPLATE}</div><main>{ARTICLE}<form>Your name <input></form></main>",
    "no hints": f"<div>{MENU}</div><div>{ARTICLE}</div><div>{MENU}<div>© Example Ltd.</div></div>",
    "unmarked comments": f"""<div class="a1">{BOILERPLATE}</div><div><div class="b2">{ARTICLE}</div>
        <div><h3>Three replies</h3>{f"<div><b>A reader</b>{BOILERPLATE}</div>" * 3}</div></div>""",
    "articles as comments": f"""<article>{ARTICLE}<article>{BOILERPLATE}</article></article>
        <article><h2>Next story</h2>{BOILERPLATE}</article>""",
    "sections": """<div><h1>{}</h1><section><p>{}<ul><li>{}</ul></section>
        <section><h2>{}</h2><p>{}<p>{}</section></div>""".format(
        *LINES
    ),
    "line breaks": f"<div>{MENU}</div><div>{'<br>'.join(LINES)}</div><div>© Example Ltd.</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>© Example Ltd.</table>",
    "wrapped": f'<body class="ads"><form><div class="sidebar-layout"><article>{ARTICLE}{MENU}',
    "own header": """<article><header><h1>{}</h1>1 May</header>
        <p>{}<p>{}<h2>{}</h2><p>{}<p>{}""".format(
        *LINES
    ),
}


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(PAGE_LAYOUTS[layout]) == "\n".join(LINES)


def test_fitted_weights_generalize_to_unseen_layouts(spark, sample):
    weights = fit_block_classifier(read_pages(spark, sample), sample_pages=100)
    assert weights != PRIOR_WEIGHTS
    assert {extract_page_text(html, weights) for html in PAGE_LAYOUTS.values()} == {
        "\n".join(LINES)
    }


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a &amp;amp; b&#233;&#x21; &lt;i&gt;\n\t c </p>", ["a &amp; bé! <i> c"]),
        (
            "<P>un<B>broken</B> <i>words</i><p>next<br>line",
            ["unbroken words", "next", "line"],
        ),
        (
            '<script>let s = "</p><p>x";</script><style>p{}</style>y<!-- <p>z</p> -->',
            ["y"],
        ),
        ("""<p title="a > b" id='>'>1 < 2 <3</p></div></p>""", ["1 < 2 <3"]),
        (
            '<title>t</title><p hidden>a<p style="display: none">b<p>c<button>d</button>',
            ["c"],
        ),
        (
            "<svg/>a<select><option>b</select><noscript>c</noscript><script>never closed",
            ["a"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul>cut off <a href=",
            ["a", "b", "c", "cut off"],
        ),
    ],
)
def test_parse_blocks_returns_visible_text(html, expected):
    assert [block.text for block in parse_blocks(html)] == expected


def test_ambiguous_block_takes_label_of_adjacent_blocks():
    ambiguous = "<div>Plain words</div>"
    link = '<div><a href="/">Home</a></div>'
    assert "Plain" in extract_page_text(
        f"<div>{BOILERPLATE * 3}{ambiguous}{BOILERPLATE}</div>"
    )
    assert "Plain" not in extract_page_text(
        f"<div>{BOILERPLATE * 3}{link}{ambiguous}{link}</div>"
    )


@pytest.mark.parametrize(
    "unit", ["<div>word ", "<p><b>word</i>", '<a x="', "<!--", "<", "<li></ul>w"]
)
def test_pathological_markup_takes_linear_time(unit):
    start_time = time.process_time()
    extract_page_text("<article>" + unit * 20_000)
    assert time.process_time() - start_time < 10


def test_min_cut_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        gains = [rng.randint(-9, 9) for _ in range(rng.randint(0, 7))]
        pairs = combinations(range(len(gains)), 2)
        edges = [(a, b, rng.randint(0, 5)) for a, b in pairs if rng.random() < 0.5]

        def score_labels(labels):
            cut_cost = sum(weight for a, b, weight in edges if labels[a] != labels[b])
            return sum(
                gain for gain, label in zip(gains, labels) if label
            ) - cut_cost, -sum(labels)

        best_labels = max(product((False, True), repeat=len(gains)), key=score_labels)
        assert solve_min_cut(gains, edges) == list(best_labels)


def test_page_texts_returns_full_article_text(spark, corpus_dir):
    def extract_article(html):
        inner_html = "".join(re.findall(r"(?s)<article>(.*)</article>", html or ""))
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split(r"<[^>]+>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read_pages(spark, corpus_dir).collect()
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert rows(queries.page_texts(spark, corpus_dir)) == multiset(*expected)


def test_preserves_columns_of_edge_case_pages(spark):
    long_html = "<article>" + "<p>word</p>" * 30_000
    data = [
        (None, None, 1, 2),
        (1, long_html, 1, 2),
        (1, long_html, 1, 2),
        (2, f"<nav>{BOILERPLATE}", 1, 2),
    ]
    pages = frame(spark, "page_id long, html string, lot int, text int", data)
    actual = extract_main_text(pages, fit_block_classifier(pages))
    long_row = (1, 1, "\n".join(["word"] * 30_000))
    assert rows(actual.drop("html")) == multiset(
        (None, 1, ""), long_row, long_row, (2, 1, "")
    )
