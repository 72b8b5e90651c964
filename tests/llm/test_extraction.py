"""Tests for main text extraction. All pages, comments and ads are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from claimloom.llm import queries
from claimloom.llm.boosting import BoostedTrees
from claimloom.llm.dom import Dom
from claimloom.llm.extraction import extract_main_text, fit_extractor
from claimloom.llm.forest import DomForest
from claimloom.llm.layouts import SyntheticPage
from tests.llm.corpus import create_df, sort_rows, generate_text, read_table_rows

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    "Fish & chips",
    generate_text(1, 70),
    "Short.",
    generate_text(2, 45),
    generate_text(3, 25),
]
ARTICLE_HTML = (
    f"<h1>Fish &amp; chips</h1>{''.join(f'<p>{block}</p>' for block in BLOCKS[1:])}"
)
MENU_HTML = "<ul>" + "<li><a href='/x'>Section</a></li>" * 5 + "</ul>"
COMMENTS_HTML = "".join(
    f"<div class='{{0}}'><b>reader{seed}</b><p>{generate_text(seed, 90)}</p></div>"
    for seed in range(10, 14)
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}<aside>{generate_text(4, 30)}</aside>
        </article><section id=comments>{COMMENTS_HTML.format("comment")}</section></main><footer>{generate_text(5, 20)}</footer>""",
    "named": f"""<div id=cookieBar><p>{generate_text(6, 30)}</p></div><div class=top-nav>{MENU_HTML}</div><div class="has-sidebar">
        <div class=post-body>{ARTICLE_HTML.replace("<p>Short", f"<div class=advert>{generate_text(7, 20)}</div><p>Short")}</div>
        <div class=sidebar><p>{generate_text(8, 200)}</p></div></div><div class=replies>{COMMENTS_HTML.format("x")}</div>""",
    "unnamed": f"""<div class=a1>{MENU_HTML}</div><div class=a2><div class=a3>{ARTICLE_HTML}</div><div class=a4><h3>See</h3>{MENU_HTML}
        </div></div><div class=a5>{generate_text(9, 12)}<input><button>Go</button></div><div class=a6>{generate_text(5, 9)}</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>{generate_text(5, 6)} <a>Imprint</a></table>",
    "one form": f"<form id=page><div class=menu>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div class=footer>Ours</div></form>",
    "hidden": f"<article>{ARTICLE_HTML}<div style='display: none'><p>{generate_text(4, 30)}</p></div></article>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(create_df(spark, [], PAGE_SCHEMA))


def texts(spark, model, pages):
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
    return [
        row.text
        for row in sorted(
            extract_main_text(create_df(spark, rows, PAGE_SCHEMA), model).collect()
        )
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "<P title='x>y'>&lt;p&gt; &#233;&#xE9;&eacute;&amp;amp;&nbsp;1 < 2</P>",
            ["<p> ééé&amp; 1 < 2"],
        ),
        (
            "<title>t</title><script>'</p>'</SCRIPT ><style>p{}</style>a<!-- <p>x --><svg><text>y</text></svg>b",
            ["ab"],
        ),
        ("<ul><li>a<li>b</ul></div>c<svg/>d<select>e<script>f", ["a", "b", "cde"]),
        ("a<p class='never closed", ["a"]),
        ("&#" + "9" * 5_000 + ";", ["�"]),
    ],
    ids=["inline", "references", "unshown", "unclosed", "cut off", "endless number"],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert list(Dom(page).texts.values()) == blocks


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4_000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0) ^ (features[:, 2] > 0.5)
    trees = BoostedTrees.fit(features[:3_000], labels[:3_000], trees=20, depth=3)
    assert np.mean((trees.log_odds(features[3_000:]) > 0) == labels[3_000:]) > 0.97


def test_decode_returns_optimal_labeling_under_parent_constraint():
    page = "<div><p>a</p><div>b<p>c</div></div>d"
    forest = DomForest([page])
    parents = [node[0] for node in Dom(page).nodes]
    labelings = np.arange(1 << len(parents))[:, None] >> np.arange(len(parents)) & 1
    valid_labelings = labelings[(labelings <= labelings[:, parents]).all(axis=1)]
    for log_odds in np.random.default_rng(0).normal(size=(200, len(parents))):
        assert (
            forest.decode(log_odds).tolist()
            == valid_labelings[np.argmax(valid_labelings @ log_odds)].tolist()
        )


def test_extracts_main_text_from_handwritten_layouts(spark, model):
    assert dict(zip(LAYOUTS, texts(spark, model, LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, "\n".join(BLOCKS)
    )


def test_model_generalizes_to_unseen_synthetic_pages(spark, model):
    pages = [SyntheticPage(seed) for seed in range(10**6, 10**6 + 400)]
    extracted_texts = texts(spark, model, [page.html for page in pages])
    assert (
        np.mean([text == page.text for text, page in zip(extracted_texts, pages)])
        > 0.85
    )


def test_handles_edge_case_pages(spark, model):
    long_page = "<article>" + "<p>Many words in a row.</p>" * 50_000
    nested_page = "<div>" * 20_000 + f"<article>{ARTICLE_HTML}"
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<script>x"),
        (4, "u", long_page),
        (5, "u", nested_page),
        (5, "u", nested_page),
    ]
    expected = [
        "",
        "",
        "",
        "\n".join(["Many words in a row."] * 50_000),
        "\n".join(BLOCKS),
        "\n".join(BLOCKS),
    ]
    actual = extract_main_text(create_df(spark, rows, PAGE_SCHEMA), model).collect()
    assert sort_rows(actual) == sort_rows(
        (*row[:2], text) for row, text in zip(rows, expected)
    )
    assert texts(spark, model, [f"<nav>{MENU_HTML}</nav><footer>Ours</footer>"]) == [""]
    assert texts(spark, model, []) == []


def test_query_extracts_article_text_from_every_page(spark, generated):
    def extract_article(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text_blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, text_blocks))

    pages = read_table_rows(generated, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sort_rows(
        queries.page_texts(spark, generated.folder).collect()
    ) == sort_rows(expected)
