"""Tests for main-text extraction on hand-written pages that differ from the training data. All pages are synthetic."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from daytally.llm import dom, extraction, queries
from daytally.llm.dom_features import Trees, select_content_nodes
from daytally.llm.layouts import MAIN_TEXT_PLACEHOLDER, Layout
from tests.llm.corpus import by_id, prose, with_conflicting_columns

ONE = prose(1, 45)
TWO = prose(2, 30)
CHAT = prose(3, 70)
BODY = f"<h1>The title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"The title\n{ONE}\n{TWO}"
LINKS = "<ul>" + '<li><a href="/a">Another page</a></li>' * 5 + "</ul>"
PAGES = {
    "semantic": (
        f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article><aside><p>{CHAT}</p></aside>"
        f'<section id="comments"><article><p>{CHAT}</p></article></section></main><footer><p>{TWO}</p></footer>'
    ),
    "named": (
        f'<div id="cookieBanner">{TWO}</div><div class="navbar">{LINKS}</div><div class="post-body">{BODY}</div>'
        f'<div class="comment-list">{f"<div><p>{CHAT}</p></div>" * 9}</div><div class="site-footer">{TWO}</div>'
    ),
    "anonymous": f"<div class=x1>{LINKS}</div><div class=x2>{BODY}</div><div class=x3>{LINKS}<p>Fine print</p></div>",
    "table layout": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td colspan=2><a href=/>Imprint</a> 2026</table>",
    "no container": f"<body><nav>{LINKS}</nav>{BODY}<footer>{TWO}</footer></body>",
    "misleading wrappers": f'<form><div class="has-sidebar">{BODY}</div><div class="sidebar">{TWO}</div></form>',
    "clutter inside": (
        f'<article><header><h1>The title</h1></header><p>{ONE}</p><div class="advert">{TWO}</div><p hidden>{TWO}</p>'
        f'<p>{TWO}</p><form><label>Mail</label><input></form><div class="comments"><p>{CHAT * 4}</p></div></article>'
    ),
    "inline adverts": f'<article>{BODY}<ins class="adsbygoogle">{TWO}</ins> <span class=ad><span>{TWO}</span>!</span>',
    "links inside": f"<article>{BODY}{LINKS}</article>",
    "two parts": f"<div id=content><div><h1>The title</h1><p>{ONE}</div><aside>Ad</aside><div><p>{TWO}</div></div>",
    "unnamed neighbours": f"<div><p>{TWO}</div><article>{BODY}</article><section><p>{CHAT}<p>{CHAT}</section>",
    "capitals and scripts": (
        f'<TITLE>Other</TITLE><SCRIPT>if (a < b) write("</p><article>x")</SCRIPT><!-- <p>{CHAT}</p> -->'
        f'<ARTICLE data-x="a>b">{BODY}<STYLE>p {{}}</STYLE><noscript>{CHAT}</noscript></ARTICLE>'
    ),
    "long comments": (
        f'<div class="story">{BODY}</div><div id="comments"><h2>Comments</h2>'
        f'{f"<div class=comment><div class=comment-body><p>{CHAT}</p></div></div>" * 20}</div>'
    ),
    "long sidebar": f"<main>{BODY}</main><aside><div class=text><p>{CHAT}</p><p>{CHAT}</p><p>{CHAT}</p></div></aside>",
}


@pytest.fixture(scope="module")
def no_pages(spark):
    return spark.createDataFrame([], "page_id bigint, html string")


@pytest.fixture(scope="module")
def model(no_pages):
    return extraction.fit_extractor(no_pages)


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_without_boilerplate(model, name):
    assert extraction.extract_main_texts([PAGES[name]], model) == [TEXT]


def test_decodes_entities_collapses_whitespace_and_keeps_short_blocks(model):
    html = (
        f"<article><h1> A &amp;amp; B&#33; </h1><p>{ONE}<p>un<b>brok</b>en\n\t<a href=x>link</a> 1 < 2<br>3<p> </p>"
        "<h2>Go</h2><ul><li>a<li>b</ul>loose<blockquote><p>&lt;p&gt;</blockquote><pre>x\n  y</pre><p>a<p>a"
    )
    expected_blocks = [
        "A &amp; B!",
        ONE,
        "unbroken link 1 < 2 3",
        "Go",
        "a",
        "b",
        "loose",
        "<p>",
        "x y",
        "a",
        "a",
    ]
    assert extraction.extract_main_texts([html], model) == ["\n".join(expected_blocks)]


def test_accuracy_on_held_out_layouts(model):
    pages = [Layout(seed).page([]) for seed in range(10_000, 10_300)]
    expected = [
        "\n".join(
            text for text in dom.parse([page]).texts if MAIN_TEXT_PLACEHOLDER in text
        )
        for page in pages
    ]
    assert (
        np.mean(np.array(extraction.extract_main_texts(pages, model)) == expected) > 0.9
    )


def test_selects_highest_scoring_consistent_node_set():
    trees = Trees(dom.parse(["<div>a<p>b</p><p></p></div><ul><li>c<li>d</ul>"]))
    masks = [
        np.array(flags) for flags in product([False, True], repeat=len(trees.index))
    ]
    valid_masks = [
        mask
        for mask in masks
        if ((trees.below(mask & (trees.chars > 0)) > 0) == mask).all()
    ]
    for scores in np.random.default_rng(0).normal(size=(200, len(trees.index))):
        assert (
            select_content_nodes(trees, scores).tolist()
            == max(valid_masks, key=scores.dot).tolist()
        )


def test_handles_empty_malformed_and_large_pages(spark, model, no_pages):
    long_text = "\n".join(prose(n, 20) for n in range(20_000))
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{TWO}</footer>", ""),
        ("<article><p>Hi</p></article>", "Hi"),
        (ONE, ONE),
        ("<div>" * 5_000 + BODY + "</p>" * 5_000, TEXT),
        (f"<article>{BODY}" + '<a b="' * 20_000, TEXT),
        (f"<article>{BODY}<p>&#{'9' * 5_000};<!--" + "<!" * 20_000, f"{TEXT}\n\ufffd"),
        ("<article><p>" + long_text.replace("\n", "<p>"), long_text),
    ]
    pages_df = spark.createDataFrame(
        [(n, html) for n, (html, _) in enumerate(cases)], no_pages.schema
    )
    actual = by_id(
        extraction.extract(
            with_conflicting_columns(pages_df, "text", "n_chars"), model
        ).drop("html"),
        "page_id",
    )
    assert [actual[n][1:] for n in range(len(cases))] == [
        (text, len(text)) for _, text in cases
    ]
    assert extraction.extract(no_pages, model).isEmpty()


def test_extracts_exact_article_text_from_every_sample_page(spark, medium_dir):
    actual = by_id(queries.page_texts(spark, medium_dir), "page_id")
    for page in queries.read_table(spark, medium_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        normalized_blocks = [
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        ]
        assert actual[page.page_id].text == "\n".join(normalized_blocks)
