"""Tests for main-text extraction on synthetic pages that the decision tree was not trained on."""

import html
import random
import re
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dialmart.llm.decision_tree import fit_tree
from dialmart.llm.html_blocks import FEATURE_NAMES, text_blocks
from dialmart.llm.main_text import (
    default_tree,
    extract_main_text,
    main_texts,
    train_block_tree,
)
from dialmart.llm.page_layouts import MAIN_WORD, generate_example_pages
from dialmart.llm.queries import page_texts
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

FIRST, SECOND, CHATTER = (
    " ".join(generate_text(seed, 60).split()) for seed in range(3)
)
MENU_HTML = "<ul>" + "<li><a href='/x'>Section name</a>" * 5 + "</ul>"
NOTE = " ".join(CHATTER.split()[:18])
COMMENT_HTML = f"<div><a href='/u'>Some reader</a><p>{CHATTER}</p></div>"
ARTICLE_HTML = (
    f"<h1>A title</h1><p>{FIRST}<p>Short.</p><h2>Part two</h2><p>{SECOND}</p>"
)

PAGES = {
    "landmarks": f"<header>Site {MENU_HTML}</header><main><article>{ARTICLE_HTML}</article><aside>{CHATTER}</aside></main>",
    "comments": f"<article>{ARTICLE_HTML}<div id='readerComments'><article><p>{CHATTER}</article></div></article>",
    "classes": f"<div class='cookie-bar'>{CHATTER}</div><div class='post-body tag-social'>{ARTICLE_HTML}</div><p>(c) Site",
    "unmarked": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>All rights reserved.</div>",
    "wrapped": f"<body class='sidebar'><form><div class='ads-on'><main>{ARTICLE_HTML}</main></div>Sign in here</form>",
    "inserts": f"<article>{ARTICLE_HTML}<div class=ad>{CHATTER}</div><p hidden>x<p style='display: none'>y</article>",
    "post header": "<div class=post><div class=post-header>"
    + ARTICLE_HTML.replace("</h1>", "</h1>By somebody</div>"),
    "cut off": f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}<a href='/nex",
    "unnamed comments": f"<main><div>{ARTICLE_HTML}</div><section><h3>Two replies</h3>{COMMENT_HTML * 2}</section></main>",
    "longer comments": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 9}</div>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article><article><h3><a href='/'>Next up</a></h3><p>{NOTE}</article></main>",
    "all is content": f"<div id='content'>{MENU_HTML}<div>{NOTE}</div><div>{ARTICLE_HTML}</div>{MENU_HTML}<div>{NOTE}</div></div>",
    "columns": f"<table><tr><td>{MENU_HTML}</td><td>{ARTICLE_HTML}</td><td>{NOTE}</td></tr></table><center>{NOTE}</center>",
    "no paragraphs": f"{MENU_HTML}<div><h1>A title</h1><div>{FIRST}</div><div>Short.</div><h2>Part two</h2>{SECOND}</div>",
    "site name": f"<div><h1>Site</h1><p>News daily</div>{MENU_HTML}<article>{ARTICLE_HTML.replace('h1', 'h2')}</article>{NOTE}",
    "title outside": f"<nav>{MENU_HTML}</nav>{ARTICLE_HTML.replace('</h1>', '</h1><article>')}</article><div>{NOTE}</div>",
    "introduction": f"{MENU_HTML}<article><div>{ARTICLE_HTML.replace('<p>Short', '</div><div><p>Short')}</div></article>",
    "one form": f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{NOTE}</div></form>",
}


def extract_page_text(page: str) -> str:
    return main_texts(pa.array([page]), default_tree())[0].as_py()


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert (
        extract_page_text(PAGES[layout])
        == f"A title\n{FIRST}\nShort.\nPart two\n{SECOND}"
    )


def test_strips_markup_decodes_entities_once_and_collapses_whitespace():
    page = (
        "<!DOCTYPE html><title>Tab</title><style>p{}</style><SCRIPT>var s = '</p><p>x';</SCRIPT><!-- <p>no -->"
        "<article><p title='a > b'> 1 < 2 &amp;lt;\n\t <b>bo</b>ld&nbsp;&#233;&#x1F600;&copy </p></i>two<br>lines"
    )
    assert text_blocks(page)[0] == ["1 < 2 &lt; bold é😀©", "two", "lines"]


def test_features_include_word_count_and_link_density_of_block_and_neighbours():
    _, features = text_blocks(
        "<p>one two<p>three <a href=x>four five six</a><p><a href=y>seven</a>"
    )
    assert dict(zip(FEATURE_NAMES[:6], features[1])) == {
        "words": 4,
        "link_density": 0.75,
        "previous_words": 2,
        "previous_link_density": 0,
        "next_words": 1,
        "next_link_density": 1,
    }


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<div>", "</div>", "<b>x", "<!--", "<a b='", "<script>", "&#1", "9"],
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text("&#" + piece * 100_000)
    assert time.process_time() - start_time < 10


def test_random_tag_sequences_yield_finite_features_for_every_block():
    tags = "h1 article main div p a b li td table nav form section br".split()
    fragments = [
        *map("<{}>".format, tags),
        *map("</{}>".format, tags),
        "<a href=x>",
        "<i class=post>",
        "x ",
        NOTE,
    ]
    rng = random.Random(0)
    for _ in range(5000):
        texts, features = text_blocks(
            "".join(
                rng.choices(
                    fragments, [1] * (len(fragments) - 2) + [5, 5], k=rng.randrange(40)
                )
            )
        )
        assert np.isfinite(
            np.array(features, float).reshape(len(texts), len(FEATURE_NAMES))
        ).all()


def test_default_tree_is_accurate_on_unseen_page_content():
    blocks = [
        pair
        for page in generate_example_pages(5, seed=1)
        for pair in zip(*text_blocks(page))
    ]
    predicted = (
        default_tree().predict(np.array([features for _, features in blocks], float))
        >= 0.5
    )
    assert np.mean(predicted == [MAIN_WORD in text for text, _ in blocks]) > 0.99


def test_tree_learns_nested_thresholds_and_does_not_split_constant_features():
    features = np.array([[a, b] for a in range(10) for b in range(10)], float)
    labels = (features[:, 0] > 3) & (features[:, 1] < 7)
    assert list(fit_tree(features, labels, 2, 1).predict(features)) == list(labels)
    assert (
        fit_tree(np.zeros((4, 1)), np.array([0, 1, 1, 1]), 5, 1).predict(features[:1])
        == 0.75
    )


def test_extraction_handles_edge_case_rows_and_custom_tree(spark):
    long_page = f"<article>{f'<p>{FIRST}' * 5000}<p>End</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}</nav>"),
        (None, "plain"),
        (None, "plain"),
        (4, long_page),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id int, html string")
    )
    actual = collect_sorted_rows(
        extract_main_text(pages.withColumn("text", pages.page_id)),
        "page_id",
        "text",
        "row",
    )
    texts = ["plain", "plain", "", "", "", f"{FIRST}\n" * 5000 + "End"]
    assert actual == [
        (page_id, text, "mine")
        for page_id, text in zip([None, None, 1, 2, 3, 4], texts, strict=True)
    ]
    assert extract_main_text(pages.limit(0)).count() == 0

    menu_examples = spark.createDataFrame(
        [(PAGES["unmarked"], "Section name")] * 5, "html string, text string"
    )
    extracted = extract_main_text(
        pages.filter("page_id = 3"), train_block_tree(menu_examples)
    )
    assert extracted.first().text == "\n".join(["Section name"] * 5)


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(f"{sample}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert collect_sorted_rows(page_texts(spark, sample)) == sorted(expected)
