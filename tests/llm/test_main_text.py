"""Test main-text extraction on known pages and the minimum cut against exhaustive search."""

import html
import itertools
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quern.llm import jobs
from quern.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    find_min_cut_source_side,
)
from quern.sources.tables import read_table
from tests.helpers import assert_rows
from tests.llm.corpus import make_documents_df, prose, read_sample_rows

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, each paired with its expected article blocks.
ONE, TWO, CHATTER = (f"{prose(n, length)}." for n, length in enumerate([70, 50, 25]))
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
STORY = f"<h1>Title</h1><p>{ONE}<p>Yes<p>{TWO}</p>"
STORY_BLOCKS = ["Title", ONE, "Yes", TWO]
PAGE_CASES = [
    (None, []),
    ("", []),
    (f"<nav>{MENU}</nav><script>'<p>no</p>'</script><!-- no --><![if x]><![bad[", []),
    (
        f"<div>{MENU}</div><div>{STORY}</div><div><p>Buy more things.</p>{MENU}</div>",
        STORY_BLOCKS,
    ),
    (
        f"<div>{CHATTER}</div><div><h1>Title</h1>{ONE}<br>Yes<br>{TWO}</div>{MENU}",
        STORY_BLOCKS,
    ),
    (f"<div><div>{ONE}</div><div>{TWO}</div></div><div>{CHATTER}</div>", [ONE, TWO]),
    (
        f"<article>{STORY}<ul><li>Salt<li>Rye</ul></article>",
        [*STORY_BLOCKS, "Salt", "Rye"],
    ),
    (
        f"<table><tr><td>{MENU}<td>{STORY}<td><p>All rights reserved</table>",
        STORY_BLOCKS,
    ),
    (
        f'<body class="sidebar"><form><header><h1>Site</h1></header><main>{STORY}',
        STORY_BLOCKS,
    ),
    (
        f'<div id="cookieNotice"><p>{CHATTER}</div><article>{STORY}<div class="ad">{CHATTER}</div>'
        f'{MENU}<section class="comments">{f"<article><p>{CHATTER}</article>" * 9}</section>'
        f"<form><p>{CHATTER}<button>Send</button></form><p hidden>{CHATTER}</article>",
        STORY_BLOCKS,
    ),
    (
        "<article><p>a&amp;b <b>c</b>d\n\t &#233;</i><br>e<style>p{}</style>",
        ["a&b cd é", "e"],
    ),
    ("<div>" * 5000 + f"<p>{ONE}" * 5000, [ONE] * 5000),
]


@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 5)), max_size=14
    ),
)
def test_min_cut_matches_brute_force(terminal_weights, edges):
    def compute_cost(source_side):
        cut_capacity = sum(
            capacity
            for a, b, capacity in edges
            if (a in source_side) != (b in source_side)
        )
        return cut_capacity - sum(terminal_weights[node] for node in source_side)

    candidates = (
        set(nodes)
        for size in range(8)
        for nodes in itertools.combinations(range(7), size)
    )
    assert find_min_cut_source_side(terminal_weights, edges) == min(
        candidates, key=compute_cost
    )


@pytest.mark.parametrize("is_trained", [False, True])
def test_extracts_main_text_across_layouts_and_edge_cases(spark, data_dir, is_trained):
    weights = fit_block_classifier(
        read_table(spark, data_dir, "pages").filter(str(is_trained))
    )
    assert (weights != list(PRIOR_WEIGHTS.values())) == is_trained
    rows = [
        *((n, f"u{n}", *page) for n, page in enumerate(PAGE_CASES)),
        *[(None, None, *PAGE_CASES[3])] * 2,
    ]
    actual = extract_main_text(
        make_documents_df(spark, [row[:3] for row in rows], PAGE_SCHEMA), weights
    )
    assert_rows(
        actual.drop("n_blocks"), [(n, url, blocks) for n, url, _, blocks in rows]
    )


def test_job_extracts_article_text(spark, data_dir):
    expected = []
    for page_id, url, page_html in read_sample_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page_html, re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(jobs.page_articles(spark, data_dir), expected)


def test_empty_table(spark):
    assert extract_main_text(make_documents_df(spark, [], PAGE_SCHEMA)).collect() == []
