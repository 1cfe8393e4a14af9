"""Test crawl jobs on a small synthetic site, and on the sample tables against a breadth-first search."""

import html
import re
from datetime import datetime
from urllib.parse import urldefrag, urljoin

import pytest
from quern.plans.crawl import duckdb_sql as sql
from quern.plans.crawl import jobs
from tests.helpers import assert_rows, run_sql

SITE = "http://sayings.example"
HOME, ONE, TWO, TAG = (
    f"{SITE}/{path}" for path in ("", "page/1/", "page/2/", "tag/wit/")
)
ALL_JOBS = (
    jobs.crawl_site_quotes,
    jobs.crawl_tag_quotes,
    jobs.crawl_pager_reach,
    jobs.crawl_author_profiles,
    jobs.crawl_quote_store,
    jobs.crawl_page_archive,
    jobs.crawl_quote_records,
    jobs.crawl_link_graph,
    jobs.crawl_page_outlines,
)


def make_quote_html(text, author="Ada", tags=()):
    links = "".join(f'<a class="tag" href="/tag/{tag}/">{tag}</a>' for tag in tags)
    return f"""<div class="big quote"><span class="text">{text}</span>
        <span>by <small class="author">{author}</small><!-- --> <a href="/author/{author}#x">who</a>
        </span><div class="tags"><meta content="1" /  >{links}</div></div>"""


def make_pager_html(**links):
    items = (
        f'<li class="{css_class}"><a href="{href}">'
        for css_class, href in links.items()
    )
    return '<ul class="pager">' + "".join(items)


DECOY_HTML = """<script>'<div class="quote">'</script><!-- <li class="next"><a href="/no"> -->
    <div class="quote-of-day"></div></b><aside class="tags"><a class="tag">side</a></aside>"""
PAGES = {
    HOME: f"<title>T</title><h1 id=h>A &amp; B</h1>x{DECOY_HTML}"
    + make_quote_html("A &amp; b <em>c</em>", tags=["wit", "wit"])
    + make_pager_html(next="page/2/"),
    ONE: make_quote_html("One", "Bo") + make_pager_html(next="../2/#top"),
    TWO: make_quote_html("One", "Bo", ["z", "é"])
    + '<div class="quote"></div>'
    + make_pager_html(next="/page/3/", previous=ONE),
    TAG: make_quote_html("Tagged")
    + make_pager_html(next="")
    + make_pager_html(next=TWO),
    f"{SITE}/author/Ada": """<h3 class="author-title"> Ada\n </h3>
        <p><span class="author-born-location">in in Town</span>
        <div class="author-description">Hi""",
    f"{SITE}/author/Unlinked": '<h3 class="author-title">Nobody</h3>',
    "noslash": "",
}
EARLY = datetime(2023, 3, 1)
LATE = datetime(2023, 3, 2)
RESPONSES = [
    (1, HOME, LATE, 200, "text/html", make_quote_html("Tied, but fetched first")),
    *(
        (10 + n, url, LATE, 200, "text/html", body)
        for n, (url, body) in enumerate(PAGES.items())
    ),
    (30, ONE, EARLY, 200, "text/html", make_quote_html("Stale")),
    (31, TWO, LATE, 500, "text/html", make_quote_html("Error page")),
    (32, TAG, LATE, 200, "text/html", None),
    (
        33,
        f"{SITE}/page/3/",
        LATE,
        200,
        "application/json",
        make_quote_html("Not a page"),
    ),
]


@pytest.fixture(scope="module")
def sample(data_dir, run_jobs):
    return run_jobs(data_dir, [jobs.crawl_site_quotes, jobs.crawl_page_archive])


def test_sample_site_quotes_match_breadth_first_crawl(sample):
    pages = {row[0]: row[-1] for row in run_sql(sql.ARCHIVED_PAGES, sample.data_dir)[1]}
    queue = [(url, 0) for url in pages if url.count("/") == 3 and url.endswith("/")]
    visited, expected = set(), []
    for url, depth in queue:
        if url in pages and url not in visited:
            visited.add(url)
            body = re.sub(
                r"<script>.*?</script>|<!--.*?-->|<aside.*", "", pages[url], flags=re.S
            )
            links = re.findall(r'<li class="next"><a href="(.*?)"', body)
            queue += [(urldefrag(urljoin(url, link)).url, depth + 1) for link in links]
            for pos, block in enumerate(
                re.split(r'<div class="(?:\w+ )?quote">', body)[1:]
            ):
                text, author, tags = (
                    list(
                        map(
                            html.unescape,
                            re.findall(rf'class="{css_class}"[^>]*>([^<]+)', block),
                        )
                    )
                    for css_class in ("text", "author", "tag")
                )
                expected.append(
                    (url, pos, depth, *(text or [None]), *(author or [None]), tags)
                )
    assert_rows(sample[jobs.crawl_site_quotes], expected)
