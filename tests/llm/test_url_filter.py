"""Test URL rules against a reference matcher and reputation scoring on synthetic hosts."""

import re

import pytest

from quern.llm import jobs
from quern.llm.url_filter import (
    RULE_SCHEMA,
    compute_host_reputation,
    classify_urls,
    label_pages,
)
from quern.sources.tables import from_records, read_table
from tests.helpers import assert_rows
from tests.llm.corpus import make_documents_df, read_sample_rows

PAGE_SCHEMA = "page_id long, url string"
OUTCOME_SCHEMA = "url string, bad boolean"
COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def reference_url_verdict(page_id, url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in jobs.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda r: len(r[0]), default=(None, "allow")),
    )


def make_outcomes_df(spark, host_counts):
    rows = [
        (f"http://{host}/{n}", n < n_bad)
        for host, n_pages, n_bad in host_counts
        for n in range(n_pages)
    ]
    return make_documents_df(
        spark, [*rows, (None, None), ("http://a.good.com/", None)], OUTCOME_SCHEMA
    )


def test_job_applies_url_rules(spark, data_dir):
    expected = [
        reference_url_verdict(*row)
        for row in read_sample_rows(data_dir, "pages", "page_id", "url")
    ]
    assert_rows(jobs.url_verdicts(spark, data_dir).select(COLUMNS), expected)


def test_labels_propagate_to_pages_with_matching_text(spark, data_dir):
    tables = [
        read_table(spark, data_dir, name) for name in ("pages", "documents", "labels")
    ]
    outcomes = [row.bad for row in label_pages(*tables).collect()]
    assert len(outcomes) > 0.3 * tables[0].count()
    assert 0 < sum(outcomes) < 0.5 * len(outcomes)


def test_edge_case_urls_and_empty_tables(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://EXAMPLE.org/en/12?x#y",
        "http://a.org",
    ]
    urls += ["x://É.org?/es/", "http://notexample.org/es/", "http://com/de/\n"]
    urls += ["http://a.com:1/de/", "a://b://example.org/es/"]
    urls += ["http://w.example.org/es/" + "x" * 100_000]
    rows = [*enumerate(urls), (None, urls[4]), (4, urls[4])]
    rules = from_records(spark, jobs.URL_RULES, RULE_SCHEMA)
    outcomes = make_outcomes_df(spark, [])
    classified_df = classify_urls(
        make_documents_df(spark, rows, PAGE_SCHEMA), outcomes, rules
    )
    assert_rows(
        classified_df.select(COLUMNS), [reference_url_verdict(*row) for row in rows]
    )
    assert (
        classify_urls(
            make_documents_df(spark, [], PAGE_SCHEMA), outcomes, rules
        ).collect()
        == []
    )


def test_hosts_with_few_samples_inherit_domain_reputation(spark):
    host_counts = [
        (f"{subdomain}.site{n}.com", 30, 2 + n % 3)
        for n in range(20)
        for subdomain in "ab"
    ]
    host_counts += [(f"{subdomain}.spam.co.uk", 40, 38) for subdomain in "abc"]
    host_counts += [
        ("a.fine.co.uk", 60, 3),
        ("unlucky.site1.com", 1, 1),
        ("hacked.site2.com", 60, 50),
    ]
    expected_verdicts = {
        "new.spam.co.uk/": "block",
        "a.spam.co.uk/vetted": "allow",
        "new.fine.co.uk/": "allow",
        "unlucky.site1.com/": "allow",
        "hacked.site2.com/": "block",
        "a.site2.com/": "allow",
        "a.site3.com/": "block",
        "never.seen.example/": "allow",
    }
    rules = [
        ("allow", "spam.co.uk", "/vetted"),
        (None, "com", "/"),
        ("block", None, "/"),
    ]
    rules += [("allow", "site3.com", None), ("block", "SITE3.com", "")]
    pages = make_documents_df(
        spark, enumerate(f"https://{url}" for url in expected_verdicts), PAGE_SCHEMA
    )
    classified_df = classify_urls(
        pages,
        make_outcomes_df(spark, host_counts),
        make_documents_df(spark, rules, RULE_SCHEMA),
    )
    assert_rows(
        classified_df.select("page_id", "verdict"),
        enumerate(expected_verdicts.values()),
    )


def test_reputation_shrinks_sampling_noise_towards_mean(spark):
    outcomes = make_outcomes_df(
        spark, [(f"h{n}.site.com", 20, 3 + n % 3) for n in range(30)]
    )
    reputations = compute_host_reputation(
        from_records(spark, [], "host string"), outcomes
    ).collect()
    assert [row.bad_share for row in reputations] == pytest.approx(
        [0.2] * len(reputations), abs=0.005
    )
