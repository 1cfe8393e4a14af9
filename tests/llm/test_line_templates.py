"""Test line template mining against a pure-Python implementation of the same parse tree."""

import math
import re
from collections import Counter, defaultdict

from quern.llm import jobs
from quern.llm.line_templates import drop_recurring_lines, find_recurring_lines
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, read_sample_rows


def parsed(line):
    tokens = re.findall(r"[^ \t-\r]+", line)
    masked = ["<*>" if re.search("[0-9@]|://", token) else token for token in tokens]
    return tuple(masked if 2 * masked.count("<*>") <= len(tokens) else tokens)


def reference_template_removal(rows):
    texts_by_pattern = defaultdict(set)
    for _, text in rows:
        for pattern in filter(None, map(parsed, text.split("\n"))):
            texts_by_pattern[pattern].add(text)
    token_counts = Counter()
    for pattern, texts in texts_by_pattern.items():
        token_counts.update(
            {
                (len(pattern), pattern[:3], field): len(texts)
                for field in enumerate(pattern)
            }
        )
    templates = {}
    texts_by_template = defaultdict(set)
    for pattern, texts in texts_by_pattern.items():
        support = [
            token_counts[len(pattern), pattern[:3], field]
            for field in enumerate(pattern)
        ][3:]
        median_support = (
            sorted(support, reverse=True)[math.ceil(len(support) / 2) - 1]
            if support
            else 0
        )
        keep_token = [True] * 3 + [
            median_support < 5 or n >= 5 and 2 * n > median_support for n in support
        ]
        templates[pattern] = tuple(
            token if keep_token[i] else "<*>" for i, token in enumerate(pattern)
        )
        texts_by_template[templates[pattern]] |= texts
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    for doc_id, text in rows:
        lines = [
            (line, texts_by_template[templates.get(parsed(line))])
            for line in text.split("\n")
        ]
        retained_lines = [
            line
            for line, matches in lines
            if len(matches) < 5 or min(matches, key=min_id_by_text.get) == text
        ]
        yield doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines)


def test_job_matches_reference_implementation(spark, data_dir):
    expected = list(
        reference_template_removal(
            read_sample_rows(data_dir, "documents", "doc_id", "text")
        )
    )
    assert sum(row[2] for row in expected) > 100
    assert_rows(jobs.texts_without_boilerplate(spark, data_dir), expected)


def test_variable_fields_become_wildcards(spark):
    bodies = [f"It was a {prose(n, 6)}\n\n{n} {n + 1} {n + 2}" for n in range(8)]
    rows = [
        (n, f"This was posted  by {prose(n, 1)} on day {n}\r\n{body}\nPage {n} of nine")
        for n, body in enumerate(bodies)
    ]
    docs = make_documents_df(spark, rows)
    templates = find_recurring_lines(docs).select("template", "n_texts").distinct()
    assert_rows(
        templates, [("This was posted by <*> on day <*>", 8), ("Page <*> of nine", 8)]
    )
    cleaned_df = drop_recurring_lines(docs, keep_first=False).select(
        "row.doc_id", "row.text"
    )
    assert_rows(cleaned_df, enumerate(bodies))


def test_duplicates_and_edge_case_rows(spark):
    long_line = prose("long", 30_000)
    duplicate_rows = [(n, f"copied text\n{long_line}") for n in range(6)]
    distinct_rows = [(n // 2 + 10, f"{prose(n, 5)}\n{long_line}") for n in range(5)]
    docs = make_documents_df(
        spark, [*duplicate_rows, *distinct_rows, (20, long_line), *EDGE_CASE_ROWS]
    )
    expected = [
        *duplicate_rows,
        *((n, text.split("\n")[0]) for n, text in distinct_rows),
        (20, ""),
        *EDGE_CASE_ROWS,
    ]
    assert_rows(
        drop_recurring_lines(docs).select("row.*"),
        make_documents_df(spark, expected).collect(),
    )


def test_empty_table(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).collect() == []
