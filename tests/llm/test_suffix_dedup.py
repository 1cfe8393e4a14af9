"""Test repeated-passage removal against a brute-force count of sliding byte windows."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quern.llm import jobs
from quern.llm.multikey_sort import to_byte_matrix, multikey_quicksort
from quern.llm.suffix_dedup import remove_repeated_passages
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    perturb_text,
    prose,
    read_sample_rows,
)


def brute_force_dedup(rows, length):
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, encoded_texts, strict=True):
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], retained_bytes


def make_edge_case_rows(length):
    rng = random.Random(length)
    passage = prose("passage", length)
    texts = [
        f"{prose(n, n)}{passage[: length + n % 7 - 3]}{prose(-n, 30)}"
        for n in range(40)
    ]
    texts += [
        f"{prose(n + 50, 20)} {passage[n:]} {prose(n + 90, 9)}" for n in range(40)
    ]
    texts += [perturb_text(prose("story", 300), n, 6) for n in range(6)]
    texts += ["".join(rng.choices("a\x00", k=60)) for _ in range(20)]
    texts += [
        "z" * length,
        "y" * (length + 1),
        "é😀" * length,
        "ab" * 3000,
        prose("long", 20_000),
    ]
    return [
        *enumerate(texts),
        *[(None, prose("twin", 60))] * 2,
        (1, prose(0.5, 60)),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    ("length", "bucket"), [(200, 100_000), (200, 40), (12, 600), (1, 50_000)]
)
def test_removal_is_exact_regardless_of_bucket_boundaries(spark, length, bucket):
    rows = make_edge_case_rows(length)
    result_rows = remove_repeated_passages(
        make_documents_df(spark, rows), length, bucket
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, length), key=repr)


def test_job_matches_brute_force(spark, small_data_dir):
    rows = read_sample_rows(small_data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_dedup(rows, 200)
    ]
    assert_rows(jobs.repeated_passages(spark, small_data_dir), expected)


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


@settings(deadline=None)
@given(st.lists(st.text("aé", max_size=12).map(str.encode), min_size=1))
def test_multikey_quicksort_matches_builtin_sort(strings):
    assert [
        strings[i] for i in multikey_quicksort(to_byte_matrix(strings, 24))
    ] == sorted(strings)
