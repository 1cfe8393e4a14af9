"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quern.llm import jaccard_join, jobs
from quern.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
)
from quern.llm.signature_tree import (
    Level,
    build_shared_token_bitmaps,
    find_similar_leaves,
)
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    perturb_text,
    prose,
    read_sample_rows,
)


def find_similar_pairs(sets, threshold_pct):
    return [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if 0 < threshold_pct * max(len(a), len(b)) <= 100 * min(len(a), len(b))
        and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def brute_force_components(rows, shingle_size, threshold_pct):
    tokenized_texts = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized_texts
    ]
    components = [{i} for i in range(len(rows))]
    degree = [0] * len(rows)
    for a, b in find_similar_pairs(shingle_sets, threshold_pct):
        degree[a] += 1
        degree[b] += 1
        for member in (merged := components[a] | components[b]):
            components[member] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip(
            (row[0] for row in rows),
            map(len, shingle_sets),
            component_ids,
            degree,
            strict=True,
        )
    )


def make_near_duplicates():
    """Build rows with exact and near duplicates, chained edits and a large shared passage."""
    rng = random.Random(1)
    texts = ["a", "A", "a b", "a b c", "É", "é", "x " * 40, "x " * 9]
    for cluster_id, length in enumerate([6, 11, 17, 33, 64, 66, 127, 131, 260]):
        texts += [
            perturb_text(prose(cluster_id, length), rng.random(), rng.randrange(4))
            for _ in range(14)
        ]
    texts.append(prose("chain", 250))
    for step in range(25):
        texts.append(perturb_text(texts[-1], step, 3))
    texts += [f"{prose('passage', 100)} {prose(n + 100, n % 25)}" for n in range(60)]
    texts += [prose(n, 30, vocabulary=2) for n in range(30)]
    texts += [prose("long", 60_000), perturb_text(prose("long", 60_000), 0, 50)]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), (5, texts[6]), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(3, 90, 1 << 19), (5, 80, 2000)]
)
def test_components_and_degrees_match_brute_force(spark, width, percent, block):
    rows = make_near_duplicates()
    actual = jaccard_components(
        make_documents_df(spark, rows), SimilarityConfig(width, percent), block
    )
    assert_rows(actual, brute_force_components(rows, width, percent))


def test_job_matches_brute_force(spark, data_dir):
    expected = brute_force_components(
        read_sample_rows(data_dir, "documents", "doc_id", "text"), 3, 90
    )
    assert_rows(jobs.near_duplicate_groups(spark, data_dir), expected)


def test_keeps_one_row_per_component(spark):
    text = prose(1, 200)
    docs = make_documents_df(
        spark, [(7, text), (3, perturb_text(text, 1, 1)), (None, text), *EDGE_CASE_ROWS]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        {(3, perturb_text(text, 1, 1)), *EDGE_CASE_ROWS},
    )


def test_skipping_connected_sets_preserves_components(spark):
    rows = list(enumerate(text for _, text in make_near_duplicates()))
    representative_ids = {(row[2],) for row in brute_force_components(rows, 5, 80)}
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, rows), block_shingles=1000
    )
    assert_rows(deduped_df.select("doc_id"), representative_ids)


@pytest.mark.parametrize("own_words", [2, 30])
def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch, own_words):
    """Variants with 2 extra words all match each other; with 30 they match only the original."""
    original_traverse = jaccard_join._traverse
    set_counts = []

    def traverse_spy(tiles, percent):
        set_counts.append(tiles.count())
        return original_traverse(tiles, percent)

    monkeypatch.setattr(jaccard_join, "_traverse", traverse_spy)
    cluster_rows = [
        (n, f"{prose('family', 200)} {prose(n, own_words)}") for n in range(1, 600)
    ]
    cluster_rows.append((0, prose("family", 200)))
    below_threshold_row = (600, f"{prose('family', 200)} {prose('cousin', 52)}")
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, [*cluster_rows, below_threshold_row]),
        block_shingles=5000,
    )
    assert_rows(deduped_df.select("doc_id"), [(0,), (600,)])
    assert sum(set_counts) <= 6 * len(cluster_rows)


def test_empty_table(spark):
    assert jaccard_components(make_documents_df(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40),
    st.integers(1, 100),
)
def test_traversal_finds_all_similar_pairs(sets, threshold_pct):
    sizes = np.array(list(map(len, sets)))
    leaves = Level(build_shared_token_bitmaps(pa.array(map(list, sets))), sizes, sizes)
    batches = find_similar_leaves(leaves, leaves, threshold_pct)
    actual = [pair for a, b in batches for pair in zip(a, b, strict=True)]
    assert sorted(actual) == find_similar_pairs(sets, threshold_pct)
