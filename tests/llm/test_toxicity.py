"""Test toxic segment search against brute force and check the model's held-out accuracy."""

import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quern.llm import jobs
from quern.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from quern.sources.tables import from_records
from tests.conftest import get_sample_dir
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, read_sample_rows

# A fictional insult, injected into every tenth synthetic document.
TOXIC_PHRASE = "Zork you, zorking grue"
TRAINING_ROWS = [
    (n, f"{prose(n, 40, 300)} {TOXIC_PHRASE * (n % 10 == 0)}") for n in range(400)
]
LABELS = [(n, int(n % 10 == 0)) for n in range(400)]
LABEL_SCHEMA = "doc_id long, toxic int"


def find_max_scoring_ranges(scores, offset=0):
    """Find the highest-scoring range (shortest on ties), then recurse on either side of it."""
    ranges = [
        (start, stop)
        for stop in range(len(scores) + 1)
        for start in range(stop)
        if sum(scores[start:stop]) > 0
    ]
    if not ranges:
        return []
    start, stop = max(
        ranges, key=lambda bounds: (sum(scores[slice(*bounds)]), bounds[0] - bounds[1])
    )
    best_range = (offset + start, offset + stop, sum(scores[start:stop]))
    return [
        *find_max_scoring_ranges(scores[:start], offset),
        best_range,
        *find_max_scoring_ranges(scores[stop:], offset + stop),
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [*LABELS, *LABELS[:20], (None, 1), (3, None), (9001, 0), (9002, 0)]
    docs = make_documents_df(spark, [*TRAINING_ROWS, *EDGE_CASE_ROWS])
    return fit_toxicity(docs, make_documents_df(spark, labels, LABEL_SCHEMA))


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=25))
def test_scan_finds_every_maximal_segment(scores):
    segments = find_maximal_segments(
        [(i, score) for i, score in enumerate(scores) if score > 0], -2
    )
    assert [(s.start, s.stop, s.score) for s in segments] == find_max_scoring_ranges(
        scores
    )


def test_finds_all_toxic_passages_in_long_document(spark, model):
    filler = prose("filler", 50_000, 300)
    docs = make_documents_df(
        spark, [(1, f"{filler} {TOXIC_PHRASE} {filler} {TOXIC_PHRASE}"), (2, filler)]
    )
    toxic, clean = sorted(score_toxicity(docs, model).collect())
    assert [passage[:2] for passage in toxic.passages] == [
        (50_000, 50_004),
        (100_004, 100_008),
    ]
    assert toxic.score > 0.5 > clean.score
    assert clean.passages == []


def test_edge_case_rows_pass_through_unchanged(spark, model):
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (None, TOXIC_PHRASE), (9005, TOXIC_PHRASE)]
    )
    assert_rows(
        drop_toxic(docs, model), make_documents_df(spark, EDGE_CASE_ROWS).collect()
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, labels):
    docs = make_documents_df(spark, TRAINING_ROWS)
    model_without_positives = fit_toxicity(
        docs, from_records(spark, labels, LABEL_SCHEMA)
    )
    assert drop_toxic(docs, model_without_positives).count() == len(TRAINING_ROWS)


def test_held_out_labels_do_not_leak_into_scores(spark, write_tables):
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(b"%d" % doc_id) % 5 == 0))
        for doc_id, toxic in LABELS
    ]
    original_dir, flipped_dir = (
        write_tables(
            documents=(TRAINING_ROWS, "doc_id long, text string"),
            labels=(rows, LABEL_SCHEMA),
        )
        for rows in (LABELS, flipped_labels)
    )
    assert_rows(
        jobs.toxicity_scores(spark, original_dir),
        jobs.toxicity_scores(spark, flipped_dir).collect(),
    )


def test_held_out_accuracy(spark):
    """Recall excludes garbled samples, which keep their toxic label but contain no toxic words."""
    sample_dir = get_sample_dir("sf0.1")
    label_rows = read_sample_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    labels = {row[0]: row[1:] for row in label_rows}
    scored_rows = jobs.toxicity_scores(spark, sample_dir).filter("held_out").collect()
    cases = [
        (*labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.doc_id in labels
    ]
    legible_toxic_predictions = [
        predicted for quality, toxic, predicted in cases if quality and toxic
    ]
    flagged_labels = [toxic for _, toxic, predicted in cases if predicted]
    assert sum(legible_toxic_predictions) >= 0.98 * len(legible_toxic_predictions) > 50
    assert flagged_labels.count(0) <= 0.05 * flagged_labels.count(1)
