"""Test each corpus pipeline stage on synthetic documents with injected defects."""

import pytest

import corpus_pipeline
from quern.sources.tables import write_table
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, perturb_text, prose

SCHEMA = "doc_id long, text string, n_chars long"
INSULT = "zork you zorking grue"
FOOTER = "Thanks for reading us today"
ITEM = prose("item", 30)
CLEAN_ROWS = [(n, prose(n, 120, 3000)) for n in range(200)] + [
    (200, prose("long", 50_000, 3000))
]
TOXIC_ROWS = [(n, f"{prose(n, 120, 3000)} {INSULT}") for n in range(300, 330)]
FOOTER_ROWS = [(n, f"{prose(n, 120, 3000)}\n{FOOTER}") for n in range(400, 406)] + [
    (406, FOOTER)
]
DUPLICATE_ROWS = [(500, CLEAN_ROWS[0][1]), (501, perturb_text(CLEAN_ROWS[1][1], 0, 1))]
CONTAMINATED_ROWS = [(600, f"{prose(600, 60, 3000)} {ITEM} {prose(601, 60, 3000)}")]
ROWS = [
    *CLEAN_ROWS,
    *TOXIC_ROWS,
    *FOOTER_ROWS,
    *DUPLICATE_ROWS,
    *CONTAMINATED_ROWS,
    *EDGE_CASE_ROWS,
]
ROWS_WITH_LENGTH = [(doc_id, text, len(text or "")) for doc_id, text in ROWS]


@pytest.fixture(scope="module")
def tables(write_tables):
    labels = [
        (doc_id, int(INSULT in text)) for doc_id, text in [*CLEAN_ROWS, *TOXIC_ROWS]
    ]
    reference_tables = {
        "labels": (labels, "doc_id long, toxic int"),
        "benchmark": ([(1, ITEM)], "item_id long, text string"),
    }
    return lambda rows: write_tables(documents=(rows, SCHEMA), **reference_tables)


def test_each_stage_removes_only_its_target_defects(spark, tables, tmp_path):
    input_dir, docs, dropped_ids_by_stage = (
        tables(ROWS_WITH_LENGTH),
        make_documents_df(spark, ROWS_WITH_LENGTH, SCHEMA),
        {},
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = write_table(stage(spark, docs, input_dir), str(tmp_path / name))
        assert filtered_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").exceptAll(filtered_df.select("doc_id"))
        docs, dropped_ids_by_stage[name] = filtered_df, sorted(
            row.doc_id for row in dropped_df.collect()
        )

    assert dropped_ids_by_stage == {
        "toxicity": [doc_id for doc_id, _ in TOXIC_ROWS],
        "line_dedup": [406],
        "near_duplicates": [500, 501, 9005],
        "decontamination": [600],
    }
    assert_rows(docs.filter(docs.text.contains(FOOTER)).select("doc_id"), [(400,)])
    assert docs.filter("n_chars != length(text)").isEmpty()
    expected = [(row.doc_id, bool(row.text), True) for row in docs.collect()]
    encoded = tokenize(spark, docs, input_dir)
    assert_rows(encoded.selectExpr("doc_id", "n_tokens > 0", "round_trip"), expected)


def test_pipeline_handles_empty_corpus(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).collect() == []
