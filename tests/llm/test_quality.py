"""Test document quality metrics against counts computed in pure Python."""

import re
from collections import Counter

from quern.llm import jobs, quality
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, read_sample_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Synthetic texts, each paired with the quality rules it fails.
SAMPLES = [
    (prose(1, 80) + ".", []),
    (prose(2, 49) + ".", ["too_short"]),
    (f"{prose(3, 30)} " * 3 + ".", ["repetitive"]),
    (prose(4, 80).replace(" ", " #") + ".", ["symbol_heavy"]),
    (prose(5, 80) + ".\nmenu\nmenu", ["duplicate_lines"]),
    (" ".join(map(str, range(1000, 1080))) + ".", ["few_letters"]),
    (prose(6, 80).upper() + ".", ["shouting"]),
    (prose(7, 20).upper() + ".", ["too_short", "shouting"]),
    (prose(8, 80), ["no_sentences"]),
    (prose(9, 80).replace(" ", "abcdefghijk "), ["long_words", "no_sentences"]),
]


def compute_expected_counts(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
    )
    return doc_id, *counts, len(lines) - len(set(lines)), len(repeated_positions)


def test_metrics_for_edge_case_rows(spark):
    texts = [
        "a a a a",
        "a b c\na b c\n\n \n \na b c\r\nA b c",
        "<é>\x1c&",
        prose(1, 200_000, 90),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    metrics_df = quality.write_quality_metrics(make_documents_df(spark, rows))
    assert_rows(
        metrics_df.select(BASE_COLUMNS), [compute_expected_counts(*row) for row in rows]
    )


def test_job_computes_metrics_and_applies_base_rules(spark, data_dir):
    verdicts = jobs.quality_verdicts(spark, data_dir)
    expected_counts = [
        compute_expected_counts(*row)
        for row in read_sample_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_counts]
    assert_rows(verdicts.select(*BASE_COLUMNS, "base_failed"), expected)
    assert verdicts.filter("kept and base_failed").isEmpty()
    high_quality_ids = {
        doc_id
        for doc_id, label in read_sample_rows(data_dir, "labels", "doc_id", "quality")
        if label
    }
    kept_flags = [
        row.kept
        for row in verdicts.filter("not base_failed").collect()
        if row.doc_id in high_quality_ids
    ]
    assert sum(kept_flags) >= 0.98 * len(kept_flags)


def test_policies_and_ablations_use_stored_failure_bitmask(spark, tmp_path):
    path = str(tmp_path / "ledger")
    quality.write_quality_metrics(
        make_documents_df(spark, enumerate(text for text, _ in SAMPLES)), path
    )
    metrics_df = spark.read.parquet(path)
    masks = [quality.rule_mask(rules) for _, rules in SAMPLES]
    assert_rows(metrics_df.select("doc_id", "failures"), enumerate(masks))
    assert_rows(
        quality.apply_policy(metrics_df).filter("kept").select("doc_id"), [(0,), (8,)]
    )

    report = {
        row[:2]: row[2:] for row in quality.compute_rule_ablations(metrics_df).collect()
    }
    assert report[1, "too_short"] == (2, 7, 9, quality.rule_mask(["too_short"]))
    assert report[2, "too_short"][:3] == (2, 2, 3)
    assert report[2, "long_words"] == (1, 2, 3, masks[-1])


def test_empty_table(spark):
    metrics_df = quality.write_quality_metrics(make_documents_df(spark, []))
    assert (
        quality.apply_policy(metrics_df).collect()
        == quality.compute_rule_ablations(metrics_df).collect()
        == []
    )
