"""Corpus pipeline: filter toxicity and boilerplate, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, regardless of their names. Null and empty texts pass every filter and produce no tokens.
Null ids are preserved, duplicate rows count as near-duplicates, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from quern.llm.decontamination import drop_leaks
from quern.llm.jaccard_join import drop_near_duplicates
from quern.llm.line_templates import drop_recurring_lines
from quern.llm.piece_model import PieceModel
from quern.llm.tokenization import encode_documents
from quern.llm.toxicity import drop_toxic, fit_toxicity, is_held_out
from quern.runtime import make_scratch_path
from quern.sources.tables import read_table, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled training split and drop the documents it flags."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(
        docs, fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match a recurring template and drop documents left blank as a result."""
    trimmed_df = drop_recurring_lines(docs)
    filtered_df = trimmed_df.filter(
        (col("n_dropped") == 0) | col("row.text").rlike(r"\S")
    ).select("row.*")
    if "n_chars" not in docs.columns:
        return filtered_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return filtered_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``token_ids``, ``round_trip`` and ``n_tokens`` per document."""
    encoded_df = encode_documents(docs, PieceModel.load())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = make_scratch_path(spark, "corpus")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return final_stage(spark, docs, sf_dir)
