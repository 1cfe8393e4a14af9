"""Jobs that run the corpus operators on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, lit, octet_length, sha2, size

from quern.llm import quality
from quern.llm.decontamination import flag_leaks
from quern.llm.jaccard_join import SimilarityConfig, jaccard_components
from quern.llm.line_templates import TemplateTreeConfig, drop_recurring_lines
from quern.llm.main_text import extract_main_text, fit_block_classifier
from quern.llm.piece_model import PieceModel
from quern.llm.sharding import assign_shards, link_exact_duplicates
from quern.llm.suffix_dedup import remove_repeated_passages
from quern.llm.tokenization import encode_documents
from quern.llm.toxicity import fit_toxicity, is_held_out, score_toxicity
from quern.llm.url_filter import RULE_SCHEMA, classify_urls, label_pages
from quern.plans.job import JobResult
from quern.sources.tables import from_records, read_table

# Static allow/block rules for the crawl, as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, percent: int = 90
) -> DataFrame:
    """Group near-duplicate documents by word-shingle Jaccard similarity and count their links."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_components(docs, SimilarityConfig(shingle_words, percent))


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each document against the quality rules and report per-rule ablations."""
    metrics = quality.write_quality_metrics(read_table(spark, data_dir, "documents"))
    verdicts = quality.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )
    return JobResult(
        verdicts, {"ablations": quality.compute_rule_ablations(metrics)}
    ).deliver(output_dir)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain all or part of a benchmark item."""
    return flag_leaks(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )


def piece_tokens(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_documents(docs, PieceModel.load(model_file))
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to host reputation."""
    pages, docs, labels = (
        read_table(spark, data_dir, t) for t in ("pages", "documents", "labels")
    )
    rules = from_records(spark, URL_RULES, RULE_SCHEMA)
    return classify_urls(pages, label_pages(pages, docs, labels), rules)


def texts_without_boilerplate(
    spark: SparkSession, data_dir: str, min_texts: int = 5
) -> DataFrame:
    """Remove boilerplate lines, identified by templates that recur across documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_recurring_lines(docs, TemplateTreeConfig(min_texts=min_texts))
    return cleaned.select("row.*", "n_dropped")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, excluding menus, notices, ads and comments."""
    pages = read_table(spark, data_dir, "pages")
    text = array_join("blocks", " ")
    return extract_main_text(pages, fit_block_classifier(pages)).select(
        "page_id",
        "url",
        text.alias("text"),
        length(text).cast("bigint").alias("n_chars"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating exact duplicates."""
    docs = read_table(spark, data_dir, "documents")
    return assign_shards(docs, link_exact_duplicates(docs), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Report each document's bytes in repeated passages and the SHA-256 of its remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
