"""Entry points for streaming jobs that read Parquet files from ``input_dir``.

Without a trigger ``interval``, a job processes the available files and returns its output table,
which suits scheduled runs. With one (e.g. ``"1 minute"``), it runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quern.plans.census.explanations import fit_income_scorer
from quern.plans.census.records import fit_encoding, prepare_labelled_records
from quern.sources.tables import read_table
from quern.streaming import access_log, item_feed, scoring
from quern.streaming.files import FileStreamSource


def access_log_stream_ingest(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    table_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Parse incoming log lines into a request table and quarantine those without a status code."""
    source = FileStreamSource(input_dir, state_dir, interval)
    access_log.start_ingest(spark, source, table_dir).awaitTermination()
    return access_log.read_ingested_requests(spark, table_dir)


def access_log_stream_hourly_errors(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    table_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain request and error counts per UTC hour across servers in different time zones."""
    source = FileStreamSource(input_dir, state_dir, interval)
    access_log.start_hourly_counts(spark, source, table_dir).awaitTermination()
    return access_log.read_hourly_counts(spark, table_dir)


def crawl_stream_item_feed(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    feed_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Extract quotations from incoming pages and append them to a deduplicated feed."""
    source = FileStreamSource(input_dir, state_dir, interval)
    item_feed.start_item_feed(spark, source, feed_dir).awaitTermination()
    return item_feed.read_feed_items(spark, feed_dir)


def save_income_model(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Fit the feature encoding and regularised income model on the census table, and save them."""
    training_df = prepare_labelled_records(read_table(spark, data_dir, "census"))
    fit_income_scorer(training_df, fit_encoding(training_df)).save(spark, model_dir)


def census_stream_scoring(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    table_dir: str,
    model_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming census records with a saved income model."""
    source = FileStreamSource(input_dir, state_dir, interval)
    scoring.start_scoring(spark, source, model_dir, table_dir).awaitTermination()
    return scoring.read_scores(spark, table_dir)
