"""Streaming inference on census records with a saved income model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quern.operators.classification.linear_scorer import LinearScorer
from quern.plans.census.records import RECORD_SCHEMA, trim_strings
from quern.streaming.files import FileStreamSource

SCORE_SCHEMA = "person_id bigint, probability double, prediction int"


def start_scoring(
    spark: SparkSession, source: FileStreamSource, model_dir: str, table_dir: str
) -> StreamingQuery:
    """Append each incoming record's score to a table, or null if the record cannot be encoded."""
    records = trim_strings(source.read(spark, f"person_id bigint, {RECORD_SCHEMA}"))
    scored_df = LinearScorer.load(spark, model_dir).score(records)
    scores = scored_df.select("person_id", "probability", "prediction")
    return source.start(scores.writeStream.format("parquet").option("path", table_dir))


def read_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the scores committed by ``start_scoring``."""
    return spark.read.schema(SCORE_SCHEMA).parquet(table_dir)
