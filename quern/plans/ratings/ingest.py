"""Ingest block-formatted rating lines into a ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quern.operators.recommend.blocks import classify_lines, faults_in, ratings_in
from quern.plans.job import JobResult
from quern.runtime import materialize
from quern.sources.tables import write_table
from quern.sources.text_files import read_numbered_lines


def ingest_lines(lines: DataFrame, table_dir: str) -> JobResult:
    """Parse numbered lines into a new ratings table and report invalid lines."""
    classified = materialize(classify_lines(lines))
    ratings = write_table(ratings_in(classified), table_dir, sort_by=["movie_id"])
    return JobResult(ratings, {"faulty_lines": faults_in(classified)})


def ingest_rating_files(
    spark: SparkSession, input_dir: str, table_dir: str
) -> JobResult:
    """Load a directory of text files into a new ratings table and report invalid lines."""
    return ingest_lines(read_numbered_lines(spark, input_dir), table_dir)
