"""Streaming ingestion and hourly aggregation of access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, timestamp_add, when
from pyspark.sql.streaming import StreamingQuery

from quern.operators.access_log import (
    NOT_FOUND,
    OK,
    REQUEST_COLUMNS,
    clean_requests,
    cleaned_field,
    is_request,
    parse_lines,
)
from quern.sources.keyed_table import KeyedTable
from quern.streaming.files import FileStreamSource

LINE_SCHEMA = "line_id bigint, file_name string, line string"
INGESTED_SCHEMA = f"""{LINE_SCHEMA}, host string, request_time timestamp_ntz, method string,
    endpoint string, protocol string, status int, content_size bigint, outcome string"""
HOURLY_SCHEMA = """hour_utc timestamp_ntz, requests bigint, errors bigint, not_found bigint,
    batch_id bigint"""


def start_ingest(
    spark: SparkSession, source: FileStreamSource, table_dir: str
) -> StreamingQuery:
    """Append cleaned requests to a table and quarantine lines without a status code.

    Both outputs are partitions of one file sink, so a line is parsed and committed exactly once.
    """
    parsed_df = parse_lines(source.read(spark, LINE_SCHEMA)).select(
        "line_id",
        "file_name",
        when(~is_request(), col("line")).alias("line"),
        *(cleaned_field(name).alias(name) for name in REQUEST_COLUMNS),
        when(is_request(), "request").otherwise("quarantine").alias("outcome"),
    )
    writer = (
        parsed_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", table_dir)
    )
    return source.start(writer)


def read_ingested_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the requests committed by ``start_ingest``."""
    return _read_ingested(spark, table_dir, "request").select(
        "line_id", *REQUEST_COLUMNS
    )


def read_quarantined_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the raw lines quarantined by ``start_ingest``."""
    return _read_ingested(spark, table_dir, "quarantine").select(
        "line_id", "file_name", "line"
    )


def start_hourly_counts(
    spark: SparkSession, source: FileStreamSource, table_dir: str
) -> StreamingQuery:
    """Maintain a table of request, error and 404 counts per UTC hour.

    No watermark is set, so late data is always counted and the state holds one row per hour.
    Updated hours are upserted with the batch ID as their version, making replays idempotent.
    """
    time, status = col("utc_time"), col("status")
    hour = timestamp_add("HOUR", F.hour(time), time.cast("date").cast("timestamp_ntz"))
    counts = (
        clean_requests(source.read(spark, LINE_SCHEMA), ["utc_time", "status"])
        .groupBy(hour.alias("hour_utc"))
        .agg(
            count("*").alias("requests"),
            count_if(status != OK).alias("errors"),
            count_if(status == NOT_FOUND).alias("not_found"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.filter(col("hour_utc").isNotNull()).withColumn(
            "batch_id", lit(batch_id)
        )
        _get_hourly_table(batch_df.sparkSession, table_dir).upsert(updates_df)

    return source.start(
        counts.writeStream.outputMode("update").foreachBatch(upsert_batch)
    )


def read_hourly_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest counts written by ``start_hourly_counts``."""
    return _get_hourly_table(spark, table_dir).read().drop("batch_id")


def _read_ingested(spark: SparkSession, table_dir: str, outcome: str) -> DataFrame:
    return (
        spark.read.schema(INGESTED_SCHEMA)
        .parquet(table_dir)
        .filter(col("outcome") == outcome)
    )


def _get_hourly_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_dir, HOURLY_SCHEMA, ["hour_utc"], ["batch_id"])
