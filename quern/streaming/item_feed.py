"""Stream quotations from fetched pages into a deduplicated feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, sha2, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from quern.operators.extraction import extract_records
from quern.plans.crawl.rules import QUOTATIONS
from quern.runtime import spread
from quern.sources.json_files import read_json_lines
from quern.sources.pages import RESPONSE_SCHEMA, html_responses
from quern.streaming.files import FileStreamSource

ITEM_COLUMNS = ("url", "quote_text", "author")
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_item_feed(
    spark: SparkSession, source: FileStreamSource, feed_dir: str
) -> StreamingQuery:
    """Append quotations to a JSON Lines feed, deduplicated by URL, text and author.

    Pages can be refetched at any time, so deduplication state never expires. To limit memory use,
    it holds only a digest per item and is stored in RocksDB rather than on the executor heap.
    """
    pages = spread(html_responses(source.read(spark, RESPONSE_SCHEMA)), "fetch_id")
    new_items = (
        extract_records(pages, QUOTATIONS)
        .withColumn("digest", unhex(sha2(to_json(array(*ITEM_COLUMNS)), 256)))
        .select(*ITEM_COLUMNS, "digest")
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    # A query copies the session config on start, so the provider can be restored right afterwards.
    original_provider = spark.conf.get(STATE_STORE_PROVIDER_KEY)
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        return source.start(
            new_items.writeStream.format("json").option("path", feed_dir)
        )
    finally:
        spark.conf.set(STATE_STORE_PROVIDER_KEY, original_provider)


def read_feed_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the items committed by ``start_item_feed``."""
    return read_json_lines(
        spark, feed_dir, ", ".join(f"{name} string" for name in ITEM_COLUMNS)
    )
