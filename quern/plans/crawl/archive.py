"""Raw archive of the latest successful fetch of each page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, octet_length

from quern.functions.text import split_part
from quern.sources.keyed_table import KeyedTable
from quern.sources.pages import FETCH_ORDER, html_responses

ARCHIVE_SCHEMA = """url string, fetched_at timestamp_ntz, fetch_id bigint, archive_name string,
    content binary"""
# Page file name template, formatted with the second-to-last segment of the URL.
ARCHIVE_NAME_FORMAT = "quotes-%s.html"


class PageArchive:
    """Raw page content keyed by URL. Batch loads are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ARCHIVE_SCHEMA, ["url"], FETCH_ORDER)

    def add(self, responses: DataFrame) -> None:
        """Upsert successful HTML responses, replacing older versions of the same URL."""
        archive_name = format_string(ARCHIVE_NAME_FORMAT, split_part("url", "/", -2))
        pages = html_responses(responses)
        self.table.upsert(
            pages.withColumns(
                {"archive_name": archive_name, "content": col("body").cast("binary")}
            )
        )

    def pages(self) -> DataFrame:
        """Return every archived page with its file name, size in bytes and body."""
        return self.table.read().select(
            "url",
            "fetch_id",
            "archive_name",
            octet_length("content").cast("bigint").alias("n_bytes"),
            col("content").cast("string").alias("body"),
        )
