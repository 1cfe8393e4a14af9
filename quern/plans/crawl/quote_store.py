"""Store and search scraped quotes in normalized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    sha2,
    sort_array,
    to_json,
)

from quern.functions.text import contains_text
from quern.runtime import run_in_parallel
from quern.sources.json_files import read_json_lines
from quern.sources.keyed_table import KeyedTable

ITEM_SCHEMA = "url string, quote_text string, author string, tags array<string>"


class QuoteStore:
    """Tables of ``quotes``, their ``tags`` and their source ``pages``, joined on ``quote_id``.

    The ID is a hash of the text and author, so reloading the same items is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        def make_table(name: str, columns_ddl: str, *extra_keys: str) -> KeyedTable:
            return KeyedTable(
                spark,
                f"{path}/{name}",
                f"quote_id string, {columns_ddl}",
                ["quote_id", *extra_keys],
            )

        self.spark = spark
        self.quotes = make_table("quotes", "quote_text string, author string")
        self.tags = make_table("tags", "tag string", "tag")
        self.pages = make_table("pages", "url string", "url")

    def load_feed(self, feed_dir: str) -> None:
        """Upsert a JSON Lines feed of scraped items, skipping those with a null ``quote_text``."""
        items = (
            read_json_lines(self.spark, feed_dir, ITEM_SCHEMA)
            .filter(col("quote_text").isNotNull())
            .withColumn("quote_id", sha2(to_json(array("quote_text", "author")), 256))
        )
        upserts = [
            (self.quotes, items),
            (self.tags, items.withColumn("tag", explode("tags"))),
            (self.pages, items),
        ]
        run_in_parallel(self.spark, lambda args: KeyedTable.upsert(*args), upserts)

    def search(
        self, tag: str | None = None, author: str | None = None, text: str | None = None
    ) -> DataFrame:
        """Return the quotes matching all given filters, with their tags and page counts.

        ``tag`` and ``author`` must match exactly; ``text`` is a case-insensitive substring match.
        """
        quotes = self.quotes.read()
        tags = self.tags.read()
        if tag is not None:
            quotes = quotes.join(
                tags.filter(col("tag") == tag), "quote_id", "left_semi"
            )
        if author is not None:
            quotes = quotes.filter(col("author") == author)
        if text is not None:
            quotes = quotes.filter(contains_text("quote_text", text, ignore_case=True))
        tag_lists = tags.groupBy("quote_id").agg(
            sort_array(collect_list("tag")).alias("tags")
        )
        page_counts = (
            self.pages.read().groupBy("quote_id").agg(count("url").alias("n_pages"))
        )
        return (
            quotes.join(tag_lists, "quote_id", "left")
            .join(page_counts, "quote_id", "left")
            .withColumn("tags", coalesce("tags", array()))
            .fillna({"n_pages": 0})
        )
