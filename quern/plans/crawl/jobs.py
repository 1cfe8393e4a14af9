"""Jobs that process the HTML pages in the ``web_responses`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quern.operators.extraction import PageRule, extract_records
from quern.plans.crawl import walks
from quern.plans.crawl.archive import PageArchive
from quern.plans.crawl.quote_store import QuoteStore
from quern.plans.crawl.rules import OUTLINE, QUOTATIONS
from quern.runtime import make_scratch_path
from quern.sources.json_files import write_json_lines
from quern.sources.pages import latest_pages
from quern.sources.tables import read_table


def _read_latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_pages(read_table(spark, data_dir, "web_responses"))


def _export_items(items: DataFrame, output_dir: str | None) -> DataFrame:
    return write_json_lines(
        items, output_dir or make_scratch_path(items.sparkSession, "feed")
    )


def crawl_page_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Upsert fetched pages into a new or existing raw archive and return its contents."""
    archive = PageArchive(spark, archive_dir or make_scratch_path(spark, "archive"))
    archive.add(read_table(spark, data_dir, "web_responses"))
    return archive.pages()


def crawl_quote_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: PageRule = QUOTATIONS,
) -> DataFrame:
    """Apply ``rule`` (quotes by default) to every stored page and export the records as a feed."""
    return _export_items(
        extract_records(_read_latest_pages(spark, data_dir), rule), output_dir
    )


def crawl_page_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title, main heading and raw next link for initial site exploration."""
    return extract_records(_read_latest_pages(spark, data_dir), OUTLINE).drop("pos")


def crawl_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link graph to identify targets that have not been fetched yet."""
    return walks.link_graph(_read_latest_pages(spark, data_dir))


def crawl_site_quotes(
    spark: SparkSession,
    data_dir: str,
    start_urls: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Follow pagination from each site's front page and export the quotes as a feed."""
    return _export_items(
        walks.site_quotes(_read_latest_pages(spark, data_dir), start_urls), output_dir
    )


def crawl_tag_quotes(
    spark: SparkSession,
    data_dir: str,
    tag: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Follow pagination through the tag listings and export the quotes for each tag."""
    return _export_items(
        walks.tag_quotes(_read_latest_pages(spark, data_dir), tag), output_dir
    )


def crawl_pager_reach(
    spark: SparkSession, data_dir: str, start_urls: Sequence[str] = ()
) -> DataFrame:
    """List the URLs reachable by following pagination links in both directions."""
    return walks.reachable_listing_urls(_read_latest_pages(spark, data_dir), start_urls)


def crawl_author_profiles(
    spark: SparkSession,
    data_dir: str,
    start_urls: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Scrape each distinct author page linked from the listings and export a feed of profiles."""
    return _export_items(
        walks.author_profiles(_read_latest_pages(spark, data_dir), start_urls),
        output_dir,
    )


def crawl_quote_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Scrape quotes, upsert them into a searchable store and return its contents."""
    feed_dir = make_scratch_path(spark, "feed")
    crawl_quote_records(spark, data_dir, feed_dir)
    store = QuoteStore(spark, store_dir or make_scratch_path(spark, "quotes"))
    store.load_feed(feed_dir)
    return store.search()
