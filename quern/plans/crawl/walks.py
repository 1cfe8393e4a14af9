"""Replay crawls over stored pages. Each parses the pages once, then works on the link graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    inline,
    lit,
    regexp_replace,
    when,
    zeroifnull,
)

from quern.functions.text import extract_or_null
from quern.functions.urls import ORIGIN_PATTERN, extract_origin
from quern.operators.extraction import PageRule, apply_rules, records_of
from quern.operators.joins import lookup_join
from quern.operators.traversal import shortest_depths
from quern.plans.crawl.rules import LINKS, PROFILE, QUOTATIONS
from quern.runtime import materialize

FRONT_PAGE_PATTERN = ORIGIN_PATTERN + r"/\z"
FIRST_LISTING_PAGE_PATTERN = ORIGIN_PATTERN + r"/page/1/\z"
TAG_PAGE_PATTERN = ORIGIN_PATTERN + r"/tag/([^/?#]+)/\z"


def _parse_pages(pages: DataFrame, **rules: PageRule) -> DataFrame:
    return materialize(apply_rules(pages, links=LINKS, **rules))


def _extract_edges(parsed: DataFrame, link_rule: str) -> DataFrame:
    links = parsed.select("url", inline("links")).filter(col("link_rule") == link_rule)
    return links.select(col("url").alias("source"), col("target_url").alias("target"))


def _traverse_links(parsed: DataFrame, link_rule: str, walk_id: Column) -> DataFrame:
    """Return ``walk``, ``url`` and ``depth``, traversing from pages with a non-null ``walk_id``."""
    seeds = parsed.select(walk_id.alias("walk"), col("url").alias("node")).dropna()
    reachable = shortest_depths(
        _extract_edges(parsed, link_rule), seeds, extract_origin("source")
    )
    return reachable.withColumnRenamed("node", "url")


def _single_walk_id(start_urls: Sequence[str], default_pattern: str) -> Column:
    url = col("url")
    return when(url.isin(*start_urls) if start_urls else url.rlike(default_pattern), 0)


def link_graph(pages: DataFrame) -> DataFrame:
    """Return the distinct links for each rule, flagging whether each target has been fetched."""
    parsed = _parse_pages(pages)
    links = parsed.select(col("url").alias("source_url"), inline("links"))
    stored_urls = parsed.select(
        col("url").alias("target_url"), lit(True).alias("is_stored")
    )
    flagged_links = lookup_join(links, stored_urls, "target_url").fillna(
        {"is_stored": False}
    )
    return flagged_links.select(*links.columns, "is_stored")


def site_quotes(pages: DataFrame, start_urls: Sequence[str] = ()) -> DataFrame:
    """Extract quotes by following next links from ``start_urls`` (default: all front pages)."""
    parsed = _parse_pages(pages, quotes=QUOTATIONS)
    visited = _traverse_links(
        parsed, "next", _single_walk_id(start_urls, FRONT_PAGE_PATTERN)
    ).join(parsed, "url")
    quotes = records_of(visited, "quotes", "url", "depth")
    return quotes.select("url", "pos", "depth", "quote_text", "author", "tags")


def tag_quotes(pages: DataFrame, tag: str | None = None) -> DataFrame:
    """Extract quotes from the paginated listing of every tag, or only ``tag`` if given."""
    parsed = _parse_pages(pages, quotes=QUOTATIONS)
    page_tag = extract_or_null("url", TAG_PAGE_PATTERN)
    reachable = _traverse_links(
        parsed, "next", page_tag if tag is None else when(page_tag == tag, page_tag)
    )
    visited = reachable.withColumnRenamed("walk", "tag").join(parsed, "url")
    return records_of(visited, "quotes", "tag", "url").drop("tags")


def reachable_listing_urls(
    pages: DataFrame, start_urls: Sequence[str] = ()
) -> DataFrame:
    """Return the URLs reachable from the first listing pages via previous and next links."""
    parsed = _parse_pages(pages, quotes=QUOTATIONS)
    reachable = _traverse_links(
        parsed, "pager", _single_walk_id(start_urls, FIRST_LISTING_PAGE_PATTERN)
    )
    quote_counts = parsed.select("url", array_size("quotes").alias("n_quotes"))
    return reachable.join(quote_counts, "url", "left").select(
        "url",
        "depth",
        col("n_quotes").isNotNull().alias("is_stored"),
        zeroifnull("n_quotes").cast("bigint").alias("n_quotes"),
    )


def author_profiles(pages: DataFrame, start_urls: Sequence[str] = ()) -> DataFrame:
    """Extract one profile for each author page linked from the crawled listings."""
    parsed = _parse_pages(pages, profile=PROFILE)
    listings = _traverse_links(
        parsed, "next", _single_walk_id(start_urls, FRONT_PAGE_PATTERN)
    )
    links = _extract_edges(parsed.join(listings, "url", "left_semi"), "author")
    author_pages = parsed.join(
        links.select(col("target").alias("url")).distinct(), "url"
    )
    return (
        records_of(author_pages, "profile", "url")
        .withColumn("birth_location", regexp_replace("birth_location", "^in ", ""))
        .drop("pos")
    )
