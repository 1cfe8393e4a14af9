"""Benchmark decontamination with sliding-window SimHash, using only DataFrame operations.

Each benchmark item is indexed by its window fingerprints at up to three widths: the largest that
fits the item, the excerpt width and the shingle width. Documents are fingerprinted at every indexed
width. Item windows start at every word, so document windows can use a larger stride and still align
with any copy. Hamming blocking finds every indexed window within the radius. Each candidate match
aligns the full item with a document passage, which is verified by exact weighted shingle overlap.

A single edit can push a wide window's fingerprint far outside the radius. However, every leak
contains an intact shingle, so documents are scanned with stride 1 at the shingle width and leaks
are detected regardless of where the edits occur.

The corpus is joined to a broadcast index, so only matches are shuffled. An index too large for one
broadcast is split into bounded shards, with one corpus scan per shard.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quern.functions.seeded import seeded_bucket
from quern.llm.rows import (
    ROW_KEY,
    broadcast_if_small,
    to_keyed_rows,
    row_key,
    text_or_empty,
)
from quern.llm.simhash import hamming_blocks, with_simhash
from quern.operators.reshape import union_all
from quern.runtime import with_computed_columns
from quern.sources.tables import snapshot

logger = logging.getLogger(__name__)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SHINGLE_WORDS = 5
# Items with at most this many words form a single shingle, so they must match as a whole phrase.
PHRASE_WORDS = 7
# Maps each window width, in words, to the stride used when scanning documents.
STRIDES = {
    1: 1,
    2: 1,
    3: 1,
    4: 1,
    5: 1,
    8: 2,
    12: 2,
    16: 4,
    24: 8,
    32: 8,
    48: 8,
    64: 16,
}
EXCERPT_WIDTH = 12
# Extra words searched on each side of the aligned item, to allow for insertions.
MARGIN_WORDS = 8
INDEX_ROWS_PER_SCAN = 1_000_000
# Exceeds the floating-point error from summing the same weights in a different order.
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    Wide windows match within a Hamming distance of ``radius``. A five-word shingle shared by ``n``
    items has weight ``1/n``, which downweights common phrases. A match is a leak if its weight
    reaches the ``similarity`` fraction of the item's total, or the absolute ``excerpt_weight``
    threshold (by default, the weight of 13 consecutive words unique to the item). Items with fewer
    than eight words must match as a whole phrase. Items shorter than ``min_item_words`` could match
    by chance, so they are skipped and their count is logged as a warning. Set it to 1 to skip none.
    """

    radius: int = 3
    similarity: float = 0.8
    excerpt_weight: float = 9.0
    min_item_words: int = SHINGLE_WORDS


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_rows: int = INDEX_ROWS_PER_SCAN,
) -> DataFrame:
    """Return the highest ``similarity`` per document (``ROW_KEY``) and leaked ``item_id``.

    Text is tokenized into lowercase alphanumeric words, so matching ignores case, punctuation and
    line breaks. Null and empty texts never match. Items with identical words are deduplicated,
    keeping the smallest id. Texts are never truncated, and other columns are ignored.
    """
    items = _prepare_benchmark_items(benchmark, rule.min_item_words)
    shingles = _compute_shingle_weights(items)
    index = snapshot(
        _build_index(items, _find_common_shingles(shingles, rule), rule.radius)
    )
    counts_by_width = dict(index.groupBy("width").count().collect()) or {
        EXCERPT_WIDTH: 1
    }
    n_shards = math.ceil(sum(counts_by_width.values()) / index_rows)
    shard_id = seeded_bucket("scan", n_shards, "item", "offset")

    windows = _build_document_windows(docs, sorted(counts_by_width))
    shards = (index.filter(shard_id == i) for i in range(n_shards))
    candidates = union_all(
        snapshot(_find_candidate_matches(windows, shard, rule.radius))
        for shard in shards
    )

    matched_shingles = F.filter(
        "shingles", lambda shingle: contains("passage", shingle["shingle"])
    )
    scored_candidates = with_computed_columns(
        candidates.join(broadcast_if_small(shingles), "item"),
        {
            "shared": _total_weight(matched_shingles),
            "whole": _total_weight(col("shingles")),
        },
    )
    similarity = col("shared") / col("whole")
    return (
        scored_candidates.filter(
            (similarity >= rule.similarity) | (col("shared") >= rule.excerpt_weight)
        )
        .groupBy(*ROW_KEY, "item", "item_id")
        .agg(F.max(similarity).alias("similarity"))
        .drop("item")
    )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest ``similarity`` for each row.

    ``find_leaks`` evaluates each row independently, so null and duplicate ids are preserved.
    """
    leaks = snapshot(
        find_leaks(docs, benchmark, rule)
        .groupBy(*ROW_KEY)
        .agg(count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    return (
        docs.select("doc_id", *row_key())
        .join(leaks, ROW_KEY, "left")
        .select(
            "doc_id",
            isnotnull("n_items").alias("contaminated"),
            "n_items",
            "similarity",
        )
        .fillna(0, ["n_items", "similarity"])
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the remaining rows unchanged."""
    contaminated_keys = snapshot(find_leaks(docs, benchmark, rule).select(*ROW_KEY))
    return (
        to_keyed_rows(docs)
        .join(broadcast_if_small(contaminated_keys), ROW_KEY, "left_anti")
        .select("row.*")
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_words: int) -> DataFrame:
    """Deduplicate items and skip those under ``min_words`` words, logging their count as a warning."""
    items = snapshot(
        _with_words(benchmark.select("item_id", "text"))
        .filter(size("words") > 0)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("words"))
    )
    is_short = size("words") < min_words
    if n_skipped := items.filter(is_short).count():
        logger.warning(
            "skipped %d benchmark item(s) of under %d words", n_skipped, min_words
        )
    return items.filter(~is_short)


def _with_words(df: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0)
    return with_computed_columns(df, {"words": words}).drop("text")


def _with_features(df: DataFrame) -> DataFrame:
    """Add a ``pairs`` column of word bigram hashes."""
    bigram_hashes = transform(
        "words", lambda word, i: xxhash64(word, get("words", i + 1))
    )
    return df.withColumn("pairs", bigram_hashes)


def _fingerprint_windows(df: DataFrame, stride: Column, max_width: int) -> DataFrame:
    """Explode rows into sliding windows of ``width`` words, each with a ``start`` and ``simhash``."""
    last_start = size("pairs") - col("width")
    starts = when(last_start >= 0, sequence(lit(0), last_start, stride))
    windows = df.withColumn("start", explode(starts))
    bigram_hashes = F.slice("pairs", col("start") + 1, col("width") - 1)
    unigram_hash = array(xxhash64(get("words", col("start"))))
    features = when(col("width") > 1, bigram_hashes).otherwise(unigram_hash)
    return with_simhash(
        windows.withColumn("pairs", features), "pairs", max(max_width - 1, 1)
    )


def _blocking_keys(radius: int) -> Column:
    """Return Hamming blocking keys. Windows up to shingle width must match exactly, so use one key."""
    is_wide = col("width") > SHINGLE_WORDS
    return when(is_wide, hamming_blocks(radius, "width")).otherwise(
        hamming_blocks(0, "width")
    )


def _build_index(
    items: DataFrame, common_shingles: DataFrame, radius: int
) -> DataFrame:
    """Build one index row per item window and Hamming ``block``, excluding ``common_shingles``."""
    n_words = size("words")
    eligible_widths = (
        when(n_words >= width + stride - 1, width) for width, stride in STRIDES.items()
    )
    max_width = greatest(*eligible_widths)
    smaller_widths = (
        least(max_width, lit(width)) for width in (EXCERPT_WIDTH, SHINGLE_WORDS)
    )
    widths = array_distinct(array(max_width, *smaller_widths))
    items_with_width = _with_features(items).select(
        "item",
        "words",
        "pairs",
        n_words.alias("item_words"),
        explode(widths).alias("width"),
    )
    shingle = when(
        col("width") == SHINGLE_WORDS, _padded_phrase(col("start"), SHINGLE_WORDS)
    )
    windows = _fingerprint_windows(items_with_width, lit(1), max(STRIDES)).withColumn(
        "shingle", shingle
    )
    return windows.join(common_shingles, ["item", "shingle"], "left_anti").select(
        "item",
        "item_words",
        "width",
        col("start").alias("offset"),
        col("simhash").alias("item_simhash"),
        explode(_blocking_keys(radius)).alias("block"),
    )


def _build_document_windows(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    doc_features = _with_features(_with_words(docs.select(*row_key(), "text")))
    docs_with_width = doc_features.withColumn("width", explode(lit(list(widths))))
    stride = coalesce(
        *(when(col("width") == width, STRIDES[width]) for width in widths)
    )
    return _fingerprint_windows(docs_with_width, stride, max(widths))


def _find_candidate_matches(
    windows: DataFrame, index: DataFrame, radius: int
) -> DataFrame:
    """Extract the item-length ``passage``, plus margins, around each match within ``radius`` bits."""
    distance = bit_count(col("simhash").bitwiseXOR(col("item_simhash")))
    passage_start = greatest(col("start") - col("offset") - MARGIN_WORDS, lit(0))
    passage = _padded_phrase(passage_start, col("item_words") + 2 * MARGIN_WORDS)
    return (
        windows.withColumn("block", explode(_blocking_keys(radius)))
        .join(broadcast(index.drop("width")), "block")
        .filter(distance <= radius)
        .select(*ROW_KEY, "item", passage.alias("passage"))
        .distinct()
    )


def _padded_phrase(start: Column, length: Column | int) -> Column:
    """Join and pad a slice of ``words`` with spaces so substring matches respect word boundaries."""
    return concat(
        lit(" "), array_join(F.slice("words", start + 1, length), " "), lit(" ")
    )


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    n_words = size("words")
    length = when(n_words <= PHRASE_WORDS, n_words).otherwise(SHINGLE_WORDS)
    start = explode(sequence(lit(0), n_words - length))
    shingles = (
        items.withColumn("first", start)
        .select(
            "item", "item_id", _padded_phrase(col("first"), length).alias("shingle")
        )
        .distinct()
    )
    weights = shingles.groupBy("shingle").agg((1 / count("*")).alias("weight"))
    shingle_list = sort_array(collect_list(struct("shingle", "weight"))).alias(
        "shingles"
    )
    return snapshot(
        shingles.join(weights, "shingle").groupBy("item", "item_id").agg(shingle_list)
    )


def _find_common_shingles(shingles: DataFrame, rule: LeakRule) -> DataFrame:
    """Return each item's most common shingles whose cumulative weight is below the leak threshold.

    These are safe to omit from the index because any leak must also contain another shingle.
    Indexing them would join every document containing a common phrase to every item containing it.
    """
    item_window = Window.partitionBy("item")
    threshold = least(
        rule.similarity * F.sum("weight").over(item_window), lit(rule.excerpt_weight)
    )
    shortfall = threshold - F.sum("weight").over(item_window.orderBy("weight"))
    return (
        shingles.select("item", inline("shingles"))
        .withColumn("lacking", shortfall)
        .filter(col("lacking") > ROUNDING_TOLERANCE)
        .select("item", "shingle")
    )


def _total_weight(shingles: Column) -> Column:
    return aggregate(shingles, lit(0.0), lambda acc, shingle: acc + shingle["weight"])
