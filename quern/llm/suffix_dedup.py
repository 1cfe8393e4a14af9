"""Exact substring deduplication with a sparse, distributed suffix array.

A *window* is any substring of the minimum length. Its *anchor* (minimizer) is the position whose
prefix has the lowest hash, so equal windows select the same offset and adjacent windows usually
select the same position. Only suffixes at anchors need sorting, each with the surrounding bytes
that its windows cover, and only if their prefix occurs more than once.

These suffixes are range-partitioned by prefix using sampled boundaries. Each bucket sorts its
suffixes and their preceding bytes with multikey quicksort; two windows are equal if and only if
the common prefixes in both directions are long enough. The suffixes of a very frequent passage may
span several buckets, so windows that could have a duplicate in another bucket are compared across
the boundary. Hashes only prune candidates: every removal is verified by byte comparison.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    octet_length,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from quern.llm.multikey_sort import (
    to_byte_matrix,
    common_prefix_lengths,
    multikey_quicksort,
)
from quern.llm.rows import (
    ROW_KEY,
    arrow_schema,
    rows_to_batch,
    flat_map_rows,
    row_key,
    split_batches,
    text_bytes,
    batch_to_tuples,
)
from quern.llm.shingles import HASH_MULTIPLIER, run_starts
from quern.runtime import compute_task_count
from quern.sources.tables import snapshot

BUCKET_SUFFIXES = 100_000

LOCATIONS_FIELD = "places array<struct<doc_key: long, text_key: long, anchor: int>>"
SUFFIX_SCHEMA = f"suffix binary, before binary, crowded boolean, {LOCATIONS_FIELD}"
MATCH_SCHEMA = f"{LOCATIONS_FIELD}, back int, ahead int, border binary"
TRIMMED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    half-open offsets into the UTF-8 text, and the ``kept`` bytes, which may end mid-character.
    All occurrences are removed, including overlapping ones in the same text, and matches never
    cross document boundaries. Null text is treated as empty. Each row is a separate document
    regardless of its id, so duplicate rows match each other. Texts are never truncated; other
    columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(*row_key(), "doc_id", text_bytes())
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_anchors = 2 * total_bytes // (min_bytes - _prefix_length(min_bytes) + 2)

    is_skewed = col("crowded")
    buckets = _find_shared_suffixes(
        texts, min_bytes, bucket_suffixes // 2
    ).repartitionByRange(
        compute_task_count(docs.sparkSession, estimated_anchors, bucket_suffixes),
        substring("suffix", 1, _prefix_length(min_bytes)),
        when(is_skewed, col("suffix")),
        when(is_skewed, xxhash64("before", col("places")[0])),
    )
    matches = _compare_across_boundaries(_sort_buckets(buckets, min_bytes))
    span = array(col("anchor") - col("back"), col("anchor") + col("ahead"))
    duplicate_spans = matches.groupBy(*ROW_KEY).agg(collect_set(span).alias("covered"))
    with_spans = texts.join(duplicate_spans, ROW_KEY, "left").select(
        "doc_id", "data", "covered"
    )
    return flat_map_rows(with_spans, _remove_spans, TRIMMED_SCHEMA)


def _prefix_length(min_bytes: int) -> int:
    """Return the number of bytes a window is guaranteed to contain from its anchor onward."""
    return max(min_bytes // 4, 1)


def _find_anchors(data: bytes, min_bytes: int) -> Iterator[tuple[int, int, int, int]]:
    """Return each anchor's prefix hash, position, and the start and stop offsets of its windows."""
    if len(data) < min_bytes:
        return iter(())
    prefix_len = _prefix_length(min_bytes)
    positions = np.arange(len(data) - prefix_len + 1, dtype=np.uint64)
    first_bytes = np.ndarray(len(positions), "<u8", data + bytes(8), strides=(1,))
    hashes = (first_bytes << np.uint64(8 * max(8 - prefix_len, 0))) * HASH_MULTIPLIER
    minimizers = hashes & np.uint64(0xFFFFFFFF00000000) | positions

    width = 1
    n_candidates = min_bytes - prefix_len + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    starts = run_starts(minimizers)
    anchors = minimizers[starts].astype(np.uint32).tolist()
    stops = [*(starts[1:] + min_bytes - 1).tolist(), len(data)]
    prefix_hashes = [
        xxh3_64_intdigest(data[pos : pos + prefix_len]) >> 1 for pos in anchors
    ]
    return zip(prefix_hashes, anchors, starts.tolist(), stops, strict=True)


def _find_shared_suffixes(
    texts: DataFrame, min_bytes: int, skew_threshold: int
) -> DataFrame:
    """Return ``SUFFIX_SCHEMA`` rows for suffixes whose prefix occurs more than once.

    ``crowded`` flags prefixes that occur more than ``skew_threshold`` times. ``before`` holds the
    preceding bytes in reverse order. Identical rows in a batch are combined before the shuffle.
    """
    schema = arrow_schema(SUFFIX_SCHEMA)

    def count_prefixes(doc_key: int, text_key: int, data: bytes) -> Iterator[tuple]:
        yield doc_key, text_key, Counter(
            prefix for prefix, *_ in _find_anchors(data, min_bytes)
        )

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            locations = defaultdict(list)
            for doc_key, text_key, _, data, repeated, skewed in batch_to_tuples(batch):
                is_skewed = dict.fromkeys(repeated, False) | dict.fromkeys(skewed, True)
                for prefix, anchor, start, stop in _find_anchors(data, min_bytes):
                    if prefix in is_skewed:
                        suffix = (
                            data[anchor:stop],
                            data[start:anchor][::-1],
                            is_skewed[prefix],
                        )
                        locations[suffix].append((doc_key, text_key, anchor))
            yield rows_to_batch(
                [(*suffix, locs) for suffix, locs in locations.items()], schema
            )

    prefixes = flat_map_rows(
        texts.drop("doc_id"),
        count_prefixes,
        "doc_key long, text_key long, leads map<long, long>",
    ).select(*ROW_KEY, explode("leads").alias("lead", "uses"))
    repeated = (
        prefixes.groupBy("lead")
        .agg(F.sum("uses").alias("total"))
        .filter(col("total") > 1)
    )
    # Join to a materialized table instead of an aggregate so that AQE can split skewed prefixes.
    candidates = (
        prefixes.join(snapshot(repeated), "lead")
        .groupBy(*ROW_KEY)
        .agg(
            collect_set("lead").alias("recurring"),
            collect_set(when(col("total") > skew_threshold, col("lead"))).alias(
                "crowded"
            ),
        )
    )
    # Keep all columns of texts so that this join and the final one reuse the same shuffle.
    return texts.join(candidates, ROW_KEY).mapInArrow(extract_suffixes, SUFFIX_SCHEMA)


def _sort_buckets(buckets: DataFrame, min_bytes: int) -> DataFrame:
    """Sort each bucket and return its matches as ``MATCH_SCHEMA`` rows.

    ``back`` and ``ahead`` give how far duplicate windows extend before and after an anchor. A row
    with a non-null ``border`` represents one window that may have a duplicate in another bucket.
    """
    schema = arrow_schema(MATCH_SCHEMA)

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if batch.num_rows]:
            yield from _find_bucket_matches(
                pa.concat_batches(non_empty), min_bytes, schema
            )

    return buckets.mapInArrow(sort_partition, MATCH_SCHEMA)


def _find_bucket_matches(
    bucket: pa.RecordBatch, min_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    bucket = bucket.take(
        multikey_quicksort(to_byte_matrix(bucket["suffix"].to_pylist(), min_bytes))
    )
    suffixes = bucket["suffix"].to_pylist()
    preceding = bucket["before"].to_pylist()
    locations = bucket["places"]
    is_skewed = bucket["crowded"].to_numpy(zero_copy_only=False)
    right_len, left_len = (
        np.fromiter(map(len, side), np.int32) for side in (suffixes, preceding)
    )
    right_lcp = common_prefix_lengths(to_byte_matrix(suffixes, min_bytes))
    left_matrix = to_byte_matrix(preceding, left_len.max())
    left_order = multikey_quicksort(left_matrix)
    left_lcp = common_prefix_lengths(left_matrix[left_order])
    left_rank = np.argsort(left_order)

    counts = locations.value_lengths().to_numpy()
    left_extent, right_extent = np.zeros((2, len(bucket)), np.int32)
    for left in range(left_len.max() + 1):
        right = min_bytes - left
        rows = np.flatnonzero((left_len >= left) & (right_len >= right))
        right_run = np.cumsum(right_lcp < right)
        left_run = np.cumsum(left_lcp < left)
        window_keys = right_run[rows] * (len(bucket) + 1) + left_run[left_rank[rows]]
        _, first_idx, window_ids = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        is_repeated = np.bincount(window_ids, counts[rows]) > 1
        repeated = rows[is_repeated[window_ids]]
        left_extent[repeated] = left
        right_extent[repeated] = np.maximum(right_extent[repeated], right)

        # Only the bucket's first and last runs can continue in another bucket.
        distinct = rows[first_idx]
        at_boundary = is_skewed[distinct] & np.isin(
            right_run[distinct], right_run[[0, -1]]
        )
        if len(boundary_rows := distinct[at_boundary]):
            windows = [
                preceding[row][:left][::-1] + suffixes[row][:right]
                for row in boundary_rows
            ]
            unresolved = locations.take(
                pa.array(boundary_rows, mask=is_repeated[at_boundary])
            )
            extent = [
                np.full(len(boundary_rows), length, np.int32)
                for length in (left, right)
            ]
            yield pa.record_batch([unresolved, *extent, windows], schema=schema)

    resolved = [
        locations,
        left_extent,
        right_extent,
        pa.nulls(len(bucket), pa.binary()),
    ]
    yield pa.record_batch(resolved, schema=schema).filter(right_extent > 0)


def _compare_across_boundaries(matches: DataFrame) -> DataFrame:
    """Return one row per location of each match confirmed within a bucket or across buckets."""
    is_resolved = isnull("border")
    same_window = Window.partitionBy("border", when(is_resolved, F.hash("places")))
    return (
        matches.withColumn("buckets", count("*").over(same_window))
        .filter(is_resolved | (col("buckets") > 1))
        .select("back", "ahead", inline("places"))
    )


def _remove_spans(
    doc_id: int | None, data: bytes, covered: list[list[int]] | None
) -> Iterator[tuple]:
    spans, kept_chunks, offset = [], [], 0
    for start, stop in sorted(covered or ()):
        if spans and start <= offset:
            start = spans.pop()[0]
        else:
            kept_chunks.append(data[offset:start])
        offset = max(offset, stop)
        spans.append((start, offset))
    yield doc_id, len(data), spans, b"".join(kept_chunks) + data[offset:]
