"""SentencePiece word segmentation by Viterbi decoding over a lattice built with DataFrames.

BPE scores are merge priorities, so summing them would not reproduce the model's segmentation.
BPE greedily applies the highest-priority merge, leftmost first, so it selects the path whose
merges, sorted by priority, come first lexicographically. That list is used as the path score:
extending a path merges two lists, and Spark already compares arrays lexicographically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_max,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from quern.llm.piece_model import PieceModel
from quern.runtime import with_computed_columns
from quern.sources.tables import from_records, snapshot

MAX_WORD_BYTES = 256


def build_piece_table(spark: SparkSession, model: PieceModel) -> DataFrame:
    """Build a table of each ``piece`` BPE can produce, its ``id`` and any ``merges`` scores."""
    rows = []
    for piece, piece_id in model.ids.items():
        symbols, merges = model.merge(piece)
        if len(symbols) == 1:
            scores = [-(rank * MAX_WORD_BYTES + boundary) for rank, boundary in merges]
            rows.append((piece, piece_id, scores or None))
    return snapshot(
        from_records(spark, rows, "piece string, id int, merges array<int>")
    )


def segment_words(words: DataFrame, pieces: DataFrame, model: PieceModel) -> DataFrame:
    """Add token ``ids`` for each ``word`` of 1 to ``MAX_WORD_BYTES`` bytes. Rows must be distinct.

    Edges are grouped by all input columns, so input partitioned by a subset of them avoids a shuffle.
    """
    stop = col("stop")
    start = col("start")
    max_len = max(map(len, model.ids))
    substrings = (
        words.withColumn("stop", explode(sequence(lit(1), length("word"))))
        .withColumn(
            "start", explode(sequence(greatest(stop - max_len, lit(0)), stop - 1))
        )
        .withColumn("piece", col("word").substr(start + 1, stop - start))
    )
    # Keep an edge for each out-of-vocabulary character, using its negated position as the id.
    edge = struct(
        _span_key(start, stop).alias("span"),
        coalesce("id", -stop).alias("id"),
        "merges",
    )
    lattices = (
        substrings.join(broadcast(pieces), "piece", "left")
        .filter(isnotnull("id") | (stop - start == 1))
        .groupBy(*words.columns)
        .agg(sort_array(collect_list(edge)).alias("edges"))
    )
    lattices = with_computed_columns(lattices, {"spans": col("edges.span")})
    # Among edges with the same end position, the single-character edge (no merges) sorts last.
    group_ends = transform("edges", lambda edge, i: when(isnull(edge["merges"]), i + 1))
    lattices = with_computed_columns(
        lattices, {"bounds": array_prepend(array_compact(group_ends), 0)}
    )
    positions = sequence(lit(1), length("word"))
    initial_scores = array(array()).cast("array<array<int>>")
    segmented = with_computed_columns(
        lattices,
        {
            "cuts": aggregate(
                positions, initial_scores, _viterbi_step, _token_boundaries
            )
        },
    )
    encoded = with_computed_columns(
        segmented, {"ids": transform(array_remove("cuts", 0), _piece_id)}
    )
    return encoded.select(
        *words.columns, _with_byte_fallback(col("ids"), model).alias("ids")
    )


def _span_key(start: Column, stop: Column) -> Column:
    """Return an edge key that sorts by end position, then by start position."""
    return stop * MAX_WORD_BYTES + start


def _viterbi_step(best: Column, stop: Column) -> Column:
    """Run one Viterbi step. ``best[n]`` is the best path score for the first ``n`` characters."""

    def score_path(edge: Column) -> Column:
        start = edge["span"] % MAX_WORD_BYTES
        shifted_scores = transform(edge["merges"], lambda score: score - start)
        merged = sort_array(concat(get(best, start), shifted_scores), asc=False)
        return when(isnull(edge["merges"]), get(best, start)).otherwise(merged)

    offset = get("bounds", stop - 1)
    incoming_edges = F.slice("edges", offset + 1, get("bounds", stop) - offset)
    return array_append(best, array_max(transform(incoming_edges, score_path)))


def _token_boundaries(best: Column) -> Column:
    """Return the token boundaries that remain after applying the best path's merges."""
    merged_boundaries = transform(
        element_at(best, -1), lambda score: -score % MAX_WORD_BYTES
    )
    return array_except(sequence(lit(0), length("word")), merged_boundaries)


def _piece_id(stop: Column, number: Column) -> Column:
    edge_position = array_position("spans", _span_key(get("cuts", number), stop))
    return element_at("edges", edge_position.cast("int"))["id"]


def _with_byte_fallback(ids: Column, model: PieceModel) -> Column:
    """Replace each negative (out-of-vocabulary) id with its character's UTF-8 byte piece ids."""

    def lookup_byte_id(hex_byte: Column) -> Column:
        return get(lit(list(model.byte_ids)), conv(hex_byte, 16, 10).cast("int"))

    def expand_id(number: Column) -> Column:
        hex_digits = F.hex(col("word").substr(-number, lit(1)))
        byte_ids = transform(
            regexp_extract_all(hex_digits, lit(".."), 0), lookup_byte_id
        )
        return when(number < 0, byte_ids).otherwise(array(number))

    return when(array_min(ids) < 0, flatten(transform(ids, expand_id))).otherwise(ids)
