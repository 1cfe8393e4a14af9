"""All-pairs cosine similarity search above a threshold, without a cross join.

Candidate pairs are generated by one of two strategies and then scored exactly.

Approximate search uses banded locality-sensitive hashing (LSH) and finds nearly all pairs. Each
weighted MinHash samples one of a text's terms with probability equal to its squared weight,
consistently across texts (Moulton and Jiang 2018). Most colliding texts share only a word or two,
so a compact sketch of each text prunes those pairs before the join emits them.

Exact search finds every pair but generates far more candidates. It applies two filters. With terms
ordered rarest first, the prefix filter requires a shared term with a large enough suffix norm in
both documents, which keeps common terms out of the join (Bayardo, Ma and Srikant 2007). The bitmap
filter then bounds the overlap between the two documents (Sandes, Teodoro and Melo 2017).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_position,
    array_size,
    arrow_udf,
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    element_at,
    exists,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    sqrt,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from quern.functions.arrays import to_list_array
from quern.functions.numeric import sum_of
from quern.functions.seeded import seeded_bucket
from quern.operators.joins import lookup_join
from quern.operators.text.neighbours import vector_digest
from quern.runtime import materialize, spread

BITMAP_WORDS = 8
DOCUMENTS_PER_SALT_BUCKET = 2000
ROUNDING_TOLERANCE = 1e-12
# Up to LOW_THRESHOLD, use one hash per band, since multiple hashes would require too many bands.
DRAWS_PER_BAND, LOW_THRESHOLD = 3, 0.4
# Probability of finding a pair exactly at the threshold, even if one text is a subset of the other.
RECALL_AT_THRESHOLD = 0.9
# Sketches quantize weights to SKETCH_LEVELS levels, rounding up. Pairs that share more than
# FEW_SLOTS slots bypass the sketch filter and are always scored.
SKETCH_LEVELS, FEW_SLOTS = 127, 8


def find_similar_pairs(
    vectors: DataFrame,
    threshold: float,
    docs_per_bucket: int = DOCUMENTS_PER_SALT_BUCKET,
    exact: bool = True,
) -> DataFrame:
    """Find document pairs whose cosine similarity is at least ``threshold``.

    Takes the output of ``tfidf_vectors`` and returns ``id``, ``similar_id`` and ``similarity``,
    with ``id < similar_id``. If ``exact`` is false, a few pairs near the threshold may be missed,
    but pairs with identical vectors are always found.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    documents = vectors.withColumn("digest", vector_digest())
    texts = materialize(
        documents.groupBy("digest").agg(
            F.min("id").alias("text"),
            first("terms").alias("terms"),
            count("*").alias("copies"),
        )
    )
    floor = threshold - ROUNDING_TOLERANCE
    search = _prefix_filter_candidates if exact else _lsh_candidates
    scored_pairs = _score_candidates(
        materialize(search(texts, floor, docs_per_bucket)), texts
    )
    duplicate_pairs = texts.filter(col("copies") > 1).select("text", "text", lit(1.0))
    matches = scored_pairs.filter(col("similarity") >= floor).union(duplicate_pairs)
    return _expand_duplicates(matches, documents, texts, docs_per_bucket)


def _salt_bucket_count(count_col: str, per_lane: int) -> Column:
    return ceil(col(count_col) / per_lane).cast("int")


def _prefix_postings(texts: DataFrame, floor: float) -> DataFrame:
    """Return one posting per text and prefix term, with the bitmap and norms used for pruning."""
    by_text = Window.partitionBy("text")
    weight_sq = col("weight") ** 2
    bit = seeded_bucket("bitmap", 64 * BITMAP_WORDS, "term")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit % 64)
    bitmap = {
        f"word{i}": zeroifnull(
            bit_or(when(shiftright(bit, 6) == i, mask)).over(by_text)
        )
        for i in range(BITMAP_WORDS)
    }
    return (
        spread(texts, "text")
        .select("text", array_size("terms").alias("size"), posexplode("terms"))
        .select("text", "size", "pos", "col.*")
        .withColumn("bit_mass", F.sum(weight_sq).over(Window.partitionBy("text", bit)))
        .withColumn("rest", sqrt(F.sum(weight_sq).over(by_text.orderBy(desc("pos")))))
        .withColumns(bitmap | {"peak": sqrt(F.max("bit_mass").over(by_text))})
        .filter(col("rest") >= floor)
        .select("term", "text", "size", "rest", "peak", *bitmap)
    )


def _prefix_filter_candidates(
    texts: DataFrame, floor: float, per_lane: int
) -> DataFrame:
    shared_bits = sum_of(
        bit_count(col(f"a.word{i}").bitwiseAND(col(f"b.word{i}")))
        for i in range(BITMAP_WORDS)
    )
    passes_norm_filter = col("a.rest") * col("b.rest") >= floor
    passes_bitmap_filter = shared_bits * col("a.peak") * col("b.peak") >= floor
    prefixes = materialize(_prefix_postings(texts, floor))
    return _self_join_on_term(
        prefixes, passes_norm_filter & passes_bitmap_filter, per_lane
    )


def _lsh_candidates(texts: DataFrame, floor: float, per_lane: int) -> DataFrame:
    draws = DRAWS_PER_BAND if floor > LOW_THRESHOLD else 1
    n_bands = math.ceil(
        math.log1p(-RECALL_AT_THRESHOLD) / math.log1p(-(floor ** (2 * draws)))
    )
    salts = (
        np.random.default_rng(0).integers(
            2**63, size=(2, n_bands, draws), dtype=np.uint64
        )
        | 1
    )

    @arrow_udf("array<long>")
    def compute_band_keys(hashes: pa.Array, weights: pa.Array) -> pa.Array:
        keys = np.zeros((len(hashes), n_bands), np.uint64)
        for row, (row_hashes, row_weights) in enumerate(
            zip(hashes, weights, strict=True)
        ):
            terms = row_hashes.values.to_numpy().view(np.uint64)
            mixed = salts[0, ..., None] * terms
            uniform = ((mixed ^ mixed >> 32) * salts[1, ..., None] + 1.0) / 2.0**64
            sampled = (np.log(uniform) / row_weights.values.to_numpy() ** 2).argmax(
                axis=2
            )
            keys[row] = (terms[sampled] * salts[0]).sum(axis=1)
        return to_list_array(keys.view(np.int64))

    hashes = transform("terms.term", lambda term: xxhash64(term))
    signatures = materialize(
        spread(texts, "text").select(
            "text",
            array_size("terms").alias("size"),
            compute_band_keys(hashes, "terms.weight").alias("keys"),
            _build_sketch(hashes, col("terms.weight")).alias("sketch"),
        )
    )
    postings = signatures.select("text", explode("keys").alias("term"))
    sketches = signatures.select("text", "size", "sketch.*")
    return _self_join_on_term(postings, _may_meet_threshold(floor), per_lane, sketches)


def _build_sketch(hashes: Column, weights: Column) -> Column:
    """Hash a text's terms into ``slots``, with each slot's L2 norm rounded up in ``levels``."""

    @arrow_udf("struct<slots: array<smallint>, levels: array<tinyint>>")
    def compute_sketch(hashes: pa.Array, weights: pa.Array) -> pa.Array:
        rows = np.repeat(np.arange(len(hashes)), hashes.value_lengths())
        keys = rows << 16 | hashes.flatten().to_numpy() & 0xFFFF
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        norms = np.sqrt(np.bincount(inverse, weights.flatten().to_numpy() ** 2)).clip(
            max=1
        )
        offsets = unique_keys.searchsorted(np.arange(len(hashes) + 1) << 16).astype(
            np.int32
        )
        columns = unique_keys.astype(np.int16), np.ceil(norms * SKETCH_LEVELS).astype(
            np.int8
        )
        lists = [pa.ListArray.from_arrays(offsets, column) for column in columns]
        return pa.StructArray.from_arrays(lists, ["slots", "levels"])

    return compute_sketch(hashes, weights)


def _may_meet_threshold(floor: float) -> Column:
    """Return false only if the sketches of ``a`` and ``b`` bound the similarity below ``floor``."""

    def get_level(side: str, slot: Column) -> Column:
        position = array_position(f"{side}.slots", slot).cast("int")
        return element_at(f"{side}.levels", position).cast("int")

    def passes_sketch_filter(slots: Column) -> Column:
        bound = aggregate(
            slots, lit(0), lambda acc, x: acc + get_level("a", x) * get_level("b", x)
        )
        return (array_size(slots) > FEW_SLOTS) | (bound >= floor * SKETCH_LEVELS**2)

    return exists(array(array_intersect("a.slots", "b.slots")), passes_sketch_filter)


def _self_join_on_term(
    term_index: DataFrame,
    condition: Column,
    per_lane: int,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """Return distinct pairs of texts that share a ``term`` and satisfy ``condition``.

    The ``shorter`` text is aliased as ``a`` and the ``longer`` one as ``b``. Skewed terms are
    salted, and each pair of salt buckets gets its own join key. Per-text ``metadata`` is joined
    only to postings whose term also occurs in another text.
    """
    shared_terms = materialize(
        term_index.groupBy("term").count().filter(col("count") > 1)
    )
    is_skewed = col("count") > per_lane
    skewed = shared_terms.filter(is_skewed)
    regular = shared_terms.filter(~is_skewed)
    postings = lookup_join(term_index, skewed, "term", "left_anti").join(
        regular.hint("shuffle_hash"), "term"
    )
    if not skewed.isEmpty():
        postings = postings.unionByName(
            lookup_join(term_index, skewed, "term", "inner")
        )
    if metadata is not None:
        postings = postings.join(metadata, "text")

    buckets = _salt_bucket_count("count", per_lane)
    join_keys = ["term", "low", "high"]
    salt = seeded_bucket("lane", buckets, "text")
    all_salts = explode(sequence(lit(0), buckets - 1))
    salted = postings.select(
        "*", salt.alias("own"), all_salts.alias("other")
    ).withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
    a, b = (spread(salted, *join_keys).alias(side) for side in "ab")
    a_is_shorter = (col("a.size") < col("b.size")) | (
        (col("a.size") == col("b.size")) & (col("a.text") < col("b.text"))
    )
    is_valid_salt_pair = (col("a.own") != col("b.own")) | (col("low") == col("high"))
    return (
        a.join(b.hint("merge"), join_keys)
        .filter(a_is_shorter & is_valid_salt_pair & condition)
        .select(col("a.text").alias("shorter"), col("b.text").alias("longer"))
        .distinct()
    )


def _score_candidates(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute the cosine similarity of each candidate pair.

    Looks up the shorter text's terms in the longer text to avoid replicating long texts.
    """
    weights = texts.select("text", inline("terms")).select("text", "term", "weight")
    probes = lookup_join(
        candidates, weights.toDF("shorter", "term", "a"), "shorter", "inner"
    )
    shared = lookup_join(
        probes, weights.toDF("longer", "term", "b"), ["longer", "term"], "inner"
    )
    similarity = F.sum(col("a") * col("b"))
    return shared.groupBy("shorter", "longer").agg(similarity.alias("similarity"))


def _expand_duplicates(
    matches: DataFrame, documents: DataFrame, texts: DataFrame, per_lane: int
) -> DataFrame:
    """Expand deduplicated text pairs into document pairs, salting to bound the ID array sizes."""
    members = lookup_join(
        documents.select("id", "digest"), texts.drop("terms"), "digest", "inner"
    )
    salt = seeded_bucket("copy", _salt_bucket_count("copies", per_lane), "id")
    id_buckets = members.groupBy("text", salt.alias("lane")).agg(
        collect_list("id").alias("ids")
    )
    bucket_pairs = matches.join(
        id_buckets.toDF("shorter", "lane_a", "ids_a"), "shorter"
    ).join(id_buckets.toDF("longer", "lane_b", "ids_b"), "longer")
    return (
        spread(bucket_pairs, "shorter", "longer", "lane_a", "lane_b")
        .withColumn("a", explode("ids_a"))
        .withColumn("b", explode("ids_b"))
        .filter((col("shorter") != col("longer")) | (col("a") < col("b")))
        .select(least("a", "b"), greatest("a", "b"), "similarity")
        .toDF("id", "similar_id", "similarity")
    )
