"""Term-based partitioning for exact top-k cosine search, pruning candidates that cannot qualify.

All vectors use the same term order, rarest first. A term's suffix norm (the ``reach`` column) is
the L2 norm of the vector from that term onward. The similarity of two vectors is at most the
product of their suffix norms at their rarest shared term (Anastasiu and Karypis 2015). The
highest-weighted documents for each term give a lower bound on a query's k-th best score. For each
term, the query is then routed only to posting lists whose suffix norms could meet that bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    posexplode,
    sequence,
    sqrt,
    struct,
    zeroifnull,
)

from quern.functions.numeric import clip
from quern.functions.seeded import seeded_bucket
from quern.operators.joins import lookup_join
from quern.operators.ranking import top_k
from quern.runtime import materialize, compute_task_count

# Suffix norms are bucketed into bands that each halve the squared norm, down to this minimum norm.
MIN_SCORE_BOUND = 1 / 16
# Subtracted from lower bounds so that rounding errors do not drop ties.
BOUND_TOLERANCE = 1e-6
POSTING_LIST_KEY = ["term", "band"]


def route_by_term(
    queries: DataFrame, candidates: DataFrame, k: int, bucket_size: int
) -> tuple[GroupedData, GroupedData]:
    """Group both sides by ``cell``, co-locating every query with each of its top ``k`` matches.

    Both inputs must be materialized, with an ``id`` and ``term`` and ``weight`` arrays, and every
    query must also be a candidate. Within a cell, ``route`` lists the terms that routed a row there
    and ``reach`` lists their suffix norms: actual for candidates, required for queries. Frequent
    terms are salted into buckets of about ``bucket_size`` rows.
    """
    index = materialize(_build_postings(candidates))
    probes = materialize(
        _required_score_bounds(index.join(queries, "id", "left_semi"), index, k)
    )

    def count_rows(postings: DataFrame, side: str) -> DataFrame:
        buckets = ceil(count("*") / bucket_size).cast("int").alias(f"{side}_lanes")
        return postings.groupBy(*POSTING_LIST_KEY).agg(
            count("*").alias(f"{side}_rows"), buckets
        )

    sizes = materialize(
        count_rows(probes, "query").join(
            count_rows(index, "candidate"), POSTING_LIST_KEY
        )
    )
    n_rows = expr("query_rows * candidate_lanes + candidate_rows * query_lanes")
    n_cells = compute_task_count(
        queries.sparkSession, sizes.agg(F.sum(n_rows)).first()[0] or 0, bucket_size
    )

    def group_by_cell(
        vectors: DataFrame, postings: DataFrame, side: str, other: str
    ) -> GroupedData:
        routes = collect_set(struct("term", "reach"))
        routed = (
            lookup_join(postings, sizes, POSTING_LIST_KEY, "inner")
            .withColumn(side, seeded_bucket(side, col(f"{side}_lanes"), "id"))
            .withColumn(other, explode(sequence(lit(0), col(f"{other}_lanes") - 1)))
            .groupBy(
                "id",
                seeded_bucket("cell", n_cells, "term", "query", "candidate").alias(
                    "cell"
                ),
            )
            .agg(routes["term"].alias("route"), routes["reach"].alias("reach"))
            .join(vectors, "id")
        )
        # Re-alias the columns to avoid ambiguous references, as both sides share the same lineage.
        return (
            routed.toDF(*routed.columns)
            .repartitionById(n_cells, "cell")
            .groupBy("cell")
        )

    grouped_queries = group_by_cell(queries, probes, "query", "candidate")
    return grouped_queries, group_by_cell(candidates, index, "candidate", "query")


def _score_bound_band(suffix_norm: Column) -> Column:
    return floor(-2 * log2(clip(suffix_norm, MIN_SCORE_BOUND, 1.0))).cast("int")


def _build_postings(vectors: DataFrame) -> DataFrame:
    """Return ``weight``, suffix norm (``reach``) and its ``band`` per ``id`` and ``term``."""
    entries = vectors.select("id", posexplode(arrays_zip("term", "weight")))
    suffix_window = Window.partitionBy("id").orderBy(desc("pos"))
    norm = sqrt(F.sum(col("col.weight") ** 2).over(suffix_window)).alias("reach")
    return entries.select("id", "col.*", norm).withColumn(
        "band", _score_bound_band(col("reach"))
    )


def _required_score_bounds(
    query_postings: DataFrame, index: DataFrame, k: int
) -> DataFrame:
    """Compute the minimum suffix norm (``reach``) a match needs per query ``id`` and ``term``.

    Returns one row for each ``band`` that could contain such a match.
    """
    ranked = top_k(index, [desc("weight"), "id"], k, by=["term"])
    top_postings = materialize(
        ranked.select("term", "id", "weight").toDF("term", "rival", "other")
    )
    partial_scores = (
        lookup_join(query_postings, top_postings, "term", "inner", source=index)
        .groupBy("id", "rival")
        .agg(F.sum(col("weight") * col("other")).alias("floor"))
    )
    lower_bounds = top_k(partial_scores, [desc("floor")], k, by=["id"]).filter(
        col("place") == k
    )
    bands = explode(sequence(lit(0), _score_bound_band(col("reach")))).alias("band")
    return (
        query_postings.join(lower_bounds, "id", "left")
        .withColumn("reach", (zeroifnull("floor") - BOUND_TOLERANCE) / col("reach"))
        .filter(col("reach") <= 1)
        .select("id", "term", "reach", bands)
    )
