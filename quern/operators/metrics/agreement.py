"""Permutation-invariant metrics that compare cluster assignments with ground-truth labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, sqrt, try_divide, when, zeroifnull

from quern.operators.reshape import explode_rows


def label_agreement(df: DataFrame, cluster_col: str, label_col: str) -> DataFrame:
    """Return one row of pair-counting and information-theoretic clustering metrics.

    All metrics derive from the contingency table's cell and marginal counts, so no row pairs are
    generated and the table is never collected. A metric with a zero denominator is null.
    """
    cluster = col(cluster_col)
    label = col(label_col)
    size = col("size")
    counts = (
        df.filter(cluster.isNotNull() & label.isNotNull())
        .groupBy(cluster_col, label_col)
        .count()
        .select(
            "count",
            explode_rows(
                {"kind": "groups", "group": cluster, "class": None},
                {"kind": "classes", "group": None, "class": label},
                {"kind": "overlaps", "group": cluster, "class": label},
            ),
        )
        .groupBy("kind", "group", "class")
        .agg(F.sum("count").alias("size"))
    )

    def sum_for(kind: str, term: Column) -> Column:
        return F.sum(when(col("kind") == kind, term))

    def n_pairs(kind: str) -> Column:
        return sum_for(kind, size / 2 * (size - 1))

    def entropy(kind: str) -> Column:
        is_constant = sum_for(kind, lit(1)) == 1
        return when(is_constant, 0.0).otherwise(
            log(n) - sum_for(kind, size * log(size)) / n
        )

    n = sum_for("overlaps", size)
    expected = n_pairs("groups") * try_divide(n_pairs("classes"), n / 2 * (n - 1))
    maximum = (n_pairs("groups") + n_pairs("classes")) / 2
    mutual_info = F.abs(entropy("groups") + entropy("classes") - entropy("overlaps"))
    homogeneity = try_divide(mutual_info, entropy("classes"))
    completeness = try_divide(mutual_info, entropy("groups"))
    return counts.agg(
        zeroifnull(n).alias("n"),
        try_divide(n_pairs("overlaps") - expected, maximum - expected).alias(
            "adjusted_rand"
        ),
        mutual_info.alias("mutual_information"),
        homogeneity.alias("homogeneity"),
        completeness.alias("completeness"),
        try_divide(2 * homogeneity * completeness, homogeneity + completeness).alias(
            "v_measure"
        ),
        try_divide(
            n_pairs("overlaps"), sqrt(n_pairs("groups") * n_pairs("classes"))
        ).alias("fowlkes_mallows"),
    )
