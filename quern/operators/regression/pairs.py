"""Bivariate statistics: simple linear regression and pairwise correlation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from quern.functions.numeric import clip, is_finite
from quern.operators.reshape import explode_rows
from quern.sources.tables import from_records


def fit_trend_lines(df: DataFrame, y: str, x: str, by: Sequence[str] = ()) -> DataFrame:
    """Regress ``y`` on ``x`` within each group, using rows where both are finite.

    The output has ``n``, ``slope``, ``intercept``, ``r2`` and ``correlation``. If ``x`` is
    constant, all but ``n`` are null. If ``y`` is constant, ``r2`` and ``correlation`` are null.
    """
    x_variance, y_variance = (when(F.min(v) < F.max(v), var_pop(v)) for v in (x, y))
    slope = try_divide(covar_pop(x, y), x_variance)
    correlation = clip(
        try_divide(covar_pop(x, y), sqrt(x_variance * y_variance)), -1, 1
    )
    return (
        df.filter(is_finite(x, y))
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            (correlation**2).alias("r2"),
            correlation.alias("correlation"),
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair on rows where both are finite."""
    double_cols = {name: col(name).cast("double") for name in columns}
    pairs = (
        {"first": a, "second": b, "x": double_cols[a], "y": double_cols[b]}
        for a, b in combinations_with_replacement(columns, 2)
    )
    upper_triangle = fit_trend_lines(
        df.select(explode_rows(*pairs)), "y", "x", ["first", "second"]
    )
    orderings = array_distinct(
        array(array("first", "second"), array("second", "first"))
    )
    all_pairs = from_records(
        df.sparkSession,
        combinations_with_replacement(columns, 2),
        "first string, second string",
    )
    diagonal_value = when(col("first") == col("second"), F.round("correlation"))
    return (
        all_pairs.join(upper_triangle, ["first", "second"], "left")
        .withColumn("pair", explode(orderings))
        .select(
            col("pair")[0].alias("column_a"),
            col("pair")[1].alias("column_b"),
            zeroifnull("n").alias("n"),
            coalesce(diagonal_value, "correlation").alias("correlation"),
        )
    )
