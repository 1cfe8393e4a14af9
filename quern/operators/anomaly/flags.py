"""Flag outliers by value or anomaly score, and summarize the flagged rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    stddev_pop,
    stddev_samp,
    when,
)

from quern.functions.numeric import finite_or_null
from quern.operators.joins import lookup_join
from quern.operators.quantiles import exact_quantiles
from quern.operators.ranking import with_top_k_rank
from quern.operators.reshape import explode_rows, to_long
from quern.runtime import materialize


@dataclass(frozen=True)
class SigmaRule:
    """Flags values of ``column`` more than ``sigmas`` standard deviations from the mean.

    If ``two_sided`` is false, only values above the mean are flagged.
    """

    column: str
    sigmas: float = 3
    two_sided: bool = True
    population: bool = False


def sigma_limits(df: DataFrame, rules: Sequence[SigmaRule]) -> DataFrame:
    """Return each rule's ``measure``, ``lower_limit`` and ``upper_limit`` (null if no limit)."""

    def build_limits(rule: SigmaRule) -> dict:
        value = finite_or_null(rule.column)
        stddev = stddev_pop(value) if rule.population else stddev_samp(value)
        margin = when(F.min(value) < F.max(value), rule.sigmas * stddev)
        return {
            "measure": rule.column,
            "lower_limit": when(lit(rule.two_sided), avg(value) - margin),
            "upper_limit": avg(value) + margin,
        }

    return df.select(explode_rows(*map(build_limits, rules)))


def find_sigma_outliers(
    df: DataFrame, rules: Sequence[SigmaRule], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per rule violation, with its ``measure_value`` and ``limit_value``."""
    values = {rule.column: finite_or_null(rule.column) for rule in rules}
    value = col("measure_value")
    lower = col("lower_limit")
    upper = col("upper_limit")
    return (
        to_long(df, values, "measure", "measure_value", keep_columns)
        .join(broadcast(sigma_limits(df, rules)), "measure")
        .withColumn(
            "limit_value", when(value > upper, upper).when(value < lower, lower)
        )
        .filter(col("limit_value").isNotNull())
        .drop("lower_limit", "upper_limit")
    )


def flag_top_fraction(
    scored: DataFrame, by: Sequence[str], fraction: float = 0.01
) -> DataFrame:
    """Add each group's score ``threshold`` and an ``is_outlier`` flag for rows above it.

    The threshold is the exact ``1 - fraction`` quantile of ``score``.
    """
    materialized = materialize(scored)
    quantiles = exact_quantiles(materialized, "score", [1 - fraction], by)
    thresholds = materialize(quantiles.select(*by, col("quantile").alias("threshold")))
    with_thresholds = lookup_join(materialized, thresholds, by, "inner")
    return with_thresholds.withColumn("is_outlier", col("score") > col("threshold"))


def outlier_counts(flagged: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's row count, threshold, outlier count and inlier count."""
    return flagged.groupBy(*by).agg(
        count("*").alias("n_rows"),
        F.max("threshold").alias("threshold"),
        count_if("is_outlier").alias("n_outliers"),
        count_if(~col("is_outlier")).alias("n_inliers"),
    )


def with_extreme_ranks(
    outliers: DataFrame, value: str, id_column: str, by: Sequence[str], k: int = 10
) -> DataFrame:
    """Add ``top_place`` and ``bottom_place`` ranks for each group's top and bottom ``k`` values."""
    keys = [*by, id_column]
    for rank_column, direction in (("top_place", desc), ("bottom_place", asc)):
        outliers = with_top_k_rank(
            outliers, keys, [direction(value), id_column], k, rank_column, by=by
        )
    return outliers
