"""Exact interpolated quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This implementation
range-partitions and sorts the distinct values, then ranks only the partitions with a target rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    split,
    struct,
    transform,
    zeroifnull,
)

from quern.operators.ordering import SplitWindow, range_partition_and_sort
from quern.runtime import materialize


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    frequency_col: str | None = None,
) -> DataFrame:
    """Return ``probability`` and ``quantile`` per group, ignoring nulls in ``column``.

    Quantile q lies at position ``q * (n - 1)`` of the sorted values. If the input is already
    aggregated to distinct values, pass its count column as ``frequency_col`` to avoid a shuffle.
    """
    non_null_df = df.filter(col(column).isNotNull())
    value = col(column).cast("double").alias("_value")
    if frequency_col:
        value_counts = non_null_df.select(*by, value, col(frequency_col).alias("_n"))
    else:
        value_counts = non_null_df.groupBy(*by, value).agg(count("*").alias("_n"))

    window = SplitWindow(by, "_range", ["_row"])
    sorted_df = range_partition_and_sort(value_counts, [*by, "_value"])
    target_ranges = materialize(_ranges_with_targets(sorted_df, window, probabilities))
    ranked_df = window.attach(
        sorted_df, target_ranges.select(*by, "_range", "_start")
    ).withColumn("_end", col("_start") + F.sum("_n").over(window.inside_part))
    target, end = col("_target"), col("_end")
    bounds_df = (
        window.attach(ranked_df, target_ranges.select(*by, "_range", "_targets"))
        .withColumn("_target", explode("_targets"))
        .filter(_contains_adjacent_rank(target, end - col("_n"), end))
    )
    low, high = F.min("_value"), F.max("_value")
    return bounds_df.groupBy(*by, target["probability"].alias("probability")).agg(
        (low + (high - low) * F.max(target["fraction"])).alias("quantile")
    )


def _ranges_with_targets(
    sorted_df: DataFrame, window: SplitWindow, probabilities: Sequence[float]
) -> DataFrame:
    """Return the range partitions needed for interpolation, each with its target positions."""

    def build_target(probability: Column) -> Column:
        position = probability * (col("_total") - 1)
        return struct(
            probability.cast("double").alias("probability"),
            floor(position).cast("bigint").alias("below"),
            ceil(position).cast("bigint").alias("above"),
            (position - floor(position)).cast("double").alias("fraction"),
        )

    # Compute positions as decimals to avoid floating-point error: 0.29 * 100 must be exactly 29.
    decimals = split(lit(",".join(map(str, probabilities))), ",").cast(
        "array<decimal(13,12)>"
    )
    row_count = F.sum("_n")
    summary = window.summary(
        sorted_df,
        {
            "_start": zeroifnull(F.sum(row_count).over(window.earlier_parts)),
            "_size": row_count,
            "_total": F.sum(row_count).over(window.all_parts),
        },
    )
    start = col("_start")
    end = col("_start") + col("_size")
    targets = F.filter(
        transform(decimals, build_target),
        lambda x: _contains_adjacent_rank(x, start, end),
    )
    return summary.withColumn("_targets", targets).filter(array_size("_targets") > 0)


def _contains_adjacent_rank(target: Column, start: Column, end: Column) -> Column:
    """Check whether ``[start, end)`` contains the floor or ceiling of the target position."""
    return (target["above"] >= start) & (target["below"] < end)
