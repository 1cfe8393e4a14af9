"""Aggregations for histograms, density curves and confidence intervals of the mean.

Each takes a long-format DataFrame with finite values in ``value_col``, grouped by ``group_cols``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    stddev_samp,
    when,
    zeroifnull,
)

from quern.functions.numeric import (
    Z_CRITICAL_95,
    grid_point,
    normal_density,
    ratio_or_zero,
)
from quern.operators.joins import lookup_join
from quern.runtime import materialize, spread

# Values within this many bin widths below an edge count as on the edge, to allow for rounding.
BIN_EDGE_TOLERANCE = 5e-10
# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39
DENSITY_TOLERANCE = 1e-15


def value_ranges(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's minimum (``low``) and maximum (``high``)."""
    return materialize(
        df.groupBy(*group_cols).agg(
            F.min(value_col).alias("low"), F.max(value_col).alias("high")
        )
    )


def bin_index(value_col: str, n_bins: int) -> Column:
    """Return the zero-based index of the equal-width bin from ``low`` to ``high`` inclusive."""
    position = ratio_or_zero(
        n_bins * (col(value_col) - col("low")), col("high") - col("low")
    )
    return least(floor(position + BIN_EDGE_TOLERANCE), lit(n_bins - 1)).cast("int")


def histogram(
    df: DataFrame, value_col: str, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Return ``bin``, ``bin_low``, ``bin_high`` and count ``n`` per group, including empty bins."""
    ranges = value_ranges(df, value_col, group_cols)
    binned = lookup_join(df, ranges, group_cols, "inner").withColumn(
        "bin", bin_index(value_col, n_bins)
    )
    counts = binned.groupBy(*group_cols, "bin").count()

    def get_bin_edge(index: Column) -> Column:
        return col("low") + (col("high") - col("low")) * index / n_bins

    all_bins = ranges.withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1))))
    return all_bins.join(counts, [*group_cols, "bin"], "left").select(
        *group_cols,
        "bin",
        get_bin_edge(col("bin")).alias("bin_low"),
        get_bin_edge(col("bin") + 1).alias("bin_high"),
        zeroifnull("count").alias("n"),
    )


def density_curves(
    df: DataFrame, value_col: str, group_cols: Sequence[str], n_points: int = 100
) -> DataFrame:
    """Evaluate an exact Gaussian KDE (Scott's bandwidth) and a fitted normal on a uniform grid.

    Duplicate values are aggregated first and only expanded to grid points within the kernel cutoff.
    """
    group_stats = materialize(
        df.groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
            avg(value_col).alias("mean"),
            stddev_pop(value_col).alias("deviation"),
            (stddev_samp(value_col) * count("*") ** -0.2).alias("bandwidth"),
        )
        .filter(col("low") < col("high"))
    )
    low = col("low")
    high = col("high")
    bandwidth = col("bandwidth")
    x = grid_point(low, high, col("point"), n_points)

    def get_nearest_index(position: Column) -> Column:
        index = floor((position - low) / (high - low) * (n_points - 1) + 0.5)
        return least(greatest(index, lit(0)), lit(n_points - 1)).cast("int")

    def zero_if_negligible(density: Column) -> Column:
        return when(density >= DENSITY_TOLERANCE, density).otherwise(0.0)

    cutoff = KERNEL_CUTOFF * bandwidth
    support_indices = sequence(
        get_nearest_index(col(value_col) - cutoff),
        get_nearest_index(col(value_col) + cutoff),
    )
    kernel_sums = (
        lookup_join(
            spread(df.groupBy(*group_cols, value_col).count(), value_col),
            group_stats,
            group_cols,
            "inner",
        )
        .withColumn("point", explode(support_indices))
        .groupBy(*group_cols, "point")
        .agg(
            F.sum(col("count") * normal_density(x, col(value_col), bandwidth)).alias(
                "kernels"
            )
        )
    )
    grid = group_stats.withColumn("point", explode(sequence(lit(0), lit(n_points - 1))))
    return grid.join(kernel_sums, [*group_cols, "point"], "left").select(
        *group_cols,
        "point",
        x.alias("x"),
        zero_if_negligible(col("kernels") / col("n")).alias("kernel_density"),
        zero_if_negligible(normal_density(x, col("mean"), col("deviation"))).alias(
            "normal_density"
        ),
    )


def mean_confidence_intervals(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's ``n``, ``mean`` and 95% normal confidence interval (null if n is 1)."""
    margin = Z_CRITICAL_95 * stddev_samp(value_col) / sqrt(count("*"))
    return df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        avg(value_col).alias("mean"),
        (avg(value_col) - margin).alias("band_low"),
        (avg(value_col) + margin).alias("band_high"),
    )
