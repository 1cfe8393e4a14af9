"""Uniform grids for evaluating a fitted model as a surface or a curve."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from quern.functions.numeric import grid_point

INDEX_NAMES = ("i", "j")


def build_uniform_grid(
    spark: SparkSession,
    ranges: Mapping[str, tuple[float, float]],
    points_per_axis: int = 100,
) -> DataFrame:
    """Build a 1D or 2D grid with zero-based indices (``i``, ``j``) and one column per range."""
    indices = {
        name: (
            floor(col("id") / points_per_axis ** (len(ranges) - 1 - axis))
            % points_per_axis
        ).cast("int")
        for axis, name in enumerate(INDEX_NAMES[: len(ranges)])
    }
    coordinates = {
        column: grid_point(float(low), float(high), index, points_per_axis)
        for (column, (low, high)), index in zip(
            ranges.items(), indices.values(), strict=True
        )
    }
    return (
        spark.range(points_per_axis ** len(ranges))
        .withColumns(indices | coordinates)
        .drop("id")
    )
