"""Rolling statistics, inverse differencing and scaled input windows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    lit,
    nullifzero,
    sqrt,
    struct,
    transform,
)

from quern.functions.numeric import sum_of
from quern.operators.timeseries.series import Series, lagged
from quern.runtime import materialize


def lagged_values(series: Series, count: int) -> list[Column]:
    """Return current and lagged values for ``Series.observations`` rows, newest first."""
    return [col(series.value), *map(lagged, range(1, count))]


def lagged_differences(
    series: Series, count: int, differences: int = 1
) -> list[Column]:
    """Return current and lagged differences for ``Series.observations`` rows, newest first."""
    diffs = lagged_values(series, count + differences)
    for _ in range(differences):
        diffs = [newer - older for newer, older in pairwise(diffs)]
    return diffs


def frame_mean(frame: Sequence[Column]) -> Column:
    """Return the mean of a window frame, or null if any value is null."""
    return sum_of(frame) / len(frame)


def frame_stddev(frame: Sequence[Column]) -> Column:
    """Return the sample standard deviation of a window frame.

    Values are shifted by the first value so that a constant frame gives exactly 0.
    """
    offsets = [value - frame[0] for value in frame[1:]]
    sum_squares = sum_of(offset**2 for offset in offsets) - sum_of(
        offsets
    ) ** 2 / len(frame)
    return sqrt(sum_squares / (len(frame) - 1))


def undifference(
    df: DataFrame, series: Series, diff: Column, base_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: each series' first ``base_col`` plus the cumulative sum of ``diff``."""
    window = series.window()
    with_base = window.overall(df, {"_first": (F.min, struct(series.order, base_col))})
    summed = window.running_sums(with_base, {output_col: diff})
    return summed.withColumn(
        output_col, col("_first")[base_col] + col(output_col)
    ).drop("_first")


def build_input_windows(df: DataFrame, series: Series, width: int) -> DataFrame:
    """Build scaled ``inputs`` and ``target`` for each observation with ``width`` preceding values.

    Each series is min-max scaled as ``(value - low) / scale``, fitted on its training rows. Test
    values are not clipped to [0, 1], and test windows can include training rows.
    """
    train_values = F.slice("values", col("lead") + 1, col("n_training"))
    bounds = series.window().overall(
        series.spans(df, width),
        {
            "low": (F.min, array_min(train_values)),
            "high": (F.max, array_max(train_values)),
        },
    )

    def rescale(value: Column) -> Column:
        return (value - col("low")) / col("scale")

    scale = coalesce(nullifzero(col("high") - col("low")), lit(1.0))
    spans = bounds.withColumn("scale", scale).withColumn(
        "values", transform("values", rescale)
    )
    return (
        series.observations(materialize(spans), width)
        .filter(array_size("history") == width)
        .withColumnRenamed("history", "inputs")
        .withColumn("target", rescale(col(series.value)))
    )
