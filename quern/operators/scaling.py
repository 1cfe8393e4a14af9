"""Feature scaling with separate fit, transform and inverse transform steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    stddev_samp,
    try_divide,
    when,
)

from quern.functions.numeric import ColumnOrName, as_column
from quern.operators.reshape import explode_rows


@dataclass(frozen=True)
class Scaler:
    """Scales values as ``(value - offset) / spread``; a constant column maps to 0."""

    offset: float
    spread: float

    def apply(self, column: ColumnOrName) -> Column:
        """Scale ``column`` without clipping the result."""
        return (as_column(column) - self.offset) / (self.spread or 1.0)

    def undo(self, column: ColumnOrName) -> Column:
        """Convert a scaled column back to its original units."""
        return self.offset + as_column(column) * self.spread


def fit_min_max_scalers(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaler]:
    """Fit scalers that map each column's range in ``df`` to [0, 1]."""
    return _fit_scalers(
        df, {name: (F.min(name), F.max(name) - F.min(name)) for name in columns}
    )


def fit_standard_scalers(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaler]:
    """Fit scalers that standardize each column in ``df`` to zero mean and unit sample variance."""
    return _fit_scalers(
        df, {name: (avg(name), stddev_or_null(col(name))) for name in columns}
    )


def stddev_or_null(column: Column) -> Column:
    """Return an aggregate for the sample standard deviation, or null if all values are equal.

    Compares min and max because floating-point error can give a constant column a non-zero result.
    """
    return when(F.min(column) < F.max(column), stddev_samp(column))


def standardize_out_of_fold(
    df: DataFrame, columns: Mapping[str, str], fold_col: str, num_folds: int
) -> DataFrame:
    """Add z-scores using out-of-fold statistics. ``columns`` maps output names to input columns."""

    def out_of_fold_stats(held_out_fold: int) -> dict:
        stats = {fold_col: held_out_fold}
        for name, column in columns.items():
            value = when(col(fold_col) != held_out_fold, col(column))
            stats[name] = array(avg(value), stddev_or_null(value))
        return stats

    stats_df = df.select(explode_rows(*map(out_of_fold_stats, range(num_folds))))
    return df.join(broadcast(stats_df), fold_col).select(
        *df.columns,
        *(
            try_divide(col(column) - col(name)[0], col(name)[1]).alias(name)
            for name, column in columns.items()
        ),
    )


def _fit_scalers(
    df: DataFrame, stats: Mapping[str, tuple[Column, Column]]
) -> dict[str, Scaler]:
    row = df.agg(*(array(*pair).alias(name) for name, pair in stats.items())).first()
    return {name: Scaler(*(float(value or 0) for value in row[name])) for name in stats}
