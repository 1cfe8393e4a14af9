"""Means and centred cross products: all that least squares and principal components need."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop, lit

from quern.functions.arrays import to_matrix
from quern.operators.batches import reduce_batches


@dataclass(frozen=True)
class Moments:
    """The row count, each column's mean, and the sums of products of deviations from the means."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        """The sample covariance matrix."""
        return self.scatter / max(self.n - 1, 1)

    @property
    def deviation(self) -> np.ndarray:
        """Each column's sample deviation, exactly 0 for a constant one."""
        return np.sqrt(np.diag(self.covariance))

    def select(self, columns: Sequence[int]) -> Moments:
        """The moments of some of the columns, in the given order."""
        return Moments(
            self.n, self.mean[list(columns)], self.scatter[np.ix_(columns, columns)]
        )

    def principal_components(self) -> tuple[np.ndarray, np.ndarray]:
        """Falling variances and their unit axes as rows, each with its largest entry positive."""
        variances, axes = np.linalg.eigh(self.covariance)
        axes = axes.T[::-1]
        largest = np.abs(axes).round(9).argmax(axis=1)
        return (
            variances[::-1],
            axes * np.sign(axes[np.arange(len(axes)), largest])[:, None],
        )


def column_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """The moments of a few complete numeric columns, from one built-in aggregation."""
    first, second = np.triu_indices(len(columns))
    row = df.agg(
        count("*").alias("n"),
        array(*map(avg, columns)).alias("mean"),
        array(*(F.min(name) < F.max(name) for name in columns)).alias("varies"),
        array(
            *(
                covar_pop(columns[a], columns[b])
                for a, b in zip(first, second, strict=True)
            )
        ),
    ).first()
    scatter = np.zeros((len(columns), len(columns)))
    if not row.n:
        return Moments(0, np.zeros(len(columns)), scatter)
    scatter[first, second] = scatter[second, first] = row[3]
    return Moments(
        row.n, np.array(row.mean), row.n * scatter * np.outer(row.varies, row.varies)
    )


def vector_moments(
    df: DataFrame, vector: str, size: int, weight: str | None = None
) -> Moments:
    """The moments of an array column; a row counts ``weight`` times. Suits wide vectors."""

    def summarize(batch: pa.RecordBatch) -> tuple:
        points = to_matrix(batch[0])
        counts = batch[1].to_numpy()
        mean = points[0] + counts @ (points - points[0]) / counts.sum()
        return int(counts.sum()), mean, (counts * (points - mean).T) @ (points - mean)

    def merge(left: tuple, right: tuple) -> tuple:
        n, gap = left[0] + right[0], right[1] - left[1]
        between = np.outer(gap, gap) * (left[0] * right[0] / n)
        return n, left[1] + gap * (right[0] / n), left[2] + right[2] + between

    summary = reduce_batches(df.select(vector, weight or lit(1)), summarize, merge)
    return Moments(*(summary or (0, np.zeros(size), np.zeros((size, size)))))
