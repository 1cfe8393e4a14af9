"""Common input for all clustering methods: deduplicated vectors weighted by row count."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from quern.functions.arrays import to_matrix
from quern.functions.numeric import ColumnOrName, as_column
from quern.functions.seeded import seeded_uniform
from quern.operators.ranking import top_k
from quern.runtime import materialize

# Squared distances up to this fraction of the squared norms are treated as rounding error.
ROUNDING_TOLERANCE = 1e-14
# A centre is unambiguously nearer if it leads by this margin, also relative to the squared norms.
NEAR_TIE_MARGIN = 1e-8
LOW_DIMENSION_THRESHOLD = 3
CELLS_PER_STEP = 1 << 21


@dataclass(frozen=True)
class WeightedPoints:
    """Deduplicated ``rows`` of ``vector``, ``point_id`` (min row id) and ``weight`` (row count).

    Rows with the same vector are processed once and always end up in the same cluster.
    """

    rows: DataFrame
    count: int
    total_weight: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_column: str,
        vector: ColumnOrName,
        weight_column: str | None = None,
    ) -> WeightedPoints:
        """Deduplicate ``df`` by vector, summing ``weight_column`` if given, else counting rows."""
        deduplicated = df.groupBy(as_column(vector).alias("vector")).agg(
            F.min(id_column).alias("point_id"),
            F.sum(weight_column or lit(1)).alias("weight"),
        )
        materialized = materialize(deduplicated)
        return cls(
            materialized,
            *materialized.agg(F.count("*"), zeroifnull(F.sum("weight"))).first(),
        )

    def sample(self, size: int, seed: int) -> DataFrame:
        """Sample up to ``size`` points, with a ``sample_weight`` that keeps weighted sums unbiased.

        Uses priority sampling (Duffield, Lund and Thorup 2007), which always includes heavily
        weighted points.
        """
        weight = col("weight").cast("double")
        if self.count <= size:
            return self.rows.withColumn("sample_weight", weight)
        priority = weight / seeded_uniform(f"sample-{seed}", "point_id")
        candidates = self.rows.filter(priority >= self.count / (2 * size + 100))
        priority_threshold = F.min(priority).over(Window.partitionBy())
        return (
            top_k(candidates, [priority.desc(), "point_id"], size + 1)
            .withColumn("sample_weight", greatest(weight, priority_threshold))
            .filter(col("place") <= size)
            .drop("place")
        )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between rows; identical rows give exactly 0."""
    if left.shape[1] <= LOW_DIMENSION_THRESHOLD:
        return sum(
            np.subtract.outer(a, b) ** 2 for a, b in zip(left.T, right.T, strict=True)
        )
    # In higher dimensions a matrix product is much faster, at the cost of some rounding error.
    left, right = left - right[0], right - right[0]
    squared_norm_sums = np.add.outer(
        np.square(left).sum(axis=1), np.square(right).sum(axis=1)
    )
    distances = left @ (-2 * right.T)
    distances += squared_norm_sums
    distances[
        distances
        <= np.multiply(squared_norm_sums, ROUNDING_TOLERANCE, out=squared_norm_sums)
    ] = 0
    return distances


def iter_distance_chunks(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row offset and ``squared_distances`` to ``right`` for each chunk of ``left``."""
    if len(left) and len(right):
        left_vectors = to_matrix(left)
        right_vectors = to_matrix(right)
        chunk_size = max(CELLS_PER_STEP // len(right_vectors), 1)
        for offset in range(0, len(left_vectors), chunk_size):
            yield offset, squared_distances(
                left_vectors[offset : offset + chunk_size], right_vectors
            )


def nearest_centre_indices(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each vector's nearest centre index; ties within rounding error go to the lowest."""
    distances = squared_distances(vectors, centres)
    return (distances <= distances.min(axis=1, keepdims=True) * (1 + 1e-10)).argmax(
        axis=1
    )


def make_nearest_centre_finder(
    vectors: np.ndarray,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a ``nearest_centre_indices`` function for repeated queries on the same vectors.

    The vectors are preprocessed once. A single matrix product then resolves all but the near ties.
    """
    shifted_vectors = np.ascontiguousarray((vectors - vectors[0]).T)
    vector_sq_norms = np.square(shifted_vectors).sum(axis=0)

    def find_nearest(centres: np.ndarray) -> np.ndarray:
        shifted_centres = centres - vectors[0]
        centre_sq_norms = np.square(shifted_centres).sum(axis=1)
        scores = (-2 * shifted_centres) @ shifted_vectors
        scores += centre_sq_norms[:, None]
        is_candidate = scores <= scores.min(axis=0) + NEAR_TIE_MARGIN * (
            vector_sq_norms + centre_sq_norms.max()
        )
        ones_and_indices = np.float32([np.ones(len(centres)), np.arange(len(centres))])
        n_candidates, labels = (
            ones_and_indices @ is_candidate.astype(np.float32)
        ).astype(int)
        if len(near_ties := np.flatnonzero(n_candidates != 1)):
            labels[near_ties] = nearest_centre_indices(vectors[near_ties], centres)
        return labels

    return find_nearest
