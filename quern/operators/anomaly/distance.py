"""Distance-based anomaly detectors: CBLOF and PCA reconstruction error."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, coalesce, col, lit, sqrt

from quern.functions.numeric import dot, sum_of
from quern.operators.clustering.kmeans import fit_kmeans, nearest_centre
from quern.operators.clustering.points import WeightedPoints
from quern.operators.moments import column_moments


def cblof_scores(
    df: DataFrame,
    columns: Sequence[str],
    id_column: str,
    k: int = 8,
    min_coverage: float = 0.9,
    size_ratio: float = 5,
) -> dict[str, Column]:
    """Return ``cluster_id``, ``is_large`` and unweighted CBLOF ``score`` (He, Xu and Deng 2003).

    Rows in a large cluster are scored by their distance to its centroid. All other rows are scored
    by their distance to the nearest centroid of a large cluster.
    """
    vector = array(*columns)
    clusters = fit_kmeans(WeightedPoints.of(df, id_column, vector), k)
    large_clusters = select_large_clusters(clusters.sizes, min_coverage, size_ratio)
    cluster_id = nearest_centre(clusters.centres, vector)

    def distance_if_large(cluster: int) -> Column:
        if cluster not in large_clusters:
            return lit(None).cast("double")
        return sqrt(
            sum_of(offset**2 for offset in _offsets(columns, clusters.means[cluster]))
        )

    distances = array(*map(distance_if_large, range(k)))
    return {
        "cluster_id": cluster_id,
        "is_large": cluster_id.isin(*large_clusters),
        "score": coalesce(distances[cluster_id], array_min(distances)),
    }


def select_large_clusters(
    sizes: np.ndarray, min_coverage: float, size_ratio: float
) -> list[int]:
    """Select the largest clusters until they cover a ``min_coverage`` fraction of the rows.

    If possible, extend the cutoff to where cluster size drops by a factor of ``size_ratio``.
    """
    order = np.argsort(-sizes, kind="stable").tolist()
    cutoffs = [
        n
        for n in range(1, len(order) + 1)
        if sizes[order[:n]].sum() / sizes.sum() >= min_coverage
    ]
    gap_cutoffs = [
        n for n in cutoffs[:-1] if sizes[order[n - 1]] >= size_ratio * sizes[order[n]]
    ]
    return order[: min(gap_cutoffs or cutoffs, default=0)]


def reconstruction_score(
    df: DataFrame, columns: Sequence[str], n_components: int = 1
) -> Column:
    """Return a row's distance to its projection onto the top ``n_components`` principal components.

    This equals the reconstruction error of a linear autoencoder with ``n_components`` hidden units.
    """
    moments = column_moments(df, columns)
    _, axes = moments.principal_components()
    offsets = _offsets(columns, moments.mean)
    return sqrt(sum_of(dot(offsets, axis) ** 2 for axis in axes[n_components:]))


def _offsets(columns: Sequence[str], centre: np.ndarray) -> list[Column]:
    return [
        col(name) - float(value) for name, value in zip(columns, centre, strict=True)
    ]
