"""Spectral clustering (Ng, Jordan and Weiss 2001) of a sparse graph with affinity exp(-gamma d^2).

The leading eigenvectors are stored as DataFrame columns with one row per point, so multiplying by
the affinity matrix is a join and an aggregation. They are computed by Chebyshev-filtered subspace
iteration (Zhou and Saad 2007), which only collects their small Gram matrices to the driver.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, sqrt

from quern.functions.numeric import dot, sum_of
from quern.functions.seeded import DEFAULT_SEED, seeded_uniform
from quern.operators.batches import reduce_batches
from quern.operators.clustering.kmeans import fit_kmeans, nearest_centre
from quern.operators.clustering.points import WeightedPoints
from quern.runtime import materialize
from quern.sources.tables import snapshot

logger = logging.getLogger(__name__)

MIN_AFFINITY = 1e-100
SPARE_VECTORS = 5
FILTER_DEGREE = 6
MAX_FILTERS = 40
TOLERANCE = 1e-3


def spectral_clusters(
    points: WeightedPoints,
    graph: DataFrame,
    k: int,
    gamma: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a zero-based ``cluster_id`` from a low-affinity cut of a ``build_knn_graph`` graph."""
    if points.count <= k:
        embedded_points = points.rows.withColumn("place", col("vector"))
    else:
        eigenvectors = _top_eigenvectors(
            points, _normalize_affinities(graph, gamma), k, seed
        )
        coordinates = [col(name) for name in eigenvectors.columns[1:]]
        norm = greatest(sqrt(sum_of(x * x for x in coordinates)), lit(MIN_AFFINITY))
        embeddings = eigenvectors.select(
            "point_id", array(*(x / norm for x in coordinates)).alias("place")
        )
        embedded_points = materialize(points.rows.join(embeddings, "point_id"))
    clusters = fit_kmeans(
        WeightedPoints.of(embedded_points, "point_id", "place", "weight"), k, seed=seed
    )
    return embedded_points.withColumn(
        "cluster_id", nearest_centre(clusters.centres, "place")
    ).drop("place")


def _normalize_affinities(graph: DataFrame, gamma: float) -> DataFrame:
    """Compute each edge's ``affinity`` over all row pairs, divided by sqrt(degree_a * degree_b)."""
    # Exclude each row's self-affinity; otherwise every outlier would form its own cluster.
    n_pairs = col("weight_a") * (
        col("weight_b") - (col("a") == col("b")).cast("double")
    )
    affinity = greatest(n_pairs * exp(-gamma * col("squared")), lit(MIN_AFFINITY))
    edges = graph.select("a", "b", affinity.alias("affinity"))
    sqrt_degrees = edges.groupBy("a").agg(sqrt(F.sum("affinity")).alias("root_a"))
    with_degrees = edges.join(sqrt_degrees, "a").join(
        sqrt_degrees.toDF("b", "root_b"), "b"
    )
    normalized = col("affinity") / col("root_a") / col("root_b")
    return snapshot(
        with_degrees.select(
            "a", col("b").alias("point_id"), normalized.alias("affinity")
        )
    )


def _top_eigenvectors(
    points: WeightedPoints, edges: DataFrame, k: int, seed: int
) -> DataFrame:
    """Return ``point_id`` and the eigenvectors of the ``k`` largest eigenvalues."""
    n_vectors = min(k + SPARE_VECTORS, points.count)
    current_cols, previous_cols = (
        [f"{prefix}{n}" for n in range(n_vectors)] for prefix in ("now", "before")
    )
    is_diagonal = (col("a") == col("point_id")).cast("double")

    def apply_recurrence(
        vectors: DataFrame, shift: float, scale: float, beta: float
    ) -> DataFrame:
        """Compute ``scale * (graph - shift) * now - beta * before``; ``now`` becomes ``before``."""
        factor = scale * (col("affinity") - shift * is_diagonal)
        agg_exprs = {
            old: F.sum(is_diagonal * col(new))
            for new, old in zip(current_cols, previous_cols, strict=True)
        }
        for new, old in zip(current_cols, previous_cols, strict=True):
            agg_exprs[new] = F.sum(
                factor * col(new) - beta * is_diagonal * col(old if beta else new)
            )
        by_point = edges.join(vectors, "point_id").groupBy(col("a").alias("point_id"))
        return by_point.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        columns = np.array(
            [batch[name].to_numpy() for name in previous_cols + current_cols]
        )
        return columns @ columns.T

    random_cols = (
        (seeded_uniform(f"{seed}-{name}", "point_id") - 0.5).alias(name)
        for name in current_cols
    )
    vectors = points.rows.select("point_id", *random_cols)
    for _ in range(MAX_FILTERS):
        products = snapshot(apply_recurrence(vectors, shift=0.0, scale=1.0, beta=0.0))
        eigenvalues, coefficients, residuals = _ritz_pairs(
            reduce_batches(products, compute_gram_matrix)
        )
        ritz_cols = (
            dot(previous_cols, weights).alias(name)
            for weights, name in zip(coefficients.T, current_cols, strict=True)
        )
        vectors = ritz_vectors = products.select("point_id", *ritz_cols)
        if residuals[:k].max() < TOLERANCE:
            break
        # The filter damps all eigenvalues from -1 up to the smallest current estimate.
        half_width = (1 + max(eigenvalues[-1], -0.5)) / 2
        for degree in range(FILTER_DEGREE):
            is_higher_order = float(degree > 0)
            vectors = apply_recurrence(
                vectors,
                half_width - 1,
                (1 + is_higher_order) / half_width,
                is_higher_order,
            )
    else:
        logger.warning("eigenvectors still had a residual of %.2g", residuals[:k].max())
    return ritz_vectors.select("point_id", *current_cols[:k])


def _ritz_pairs(gram_matrix: np.ndarray) -> tuple[list[float], np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order, their vector coefficients and residual norms.

    ``gram_matrix`` covers the basis vectors and their images under the affinity matrix.
    """
    (basis_gram, cross_gram), (_, image_gram) = (
        np.hsplit(half, 2) for half in np.vsplit(gram_matrix, 2)
    )
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(basis_gram)
    whitening = gram_eigenvectors / np.sqrt(
        gram_eigenvalues.clip(min=1e-14 * gram_eigenvalues[-1])
    )
    eigenvalues, rotation = np.linalg.eigh(whitening.T @ cross_gram @ whitening)
    eigenvalues = eigenvalues[::-1]
    coefficients = whitening @ rotation[:, ::-1]
    return (
        eigenvalues.tolist(),
        coefficients,
        np.sqrt(
            (
                np.diag(coefficients.T @ image_gram @ coefficients) - eigenvalues**2
            ).clip(min=0)
        ),
    )
