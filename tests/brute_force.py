"""Dense NumPy reference implementations of the library's distributed algorithms."""

import math

import numpy as np
import pandas as pd

from quern.plans.census.duckdb_sql import NAMED_FEATURES
from tests.helpers import run_sql


def build_design_matrix(data_dir):
    """Return the encoded census features and labels, indexed by ``person_id``."""
    columns, rows = run_sql(NAMED_FEATURES, data_dir)
    features = pd.DataFrame(rows, columns=columns)
    x = features.pivot(
        index="person_id", columns="feature", values="feature_value"
    ).fillna(0)
    return x, features.groupby("person_id").label.first()


def sigmoid(coefficients, x):
    """Return predicted probabilities; ``coefficients`` holds the intercept, then the weights."""
    return 1 / (1 + np.exp(-coefficients[0] - x @ coefficients[1:]))


def fit_ridge_logistic(x, y, penalties):
    """Fit logistic regression, minimising total log loss + ``sum(penalties * weights**2) / 2``."""
    design = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([0, *penalties])
    coefficients = np.zeros(design.shape[1])
    for _ in range(25):
        p = sigmoid(coefficients, x)
        hessian = (design.T * (p * (1 - p))) @ design + ridge
        coefficients -= np.linalg.solve(
            hessian, design.T @ (p - y) + ridge @ coefficients
        )
    return coefficients


def roc_area(scores, labels):
    """Compute ROC AUC over all positive-negative pairs, counting ties as 0.5."""
    scores = np.asarray(scores)
    positive = np.asarray(labels) == 1
    return (
        1 + np.sign(np.subtract.outer(scores[positive], scores[~positive])).mean()
    ) / 2


def t_two_sided_p_value(t, dof):
    """Compute the two-sided p-value by integrating Student's t density over atan(t / sqrt(dof))."""
    angles = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 400_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return 2 * scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles)


def pairwise_distances(left, right):
    """Compute pairwise Euclidean distances between the rows of two matrices."""
    return np.array([np.linalg.norm(right - row, axis=1) for row in left])


def silhouette_scores(vectors, labels):
    """Compute the silhouette coefficient of each sample."""
    distances, labels, scores = (
        pairwise_distances(vectors, vectors),
        np.asarray(labels),
        [],
    )
    for row, label in zip(distances, labels, strict=True):
        n_peers = (labels == label).sum() - 1
        intra_dist = row[labels == label].sum() / max(n_peers, 1)
        inter_dist = min(
            row[labels == cluster].mean() for cluster in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if n_peers else 0
        )
    return np.array(scores)


def verify_centroids(vectors, labels, k):
    """Assert that k-means has converged and return the centroids of clusters 0 to k - 1."""
    labels = np.asarray(labels)
    assert set(labels) == set(range(k))
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(k)])
    distances = pairwise_distances(vectors, centroids)
    assert (
        np.mean(
            distances[np.arange(len(labels)), labels] <= distances.min(axis=1) + 1e-12
        )
        >= 0.99
    )
    return centroids


def dbscan(vectors, radius):
    """Return each point's DBSCAN type and cluster ID (lowest core index), with min_samples = 3."""
    is_neighbour = pairwise_distances(vectors, vectors) <= radius + 1e-12
    sentinel = len(vectors)
    is_core = is_neighbour.sum(axis=1) >= 3
    labels = np.where(is_core, np.arange(sentinel), sentinel)
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(is_neighbour & is_core, labels, sentinel).min(axis=1),
            labels,
        )
    point_types = np.where(
        is_core, "core", np.where(labels < sentinel, "border", "noise")
    )
    return list(
        zip(
            point_types.tolist(),
            np.where(labels < sentinel, labels, -1).tolist(),
            strict=True,
        )
    )
