"""Weighted k-means for multiple values of k at once.

MLlib fits one k per run from a single partition-dependent initialization, and may leave clusters
empty. Here each k uses the best of several k-means++ initializations on a bounded sample. Lloyd
iterations over the full dataset then refine all values of k together until assignments converge.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, posexplode

from quern.functions.arrays import to_list_array, to_matrix
from quern.functions.numeric import ColumnOrName
from quern.functions.seeded import DEFAULT_SEED
from quern.operators.batches import reduce_batches
from quern.operators.clustering.points import (
    WeightedPoints,
    make_nearest_centre_finder,
    nearest_centre_indices,
    squared_distances,
)

SEEDING_POINTS = 4096
SEEDING_STEPS = 100
MAX_PASSES = 300
# Small enough for a chunk to stay in the CPU cache while it is processed for every k.
POINTS_PER_STEP = 2048


@dataclass(frozen=True)
class KMeansResult:
    """The ``centres`` for nearest-centre assignment, and statistics of the resulting clusters."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    within_ss: np.ndarray


def fit_kmeans(points: WeightedPoints, k: int, **options) -> KMeansResult:
    """Fit ``k`` non-empty clusters, or one per point if there are fewer than ``k`` points."""
    if not points.count:
        return KMeansResult(
            np.empty((0, 0)), np.empty((0, 0)), np.empty(0, int), np.empty(0)
        )
    [clusters] = sweep_kmeans(points, [min(k, points.count)], **options).values()
    return clusters


def sweep_kmeans(
    points: WeightedPoints,
    k_values: Iterable[int],
    seed: int = DEFAULT_SEED,
    restarts: int = 10,
    tolerance: float = 0.005,
) -> dict[int, KMeansResult]:
    """Fit each k until at most a ``tolerance`` fraction of the total weight would be reassigned."""
    initializations = _seed(points, list(k_values), seed, restarts)
    centres = {
        k: initial_centres for k, (initial_centres, _) in initializations.items()
    }
    previous_fits, converged = {}, {}
    for _ in range(MAX_PASSES):
        previous_centres = [
            previous_fits[k].centres if k in previous_fits else centres[k]
            for k in centres
        ]
        results = _lloyd_pass(points, list(centres.values()), previous_centres)
        for k, (clusters, reassigned_weight) in zip(
            list(centres), results, strict=True
        ):
            # This pass used the previous fit's means, so it tests whether that fit had converged.
            if (
                k in previous_fits
                and reassigned_weight <= tolerance * points.total_weight
            ):
                converged[k] = previous_fits[k]
            elif not clusters.sizes.all():
                centres[k] = _relocate_empty_clusters(
                    clusters, spares=initializations[k][1]
                )
                previous_fits.pop(k, None)
            elif np.allclose(clusters.means, clusters.centres, rtol=1e-12, atol=1e-15):
                converged[k] = clusters
            else:
                centres[k], previous_fits[k] = clusters.means, clusters
        centres = {k: current for k, current in centres.items() if k not in converged}
        if not centres:
            return dict(sorted(converged.items()))
    raise ArithmeticError(f"k-means did not settle in {MAX_PASSES} passes")


def nearest_centre(centres: np.ndarray, vector: ColumnOrName) -> Column:
    """Return the index of each vector's nearest centre, or null if there are no centres."""
    return (
        nearest_centres([centres], vector)[0] if len(centres) else lit(None).cast("int")
    )


def nearest_centres(centre_sets: Sequence[np.ndarray], vector: ColumnOrName) -> Column:
    """Return an array column with the index of the nearest centre in each set of centres."""

    def assign_clusters(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        return to_list_array(
            np.int32(
                [nearest_centre_indices(matrix, centres) for centres in centre_sets]
            ).T
        )

    return arrow_udf(assign_clusters, "array<int>")(vector)


def _lloyd_pass(
    points: WeightedPoints,
    current_centres: Sequence[np.ndarray],
    previous_centres: Sequence[np.ndarray],
) -> list[tuple[KMeansResult, float]]:
    """Run one Lloyd iteration, returning the clusters and reassigned weight per set of centres."""

    def summarize_chunk(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["vector"])
        weights = batch["weight"].to_numpy()
        totals = []
        find_nearest = make_nearest_centre_finder(vectors)
        point_stats = np.column_stack([np.ones((len(vectors), 3)), vectors])
        for centres, previous in zip(current_centres, previous_centres, strict=True):
            labels = find_nearest(centres)
            deltas = centres.take(labels, axis=0)
            deltas -= vectors
            point_stats[:, 1] = labels != (
                labels if previous is centres else find_nearest(previous)
            )
            point_stats[:, 2] = np.einsum("ij,ij->i", deltas, deltas)
            totals.append(
                _membership_matrix(labels, weights, len(centres)) @ point_stats
            )
        return np.vstack(totals)

    def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
        offsets = range(0, len(batch), POINTS_PER_STEP)
        return sum(
            summarize_chunk(batch.slice(offset, POINTS_PER_STEP)) for offset in offsets
        )

    aggregates = reduce_batches(points.rows, summarize_batch)
    results = []
    for centres in current_centres:
        totals, aggregates = aggregates[: len(centres)], aggregates[len(centres) :]
        (sizes, reassigned_weights, squared_errors), vector_sums = (
            totals[:, :3].T,
            totals[:, 3:],
        )
        means = np.divide(
            vector_sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
        )
        within_ss = (
            squared_errors - sizes * np.square(means - centres).sum(axis=1)
        ).clip(min=0)
        results.append(
            (
                KMeansResult(centres, means, sizes.astype(int), within_ss),
                reassigned_weights.sum(),
            )
        )
    return results


def _membership_matrix(labels: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    matrix = np.zeros((k, len(labels)))
    matrix[labels, np.arange(len(labels))] = weights
    return matrix


def _relocate_empty_clusters(clusters: KMeansResult, spares: np.ndarray) -> np.ndarray:
    """Move each empty cluster's centre to the spare point farthest from its nearest centre."""
    centres = clusters.means.copy()
    is_occupied = clusters.sizes > 0
    for empty_index in np.flatnonzero(~is_occupied):
        centres[empty_index] = spares[
            squared_distances(spares, centres[is_occupied]).min(axis=1).argmax()
        ]
        is_occupied[empty_index] = True
    return centres


def _seed(
    points: WeightedPoints, k_values: list[int], seed: int, restarts: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return initial centres and k distinct spare points for each k, using one task per k."""
    if max(k_values) > min(points.count, SEEDING_POINTS):
        raise ValueError(
            f"cannot seed {max(k_values)} clusters from {points.count} distinct points"
        )

    def select_best_init(sample: pa.Table) -> pa.Table:
        sample, k = sample.sort_by("point_id"), sample["k"][0].as_py()
        vectors = to_matrix(sample["vector"])
        weights = sample["sample_weight"].to_numpy()
        rng = np.random.default_rng([seed, k])
        runs = [_run_single_init(vectors, weights, k, rng) for _ in range(restarts)]
        centres = _order_by_first_member(min(runs, key=lambda run: run[0])[1], vectors)
        return pa.table(
            {"k": sample["k"][:1], "cells": [np.append(centres, vectors[:k])]}
        )

    exploded_k = posexplode(lit(k_values)).alias("task", "k")
    replicated_sample = points.sample(SEEDING_POINTS, seed).select("*", exploded_k)
    tasks = replicated_sample.repartitionById(len(k_values), "task").groupBy("task")
    initializations = tasks.applyInArrow(select_best_init, "k int, cells array<double>")
    return {
        k: tuple(np.reshape(coordinates, (2, k, -1)))
        for k, coordinates in initializations.collect()
    }


def _order_by_first_member(centres: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sort centres by their first assigned row so that equivalent runs produce the same labels."""
    first_row = np.full(len(centres), len(vectors))
    np.minimum.at(
        first_row, nearest_centre_indices(vectors, centres), np.arange(len(vectors))
    )
    return centres[np.argsort(first_row, kind="stable")]


def _run_single_init(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Fit the sample from one k-means++ initialization; return the sum of squares and centres."""
    centre_indices = []
    sampling_weights = weights
    min_distances = np.inf
    for _ in range(k):
        centre_indices.append(
            rng.choice(len(vectors), p=sampling_weights / sampling_weights.sum())
        )
        min_distances = np.minimum(
            min_distances, np.square(vectors - vectors[centre_indices[-1]]).sum(axis=1)
        )
        sampling_weights = weights * min_distances
    centres = vectors[centre_indices]
    labels = None
    find_nearest = make_nearest_centre_finder(vectors)
    for _ in range(SEEDING_STEPS):
        previous_labels = labels
        labels = find_nearest(centres)
        if np.array_equal(previous_labels, labels):
            break
        membership = _membership_matrix(labels, weights, k)
        sizes = membership.sum(axis=1, keepdims=True)
        np.divide(membership @ vectors, sizes, out=centres, where=sizes > 0)
    return weights @ np.square(vectors - centres[labels]).sum(axis=1), centres
