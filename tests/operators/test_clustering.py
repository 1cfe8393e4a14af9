"""Test clustering against dense reference results, on inputs larger than one sample, block or tile."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from quern.operators import batches
from quern.operators.anomaly.distance import select_large_clusters
from quern.operators.clustering import kmeans
from quern.operators.clustering.affinity import find_exemplars
from quern.operators.clustering.density import density_clusters, find_radius_neighbours
from quern.operators.clustering.graph import DEFAULT_NEIGHBOURS, build_knn_graph
from quern.operators.clustering.grid import grid_dbscan
from quern.operators.clustering.hierarchy import complete_linkage, hierarchical_clusters
from quern.operators.clustering.points import WeightedPoints
from quern.operators.clustering.selection import gap_statistic, sample_uniform_baseline
from quern.operators.clustering.silhouette import mean_silhouettes, point_silhouettes
from quern.operators.clustering.spectral import spectral_clusters
from quern.operators.moments import vector_moments
from quern.sources.tables import from_records
from tests.brute_force import (
    verify_centroids,
    dbscan,
    pairwise_distances,
    silhouette_scores,
)
from tests.helpers import assert_rows

# Three well-separated blobs. Row n belongs to blob n % 3, and a third of the rows are duplicates.
BLOB_LABELS = np.arange(450) % 3
VECTORS = 6 * np.eye(3)[BLOB_LABELS] + np.random.default_rng(5).normal(0, 0.5, (450, 3))
VECTORS[300:] = VECTORS[BLOB_LABELS[300:]]
# Four slightly overlapping blobs, with over a thousand distinct points.
POINT_CLOUD = 3 * np.eye(4)[np.arange(1100) % 4] + np.random.default_rng(6).normal(
    0, 0.8, (1100, 4)
)
SQUARED_DISTANCES = pairwise_distances(POINT_CLOUD, POINT_CLOUD) ** 2


@pytest.fixture(scope="module")
def points(spark):
    df = from_records(spark, enumerate(VECTORS), "id int, vector array<double>")
    return WeightedPoints.of(df, "id", "vector")


def assign_cluster_labels(points, num_clusters):
    return points.rows.withColumns(
        {"labelling": lit(0), "cluster": col("point_id") % num_clusters}
    )


def test_reduce_batches_merges_across_multiple_levels(spark):
    df = spark.range(0, 5, numPartitions=9)
    assert (
        batches.reduce_batches(df, lambda batch: batch[0].to_numpy().sum(), fan_in=2)
        == 10
    )


def test_weighted_moments(points):
    moments = vector_moments(points.rows, "vector", 3, "weight")
    assert (points.count, moments.n) == (300, 450)
    assert np.allclose(moments.covariance, np.cov(VECTORS.T))


def test_sample_preserves_high_weight_points_and_total_weight(points):
    sample = points.sample(100, seed=1).toPandas()
    assert len(sample) == 100 and {0, 1, 2} <= set(sample.point_id)
    assert sample.sample_weight.sum() == pytest.approx(450, rel=0.2)


def test_kmeans_converges_on_full_data_from_small_seeding_sample(points, monkeypatch):
    monkeypatch.setattr(kmeans, "SEEDING_POINTS", 12)
    for k, fit in kmeans.sweep_kmeans(points, [3, 7]).items():
        labels = kmeans.nearest_centre_indices(VECTORS, fit.centres)
        assert np.allclose(fit.means, verify_centroids(VECTORS, labels, k))
        assert fit.within_ss.sum() == pytest.approx(
            ((VECTORS - fit.means[labels]) ** 2).sum()
        )


def test_kmeans_reseeds_empty_cluster(points, monkeypatch):
    initial_centres = np.array([VECTORS[0], VECTORS[1], [99.0, 99, 99]])
    monkeypatch.setattr(kmeans, "_seed", lambda *_: {3: (initial_centres, VECTORS[:3])})
    assert list(kmeans.fit_kmeans(points, 3).sizes) == [150, 150, 150]


@pytest.mark.parametrize("clusters", [3, 160])
def test_silhouettes_are_exact_over_many_tiles(points, monkeypatch, clusters):
    monkeypatch.setattr(batches, "LARGEST_BLOCK", 70)
    labelled_df = assign_cluster_labels(points, clusters)
    expected = silhouette_scores(
        VECTORS, np.append(np.arange(300), BLOB_LABELS[300:]) % clusters
    )[:300]
    actual_df = point_silhouettes(labelled_df, 300).select("point_id", "silhouette")
    assert_rows(actual_df, enumerate(expected))


def test_sampled_mean_silhouette_approximates_exact_mean(points):
    [estimate] = mean_silhouettes(
        points, assign_cluster_labels(points, 3), 1, max_probes=80
    ).collect()
    assert estimate.silhouette == pytest.approx(
        silhouette_scores(VECTORS, BLOB_LABELS).mean(), abs=0.02
    )


def test_density_clusters_on_real_valued_vectors(points, monkeypatch):
    monkeypatch.setattr(batches, "LARGEST_BLOCK", 110)
    neighbours_df = find_radius_neighbours(points, 2.0)
    within_radius = pairwise_distances(VECTORS[:300], VECTORS[:300]) <= 2
    assert_rows(neighbours_df, np.argwhere(np.triu(within_radius, 1)).tolist())
    clusters_df = density_clusters(points, neighbours_df).select(
        "point_id", "cluster_id"
    )
    assert_rows(clusters_df, enumerate(BLOB_LABELS[:300].tolist()))


@pytest.fixture(scope="module")
def cloud(spark):
    df = from_records(spark, enumerate(POINT_CLOUD), "id int, vector array<double>")
    return WeightedPoints.of(df, "id", "vector")


@pytest.fixture(scope="module")
def graph(cloud):
    return build_knn_graph(cloud)


def collect_labels(clustered_df, column="cluster_id"):
    return np.array([row[column] for row in clustered_df.orderBy("point_id").collect()])


def rand_index(labels_a, labels_b):
    """Return the fraction of point pairs that both labellings group together or both separate."""
    return ((labels_a[:, None] == labels_a) == (labels_b[:, None] == labels_b)).mean()


def reference_affinity_propagation(similarity):
    responsibility, availability = np.zeros((2, *similarity.shape))
    is_diagonal = np.eye(len(similarity), dtype=bool)
    for _ in range(80):
        scores = similarity + availability
        second_best, best = np.partition(scores, -2)[:, -2:].T[..., None]
        update = similarity - np.where(scores == best, second_best, best)
        responsibility = 0.7 * responsibility + 0.3 * update
        support = np.where(is_diagonal, responsibility, responsibility.clip(min=0))
        update = support.sum(axis=0) - support
        availability = 0.7 * availability + 0.3 * np.where(
            is_diagonal, update, update.clip(max=0)
        )
    return np.flatnonzero((responsibility + availability).diagonal() > 0)


def test_knn_graph_links_exact_nearest_neighbours(graph):
    is_neighbour = (
        SQUARED_DISTANCES.argsort(axis=1).argsort(axis=1) <= DEFAULT_NEIGHBOURS
    )
    assert_rows(
        graph.select("a", "b"), np.argwhere(is_neighbour | is_neighbour.T).tolist()
    )


def test_exemplar_count_and_cost_match_dense_reference(cloud, graph):
    result = find_exemplars(cloud, graph, preference=-15.0)
    actual = np.unique(collect_labels(result.rows, "exemplar"))
    expected = reference_affinity_propagation(
        -SQUARED_DISTANCES - 15 * np.eye(len(POINT_CLOUD))
    )
    costs = [
        15 * len(ids) + SQUARED_DISTANCES[:, ids].min(axis=1).sum()
        for ids in (actual, expected)
    ]
    assert result.converged and len(actual) == pytest.approx(len(expected), rel=0.05)
    assert costs[0] == pytest.approx(costs[1], rel=0.01)
    assert not find_exemplars(cloud, graph, max_iterations=5).converged


def test_spectral_clusters_match_dense_embedding(cloud, graph):
    affinity = np.exp(-SQUARED_DISTANCES) - np.eye(len(POINT_CLOUD))
    inv_sqrt_degree = affinity.sum(axis=1) ** -0.5
    embedding = np.linalg.eigh(affinity * np.outer(inv_sqrt_degree, inv_sqrt_degree))[
        1
    ][:, -4:]
    embedding /= np.linalg.norm(embedding, axis=1, keepdims=True)
    labels = collect_labels(spectral_clusters(cloud, graph, 4))
    centroids = np.array(
        [embedding[labels == label].mean(axis=0) for label in range(4)]
    )
    assert (
        pairwise_distances(embedding, centroids).argmin(axis=1) == labels
    ).mean() > 0.99
    assert rand_index(labels, np.arange(len(POINT_CLOUD)) % 4) > 0.95


def test_hierarchical_clusters_match_dense_complete_linkage(cloud):
    expected = np.zeros(len(POINT_CLOUD), int)
    for cluster in complete_linkage(SQUARED_DISTANCES)[4]:
        expected[cluster] = min(cluster)
    assert (
        collect_labels(hierarchical_clusters(cloud, [4], groups=len(POINT_CLOUD)))
        == expected
    ).all()
    for num_groups in (1024, 60):
        labels = collect_labels(hierarchical_clusters(cloud, [4], num_groups))
        max_diameters = [
            SQUARED_DISTANCES[ids[:, None] == ids].max() ** 0.5
            for ids in (labels, expected)
        ]
        assert max_diameters[0] <= 1.15 * max_diameters[1]


def test_gap_baselines_match_direct_kmeans_fits(points):
    fits = [
        kmeans.sweep_kmeans(sample_uniform_baseline(points, draw), [2, 9])
        for draw in range(3)
    ]
    expected = [
        (k, np.mean([np.log(fit[k].within_ss.sum()) for fit in fits])) for k in (2, 9)
    ]
    assert_rows(gap_statistic(points, [2, 9]).select("k", "baseline_log_ss"), expected)


def test_grid_dbscan_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    radii = (0.02, 0.1, 0.25)
    parallel_lines = [
        (x + offset, x)
        for x in np.linspace(0, 1, 300)
        for offset in (2, 2.1415, 2.2829)
    ]
    vectors = np.vstack(
        [rng.random((400, 2)) ** 3, parallel_lines, [(5, 0)] * 2, [(5.1, 0), (5.2, 0)]]
    )
    df = from_records(spark, enumerate(vectors), "id int, vector array<double>")
    actual_df = grid_dbscan(WeightedPoints.of(df, "id", "vector"), 2, radii)
    first_indices = np.unique(vectors, axis=0, return_index=True)[1].tolist()
    expected = [
        (r, n, *labels[n])
        for r in radii
        for labels in [dbscan(vectors, r)]
        for n in first_indices
    ]
    assert_rows(actual_df.select("radius", "point_id", "kind", "cluster_id"), expected)


def test_gap_statistic_selects_true_cluster_count(points):
    assert [
        row.k for row in gap_statistic(points, range(2, 6)).where("is_chosen").collect()
    ] == [3]


def test_complete_linkage_avoids_chaining():
    collinear_points = np.array([[0.0], [1.0], [2.1], [3.3]])
    cuts = complete_linkage(pairwise_distances(collinear_points, collinear_points))
    assert cuts[3] == [[0, 1], [2], [3]] and cuts[2] == [[0, 1], [2, 3]]


def test_large_cluster_cutoff_prefers_size_gap():
    assert select_large_clusters(np.array([1, 80, 7, 12]), 0.9, 5) == [1, 3, 2]
    assert select_large_clusters(np.array([45, 5, 45, 5]), 0.9, 10) == [0, 2]
