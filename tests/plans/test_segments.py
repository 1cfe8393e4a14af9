"""Test member segmentation against reference SQL and NumPy results on dense member vectors."""

import math
from operator import itemgetter

import numpy as np
import pytest

from quern.plans.segments import duckdb_sql as sql
from quern.plans.segments import jobs
from tests.brute_force import verify_centroids, pairwise_distances, silhouette_scores
from tests.helpers import assert_matches_sql, assert_rows, run_sql

SQL_BY_JOB = {
    jobs.member_density_clusters: sql.DENSITY_CLUSTERS,
    jobs.embedding_silhouette: sql.SILHOUETTES,
    jobs.member_facility_matrix: sql.USAGE_MATRIX,
}
MODEL_JOBS = (
    jobs.member_clustering_comparison,
    jobs.member_choose_k,
    jobs.member_gap_statistic,
    jobs.member_segments,
    jobs.member_segment_map,
    jobs.member_segment_profiles,
    jobs.member_explained_variance,
    jobs.member_affinity_clusters,
    jobs.member_spectral_clusters,
    jobs.member_hierarchical_clusters,
)


@pytest.fixture(scope="module")
def odd_dir(write_tables):
    """Write tables with fewer distinct vectors than any method's k; most members share one vector."""
    member_facilities = [*[[0]] * 9, *[[0, 5]] * 2, [0, 5, 2**40], [7, 2**40]]
    pairs = [
        (memid, facid)
        for memid, facids in enumerate(member_facilities, start=1)
        for facid in facids
    ]
    pairs += [(0, 7), (None, 7), (99, 3), (1, None), (1, 0)]
    bookings = [(n, *pair, n % 3 or None) for n, pair in enumerate(pairs)]
    ones = [1.0] * 64
    periodic = [0.3 * (n % 5) for n in range(64)]
    vectors = [
        (ones, 0),
        (ones, 0),
        (ones, 1),
        (periodic, 2),
        (ones, 2),
        (periodic[::-1], 2),
    ]
    vectors += [(ones, None), (None, 0), (ones[1:], 0)]
    vectors += [([None, *ones[1:]], 0), ([math.nan] * 64, 0)]
    return write_tables(
        club_bookings=(
            bookings * 2,
            "bookid bigint, memid bigint, facid bigint, slots int",
        ),
        club_facilities=(
            [(facid, "Court") for facid in (2**40, 9, 7, 5, 0)],
            "facid bigint, facility_name string",
        ),
        embeddings=(
            [(n, *row) for n, row in enumerate(vectors)],
            "vec_id bigint, embedding array<float>, label int",
        ),
    )


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def runs(request, run_jobs):
    return run_jobs(request.getfixturevalue(request.param), [*SQL_BY_JOB, *MODEL_JOBS])


@pytest.fixture(scope="module")
def vectors(runs):
    """Return the member usage vectors in ascending member ID order."""
    return np.array(
        [row[1] for row in sorted(run_sql(sql.USAGE_MATRIX, runs.data_dir)[1])], float
    )


@pytest.fixture(scope="module")
def distinct(vectors):
    return len(np.unique(vectors, axis=0))


def get_results_by_member(runs, job, condition=None):
    df = runs[job].frame().sort_values("memid")
    return df.query(condition) if condition else df


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(runs, job):
    assert_matches_sql(runs[job], SQL_BY_JOB[job], runs.data_dir)


def test_segments_match_numpy(runs, vectors, distinct):
    actual = get_results_by_member(runs, jobs.member_segments)
    centroids = verify_centroids(vectors, actual.cluster_id, min(15, distinct))
    offsets = vectors - centroids[actual.cluster_id]
    assert np.allclose(actual.squared_distance, (offsets**2).sum(axis=1))
    for cluster in runs.report(jobs.member_segments, "clusters"):
        members = actual[actual.cluster_id == cluster["cluster_id"]]
        assert {cluster["cluster_size"], *members.cluster_size} == {len(members)}
        assert cluster["within_ss"] == pytest.approx(members.squared_distance.sum())
        assert np.allclose(cluster["centre"], centroids[cluster["cluster_id"]])


def test_pca_projection_explained_variance_and_profiles(runs, vectors, distinct):
    centred = vectors - vectors.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    axes = axes[:2] * np.sign([axis[abs(axis).argmax()] for axis in axes[:2]])[:, None]
    actual = get_results_by_member(runs, jobs.member_segment_map)
    assert np.allclose(actual[["x", "y"]], centred @ axes.T)
    verify_centroids(actual[["x", "y"]].values, actual.cluster_id, min(5, distinct))

    variances = singular_values**2 / (len(vectors) - 1)
    ratios = variances / variances.sum()
    components = zip(
        range(1, len(ratios) + 1), variances, ratios, ratios.cumsum(), strict=True
    )
    assert_rows(runs[jobs.member_explained_variance], components)

    profiles = runs[jobs.member_segment_profiles].frame().sort_values("facid")
    for cluster_id, profile in profiles.groupby("cluster_id"):
        members = vectors[actual.cluster_id == cluster_id]
        assert list(profile.users) == list(members.sum(axis=0))
        assert np.allclose(
            profile.lift.fillna(0) * vectors.mean(axis=0), members.mean(axis=0)
        )


def test_elbow_and_silhouette_match_reported_assignments(runs, vectors, distinct):
    curves = runs[jobs.member_choose_k].frame().sort_values("k")
    assignments = sorted(
        runs.report(jobs.member_choose_k, "assignments"), key=itemgetter("memid")
    )
    assert list(curves.k) == list(range(2, min(20, distinct)))
    assert list(curves.silhouette[curves.is_best]) == [curves.silhouette.max()]
    assert np.allclose(curves.total_ss, vectors.var(axis=0).sum() * len(vectors))
    for row in curves.iloc[::4].itertuples():
        labels = [
            member["cluster_id"] for member in assignments if member["k"] == row.k
        ]
        centroids = verify_centroids(vectors, labels, row.k)
        assert row.within_ss == pytest.approx(
            ((vectors - centroids[labels]) ** 2).sum()
        )
        assert row.silhouette == pytest.approx(
            silhouette_scores(vectors, labels).mean()
        )


def test_gap_statistic_selects_smallest_k_meeting_criterion(runs, vectors):
    gaps = runs[jobs.member_gap_statistic].frame().sort_values("k")
    meets_criterion = ~(gaps.gap < (gaps.gap - gaps.gap_error).shift(-1))
    uniform_total_ss = len(vectors) * (np.ptp(vectors, axis=0) ** 2).sum() / 12
    assert list(gaps.k[gaps.is_chosen]) == [gaps.k[meets_criterion].min()]
    assert np.allclose(gaps.gap, gaps.baseline_log_ss - gaps.log_ss)
    assert (
        np.exp(gaps.baseline_log_ss)
        .between(0.2 * uniform_total_ss, uniform_total_ss)
        .all()
    )


def test_spectral_clusters_have_low_normalised_cut(runs, vectors, distinct):
    labels = get_results_by_member(
        runs, jobs.member_spectral_clusters
    ).cluster_id.values
    affinity = np.exp(-(pairwise_distances(vectors, vectors) ** 2)) - np.eye(
        len(vectors)
    )
    cluster_masks = [labels == label for label in set(labels)]
    ncut = sum(
        affinity[mask][:, ~mask].sum() / affinity[mask].sum() for mask in cluster_masks
    )
    assert set(labels) == set(range(min(5, distinct)))
    assert len(vectors) < 400 or ncut < 0.5


def test_hierarchical_clusters_are_nested_and_compact(runs, vectors, distinct):
    distances = pairwise_distances(vectors, vectors)
    prev_same_cluster = None
    for k in range(min(5, distinct), 1, -1):
        assignments = get_results_by_member(
            runs, jobs.member_hierarchical_clusters, f"k == {k}"
        )
        labels = assignments.cluster_id.values
        same_cluster = labels[:, None] == labels
        assert len(set(labels)) == k
        assert (
            assignments.groupby("cluster_id").memid.transform("min") == labels
        ).all()
        assert (
            distances[same_cluster].sum() / (same_cluster.sum() - len(labels))
            < distances[~same_cluster].mean()
        )
        assert prev_same_cluster is None or same_cluster[prev_same_cluster].all()
        prev_same_cluster = same_cluster


def test_affinity_propagation_assigns_members_to_nearest_exemplar(
    runs, vectors, distinct
):
    actual = get_results_by_member(runs, jobs.member_affinity_clusters)
    is_exemplar = (actual.memid == actual.exemplar_memid).values
    distances = pairwise_distances(vectors, vectors[is_exemplar])
    assert set(actual.exemplar_memid) == set(actual.memid[is_exemplar])
    assert np.allclose(
        distances[range(len(actual)), actual.cluster_id], distances.min(axis=1)
    )
    assert 1 < is_exemplar.sum() < distinct


def test_clustering_comparison_matches_individual_jobs(runs, vectors):
    assignments_by_method = {
        "affinity": get_results_by_member(runs, jobs.member_affinity_clusters),
        "spectral": get_results_by_member(runs, jobs.member_spectral_clusters),
        "hierarchical": get_results_by_member(
            runs, jobs.member_hierarchical_clusters, "k == k.max()"
        ),
        "density": get_results_by_member(
            runs, jobs.member_density_clusters, "radius == 0.5"
        ),
    }
    rows = [
        (
            method,
            len(df),
            df.cluster_id.nunique(),
            silhouette_scores(vectors, df.cluster_id).mean(),
        )
        for method, df in assignments_by_method.items()
    ]
    ranked = enumerate(sorted(rows, key=lambda row: (-row[3], row[0])), start=1)
    assert_rows(
        runs[jobs.member_clustering_comparison], [(*row, rank) for rank, row in ranked]
    )
