"""Jobs over the ``club_bookings``, ``club_facilities`` and ``embeddings`` tables.

Mean silhouettes are exact by default; set ``max_probes`` to estimate them from that many vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quern.operators.clustering.graph import DEFAULT_NEIGHBOURS, build_knn_graph
from quern.operators.clustering.hierarchy import SMALL_GROUPS, hierarchical_clusters
from quern.operators.clustering.selection import gap_statistic
from quern.operators.clustering.spectral import spectral_clusters
from quern.plans.segments import embeddings, methods, segmentation
from quern.plans.segments.methods import NUM_CLUSTERS
from quern.plans.segments.usage import UsageMatrix
from quern.sources.tables import read_table


def _read_usage(spark: SparkSession, data_dir: str) -> UsageMatrix:
    bookings = read_table(spark, data_dir, "club_bookings")
    return UsageMatrix(bookings, read_table(spark, data_dir, "club_facilities"))


def member_facility_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-member vectors of facility usage and mean booking length."""
    return _read_usage(spark, data_dir).matrix()


def member_segments(
    spark: SparkSession, data_dir: str, k: int = 15, output_dir: str | None = None
) -> DataFrame:
    """Segment members by facility usage with k-means."""
    return segmentation.segments(_read_usage(spark, data_dir), k).deliver(output_dir)


def member_segment_map(
    spark: SparkSession, data_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Project members onto the first two principal components and cluster the projection."""
    return segmentation.segment_projection(_read_usage(spark, data_dir), k)


def member_segment_profiles(
    spark: SparkSession, data_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Profile facility usage for each segment of the PCA projection."""
    return segmentation.segment_profiles(_read_usage(spark, data_dir), k)


def member_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance in facility usage explained by each principal component."""
    return segmentation.explained_variance(_read_usage(spark, data_dir))


def member_choose_k(
    spark: SparkSession,
    data_dir: str,
    max_probes: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Choose the number of segments from the elbow and silhouette curves."""
    return segmentation.choose_k(_read_usage(spark, data_dir), max_probes).deliver(
        output_dir
    )


def member_gap_statistic(
    spark: SparkSession, data_dir: str, draws: int = 3
) -> DataFrame:
    """Choose the number of segments using the gap statistic."""
    return gap_statistic(
        _read_usage(spark, data_dir).points, segmentation.SEGMENT_COUNTS, draws
    )


def member_density_clusters(
    spark: SparkSession, data_dir: str, radii: Sequence[float] = methods.RADII
) -> DataFrame:
    """Cluster members with DBSCAN at each radius, labelling outliers as noise."""
    usage = _read_usage(spark, data_dir)
    members = usage.per_member(methods.cluster_by_density(usage.points, radii))
    return members.select("radius", "memid", "kind", "cluster_id")


def member_affinity_clusters(
    spark: SparkSession,
    data_dir: str,
    preference: float | None = None,
    neighbours: int = DEFAULT_NEIGHBOURS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster members with affinity propagation, which determines the number of exemplars."""
    usage = _read_usage(spark, data_dir)
    result = methods.cluster_by_affinity(
        usage.points, build_knn_graph(usage.points, neighbours), preference
    )
    members = usage.per_member(methods.with_cluster_sizes(result.deliver(output_dir)))
    return members.select("memid", "cluster_id", "exemplar_memid", "cluster_size")


def member_spectral_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_CLUSTERS,
    neighbours: int = DEFAULT_NEIGHBOURS,
) -> DataFrame:
    """Run spectral clustering on the members' k-nearest-neighbour graph."""
    usage = _read_usage(spark, data_dir)
    clusters = spectral_clusters(
        usage.points, build_knn_graph(usage.points, neighbours), k
    )
    members = usage.per_member(methods.with_cluster_sizes(clusters))
    return members.select("memid", "cluster_id", "cluster_size")


def member_hierarchical_clusters(
    spark: SparkSession,
    data_dir: str,
    max_k: int = NUM_CLUSTERS,
    groups: int = SMALL_GROUPS,
) -> DataFrame:
    """Cluster members hierarchically and cut the dendrogram at each k from 2 to ``max_k``."""
    usage = _read_usage(spark, data_dir)
    members = usage.per_member(
        hierarchical_clusters(usage.points, range(2, max_k + 1), groups)
    )
    return members.select("k", "memid", "cluster_id")


def member_clustering_comparison(
    spark: SparkSession, data_dir: str, max_probes: int | None = None
) -> DataFrame:
    """Rank four methods of clustering members by mean silhouette score."""
    return methods.compare_methods(_read_usage(spark, data_dir).points, max_probes)


def embedding_silhouette(
    spark: SparkSession, data_dir: str, dimensions: int = 64
) -> DataFrame:
    """Compute the silhouette score of each labelled embedding."""
    return embeddings.silhouettes(read_table(spark, data_dir, "embeddings"), dimensions)
