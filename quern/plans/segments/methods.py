"""Run and compare alternatives to k-means for clustering member vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc_nulls_last, lit

from quern.operators.clustering.affinity import find_exemplars
from quern.operators.clustering.density import (
    density_clusters,
    find_radius_neighbours,
    find_hamming_neighbours,
)
from quern.operators.clustering.graph import build_knn_graph
from quern.operators.clustering.hierarchy import hierarchical_clusters
from quern.operators.clustering.points import WeightedPoints
from quern.operators.clustering.silhouette import mean_silhouettes
from quern.operators.clustering.spectral import spectral_clusters
from quern.operators.joins import lookup_join
from quern.operators.ordering import assign_dense_ids
from quern.operators.ranking import top_k
from quern.operators.reshape import union_all
from quern.plans.job import JobResult
from quern.runtime import run_in_parallel, materialize
from quern.sources.tables import from_records

NUM_CLUSTERS = 5
RADII = (0.5, 1.0)


def cluster_by_affinity(
    points: WeightedPoints, graph: DataFrame, preference: float | None = None
) -> JobResult:
    """Run affinity propagation and report convergence.

    Adds ``exemplar_memid`` and its rank as ``cluster_id``.
    """
    result = find_exemplars(points, graph, preference)
    cluster_ids = materialize(
        assign_dense_ids(result.rows, "exemplar", "exemplar").drop("first_seen")
    )
    renames = {"exemplar": "exemplar_memid", "dense_id": "cluster_id"}
    assignments = lookup_join(result.rows, cluster_ids, "exemplar").withColumnsRenamed(
        renames
    )
    stats = [(result.iterations, result.converged)]
    convergence = from_records(
        graph.sparkSession, stats, "iterations int, converged boolean"
    )
    return JobResult(assignments, {"convergence": convergence})


def cluster_by_density(
    points: WeightedPoints, radii: Sequence[float] = RADII
) -> DataFrame:
    """Run DBSCAN for each ``radius``, adding ``kind`` and ``cluster_id``."""

    def find_neighbours(radius: float) -> DataFrame | None:
        if radius < 1:
            return None
        return (
            find_hamming_neighbours(points)
            if radius**2 < 2
            else find_radius_neighbours(points, radius)
        )

    return union_all(
        density_clusters(points, find_neighbours(radius)).withColumn(
            "radius", lit(float(radius))
        )
        for radius in radii
    )


def with_cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Add ``cluster_size`` to points that have a ``cluster_id``."""
    materialized = materialize(labelled)
    sizes = materialized.groupBy("cluster_id").agg(
        F.sum("weight").alias("cluster_size")
    )
    return lookup_join(materialized, materialize(sizes), "cluster_id", "inner")


def compare_methods(points: WeightedPoints, max_probes: int | None = None) -> DataFrame:
    """Run four clustering methods in parallel and rank them by mean silhouette score.

    All noise points are treated as one cluster.
    """
    graph = build_knn_graph(points)
    methods = {
        "affinity": lambda: cluster_by_affinity(points, graph).rows,
        "spectral": lambda: spectral_clusters(points, graph, NUM_CLUSTERS),
        "hierarchical": lambda: hierarchical_clusters(
            points, [min(NUM_CLUSTERS, points.count)]
        ),
        "density": lambda: cluster_by_density(points, RADII[:1]),
    }
    clusterings = run_in_parallel(
        points.rows.sparkSession, lambda run: run(), methods.values()
    )
    cluster = col("cluster_id").cast("bigint").alias("cluster")
    labelled = materialize(
        union_all(
            clustering.select(
                *points.rows.columns, lit(index).alias("labelling"), cluster
            )
            for index, clustering in enumerate(clusterings)
        )
    )
    scores = (
        labelled.groupBy(
            "labelling", lit(list(methods))[col("labelling")].alias("method")
        )
        .agg(
            F.sum("weight").alias("n_members"),
            count_distinct("cluster").alias("n_clusters"),
        )
        .join(
            mean_silhouettes(points, labelled, len(methods), max_probes),
            "labelling",
            "left",
        )
        .drop("labelling")
    )
    return top_k(scores, [desc_nulls_last("silhouette"), "method"], len(methods))
