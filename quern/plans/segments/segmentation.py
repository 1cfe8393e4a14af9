"""K-means member segmentation on full usage vectors and on a 2D PCA projection."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    posexplode,
    try_divide,
    zip_with,
)

from quern.functions.numeric import array_sum
from quern.operators.clustering.kmeans import fit_kmeans, nearest_centre
from quern.operators.clustering.points import WeightedPoints
from quern.operators.clustering.selection import elbow_and_silhouette
from quern.operators.moments import Moments, vector_moments
from quern.plans.job import JobResult
from quern.plans.segments.usage import UsageMatrix
from quern.sources.tables import from_records

SEGMENT_COUNTS = range(2, 20)
VARIANCE_TOLERANCE = 1e-9
# Round projected coordinates so points that differ only by floating-point error compare equal.
PROJECTION_DECIMALS = 12
CLUSTER_SCHEMA = (
    "cluster_id int, cluster_size bigint, centre array<double>, within_ss double"
)


def segments(usage: UsageMatrix, k: int) -> JobResult:
    """Return each member's segment and squared distance to its centroid, plus a cluster summary."""
    clusters = fit_kmeans(usage.points, k)
    stats = zip(clusters.sizes, clusters.means, clusters.within_ss, strict=True)
    summary = from_records(
        usage.members.sparkSession,
        [(i, *row) for i, row in enumerate(stats)],
        CLUSTER_SCHEMA,
    )
    squared_diffs = zip_with("vector", "centre", lambda x, mean: (x - mean) ** 2)
    assignments = (
        usage.members.withColumn(
            "cluster_id", nearest_centre(clusters.centres, "vector")
        )
        .join(broadcast(summary), "cluster_id", "left")
        .select(
            "memid",
            "cluster_id",
            "cluster_size",
            array_sum(squared_diffs).alias("squared_distance"),
        )
    )
    return JobResult(assignments, {"clusters": summary})


def choose_k(usage: UsageMatrix, max_probes: int | None = None) -> JobResult:
    """Compute elbow and silhouette curves and report the cluster assignments for each k."""
    curves, labelled = elbow_and_silhouette(usage.points, SEGMENT_COUNTS, max_probes)
    members = usage.per_member(labelled.withColumnRenamed("cluster", "cluster_id"))
    return JobResult(
        curves, {"assignments": members.select("k", "memid", "cluster_id")}
    )


def explained_variance(usage: UsageMatrix) -> DataFrame:
    """Return the variance and explained variance ratio of each principal component."""
    moments = _usage_moments(usage)
    variances = moments.principal_components()[0] if moments.n > 1 else np.empty(0)
    variances = np.where(variances < VARIANCE_TOLERANCE, 0, variances)
    cumulative_variance = variances.cumsum()
    components = from_records(
        usage.members.sparkSession,
        zip(range(1, len(variances) + 1), variances, cumulative_variance, strict=True),
        "component int, variance double, running double",
    )
    total = lit(float(cumulative_variance.max(initial=0)))
    return components.select(
        "component",
        "variance",
        try_divide("variance", total).alias("share"),
        try_divide("running", total).alias("cumulative_share"),
    )


def segment_projection(usage: UsageMatrix, k: int) -> DataFrame:
    """Return each member's coordinates and segment in the 2D PCA projection."""
    return usage.per_member(_project_and_cluster(usage, k)).select(
        "memid", "x", "y", "cluster_id"
    )


def segment_profiles(usage: UsageMatrix, k: int) -> DataFrame:
    """Compute each PCA segment's usage share per facility and its lift over the overall share."""
    window = Window.partitionBy("facid")
    shares = {
        "share": col("users") / col("cluster_size"),
        "overall_share": F.sum("users").over(window)
        / F.sum("cluster_size").over(window),
    }
    return (
        _project_and_cluster(usage, k)
        .select("cluster_id", "weight", posexplode("vector").alias("place", "used"))
        .groupBy("cluster_id", usage.id_array[col("place")].alias("facid"))
        .agg(
            F.sum("weight").alias("cluster_size"),
            F.sum(col("weight") * col("used")).alias("users"),
        )
        .join(usage.facilities, "facid")
        .select("cluster_id", "facid", "facility_name", "cluster_size", "users")
        .withColumns(shares)
        .withColumn("lift", try_divide("share", "overall_share"))
    )


def _usage_moments(usage: UsageMatrix) -> Moments:
    return vector_moments(usage.members, "vector", len(usage.facility_ids))


def _project_and_cluster(usage: UsageMatrix, k: int) -> DataFrame:
    moments = _usage_moments(usage)

    def project_onto(component: int) -> Column:
        if component >= len(moments.mean):
            return lit(0.0)
        axis = moments.principal_components()[1][component]
        products = zip_with(
            "vector", lit(axis.tolist()), lambda x, loading: x * loading
        )
        return F.round(
            array_sum(products) - float(axis @ moments.mean), PROJECTION_DECIMALS
        )

    projected = usage.points.rows.withColumns(
        {"x": project_onto(0), "y": project_onto(1)}
    )
    coordinates = array("x", "y")
    clusters = fit_kmeans(
        WeightedPoints.of(projected, "point_id", coordinates, "weight"), k
    )
    return projected.withColumn(
        "cluster_id", nearest_centre(clusters.centres, coordinates)
    )
