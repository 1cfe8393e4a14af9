"""Silhouette scores for labelled embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, forall, lit

from quern.functions.numeric import is_finite
from quern.operators.clustering.silhouette import point_silhouettes
from quern.operators.joins import lookup_join
from quern.runtime import materialize


def silhouettes(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """Compute exact silhouettes for valid labelled vectors, with per-cluster and overall means."""
    vectors = (
        embeddings.filter(
            col("label").isNotNull() & (array_size("embedding") == dimensions)
        )
        .filter(forall("embedding", lambda x: is_finite(x)))
        .select(
            "vec_id", col("label").alias("cluster"), col("embedding").alias("vector")
        )
    )
    points = materialize(
        vectors.groupBy("cluster", "vector")
        .agg(F.min("vec_id").alias("point_id"), count("*").alias("weight"))
        .withColumn("labelling", lit(0))
    )
    scores = point_silhouettes(points, points.count()).drop("labelling", "cluster")
    scored = materialize(points.join(scores, "point_id"))
    weighted_mean = F.sum(col("silhouette") * col("weight")) / F.sum("weight")
    clusters = materialize(
        scored.groupBy("cluster").agg(weighted_mean.alias("cluster_silhouette"))
    )
    vector_scores = lookup_join(vectors, scored, ["cluster", "vector"], "inner")
    return lookup_join(vector_scores, clusters, "cluster", "inner").select(
        "vec_id",
        col("cluster").alias("label"),
        "own_distance",
        "other_distance",
        "silhouette",
        "cluster_silhouette",
        scored.agg(weighted_mean).scalar().alias("overall_silhouette"),
    )
