"""Methods for choosing the number of k-means clusters."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, posexplode

from quern.functions.seeded import DEFAULT_SEED, seeded_uniform
from quern.operators.clustering.kmeans import nearest_centres, sweep_kmeans
from quern.operators.clustering.points import WeightedPoints
from quern.operators.clustering.silhouette import mean_silhouettes
from quern.operators.ranking import top_k
from quern.runtime import run_in_parallel, materialize, compute_task_count
from quern.sources.tables import create_empty_table, from_records

POINTS_PER_TASK = 500_000
CURVE_SCHEMA = "k int, n_members bigint, total_ss double, within_ss double"
GAP_SCHEMA = """k int, n_members bigint, n_draws int, log_ss double, baseline_log_ss double,
    gap double, gap_error double, is_chosen boolean"""


def elbow_and_silhouette(
    points: WeightedPoints, k_values: Iterable[int], max_probes: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the elbow and silhouette curves, and each point's ``cluster`` for every k.

    Only values with ``1 < k < points.count`` are evaluated.
    """
    spark, k_values = points.rows.sparkSession, [
        k for k in k_values if 1 < k < points.count
    ]
    if not k_values:
        empty_assignments = points.rows.limit(0).withColumns(
            {"k": lit(0), "cluster": lit(0)}
        )
        return (
            create_empty_table(
                spark, f"{CURVE_SCHEMA}, silhouette double, is_best boolean"
            ),
            empty_assignments,
        )

    fits = sweep_kmeans(points, [1, *k_values])
    labels = posexplode(nearest_centres([fits[k].centres for k in k_values], "vector"))
    assignments = materialize(
        points.rows.select("*", labels.alias("labelling", "cluster"))
    )

    def map_labelling_to_k(df: DataFrame) -> DataFrame:
        return df.withColumn("k", lit(k_values)[col("labelling")]).drop("labelling")

    elbow_rows = [
        (k, points.total_weight, fits[1].within_ss.sum(), fits[k].within_ss.sum())
        for k in k_values
    ]
    silhouettes = map_labelling_to_k(
        mean_silhouettes(points, assignments, len(k_values), max_probes)
    )
    curves = from_records(spark, elbow_rows, CURVE_SCHEMA).join(silhouettes, "k")
    ranked = top_k(curves, [desc("silhouette"), "k"], len(k_values))
    return ranked.withColumn("is_best", col("place") == 1).drop(
        "place"
    ), map_labelling_to_k(assignments)


def gap_statistic(
    points: WeightedPoints,
    k_values: Iterable[int],
    n_draws: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare within-cluster dispersion to uniform data (Tibshirani, Walther and Hastie 2001)."""
    spark, k_values = points.rows.sparkSession, sorted(
        k for k in k_values if k < points.count
    )
    if not k_values:
        return create_empty_table(spark, GAP_SCHEMA)

    def compute_log_within_ss(draw: int | None) -> np.ndarray:
        sample = points if draw is None else sample_uniform_baseline(points, draw, seed)
        fits = sweep_kmeans(sample, k_values, seed)
        return np.log([fits[k].within_ss.sum() for k in k_values])

    observed, *baselines = run_in_parallel(
        spark, compute_log_within_ss, [None, *range(n_draws)]
    )
    expected = np.mean(baselines, axis=0)
    gaps = expected - observed
    std_errors = np.std(baselines, axis=0) * math.sqrt(1 + 1 / n_draws)
    best_k = k_values[np.append(gaps[:-1] >= gaps[1:] - std_errors[1:], True).argmax()]
    rows = [
        (k, points.total_weight, n_draws, *metrics, k == best_k)
        for k, *metrics in zip(
            k_values, observed, expected, gaps, std_errors, strict=True
        )
    ]
    return from_records(spark, rows, GAP_SCHEMA)


def sample_uniform_baseline(
    points: WeightedPoints, draw: int, seed: int = DEFAULT_SEED
) -> WeightedPoints:
    """Sample ``points.total_weight`` points uniformly from the bounding box of the input."""
    spark = points.rows.sparkSession
    n_rows = points.total_weight
    seed_prefix = f"baseline-{seed}-{draw}"
    by_axis = points.rows.select(posexplode("vector")).groupBy("pos")
    bounds = sorted(by_axis.agg(F.min("col"), F.max("col")).collect())
    coordinates = (
        low + (high - low) * seeded_uniform(f"{seed_prefix}-{axis}", "id")
        for axis, low, high in bounds
    )
    baseline = spark.range(
        0, n_rows, numPartitions=compute_task_count(spark, n_rows, POINTS_PER_TASK)
    ).select(
        array(*coordinates).alias("vector"),
        col("id").alias("point_id"),
        lit(1).alias("weight"),
    )
    return WeightedPoints(materialize(baseline), n_rows, n_rows)
