"""Silhouette scores using Euclidean distance, which MLlib's evaluator only offers in squared form.

A point's silhouette depends on its distance to every other point. Pairwise distances are only
materialized within tiles. Points are split into blocks in cluster order, so only a block's first
and last clusters can span other blocks, and a tile emits at most four rows per point regardless of
the cluster count. Each pair of blocks is processed once, reusing the distances in both directions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, try_divide, when

from quern.functions.numeric import ratio_or_zero
from quern.functions.seeded import DEFAULT_SEED, seeded_bucket
from quern.operators.batches import block_counts, map_tiles
from quern.operators.clustering.points import WeightedPoints, iter_distance_chunks
from quern.operators.ordering import with_position

POINT_COLUMNS = ("labelling", "cluster", "point_id")


def point_silhouettes(
    assignments: DataFrame,
    n_points: int,
    n_labellings: int = 1,
    probes: DataFrame | None = None,
) -> DataFrame:
    """Compute each point's ``own_distance``, ``other_distance`` and ``silhouette`` over all points.

    ``assignments`` must have ``POINT_COLUMNS``, ``vector`` and ``weight``, with ``n_points`` rows
    per labelling. Labellings are numbered from 0, and those with a single cluster produce no rows.
    If ``probes`` is given, only the ``point_id`` values it contains are scored.
    """
    n_probes = n_points if probes is None else probes.count()
    n_blocks = block_counts(assignments.sparkSession, n_probes, n_points, n_labellings)
    if probes is None:
        n_blocks = (max(n_blocks),) * 2
    ordered = with_position(
        assignments.select(*POINT_COLUMNS, "vector", "weight"),
        POINT_COLUMNS[1:],
        ["labelling"],
    )
    query_points = all_points = ordered.withColumn(
        "block", floor(col("position") * n_blocks[1] / col("group_size"))
    )
    if probes is not None:
        probe_block = seeded_bucket("probe", n_blocks[0], "point_id")
        query_points = ordered.join(probes, "point_id", "left_semi").withColumn(
            "block", probe_block
        )
    schema_template = assignments.select(
        *POINT_COLUMNS, col("cluster").alias("other")
    ).withColumns({"total": lit(0.0), "members": lit(0.0)})
    tiles = map_tiles(
        query_points,
        all_points,
        n_blocks,
        _pairwise_distance_sums if probes is None else _probe_distance_sums,
        schema_template.schema.toNullable(),
        group="labelling",
        groups=n_labellings,
        upper_half=probes is None,
    )
    is_own_cluster = col("other") == col("cluster")
    distance_sum = col("total")
    cluster_size = col("members")
    own_distance = col("own_distance")
    other_distance = col("other_distance")
    return (
        tiles.groupBy(*POINT_COLUMNS, "other")
        .agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.max(
                when(is_own_cluster, try_divide(distance_sum, cluster_size - 1))
            ).alias("own_distance"),
            F.min(when(~is_own_cluster, distance_sum / cluster_size)).alias(
                "other_distance"
            ),
        )
        .filter(other_distance.isNotNull())
        .withColumn(
            "silhouette",
            ratio_or_zero(
                other_distance - own_distance, greatest(own_distance, other_distance)
            ),
        )
    )


def mean_silhouettes(
    points: WeightedPoints,
    assignments: DataFrame,
    n_labellings: int,
    max_probes: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the mean ``silhouette`` for each ``labelling`` of the points.

    By default the result is exact and compares every pair of distinct points. With ``max_probes``,
    it averages the exact silhouettes of a weighted sample of that size, which takes linear time.
    """
    n_probes = min(points.count, max_probes or points.count)
    sample = points.sample(n_probes, seed).select("point_id", "sample_weight")
    weighted_mean = F.sum(col("silhouette") * col("sample_weight")) / F.sum(
        "sample_weight"
    )
    return (
        point_silhouettes(
            assignments, points.count, n_labellings, sample if max_probes else None
        )
        .join(sample, "point_id")
        .groupBy("labelling")
        .agg(weighted_mean.alias("silhouette"))
    )


class _ClusterBlock:
    """A block of points sorted by cluster, with the id and start offset of each cluster."""

    def __init__(self, points: pa.Table) -> None:
        self.points = points.sort_by("position")
        self.clusters, self.starts, self.cluster_of = np.unique(
            self.points["cluster"].to_numpy(), return_index=True, return_inverse=True
        )
        self.weights = self.points["weight"].to_numpy().astype(float)


def _probe_distance_sums(probes: pa.Table, points: pa.Table) -> pa.Table:
    return _distance_sums(_ClusterBlock(probes), _ClusterBlock(points), both_ways=False)


def _pairwise_distance_sums(left: pa.Table, right: pa.Table) -> pa.Table:
    left_block = _ClusterBlock(left)
    right_block = _ClusterBlock(right)
    return _distance_sums(
        left_block,
        right_block,
        left_block.points["position"] != right_block.points["position"],
    )


def _distance_sums(
    left: _ClusterBlock, right: _ClusterBlock, both_ways: bool
) -> pa.Table:
    """Sum distances from ``left`` points to ``right`` clusters, and vice versa if ``both_ways``."""
    forward_sums = np.zeros((len(left.weights), len(right.clusters)))
    reverse_sums = np.zeros((len(left.clusters), len(right.weights) * both_ways))
    for offset, squared in iter_distance_chunks(
        left.points["vector"], right.points["vector"]
    ):
        row_slice = slice(offset, offset + len(squared))
        distances = np.sqrt(squared, out=squared)
        forward_sums[row_slice] = np.add.reduceat(
            distances * right.weights, right.starts, axis=1
        )
        if both_ways:
            clusters, starts = np.unique(left.cluster_of[row_slice], return_index=True)
            reverse_sums[clusters] += np.add.reduceat(
                distances * left.weights[row_slice, None], starts
            )
    directions = [
        (left.points, right, forward_sums),
        (right.points, left, reverse_sums.T),
    ]
    return pa.concat_tables(
        _select_cluster_sums(*direction) for direction in directions[: 1 + both_ways]
    )


def _select_cluster_sums(
    probes: pa.Table, block: _ClusterBlock, distance_sums: np.ndarray
) -> pa.Table:
    """Keep each probe's distance sums to its own, both boundary and nearest interior clusters."""
    clusters = block.clusters
    cluster_sizes = np.add.reduceat(block.weights, block.starts)
    keep_mask = probes["cluster"].to_numpy()[:, None] == clusters
    keep_mask[:, [0, -1]] = True
    nearest_interior = np.where(
        keep_mask, np.inf, distance_sums / cluster_sizes
    ).argmin(axis=1)
    keep_mask[np.arange(len(probes)), nearest_interior] = True
    probe_indices, cluster_indices = np.nonzero(keep_mask)
    sum_columns = {
        "other": clusters[cluster_indices],
        "total": distance_sums[keep_mask],
        "members": cluster_sizes[cluster_indices],
    }
    return pa.table(
        {name: probes[name].take(probe_indices) for name in POINT_COLUMNS} | sum_columns
    )
