"""Complete-linkage clustering, initialized from small groups of nearby points."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from quern.functions.arrays import to_matrix
from quern.functions.seeded import seeded_bucket
from quern.operators.batches import block_counts, map_tiles
from quern.operators.clustering.kmeans import nearest_centre
from quern.operators.clustering.points import WeightedPoints, iter_distance_chunks
from quern.runtime import materialize, spread
from quern.sources.tables import from_records

SMALL_GROUPS = 1024
SHRINK_FACTOR = 16


def hierarchical_clusters(
    points: WeightedPoints, k_values: Iterable[int], groups: int = SMALL_GROUPS
) -> DataFrame:
    """Return one row per point and feasible ``k``, labelled with its cluster's minimum point id.

    Points are first assigned to at most ``groups`` centres chosen by farthest-first traversal,
    which keeps the maximum group diameter small (Gonzalez 1985). Groups are then merged by the
    exact distance between their farthest members. The cuts are nested: reducing ``k`` by one merges
    exactly two clusters.
    """
    centres = _select_farthest_first(points, groups)
    grouped_points = materialize(
        points.rows.withColumn("group", nearest_centre(centres, "vector"))
    )
    min_point_ids = dict(
        grouped_points.groupBy("group").agg(F.min("point_id")).collect()
    )
    group_ids = sorted(min_point_ids)
    max_distances = _max_group_distances(grouped_points, points.count, groups)
    cuts = complete_linkage(max_distances[np.ix_(group_ids, group_ids)])
    assignments = [
        (
            group_ids[group],
            k,
            min(min_point_ids[group_ids[member]] for member in cluster),
        )
        for k in k_values
        for cluster in cuts.get(k, [])
        for group in cluster
    ]
    id_type = points.rows.schema["point_id"].dataType.simpleString()
    cluster_lookup = from_records(
        points.rows.sparkSession, assignments, f"group int, k int, cluster_id {id_type}"
    )
    return grouped_points.join(broadcast(cluster_lookup), "group").drop("group")


def complete_linkage(distances: np.ndarray) -> dict[int, list[list[int]]]:
    """Map each cluster count to its clusters, given as lists of distance matrix row indices."""
    clusters = {index: [index] for index in range(len(distances))}
    if not clusters:
        return {}
    cuts = {len(clusters): list(clusters.values())}
    linkage = distances.astype(float)
    np.fill_diagonal(linkage, np.inf)
    while len(clusters) > 1:
        target, source = divmod(int(linkage.argmin()), len(distances))
        linkage[target] = linkage[:, target] = np.maximum(
            linkage[target], linkage[source]
        )
        linkage[source] = linkage[:, source] = np.inf
        clusters[target] = clusters[target] + clusters.pop(source)
        cuts[len(clusters)] = list(clusters.values())
    return cuts


def _select_farthest_first(points: WeightedPoints, groups: int) -> np.ndarray:
    """Select up to ``groups`` vectors, sorted by id, in rounds of per-block farthest-first."""

    def select_block_centres(block: pa.Table) -> pa.Table:
        block = block.sort_by("point_id")
        vectors = to_matrix(block["vector"])
        min_distances = np.full(len(block), np.inf)
        for _ in range(min(groups, len(block))):
            farthest = min_distances.argmax()
            min_distances = np.minimum(
                min_distances, np.square(vectors - vectors[farthest]).sum(axis=1)
            )
            min_distances[farthest] = -1
        return block.filter(min_distances < 0).drop_columns("block")

    candidates = points.rows.select("point_id", "vector")
    max_rows = points.count
    while max_rows > groups:
        n_blocks = math.ceil(max_rows / (SHRINK_FACTOR * groups))
        partitioned = spread(
            candidates.withColumn(
                "block", seeded_bucket(max_rows, n_blocks, "point_id")
            ),
            "block",
        )
        candidates = partitioned.groupBy("block").applyInArrow(
            select_block_centres, candidates.schema
        )
        max_rows = n_blocks * groups
    return (
        to_matrix(candidates.toArrow().sort_by("point_id")["vector"])
        if max_rows
        else np.empty((0, 0))
    )


def _max_group_distances(
    grouped_points: DataFrame, n_points: int, groups: int
) -> np.ndarray:
    """Return the maximum squared distance between the members of each pair of groups."""

    def compute_tile_maxima(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("group")
        maxima = np.zeros((groups, groups))
        right_groups, starts = np.unique(right["group"].to_numpy(), return_index=True)
        for offset, distances in iter_distance_chunks(left["vector"], right["vector"]):
            left_groups = left["group"].to_numpy()[
                offset : offset + len(distances), None
            ]
            np.maximum.at(
                maxima,
                (left_groups, right_groups),
                np.maximum.reduceat(distances, starts, axis=1),
            )
        a, b = np.nonzero(upper := np.triu(np.maximum(maxima, maxima.T), 1))
        # Cast to float32 to mask rounding differences between tiles.
        return pa.table({"a": a, "b": b, "squared": upper[a, b].astype(np.float32)})

    n_blocks = max(block_counts(grouped_points.sparkSession, n_points, n_points))
    with_blocks = grouped_points.withColumn(
        "block", seeded_bucket("far", n_blocks, "point_id")
    )
    schema = "a long, b long, squared float"
    tiles = map_tiles(
        with_blocks,
        with_blocks,
        (n_blocks, n_blocks),
        compute_tile_maxima,
        schema,
        upper_half=True,
    )
    a, b, squared = tiles.groupBy("a", "b").max("squared").toArrow().columns
    max_distances = np.zeros((groups, groups))
    max_distances[a.to_numpy(), b.to_numpy()] = squared.to_numpy()
    return max_distances + max_distances.T
