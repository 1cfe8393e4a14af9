"""Sparse k-nearest-neighbour graph for affinity propagation and spectral clustering."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quern.functions.seeded import seeded_bucket
from quern.operators.batches import block_counts, map_tiles
from quern.operators.clustering.points import WeightedPoints, iter_distance_chunks
from quern.operators.ranking import top_k
from quern.operators.reshape import explode_rows
from quern.sources.tables import snapshot

DEFAULT_NEIGHBOURS = 64


def build_knn_graph(
    points: WeightedPoints, n_neighbours: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Return edges (``a``, ``b``) with their ``squared`` distance, ``weight_a`` and ``weight_b``.

    Each point has a self-loop and bidirectional edges to its exact ``n_neighbours`` nearest points,
    with ties broken by smaller id. The search is tiled; each tile emits only its top k per point.
    """

    def find_knn(left: pa.Table, right: pa.Table) -> pa.Table:
        right, k = right.sort_by("point_id"), min(n_neighbours + 1, len(right))
        indices = np.zeros((len(left), k), int)
        squared = np.zeros((len(left), k))
        for offset, distances in iter_distance_chunks(left["vector"], right["vector"]):
            # Cast to float32 to mask rounding differences between tiles.
            rows, distances = slice(offset, offset + len(distances)), distances.astype(
                np.float32
            )
            indices[rows] = smallest_k_indices(distances, k)
            squared[rows] = np.take_along_axis(distances, indices[rows], axis=1)
        ends = {
            "a": (left, np.repeat(np.arange(len(left)), k)),
            "b": (right, indices.ravel()),
        }
        ids = {end: side["point_id"].take(rows) for end, (side, rows) in ends.items()}
        weights = {
            f"weight_{end}": side["weight"].take(rows)
            for end, (side, rows) in ends.items()
        }
        return pa.table(ids | weights | {"squared": squared.ravel()})

    names = ["a", "b", "weight_a", "weight_b"]
    swapped = ["b", "a", "weight_b", "weight_a"]
    template = points.rows.select("point_id", "point_id", "weight", "weight", lit(0.0))
    blocks = block_counts(points.rows.sparkSession, points.count, points.count)
    sides = (
        points.rows.withColumn("block", seeded_bucket("near", n, "point_id"))
        for n in blocks
    )
    pairs = map_tiles(
        *sides, blocks, find_knn, template.toDF(*names, "squared").schema.toNullable()
    )
    directions = (
        dict(zip(names, map(col, order), strict=True)) for order in (names, swapped)
    )
    nearest = top_k(
        pairs, ["squared", col("a") != col("b"), "b"], n_neighbours + 1, by=["a"]
    )
    edges = nearest.select(explode_rows(*directions), "squared")
    return snapshot(edges.groupBy(*names).agg(F.min("squared").alias("squared")))


def smallest_k_indices(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest float32 distances.

    Ties are broken by lower index. A distance's bit pattern sorts like its value, so packing the
    column index into the low bits lets a partial sort select the same entries as a stable sort.
    """
    keys = distances.view(np.uint32).astype(np.uint64) << 32
    keys |= np.arange(distances.shape[1], dtype=np.uint64)
    keys.partition(k - 1)
    return keys[:, :k].astype(np.uint32)
