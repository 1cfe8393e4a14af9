"""DBSCAN (Ester et al. 1996) implemented as joins over a table of neighbour pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    explode,
    lit,
    transform,
    when,
)

from quern.functions.seeded import seeded_bucket
from quern.operators.batches import block_counts, map_tiles
from quern.operators.clustering.points import (
    ROUNDING_TOLERANCE,
    WeightedPoints,
    iter_distance_chunks,
)
from quern.operators.components import connected_components
from quern.operators.reshape import explode_rows
from quern.runtime import materialize

NOISE = -1


def find_hamming_neighbours(points: WeightedPoints) -> DataFrame:
    """Return pairs (``a``, ``b``) of binary vectors at Hamming distance 1.

    Join keys are built by clearing one set bit at a time, so the join has at most one row per set
    bit and never generates other pairs.
    """
    indices = array_compact(transform("vector", lambda value, i: when(value != 0, i)))
    set_bits = points.rows.select("point_id", indices.alias("ones"))
    probes = set_bits.withColumn("removed", explode("ones")).select(
        col("point_id").alias("a"), array_except("ones", array("removed")).alias("ones")
    )
    return probes.join(set_bits.withColumnRenamed("point_id", "b"), "ones").select(
        "a", "b"
    )


def find_radius_neighbours(points: WeightedPoints, radius: float) -> DataFrame:
    """Return pairs (``a``, ``b``) of vectors at most ``radius`` apart, using a tiled search."""

    def find_pairs(left: pa.Table, right: pa.Table) -> pa.Table:
        pairs = [np.empty((0, 2), dtype=int)] + [
            np.argwhere(distances <= radius**2 * (1 + ROUNDING_TOLERANCE)) + (offset, 0)
            for offset, distances in iter_distance_chunks(
                left["vector"], right["vector"]
            )
        ]
        a, b = np.vstack(pairs).T
        return pa.table({"a": left["point_id"].take(a), "b": right["point_id"].take(b)})

    blocks = block_counts(points.rows.sparkSession, points.count, points.count)
    sides = (
        points.rows.withColumn("block", seeded_bucket("near", n, "point_id"))
        for n in blocks
    )
    schema = points.rows.select("point_id", "point_id").toDF("a", "b").schema
    return map_tiles(*sides, blocks, find_pairs, schema).filter(col("a") < col("b"))


def density_clusters(
    points: WeightedPoints, neighbours: DataFrame | None, min_weight: int = 3
) -> DataFrame:
    """Add each point's ``kind`` (core, border or noise) and ``cluster_id``.

    ``neighbours`` lists each pair of distinct points within the radius once, as ``a`` and ``b``, or
    is None if only identical vectors are within the radius. A cluster's id is its smallest core
    point id, and a border point is assigned to the adjacent cluster with the smallest id.
    """
    if neighbours is None:
        core_label = when(col("weight") >= min_weight, col("point_id"))
        labelled = points.rows.withColumns({"own": core_label, "touched": core_label})
    else:
        labelled = _propagate_labels(points, materialize(neighbours), min_weight)
    return with_point_types(labelled).select(*points.rows.columns, "kind", "cluster_id")


def with_point_types(labelled: DataFrame) -> DataFrame:
    """Replace the ``own`` and ``touched`` cluster labels with ``kind`` and ``cluster_id``."""
    kind = when(col("own").isNotNull(), "core").when(
        col("touched").isNotNull(), "border"
    )
    cluster_id = coalesce("own", "touched", lit(NOISE))
    output_columns = {"kind": kind.otherwise("noise"), "cluster_id": cluster_id}
    return labelled.withColumns(output_columns).drop("own", "touched")


def _propagate_labels(
    points: WeightedPoints, neighbours: DataFrame, min_weight: int
) -> DataFrame:
    """Add ``own`` (a core point's cluster id) and ``touched`` (smallest adjacent cluster id)."""
    a, b = col("a"), col("b")
    weights = points.rows.select("point_id", "weight")
    edges = neighbours.select(
        explode_rows({"point_id": a, "other": b}, {"point_id": b, "other": a})
    )
    neighbour_weights = edges.join(weights.toDF("other", "weight"), "other").drop(
        "other"
    )
    core_points = materialize(
        neighbour_weights.unionByName(weights)
        .groupBy("point_id")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") >= min_weight)
        .select("point_id")
    )
    core_edges = neighbours.join(core_points.toDF("a"), "a").join(
        core_points.toDF("b"), "b"
    )
    components = connected_components(core_edges).toDF("point_id", "component")
    core_labels = core_points.join(components, "point_id", "left").select(
        "point_id", coalesce("component", "point_id").alias("own")
    )
    adjacent = (
        edges.join(core_labels.toDF("other", "own"), "other")
        .groupBy("point_id")
        .agg(F.min("own").alias("touched"))
    )
    return points.rows.join(core_labels, "point_id", "left").join(
        adjacent, "point_id", "left"
    )
