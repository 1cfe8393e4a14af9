"""Exact grid-based DBSCAN for low-dimensional, real-valued points (Gunawan 2013).

Cells are small enough that all points in a cell are neighbours, so a dense cell contains only core
points and needs no pairwise comparisons. Only the few points in sparse cells are compared with
neighbouring cells. Connectivity between the core points of two cells is determined by recursively
splitting their bounding boxes, and only where the boxes alone are inconclusive.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from quern.functions.numeric import sum_of
from quern.operators.clustering.density import with_point_types
from quern.operators.clustering.points import WeightedPoints
from quern.operators.components import connected_components
from quern.operators.joins import lookup_join
from quern.sources.tables import snapshot

# Added to the radius in neighbour checks to allow for floating-point error.
DISTANCE_TOLERANCE = 1e-12


def grid_dbscan(
    points: WeightedPoints, dimensions: int, radii: Sequence[float], min_weight: int = 3
) -> DataFrame:
    """Return one row per point and ``radius``, labelled as in ``find_density_clusters``."""
    if min(radii) <= 0:
        raise ValueError("radii must be positive")
    axes = range(dimensions)
    cell_size = col("radius") / math.sqrt(dimensions)
    max_offset = math.isqrt(dimensions) + 1
    offsets = [
        list(o)
        for o in itertools.product(
            range(-max_offset, max_offset + 1), repeat=dimensions
        )
    ]

    def get_cell_id(offset: Sequence | Column) -> Column:
        return xxhash64(
            "radius", *(floor(col("vector")[n] / cell_size) + offset[n] for n in axes)
        )

    def explode_neighbour_cells(df: DataFrame) -> DataFrame:
        with_offsets = df.withColumn("offset", explode(lit(offsets)))
        return with_offsets.withColumn("cell", get_cell_id(col("offset")))

    join_keys = ["radius", "point_id"]
    exploded_radii = explode(lit(sorted(set(map(float, radii)))))
    cell_points = points.rows.withColumn("radius", exploded_radii)
    cell_points = cell_points.withColumn("cell", get_cell_id([0] * dimensions))
    sparse_flags = snapshot(
        cell_points.groupBy("cell").agg((F.sum("weight") < min_weight).alias("is_thin"))
    )
    cell_points = snapshot(lookup_join(cell_points, sparse_flags, "cell"))

    query_points = explode_neighbour_cells(cell_points.filter("is_thin")).select(
        "cell", "point_id", "vector"
    )
    neighbours = snapshot(
        lookup_join(
            cell_points,
            snapshot(query_points.toDF("cell", "asker", "origin")),
            "cell",
            "inner",
        )
        .filter(_is_within_radius([col("vector")[n] - col("origin")[n] for n in axes]))
        .select(*join_keys, "weight", "asker")
    )
    support = (
        neighbours.groupBy("radius", "asker")
        .agg(F.sum("weight"))
        .toDF(*join_keys, "support")
    )
    is_core = ~col("is_thin") | (col("support") >= min_weight)
    with_support = cell_points.join(support, join_keys, "left")
    core_points = snapshot(
        with_support.filter(is_core).select(*join_keys, "cell", "vector")
    )

    core_cells = snapshot(
        core_points.groupBy("radius", col("cell").alias("a")).agg(
            F.min("vector").alias("vector"), F.min("point_id").alias("first")
        )
    )
    cell_pairs = (
        explode_neighbour_cells(core_cells)
        .filter(col("a") < col("cell"))
        .select("radius", "a", "cell")
    )
    components = connected_components(
        _find_connected_cells(core_points, cell_pairs.toDF("radius", "a", "b"), axes)
    )
    cell_roots = core_cells.join(components.toDF("a", "root"), "a", "left")
    cell_roots = cell_roots.withColumn("root", coalesce("root", "a"))
    cluster_ids = snapshot(cell_roots.groupBy("root").agg(F.min("first").alias("own")))
    cell_labels = snapshot(
        cell_roots.join(cluster_ids, "root").select(col("a").alias("cell"), "own")
    )

    core_labels = lookup_join(core_points, cell_labels, "cell").select(
        *join_keys, "own"
    )
    neighbour_labels = (
        neighbours.join(core_labels, join_keys)
        .groupBy("radius", "asker")
        .agg(F.min("own"))
        .toDF(*join_keys, "touched")
    )
    labelled = cell_points.join(core_labels, join_keys, "left").join(
        neighbour_labels, join_keys, "left"
    )
    return with_point_types(labelled).drop("cell", "is_thin")


def _is_within_radius(deltas: Sequence[Column]) -> Column:
    return (
        sqrt(sum_of(delta * delta for delta in deltas))
        <= col("radius") + DISTANCE_TOLERANCE
    )


def _find_connected_cells(
    core_points: DataFrame, cell_pairs: DataFrame, axes: range
) -> DataFrame:
    """Return the cell pairs (``a``, ``b``) connected by two core points within the radius."""
    vector = col("vector")
    left_box = col("left_box")
    right_box = col("right_box")
    low, high = (array(*(agg_fn(vector[n]) for n in axes)) for agg_fn in (F.min, F.max))
    bounding_box = struct(
        low.alias("low"), high.alias("high"), F.min("vector").alias("sample")
    )
    is_linked = _is_within_radius(
        [left_box["sample"][n] - right_box["sample"][n] for n in axes]
    )
    box_gaps = (
        (
            left_box["low"][n] - right_box["high"][n],
            right_box["low"][n] - left_box["high"][n],
        )
        for n in axes
    )
    is_candidate = _is_within_radius([greatest(*gap, lit(0.0)) for gap in box_gaps])
    node_box = col("box")
    in_upper_half = [
        vector[n] - node_box["low"][n] > node_box["high"][n] - vector[n] for n in axes
    ]

    node_points = core_points.select("cell", "cell", "vector").toDF(
        "parent", "node", "vector"
    )
    node_pairs = cell_pairs.withColumns({"left": col("a"), "right": col("b")})
    edges = cell_pairs.limit(0)
    while True:
        boxes = snapshot(
            node_points.groupBy("parent", "node").agg(bounding_box.alias("box"))
        )
        for side in ("left", "right"):
            child_boxes = boxes.toDF(side, "part", f"{side}_box")
            node_pairs = (
                node_pairs.join(child_boxes, side)
                .drop(side)
                .withColumnRenamed("part", side)
            )
        candidates = node_pairs.filter(is_candidate).withColumn("is_linked", is_linked)
        checked_pairs = snapshot(candidates.drop("left_box", "right_box"))
        new_edges = (
            checked_pairs.filter("is_linked").select(*cell_pairs.columns).distinct()
        )
        edges = edges.union(new_edges)
        node_pairs = snapshot(checked_pairs.join(new_edges, ["a", "b"], "left_anti"))
        if node_pairs.isEmpty():
            return edges
        unresolved_nodes = node_pairs.select(
            explode(array("left", "right")).alias("node")
        )
        unresolved_boxes = snapshot(
            boxes.join(unresolved_nodes, "node", "left_semi").drop("parent")
        )
        split_columns = {
            "parent": col("node"),
            "node": xxhash64("node", *in_upper_half),
        }
        with_boxes = lookup_join(node_points, unresolved_boxes, "node", "inner")
        node_points = snapshot(with_boxes.withColumns(split_columns).drop("box"))
