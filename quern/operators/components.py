"""Connected components by alternating star contraction (Kiveris et al. 2014).

The number of iterations grows with the logarithm of a component's size rather than with its
diameter, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from quern.operators.joins import lookup_join
from quern.operators.reshape import explode_rows
from quern.runtime import materialize
from quern.sources.tables import snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the (``a``, ``b``) edges to its ``component``, the minimum connected id.

    The minimum node of each component is omitted from the result.
    """
    child = col("child")
    parent = col("parent")
    min_parent = col("lowest")
    directed_edges = edges.select(
        greatest("a", "b").alias("child"), least("a", "b").alias("parent")
    )
    parent_edges = materialize(directed_edges.filter(child != parent))
    while not _is_star_forest(parent_edges):
        # Large star: connect each node's larger neighbours to its smallest neighbour.
        large_star_input = lookup_join(
            parent_edges, _min_parents(parent_edges).toDF("parent", "lowest"), "parent"
        )
        parent_edges = materialize(
            large_star_input.select(child, coalesce(min_parent, parent).alias("parent"))
        )
        # Small star: connect each node and its smaller neighbours to the smallest of them.
        small_star_input = lookup_join(
            parent_edges, _min_parents(parent_edges), "child", "inner"
        )
        parent_edges = snapshot(
            small_star_input.select(
                when(parent == min_parent, child).otherwise(parent), min_parent
            )
            .toDF("child", "parent")
            .distinct()
        )
    return parent_edges.toDF("node", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("child").agg(F.min("parent").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = explode_rows(
        *(
            {"node": col(column), "is_child": column == "child"}
            for column in edges.columns
        )
    )
    is_unresolved = (bool_or("is_child") & (count("*") > 1)).alias("unsettled")
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(is_unresolved)
        .filter("unsettled")
        .isEmpty()
    )
