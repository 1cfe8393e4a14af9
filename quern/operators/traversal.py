"""Breadth-first search over a directed graph, without a depth limit.

One join per hop would take as many iterations as the longest path has edges. Instead the edges are
partitioned into bounded-size blocks that colocate related nodes. Each task traverses its block
locally, and only edges that cross blocks are deferred to the next iteration.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from quern.functions.seeded import seeded_bucket
from quern.runtime import materialize
from quern.sources.tables import snapshot

EDGES_PER_RANGE = 500_000
BLOCKS_PER_RANGE = 8
STARTS_PER_TASK = 5_000
VISITS_PER_TASK = 2_000_000
UNEXPLORED = -1
VISIT_COLUMNS = ["walk", "node", "depth", "block"]


def shortest_depths(
    edges: DataFrame,
    start_nodes: DataFrame,
    locality: Column,
    edges_per_range: int = EDGES_PER_RANGE,
) -> DataFrame:
    """Return ``walk``, ``node`` and ``depth``, the minimum hop count from that walk's start nodes.

    ``edges`` has columns ``source`` and ``target``; ``start_nodes`` has ``walk`` and ``node``. Each
    walk is an independent traversal. ``locality`` is an expression over ``source`` whose value
    adjacent nodes tend to share, such as a page's site. It only affects performance.
    """
    blocks = _partition_edges(edges, locality, edges_per_range)
    node_blocks = blocks.select(col("source").alias("node"), "block").distinct()
    visits = start_nodes.withColumns(
        {"depth": lit(0), "block": lit(UNEXPLORED)}
    ).select(*VISIT_COLUMNS)
    while True:
        depths = visits.groupBy("walk", "node").agg(F.min("depth").alias("depth"))
        # A block must revisit a node whenever a shorter path to that node is found.
        pending = materialize(
            depths.join(node_blocks, "node").join(visits, VISIT_COLUMNS, "left_anti")
        )
        if pending.isEmpty():
            return depths
        visits = snapshot(
            visits.unionByName(_explore_blocks(blocks, pending.select(*VISIT_COLUMNS)))
        )


def _partition_edges(
    edges: DataFrame, locality: Column, edges_per_range: int
) -> DataFrame:
    """Assign edges to blocks. Range partitioning bounds block size despite site or page skew."""
    num_partitions = max(1, math.ceil(edges.count() / edges_per_range))
    block_id = spark_partition_id() * BLOCKS_PER_RANGE + seeded_bucket(
        "block", BLOCKS_PER_RANGE, locality
    )
    partitioned_edges = edges.repartitionByRange(num_partitions, "source", "target")
    return materialize(
        partitioned_edges.select("source", "target", block_id.alias("block"))
    )


def _explore_blocks(blocks: DataFrame, pending: DataFrame) -> DataFrame:
    """Traverse each block, salting those with many pending visits to spread them across tasks."""
    salt_counts = pending.groupBy("block").agg(
        ceil(count("*") / STARTS_PER_TASK).cast("int").alias("lanes")
    )
    salted_visits = pending.join(salt_counts, "block").select(
        *VISIT_COLUMNS,
        seeded_bucket("lane", col("lanes"), "walk", "node").alias("lane"),
    )
    replicated_blocks = blocks.join(salt_counts, "block").select(
        *blocks.columns, explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    )
    edges = replicated_blocks.toDF("source", "target", "edge_block", "edge_lane")
    cogrouped = salted_visits.groupBy("block", "lane").cogroup(
        edges.groupBy("edge_block", "edge_lane")
    )
    return cogrouped.applyInPandas(_traverse_block, pending.schema)


def _traverse_block(pending: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Visit nodes in depth order, deferring any over the per-task limit to the next iteration."""
    adjacency = defaultdict(list)
    for source, target in zip(edges["source"], edges["target"], strict=True):
        adjacency[source].append(target)

    queue = sorted(zip(pending["depth"], pending["walk"], pending["node"], strict=True))
    depths = {}
    while queue and (not depths or len(depths) + len(queue) < VISITS_PER_TASK):
        depth, walk, node = heapq.heappop(queue)
        if (walk, node) not in depths:
            depths[walk, node] = depth
            for target in adjacency.get(node, ()):
                heapq.heappush(queue, (depth + 1, walk, target))

    block_id = pending["block"].iloc[0]
    explored = [(walk, node, depth, block_id) for (walk, node), depth in depths.items()]
    deferred = [(walk, node, depth, UNEXPLORED) for depth, walk, node in queue]
    return pd.DataFrame(explored + deferred, columns=VISIT_COLUMNS)
