"""Build balanced shards that co-locate linked documents, using only DataFrame operations.

Implements balanced label propagation (Ugander and Backstrom 2013). Linked documents start in
random shards. Each pass proposes moving them to the shard with the most neighbours. Moves are
accepted in order of gain, within quotas based on the target's free capacity and the bytes proposed
in the opposite direction. Finally, unlinked documents and shard overflow are redistributed to
balance the shard sizes.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    desc,
    get,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quern.functions.seeded import seeded_bucket, seeded_hash
from quern.llm.rows import broadcast_if_small, row_key, text_or_empty
from quern.operators.ordering import with_position, with_running_sums
from quern.sources.tables import snapshot

MAX_PASSES = 10
# Fraction by which a shard may exceed the mean size during label propagation.
HEADROOM = 0.05


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Link each id ``a`` to the smallest id ``b`` with the same text, forming a star graph."""
    hashed = snapshot(
        docs.select(col("doc_id").alias("a"), xxhash64("text").alias("text_key"))
    )
    id_ranges = hashed.groupBy("text_key").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    return hashed.join(snapshot(id_ranges.filter("b < last")), "text_key").select(
        "a", "b"
    )


def assign_shards(
    docs: DataFrame, links: DataFrame, n_shards: int, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32`` and assigned ``shard`` and ``slot``.

    ``size`` is the UTF-8 byte length plus 1, treating null text as empty. Each shard's total is
    within one document of the mean, so connected components larger than a shard are split.
    ``slot`` is the zero-based position within the shard, ordered by id.

    ``links`` holds id pairs ``a`` and ``b``; null, unknown and duplicate links are ignored. Rows
    with the same id are assigned as one document, as are rows with a null id and the same text.
    Other columns are ignored.
    """
    if n_shards < 1:
        raise ValueError("shards must be positive")
    text = text_or_empty()
    size = (octet_length(text).cast("bigint") + 1).alias("size")
    rows = snapshot(
        docs.select(*row_key(), "doc_id", size, crc32(text).alias("text_crc32"))
    )
    nodes = snapshot(
        rows.groupBy(col("doc_key").alias("node")).agg(F.sum("size").alias("bytes"))
    )
    mean_bytes = (nodes.agg(F.sum("bytes")).first()[0] or 0) / n_shards

    edges = _build_edges(links, nodes)
    degrees = edges.groupBy("node").agg(count("*").alias("degree"))
    initial_state = {
        "shard": seeded_bucket("shard", n_shards, "node"),
        "refused": lit(False),
    }
    assignments = snapshot(nodes.join(degrees, "node").withColumns(initial_state))
    assignments = _propagate_labels(
        assignments, edges, mean_bytes * (1 + HEADROOM), max_passes
    )

    sharded = rows.join(
        _rebalance_shards(nodes, assignments, n_shards, mean_bytes).toDF(
            "doc_key", "shard"
        ),
        "doc_key",
    )
    indexed = with_position(
        snapshot(sharded), ["doc_key", "text_key"], ["shard"], "slot"
    )
    return indexed.select("doc_id", "size", "text_crc32", "shard", "slot")


def _build_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build symmetric ``node``/``neighbour`` edges between distinct known nodes, deduplicated."""
    endpoints = least("a", "b").cast("bigint"), greatest("a", "b").cast("bigint")
    valid_edges = (
        links.select(*endpoints)
        .toDF("node", "neighbour")
        .filter("node < neighbour")
        .join(nodes, "node", "left_semi")
        .join(nodes.toDF("neighbour", "bytes"), "neighbour", "left_semi")
    )
    unique_edges = snapshot(valid_edges.select("node", "neighbour").distinct())
    return unique_edges.union(unique_edges.select("neighbour", "node"))


def _propagate_labels(
    assignments: DataFrame, edges: DataFrame, capacity: float, max_passes: int
) -> DataFrame:
    """Move nodes between shards until convergence or ``max_passes``.

    A node whose move is rejected skips the next pass so its neighbours can move to its shard.
    """
    was_stalled = False
    for _ in range(max_passes):
        moves = snapshot(_propose_moves(assignments, edges))
        if moves.isEmpty():
            break
        decisions = snapshot(
            _apply_quotas(_drop_conflicting_moves(moves, edges), assignments, capacity)
        )
        is_stalled = decisions.filter("granted").isEmpty()
        if is_stalled and was_stalled:
            break
        updates = {
            "shard": when(col("granted"), col("target")).otherwise(col("shard")),
            "refused": col("granted").eqNullSafe(False),
        }
        updated = assignments.join(decisions, "node", "left").withColumns(updates)
        assignments = snapshot(updated.select(*assignments.columns))
        was_stalled = is_stalled
    return assignments


def _propose_moves(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Return nodes whose best ``target`` shard gives a positive ``gain`` in local neighbours."""
    tie_break = seeded_hash("target", "node", "target").alias("tie_break")
    votes = (
        edges.join(
            assignments.select("node", "shard").toDF("neighbour", "target"), "neighbour"
        )
        .groupBy("node", "target")
        .count()
        .groupBy("node")
        .agg(collect_list(struct("count", tie_break, "target")).alias("votes"))
    )
    best = array_max("votes")
    current = get(F.filter("votes", lambda vote: vote["target"] == col("shard")), 0)
    move_cols = {
        "target": best["target"],
        "gain": best["count"] - zeroifnull(current["count"]),
    }
    candidates = (
        assignments.filter(~col("refused")).join(votes, "node").withColumns(move_cols)
    )
    return candidates.filter(col("gain") > 0).drop("votes", "refused")


def _drop_conflicting_moves(moves: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop moves to a shard that a neighbour with a higher (degree, id) proposes to leave."""
    ranked = moves.withColumn("rank", struct("degree", "node"))
    outgoing = ranked.select("node", "shard", "rank").toDF(
        "neighbour", "target", "rival"
    )
    by_move = edges.join(outgoing, "neighbour").groupBy("node", "target")
    conflicts = by_move.agg(F.max("rival").alias("rival"))
    is_outranked = coalesce(col("rival") > col("rank"), lit(False))
    with_conflicts = ranked.join(conflicts, ["node", "target"], "left")
    return snapshot(with_conflicts.filter(~is_outranked).select(*moves.columns))


def _apply_quotas(
    moves: DataFrame, assignments: DataFrame, capacity: float
) -> DataFrame:
    """Return each move's ``node``, ``target`` and whether it fits the quota (``granted``)."""
    shard_pair = ["shard", "target"]
    demand = col("demand")
    loads = assignments.groupBy(col("shard").alias("target")).agg(
        F.sum("bytes").alias("load")
    )
    pair_window = Window.partitionBy(least(*shard_pair), greatest(*shard_pair))
    swap_bytes = least(demand, F.sum(demand).over(pair_window) - demand)
    free_bytes = greatest(capacity - col("load"), lit(0.0))
    allocated_bytes = (
        free_bytes * demand / F.sum(demand).over(Window.partitionBy("target"))
    )
    demands = (
        moves.groupBy(*shard_pair)
        .agg(F.sum("bytes").alias("demand"))
        .join(loads, "target")
    )
    quotas = snapshot(
        demands.select(*shard_pair, (swap_bytes + allocated_bytes).alias("quota"))
    )

    priority_order = [desc("gain"), "node"]
    queued = with_running_sums(
        moves, priority_order, {"queued": col("bytes")}, shard_pair
    )
    granted = (col("queued") <= col("quota")).alias("granted")
    return queued.join(broadcast_if_small(quotas), shard_pair).select(
        "node", "target", granted
    )


def _rebalance_shards(
    nodes: DataFrame, assignments: DataFrame, n_shards: int, mean_bytes: float
) -> DataFrame:
    """Return the final ``shard`` for every ``node``.

    Existing assignments are kept up to the mean shard size. Other nodes fill the free capacity.
    """
    sum_cols = {"filled": col("bytes")}
    cumulative = with_running_sums(
        assignments, [desc("degree"), "node"], sum_cols, ["shard"]
    )
    retained = snapshot(
        cumulative.filter(col("filled") <= mean_bytes).select("node", "bytes", "shard")
    )
    loads = dict(retained.groupBy("shard").sum("bytes").collect())
    bounds = list(
        accumulate(mean_bytes - loads.get(shard, 0) for shard in range(n_shards))
    )

    unassigned = snapshot(nodes.join(retained, "node", "left_anti"))
    midpoint = col("filled") - col("bytes") / 2
    shard = F.size(F.filter(lit(bounds), lambda bound: bound < midpoint))
    with_offsets = with_running_sums(
        unassigned, [seeded_hash("deal", "node"), "node"], sum_cols
    )
    return snapshot(
        retained.select("node", "shard").union(with_offsets.select("node", shard))
    )
