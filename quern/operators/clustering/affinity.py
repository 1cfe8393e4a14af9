"""Affinity propagation (Frey and Dueck 2007) over a sparse neighbour graph.

Edges are partitioned by source point into bounded blocks, which also store their messages.
Responsibilities need only a point's outgoing edges. Availabilities need each candidate's total
support, so each iteration shuffles one partial sum per block and candidate, but never the edges.
The ``teller`` column identifies the reducer that aggregates a candidate's support.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, posexplode, struct, var_pop, when

from quern.functions.seeded import seeded_bucket, seeded_uniform
from quern.operators.block_search import stored_blocks
from quern.operators.clustering.points import WeightedPoints
from quern.runtime import compute_task_count
from quern.sources.tables import snapshot

logger = logging.getLogger(__name__)

MAX_ITERATIONS, STABLE_FOR = 400, 15
ITERATIONS_PER_TEST = 5
ITERATIONS_PER_CHECKPOINT = 20
FEWEST_EDGES_PER_BLOCK = 80_000
MOST_EDGES_PER_BLOCK = 1_000_000


@dataclass(frozen=True)
class AffinityResult:
    """The points with their assigned ``exemplar``, the iteration count and convergence status."""

    rows: DataFrame
    iterations: int
    converged: bool


def find_exemplars(
    points: WeightedPoints,
    graph: DataFrame,
    preference: float | None = None,
    damping: float = 0.7,
    max_iterations: int = MAX_ITERATIONS,
) -> AffinityResult:
    """Select exemplars and assign each point to its nearest adjacent exemplar.

    ``graph`` comes from ``build_knn_graph``. The objective is to maximise ``preference`` per
    exemplar minus the summed squared distances from rows to their exemplars. ``preference``
    defaults to the negative unweighted mean squared distance between points; lower values give
    fewer exemplars.
    """
    if preference is None:
        preference = -_mean_squared_distance(points)
    is_self_loop = col("a") == col("b")
    similarity = when(is_self_loop, preference).otherwise(
        -col("weight_a") * col("squared")
    )
    # Add deterministic jitter to break exact ties, which make the messages oscillate.
    jittered = similarity * (1 + 1e-3 * seeded_uniform("affinity", "a", "b"))
    exemplars = graph.select("b").limit(0)
    iterations = 0
    converged = True
    if points.count > 1:
        edges = graph.select("a", "b", jittered.alias("similarity"))
        exemplars, iterations, converged = _pass_messages(
            edges, damping, max_iterations
        )
    if not converged:
        logger.warning(
            "affinity propagation had not converged after %d iterations", iterations
        )

    exemplar_edges = graph.join(exemplars, "b", "left_semi")
    nearest = exemplar_edges.groupBy(col("a").alias("point_id")).agg(
        F.min(struct("squared", ~is_self_loop, "b"))["b"].alias("exemplar")
    )
    assigned = points.rows.join(nearest, "point_id", "left")
    exemplar = coalesce("exemplar", "point_id")
    return AffinityResult(
        snapshot(assigned.withColumn("exemplar", exemplar)), iterations, converged
    )


def _mean_squared_distance(points: WeightedPoints) -> float:
    coordinates = points.rows.select(posexplode("vector"))
    variances = coordinates.groupBy("pos").agg(var_pop("col").alias("variance"))
    return 2 * (variances.agg(F.sum("variance").cast("float")).first()[0] or 0.0)


def _pass_messages(
    edges: DataFrame, damping: float, max_iterations: int
) -> tuple[DataFrame, int, bool]:
    """Run message passing; return exemplar ids (``b``), iteration count and convergence status."""
    spark, n_edges = edges.sparkSession, edges.count()
    parallelism = min(compute_task_count(spark), n_edges // FEWEST_EDGES_PER_BLOCK)
    n_tasks = max(math.ceil(n_edges / MOST_EDGES_PER_BLOCK), parallelism, 1)
    bucketed = edges.withColumn("teller", seeded_bucket("teller", n_tasks, "b"))
    serialized = stored_blocks(
        bucketed, "a", n_tasks, lambda rows: _EdgeBlock.of(rows, damping)
    )
    blocks = serialized.rdd.mapValues(pickle.loads).partitionBy(n_tasks)

    iterations, converged, cached = 0, False, []
    while not converged and iterations < max_iterations:
        for _ in range(ITERATIONS_PER_TEST):
            blocks = _update_messages(blocks)
            iterations = iterations + 1
            cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        if iterations % ITERATIONS_PER_CHECKPOINT == 0:
            blocks.checkpoint()
        states = blocks.values().map(
            lambda block: (block.is_exemplar.any(), block.unchanged_for)
        )
        has_exemplars, unchanged_for = zip(*states.collect(), strict=True)
        converged = any(has_exemplars) and min(unchanged_for) >= STABLE_FOR
        while len(cached) > 1:
            cached.pop(0).unpersist()

    ids_rdd = blocks.values().flatMap(
        lambda block: block.points[block.is_exemplar, None].tolist()
    )
    exemplars = snapshot(spark.createDataFrame(ids_rdd, edges.select("b").schema))
    blocks.unpersist()
    return exemplars, iterations, converged


def _update_messages(blocks: RDD) -> RDD:
    """Run one iteration. Totals are co-partitioned with the blocks, so no block is shuffled."""
    n_tasks = blocks.getNumPartitions()
    supports = blocks.flatMap(
        lambda pair: pair[1].supports(sender=pair[0])
    ).partitionBy(n_tasks)
    totals = supports.mapPartitions(_aggregate_supports).partitionBy(n_tasks)
    return blocks.cogroup(totals, n_tasks).mapValues(
        lambda x: list(x[0])[0].advanced(x[1])
    )


def _aggregate_supports(supports: Iterable[tuple]) -> Iterator[tuple]:
    """Sum a reducer's partial support by candidate and yield the totals for each sending block."""
    if partials := sorted(
        ((*value, reducer) for reducer, value in supports), key=itemgetter(0)
    ):
        senders, ids, sums, reducers = zip(*partials, strict=True)
        _, candidate = np.unique(np.concatenate(ids), return_inverse=True)
        totals = np.bincount(candidate, np.concatenate(sums))[candidate]
        block_totals = np.split(totals, np.cumsum(list(map(len, ids)))[:-1])
        yield from zip(senders, zip(reducers, block_totals, strict=True), strict=True)


class _EdgeBlock(NamedTuple):
    """The outgoing edges of ``points`` and their messages, sorted by source point.

    ``asked`` maps each reducer to its candidate ids. An edge's ``candidate`` is an index into
    those ids, concatenated in reducer order.
    """

    points: np.ndarray
    degrees: np.ndarray
    own_edges: np.ndarray
    candidate: np.ndarray
    asked: dict[int, np.ndarray]
    damping: float
    similarity: np.ndarray
    is_exemplar: np.ndarray
    responsibility: np.ndarray | float = 0.0
    availability: np.ndarray | float = 0.0
    unchanged_for: int = 0

    @classmethod
    def of(cls, edges: pa.Table, damping: float) -> _EdgeBlock:
        """Build a block from ``edges`` and compute its initial responsibilities."""
        edges = edges.sort_by([("a", "ascending"), ("b", "ascending")])
        a, b, reducers = (edges[name].to_numpy() for name in ("a", "b", "teller"))
        points, degrees = np.unique(a, return_counts=True)
        ids, first_indices, candidate = np.unique(
            b, return_index=True, return_inverse=True
        )
        reducers = reducers[first_indices]
        return cls(
            points,
            degrees,
            own_edges=np.flatnonzero(a == b),
            candidate=reducers.argsort(kind="stable")
            .argsort()
            .astype(np.int32)[candidate],
            asked={
                reducer: ids[reducers == reducer]
                for reducer in np.unique(reducers).tolist()
            },
            damping=damping,
            similarity=edges["similarity"].to_numpy(),
            is_exemplar=np.zeros(len(points), bool),
        )._with_responsibilities()

    def supports(self, sender: int) -> Iterator[tuple]:
        """Yield this block's partial support sums per candidate, keyed by reducer."""
        sums = np.bincount(self.candidate, self._support())
        start = 0
        for reducer, ids in self.asked.items():
            yield reducer, (sender, ids, sums[start : start + len(ids)])
            start += len(ids)

    def advanced(self, totals: Iterable[tuple[int, np.ndarray]]) -> _EdgeBlock:
        """Update availabilities from the reducers' totals and compute the next responsibilities."""
        total = np.concatenate([part for _, part in sorted(totals, key=itemgetter(0))])
        other_support = total[self.candidate] - self._support()
        self_loops = self.own_edges
        update = np.minimum(other_support, 0)
        update[self_loops] = other_support[self_loops]
        availability = self.damping * self.availability + (1 - self.damping) * update
        is_exemplar = self.responsibility[self_loops] + availability[self_loops] > 0
        unchanged_for = (
            self.unchanged_for + 1 if (is_exemplar == self.is_exemplar).all() else 0
        )
        return self._replace(
            availability=availability,
            is_exemplar=is_exemplar,
            unchanged_for=unchanged_for,
        )._with_responsibilities()

    def _support(self) -> np.ndarray:
        support = np.maximum(self.responsibility, 0)
        support[self.own_edges] = self.responsibility[self.own_edges]
        return support

    def _with_responsibilities(self) -> _EdgeBlock:
        scores = self.similarity + self.availability
        starts = self.degrees.cumsum() - self.degrees
        best_other = np.repeat(np.maximum.reduceat(scores, starts), self.degrees)
        max_indices = np.flatnonzero(~(scores < best_other))
        has_neighbours = self.degrees > 1
        best_edges = max_indices[max_indices.searchsorted(starts)][has_neighbours]
        scores[best_edges] = -np.inf
        best_other[best_edges] = np.maximum.reduceat(scores, starts)[has_neighbours]
        update = self.similarity - best_other
        return self._replace(
            responsibility=self.damping * self.responsibility
            + (1 - self.damping) * update
        )
