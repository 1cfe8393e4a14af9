"""Test that affinity propagation does not shuffle edges during message passing."""

import numpy as np

from quern.operators.clustering import affinity
from quern.operators.clustering.graph import build_knn_graph
from quern.operators.clustering.points import WeightedPoints
from quern.sources.tables import from_records
from tests.helpers import assert_rows, run_with_metrics


def test_multiple_blocks_match_single_block_and_shuffle_only_sums(spark, monkeypatch):
    point_rows = enumerate(np.random.default_rng(0).normal(size=(400, 2)).tolist())
    points = WeightedPoints.of(
        from_records(spark, point_rows, "id long, x array<double>"), "id", "x"
    )
    graph = build_knn_graph(points)

    def run(iterations):
        return affinity.find_exemplars(
            points, graph, -0.1, max_iterations=iterations
        ).rows

    (_, short_run_metrics), (single_block_df, long_run_metrics) = (
        run_with_metrics(spark, lambda n=n: run(n)) for n in (5, 10)
    )
    assert (
        long_run_metrics.shuffled - short_run_metrics.shuffled < 5 * 2 * graph.count()
    )
    assert 1 < single_block_df.select("exemplar").distinct().count() < 400

    monkeypatch.setattr(affinity, "MOST_EDGES_PER_BLOCK", 12_000)
    multi_block_df, multi_block_metrics = run_with_metrics(spark, lambda: run(10))
    assert_rows(multi_block_df, single_block_df.collect())
    assert multi_block_metrics.shuffled < 2 * long_run_metrics.shuffled
