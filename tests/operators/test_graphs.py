"""Test graph traversal and connected components against an in-memory breadth-first search."""

import numpy as np
from pyspark.sql.functions import lit

from quern.operators import traversal
from quern.operators.components import connected_components
from quern.sources.tables import from_records
from tests.helpers import assert_rows


def breadth_first_search(edges, start_nodes):
    depths = {}
    queue = [(node, 0) for node in start_nodes]
    for node, depth in queue:
        if node not in depths:
            depths[node] = depth
            queue += [(target, depth + 1) for source, target in edges if source == node]
    return depths


def test_shortest_depths_match_bfs_when_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(traversal, "STARTS_PER_TASK", 2)
    monkeypatch.setattr(traversal, "VISITS_PER_TASK", 18)
    edges = [(n, (n + 1) % 60) for n in range(60)] + [
        (0, 50),
        (50, 15),
        (7, 7),
        (3, 99),
        (70, 71),
    ]
    starts = {"a": [0], "b": [40, 58], "alone": [80]}
    depths_df = traversal.shortest_depths(
        from_records(spark, edges, "source int, target int"),
        from_records(
            spark, [(w, n) for w in starts for n in starts[w]], "walk string, node int"
        ),
        locality=lit("one site"),
        edges_per_range=20,
    )
    assert_rows(
        depths_df,
        [
            (w, *v)
            for w in starts
            for v in breadth_first_search(edges, starts[w]).items()
        ],
    )


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = np.random.default_rng(4).permutation(40).tolist()
    edges = [
        *zip(path, path[1:], strict=False),
        *((90, n) for n in range(60, 80)),
        (99, 99),
    ]
    edges += edges[:3]
    undirected_edges = edges + [(b, a) for a, b in edges]
    component_ids = {
        node: min(breadth_first_search(undirected_edges, [node]))
        for node, _ in undirected_edges
    }
    components_df = connected_components(from_records(spark, edges, "a int, b int"))
    assert_rows(
        components_df, [pair for pair in component_ids.items() if pair[0] != pair[1]]
    )
