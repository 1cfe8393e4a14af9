"""Isolation forests (Liu, Ting and Zhou 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    explode,
    floor,
    lit,
    log,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quern.functions.arrays import to_matrix
from quern.functions.numeric import is_finite
from quern.functions.seeded import DEFAULT_SEED, seeded_hash, seeded_uniform
from quern.operators.ranking import top_k
from quern.operators.reshape import explode_rows
from quern.operators.trees import NODE_SCHEMA, Trees
from quern.runtime import spread


def isolation_score(
    df: DataFrame, columns: Sequence[str], id_column: str, **options
) -> Column:
    """Fit one forest on ``columns`` and return its score column. See ``isolation_scores``."""
    return isolation_scores(df, [columns], id_column, **options)[0]


def isolation_scores(
    df: DataFrame,
    feature_sets: Sequence[Sequence[str]],
    id_column: str,
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = DEFAULT_SEED,
    n_rows: Sequence[int] | None = None,
) -> list[Column]:
    """Fit one forest per feature set and return their anomaly score columns, in (0, 1].

    Each forest trains on the rows whose features are all finite; pass ``n_rows`` to skip counting
    them. As in the paper, each tree is built from its own random sample, within a single task, so
    model size is independent of input size. All forests are sampled in one scan.
    """
    if n_rows is None:
        n_rows = df.agg(
            *(count_if(is_finite(*columns)) for columns in feature_sets)
        ).first()
    schema = StructType.fromDDL(f"forest int, {NODE_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def fit_tree(key: tuple, sample: pa.Table) -> pa.Table:
        forest, tree = (part.as_py() for part in key)
        nodes = _grow_tree(
            to_matrix(sample["point"]), np.random.default_rng([seed, tree])
        )
        rows = ((forest, tree, node_id, *node) for node_id, node in enumerate(nodes))
        return pa.table(list(map(list, zip(*rows, strict=True))), schema=arrow_schema)

    samples = draw_samples(
        df, feature_sets, n_rows, id_column, n_trees, sample_size, seed
    )
    nodes = samples.groupBy("forest", "tree").applyInArrow(fit_tree, schema).toArrow()
    return [
        _score_forest(
            nodes.filter(pc.field("forest") == forest), columns, min(n, sample_size)
        )
        for forest, (columns, n) in enumerate(zip(feature_sets, n_rows, strict=True))
    ]


def draw_samples(
    df: DataFrame,
    feature_sets: Sequence[Sequence[str]],
    n_rows: Sequence[int],
    id_column: str,
    n_trees: int,
    size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``size`` rows per ``forest`` and ``tree``, with their features in a ``point`` array.

    Each tree preselects each row with the same small probability. The index of the first tree to
    select a row is geometrically distributed, so one draw filters out the many unselected rows.
    """
    oversample_size = size + 7 * math.sqrt(size) + 20

    def build_row(forest: int, columns: Sequence[str]) -> dict:
        rate = oversample_size / max(n_rows[forest], 1)
        log_u = log(seeded_uniform(f"first-{seed}", id_column))
        first_tree = (
            floor(log_u / math.log1p(-rate)) if rate < 1 else lit(0).cast("bigint")
        )
        return {
            "forest": forest,
            "id": col(id_column),
            "point": array(*columns).cast("array<double>"),
            "chance": rate,
            "first": when(is_finite(*columns), first_tree),
        }

    is_sampled = seeded_uniform(f"tree-{seed}", "id", "tree") < col("chance")
    candidates = (
        df.select(explode_rows(*(build_row(*item) for item in enumerate(feature_sets))))
        .where(col("first") < n_trees)
        .withColumn(
            "tree", explode(sequence(col("first").cast("int"), lit(n_trees - 1)))
        )
        .where((col("tree") == col("first")) | is_sampled)
        .select("forest", "tree", "id", "point")
    )
    random_order = [seeded_hash(f"order-{seed}", "id", "tree"), "id"]
    return top_k(
        spread(candidates, "forest", "tree"), random_order, size, by=["forest", "tree"]
    )


def _score_forest(nodes: pa.Table, columns: Sequence[str], sample_size: int) -> Column:
    if sample_size < 2:
        return lit(0.5)
    trees = Trees.from_table(nodes)
    expected_total = len(trees.roots) * _expected_path_length(sample_size)

    def score(points: pa.Array) -> pa.Array:
        matrix = to_matrix(points)
        total = sum(trees.values_reached(matrix, root) for root in trees.roots)
        return pa.array(np.exp2(-total / expected_total))

    return arrow_udf(score, "double")(array(*columns))


def _expected_path_length(n: int) -> float:
    """Return the mean depth at which a random tree isolates one of ``n`` points."""
    return 2 * (math.log(n - 1) + np.euler_gamma - (n - 1) / n) if n > 2 else n - 1.0


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> list[tuple]:
    """Build a tree and return its nodes in breadth-first order; leaf values are path lengths."""
    max_depth = math.ceil(math.log2(len(sample)))
    nodes, queue = [], [(sample, 0)]
    while len(nodes) < len(queue):
        rows, depth = queue[len(nodes)]
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable):
            nodes.append((-1, 0.0, -1, -1, depth + _expected_path_length(len(rows))))
            continue
        feature = splittable[rng.integers(len(splittable))]
        split = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        left_mask = rows[:, feature] <= split
        nodes.append((feature, split, len(queue), len(queue) + 1, 0.0))
        queue += [(rows[left_mask], depth + 1), (rows[~left_mask], depth + 1)]
    return nodes
