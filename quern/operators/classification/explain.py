"""Classifier inspection: feature importances, leaf profiles and partial dependence."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, posexplode

from quern.functions.arrays import to_matrix
from quern.functions.numeric import sigmoid
from quern.operators.batches import reduce_batches
from quern.operators.classification.linear_scorer import LinearScorer
from quern.operators.classification.models import read_trees
from quern.operators.quantiles import exact_quantiles
from quern.operators.trees import Trees
from quern.sources.tables import from_records

GRID_PERCENTILES = (0.05, 0.95)


def feature_importances(
    model: Model, names: Sequence[str]
) -> list[tuple[str, float, float]]:
    """Return (name, impurity importance, standard deviation across trees), most important first."""
    importances = model.featureImportances.toArray()
    stds = np.std([tree.featureImportances.toArray() for tree in model.trees], axis=0)
    rows = zip(names, importances.tolist(), stds.tolist(), strict=True)
    return sorted(rows, key=lambda row: (-row[1], row[0]))


def leaf_profile(tree: Model, df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each leaf's root-to-leaf ``conditions``, row counts and majority label."""
    spark = df.sparkSession
    paths = enumerate(_leaf_paths(read_trees(spark, tree), names))
    conditions = from_records(spark, paths, "leaf_id int, conditions array<string>")
    counts = (
        tree.transform(df, {tree.leafCol: "leaf"})
        .groupBy(col("leaf").cast("int").alias("leaf_id"))
        .agg(
            count("*").alias("n_rows"), count_if(col("label") == 1).alias("n_positive")
        )
    )
    is_positive = 2 * col("n_positive") > col("n_rows")
    return conditions.join(counts, "leaf_id").withColumn(
        "prediction", is_positive.cast("int")
    )


def dependence_grid(df: DataFrame, column: str, grid_size: int = 100) -> list[float]:
    """Return an evenly spaced grid between the column's ``GRID_PERCENTILES``.

    If the column has fewer than ``grid_size`` distinct values, return those instead.
    """
    distinct = df.select(column).distinct().limit(grid_size).collect()
    if len(distinct) < grid_size:
        return sorted(float(row[0]) for row in distinct)
    bounds = exact_quantiles(df, column, GRID_PERCENTILES).collect()
    low, high = sorted(row.quantile for row in bounds)
    return np.linspace(low, high, grid_size).tolist()


def linear_dependence(
    scorer: LinearScorer, df: DataFrame, column: str, grid: Sequence[float]
) -> list[float]:
    """Return the mean predicted probability with a numeric column set to each grid value."""
    weight = scorer.weights[scorer.encoding.names.index(column)]
    means = (
        df.withColumn(column, lit(0.0))
        .select(scorer.margin().alias("rest"))
        .select("rest", posexplode(lit(list(grid))))
        .groupBy("pos")
        .agg(avg(sigmoid(col("rest") + weight * col("col"))))
    )
    return [mean for _, mean in sorted(means.collect())]


def forest_dependence(
    forest: Model, df: DataFrame, feature_index: int, grid: Sequence[float]
) -> list[float]:
    """Compute a random forest's exact partial dependence without rescoring at each grid value.

    A row reaches a leaf if the grid value satisfies the splits on the target feature and the row
    satisfies all other splits. Matching rows are counted per leaf once and reused across the grid.
    """
    trees = read_trees(df.sparkSession, forest)
    is_target_split = trees.feature == feature_index

    def count_leaf_rows(batch: pa.RecordBatch) -> np.ndarray:
        _, row_masks = trees.leaf_members(to_matrix(batch[0]), skipped=is_target_split)
        return np.append(np.bitwise_count(row_masks).sum(axis=1), batch.num_rows)

    vectors = df.select(vector_to_array(col("features")))
    *counts, n_rows = reduce_batches(vectors, count_leaf_rows)
    grid_rows = np.repeat(np.array(grid)[:, None], forest.numFeatures, axis=1)
    leaves, grid_masks = trees.leaf_members(grid_rows, skipped=~is_target_split)
    votes = (trees.value[leaves] * counts) @ np.unpackbits(
        grid_masks, axis=1, count=len(grid)
    )
    return (votes / (n_rows * len(trees.roots))).tolist()


def _leaf_paths(
    trees: Trees, names: Sequence[str], node: int = 0
) -> Iterator[list[str]]:
    """Yield the split conditions leading to each leaf, in MLlib's left-to-right leaf order."""
    if trees.is_leaf(node):
        yield []
        return
    for comparison, child in zip(("<=", ">"), trees.children[node], strict=True):
        condition = f"{names[trees.feature[node]]} {comparison} {float(trees.threshold[node])!r}"
        yield from (
            [condition, *subpath] for subpath in _leaf_paths(trees, names, child)
        )
