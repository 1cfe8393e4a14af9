"""Test the subsampling used to train isolation trees."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from quern.operators.anomaly.isolation import draw_samples
from tests.helpers import physical_plan

ROWS, TREES, SIZE = 20_000, 50, 64


@pytest.fixture(scope="module")
def samples(spark):
    sparse_col = when(col("id") < 10, col("id")).alias("rare")
    df = spark.range(ROWS).select("id", col("id").alias("full"), sparse_col)
    return draw_samples(df, [["full"], ["full", "rare"]], [ROWS, 10], "id", TREES, SIZE)


def test_samples_for_all_forests_are_drawn_in_one_scan(samples):
    assert physical_plan(samples).count("Range (") == 1
    sizes = Counter((row.forest, row.tree) for row in samples.collect())
    assert [(sizes[0, tree], sizes[1, tree]) for tree in range(TREES)] == [
        (SIZE, 10)
    ] * TREES


def test_trees_sample_independently_from_all_rows(samples):
    sampled_ids = [row.id for row in samples.filter("forest = 0").collect()]
    assert len(set(sampled_ids)) == pytest.approx(
        ROWS * (1 - (1 - SIZE / ROWS) ** TREES), rel=0.02
    )
    assert sum(sampled_ids) / len(sampled_ids) == pytest.approx(ROWS / 2, rel=0.04)
