"""Test that distributed windows, quantiles and splits match the results of a single global sort."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, last, lit, row_number, zeroifnull

from quern.operators.ordering import (
    forward_fill,
    range_partition_and_sort,
    with_position,
    with_running_sums,
)
from quern.operators.quantiles import exact_quantiles
from quern.operators.scaling import fit_min_max_scalers
from quern.operators.validation import (
    ValidationError,
    require_no_nulls,
    require_same_rows,
)
from quern.sources.tables import from_records
from tests.helpers import assert_rows

GROUPS = ["hot", "hot", "hot", "cold", None]
ROWS = [
    (n * 37 % 101 - 50, GROUPS[n % 5], n**2 % 11 if n % 4 else None) for n in range(101)
]


@pytest.fixture(scope="module")
def table(spark):
    return from_records(spark, ROWS, "id bigint, key string, value int")


@pytest.fixture(scope="module")
def in_order(spark):
    return Window.partitionBy("key").orderBy("id")


def test_hot_key_spans_multiple_range_partitions(table):
    ranges_df = (
        range_partition_and_sort(table, ["key", "id"])
        .filter("key = 'hot'")
        .select("_range")
    )
    assert ranges_df.distinct().count() > 1


def test_positions(table, in_order):
    group_size = count("*").over(Window.partitionBy("key"))
    expected = table.select("*", row_number().over(in_order) - 1, group_size).collect()
    numbered_df = with_position(table, ["id"], ["key"])
    assert_rows(numbered_df.select(*table.columns, "position", "group_size"), expected)


def test_running_sums(table, in_order):
    expected = table.select("*", zeroifnull(F.sum("value").over(in_order))).collect()
    assert_rows(
        with_running_sums(table, ["id"], {"total": col("value")}, ["key"]), expected
    )


def test_forward_fill_propagates_across_empty_buckets(table, in_order):
    sparse_df = table.dropna(subset="key").withColumn(
        "value", expr("if(value > 8, id, NULL)")
    )
    previous_value = last("value", True).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    filled_df = forward_fill(
        sparse_df, "value", "id", ["key"], "carried", level_bits=(1, 2)
    )
    assert_rows(filled_df, sparse_df.select("*", previous_value).collect())


def test_quantiles_interpolate_like_numpy(table):
    probabilities = [0.0, 0.01, 0.29, 0.5, 0.99, 1.0]
    expected = []
    for group in set(GROUPS):
        values = [value for _, key, value in ROWS if key == group and value is not None]
        expected += [(group, p, float(np.quantile(values, p))) for p in probabilities]
    assert_rows(exact_quantiles(table, "value", probabilities, ["key"]), expected)


def test_quantile_at_integer_rank_is_exact(table):
    assert_rows(
        exact_quantiles(table, "id", [0.29, 0.575]), [(0.29, -21.0), (0.575, 7.5)], 0
    )


def test_min_max_scaling_is_unclipped_and_invertible(spark):
    train_df = from_records(spark, [(2.0, 7.0), (6.0, 7.0)], "x double, flat double")
    x_scaler, constant_scaler = fit_min_max_scalers(train_df, ["x", "flat"]).values()
    out_of_range = x_scaler.apply(lit(8))
    actual_df = train_df.limit(1).select(
        out_of_range, x_scaler.undo(out_of_range), constant_scaler.apply("flat")
    )
    assert_rows(actual_df, [(1.5, 8.0, 0.0)])


def test_validation_detects_nulls_duplicates_and_swapped_values(spark):
    def make_df(*rows):
        return from_records(spark, rows, "a int, b int")

    original_df = make_df((1, None), (1, None), (2, 2))
    require_same_rows(original_df, {"reordered": make_df((2, 2), (1, None), (1, None))})
    for mismatched_df in (
        make_df((1, None), (2, 2), (2, 2)),
        make_df((None, 1), (1, None), (2, 2)),
    ):
        with pytest.raises(ValidationError, match="the copy differs"):
            require_same_rows(original_df, {"the copy": mismatched_df})
    with pytest.raises(ValidationError, match="'b': 2"):
        require_no_nulls(original_df, ["a", "b"])
