"""Test that skew-resistant joins return the same rows as a standard join."""

import pytest
from pyspark.sql.functions import spark_partition_id

from quern.operators import joins
from quern.operators.joins import lookup_join, salted_join, size_in_bytes
from quern.sources.tables import from_records
from tests.helpers import assert_rows, physical_plan


@pytest.fixture(scope="module")
def facts(spark):
    keys = [*[7] * 300, *range(20), None]
    return from_records(spark, enumerate(keys), "id int, key bigint")


@pytest.fixture(scope="module")
def dimension(spark):
    return from_records(
        spark, [(7, "a"), (7, "b"), (3, None), (None, "c")], "key int, name string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(facts, dimension, how):
    salted_df = salted_join(facts, dimension, ["key"], how, rows_per_lane=10)
    assert_rows(salted_df, facts.join(dimension, "key", how).collect())


def test_salting_distributes_hot_key_across_all_partitions(facts, dimension):
    salted_df = salted_join(facts, dimension, ["key"], "left_semi", rows_per_lane=5)
    partition_sizes = [
        row[1] for row in salted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 3 and max(partition_sizes) < 0.5 * sum(
        partition_sizes
    )


def test_salt_bucket_size_grows_when_hot_key_limit_is_exceeded(
    facts, dimension, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)
    duplicated_df = facts.union(facts)
    salted_df = salted_join(duplicated_df, dimension, ["key"], rows_per_lane=1)
    assert_rows(salted_df, duplicated_df.join(dimension, "key", "left").collect())
    key_partitions = salted_df.select("key", spark_partition_id()).distinct().collect()
    assert sum(key == 7 for key, _ in key_partitions) > 1


def test_lookup_join_evaluates_facts_once_when_source_is_given(spark, facts, dimension):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(batch.num_rows)
            yield batch

    instrumented_df = facts.mapInArrow(count_rows, facts.schema)
    rows = lookup_join(
        instrumented_df, dimension, "key", broadcast_bytes=0, source=facts
    ).collect()
    assert rows_processed.value == facts.count()
    assert_rows(facts.join(dimension, "key", "left"), rows)


def test_dimension_is_broadcast_only_within_size_threshold(facts, dimension):
    size = size_in_bytes(dimension)
    broadcast_df, shuffle_df = (
        lookup_join(facts, dimension, "key", broadcast_bytes=n)
        for n in (size, size - 1)
    )
    assert "SortMergeJoin" not in physical_plan(
        broadcast_df
    ) and "SortMergeJoin" in physical_plan(shuffle_df)
    assert_rows(shuffle_df, broadcast_df.collect())


def test_size_estimate_accounts_for_variable_length_values(spark):
    wide_df = from_records(
        spark, [("x" * 5000, [1.0] * 1000)], "text string, vector array<double>"
    )
    assert 13_000 < size_in_bytes(wide_df) < 14_000
