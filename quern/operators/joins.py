"""Skew-aware joins for data where a few hot keys account for most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from quern.functions.numeric import sum_of
from quern.functions.seeded import seeded_bucket
from quern.runtime import materialize

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT_BUCKET = 250_000
MAX_HOT_KEYS = 100_000


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with few rows per key.

    A dimension within ``broadcast_bytes`` is broadcast to avoid shuffling the fact table; a larger
    one uses ``salted_join``. The dimension is read twice, to measure it and to join it, so pass a
    scan or a materialized table. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    If ``fact_df`` is expensive to compute, as in a chain of lookups, pass the stored table that
    its join keys come from as ``source``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if size_in_bytes(dim_df) <= broadcast_bytes:
        return fact_df.join(broadcast(dim_df), keys, how)
    return salted_join(fact_df, dim_df, keys, how, source=source)


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    source: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, splitting each hot key into salt buckets in proportion to its row count.

    Only dimension rows with hot keys are replicated, once per bucket. If ``source`` is given, keys
    are counted on it so that ``fact_df`` is computed only once.
    """
    key_hash = xxhash64(*(col(key).cast(fact_df.schema[key].dataType) for key in keys))
    hot_keys = _find_hot_keys(
        fact_df if source is None else source, key_hash, rows_per_lane
    )
    num_buckets = coalesce("_lanes", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.withColumn("_key_hash", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return with_bucket_counts.select(*df.columns, salt.alias("_lane"))

    hash_cols = [
        field.name for field in fact_df.schema if isinstance(field.dataType, AtomicType)
    ]
    salted_facts = add_salt(fact_df, seeded_bucket("lane", num_buckets, *hash_cols))
    replicated_dim = add_salt(dim_df, explode(sequence(lit(0), num_buckets - 1)))
    return salted_facts.join(replicated_dim.hint("merge"), [*keys, "_lane"], how).drop(
        "_lane"
    )


def size_in_bytes(df: DataFrame) -> int:
    """Compute the in-memory size of ``df`` from its values rather than from plan estimates."""
    row_bytes = sum_of([lit(16), *map(_field_size_in_bytes, df.schema)])
    return df.agg(F.sum(row_bytes)).collect()[0][0] or 0


def _find_hot_keys(df: DataFrame, key_hash: Column, rows_per_lane: int) -> DataFrame:
    """Return ``_key_hash`` and the bucket count, ``_lanes``, for keys that exceed one salt bucket.

    The bucket size grows so that at most ``MAX_HOT_KEYS`` keys qualify, bounding the broadcast.
    """
    row_count = col("count")
    key_counts = df.groupBy(key_hash.alias("_key_hash")).count()
    skewed = materialize(key_counts.filter(row_count > rows_per_lane))
    bucket_size = max(
        rows_per_lane, (skewed.agg(F.sum(row_count)).first()[0] or 0) / MAX_HOT_KEYS
    )
    num_buckets = ceil(row_count / bucket_size).cast("int").alias("_lanes")
    return skewed.filter(row_count > bucket_size).select("_key_hash", num_buckets)


def _field_size_in_bytes(field: StructField) -> Column:
    column = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(column)
    elif isinstance(data_type, AtomicType):
        return lit(8)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = 8 * array_size(column)
    else:
        payload_bytes = octet_length(column.cast("string"))
    return 16 + coalesce(payload_bytes, lit(0)).cast("bigint")
