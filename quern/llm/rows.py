"""Document row keys and helpers for applying Python functions to text in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quern.operators.joins import BROADCAST_BYTES, size_in_bytes

ROW_KEY = ["doc_key", "text_key"]
BATCH_BYTES, SLICE_BYTES = 8 << 20, 2 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def row_key() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns, equal only for rows with the same id and text."""
    text_key = xxhash64("text")
    doc_key = coalesce(col("doc_id").cast("bigint"), text_key)
    return [doc_key.alias("doc_key"), text_key.alias("text_key")]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and nest the input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(*row_key(), struct("*").alias("row"))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def text_bytes() -> Column:
    """Return the text as a UTF-8 binary column named ``data``, treating null as empty."""
    return text_or_empty().cast("binary").alias("data")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small materialised table; larger ones use a shuffle join."""
    return broadcast(df) if size_in_bytes(df) <= BROADCAST_BYTES else df


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Batches are off-heap in both the JVM and Python, so Spark's memory manager does not track them.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches down to ``max_bytes`` or a single row to bound a task's working memory."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            mid = batch.num_rows // 2
            yield from split_batches([batch.slice(0, mid), batch.slice(mid)], max_bytes)
        elif batch.num_rows:
            yield batch
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()


def batch_to_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def rows_to_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from rows of Python or NumPy values."""
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.record_batch(columns, schema=schema)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row's values and flatten the results, using Arrow batches."""
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield rows_to_batch(
                [result for row in batch_to_tuples(batch) for result in func(*row)],
                output_schema,
            )

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_batches, schema)
