"""Distributed execution of NumPy kernels by tree aggregation or pairwise tiling."""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, explode, floor, lit, sequence, spark_partition_id
from pyspark.sql.types import StructType

from quern.runtime import compute_task_count

Summary = TypeVar("Summary")

MERGE_FAN_IN = 64
SMALLEST_BLOCK, LARGEST_BLOCK = 256, 16_384
CELLS_PER_BLOCK = 3_000_000


def reduce_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary] = operator.add,
    fan_in: int = MERGE_FAN_IN,
) -> Summary | None:
    """Summarise each Arrow batch and tree-reduce the results; return ``None`` for empty input.

    Summaries consist of arrays and tuples whose size does not grow with the data. Pass a scan or
    a materialized DataFrame, since getting the partition count would trigger any pending shuffle.
    """

    def merge_to_batch(summaries: Iterable[Summary]) -> Iterator[pa.RecordBatch]:
        remaining = iter(summaries)
        first = next(remaining, None)
        if first is not None:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge, remaining, first))]}
            )

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_to_batch(summarize(batch) for batch in batches if batch.num_rows)

    def reduce_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_to_batch(
            pickle.loads(blob.as_py()) for batch in batches for blob in batch[0]
        )

    partials, n_partitions = (
        df.mapInArrow(reduce_rows, "summary binary"),
        df.rdd.getNumPartitions(),
    )
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        partials = partials.repartition(n_partitions, spark_partition_id())
        partials = partials.mapInArrow(reduce_summaries, "summary binary")
    summaries = [pickle.loads(row.summary) for row in partials.collect()]
    return reduce(merge, summaries) if summaries else None


def block_counts(
    spark: SparkSession, queries: int, candidates: int, groups: int = 1
) -> tuple[int, int]:
    """Choose query and candidate block counts so tiles fit in memory and use all cores."""

    def count_blocks(n_rows: int, target: float) -> int:
        return max(
            math.ceil(n_rows / LARGEST_BLOCK),
            min(int(target), n_rows // SMALLEST_BLOCK),
            1,
        )

    target_tiles = compute_task_count(spark) / groups
    candidate_blocks = count_blocks(candidates, math.sqrt(target_tiles))
    return (
        count_blocks(queries, math.ceil(target_tiles / candidate_blocks)),
        candidate_blocks,
    )


def streamed_block_counts(
    spark: SparkSession, queries: tuple[int, int], candidates: tuple[int, int]
) -> tuple[int, int]:
    """Choose block counts for ``search_blocks`` from each side's row and array element counts.

    Query blocks provide the parallelism, so candidate blocks can be larger.
    """

    def n_blocks(n_rows: int, n_elements: int, max_rows: int) -> int:
        return max(
            math.ceil(n_rows / max_rows), math.ceil(n_elements / CELLS_PER_BLOCK), 1
        )

    n_tasks = min(compute_task_count(spark), queries[0] // SMALLEST_BLOCK)
    return max(n_blocks(*queries, LARGEST_BLOCK), n_tasks), n_blocks(
        *candidates, 4 * LARGEST_BLOCK
    )


def map_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    blocks: tuple[int, int],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    group: str | None = None,
    groups: int = 1,
    upper_half: bool = False,
) -> DataFrame:
    """Apply ``kernel`` to every tile, a pair of one query block and one candidate block.

    This is a blocked matrix product, for results that depend on every candidate. Both inputs need
    a zero-based ``block`` column. Each task holds two bounded blocks regardless of skew, and the
    kernel reduces its tile to a few rows per query, so the cross join is never materialized. Use a
    zero-based ``group`` column to run independent products together. For a self-join,
    ``upper_half`` skips tiles whose query block index exceeds their candidate block index.
    """
    n_tasks = groups * blocks[0] * blocks[1]
    tile_offset = col(group) * blocks[0] * blocks[1] if group else lit(0)

    def group_tiles(
        df: DataFrame, step: int, other_step: int, other_blocks: int
    ) -> GroupedData:
        start = (tile_offset + col("block") * step).cast("int")
        tile_ids = sequence(
            start, start + (other_blocks - 1) * other_step, lit(other_step)
        )
        tiled_df = df.withColumn("_tile", explode(tile_ids)).drop("block")
        if upper_half:
            local_tile = col("_tile") % (blocks[0] * blocks[1])
            tiled_df = tiled_df.filter(
                floor(local_tile / blocks[1]) <= local_tile % blocks[1]
            )
        # Re-alias the columns to avoid ambiguous references when both sides share a source.
        return (
            tiled_df.toDF(*tiled_df.columns)
            .repartitionById(n_tasks, "_tile")
            .groupBy("_tile")
        )

    left = group_tiles(queries, blocks[1], 1, blocks[1])
    return left.cogroup(group_tiles(candidates, 1, blocks[1], blocks[0])).applyInArrow(
        kernel, schema
    )
