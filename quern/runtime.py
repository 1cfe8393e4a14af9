"""SparkSession setup and helpers for checkpointing, caching, partitioning and concurrency."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, struct

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "quern", master: str | None = None, **overrides
) -> SparkSession:
    """Get or create a session with the config the jobs are tuned for; other sessions also work."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(map=defaults | overrides)
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Only local mode may omit the checkpoint directory; it falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="quern-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[None]:
    """Cache ``df`` for the duration of the block; a no-op if it is already cached."""
    if df.is_cached:
        yield
        return
    df.cache()
    try:
        yield
    finally:
        df.unpersist()


def with_computed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a regular column's expression into every downstream filter that references it,
    which can repeat parsing many times. A generator acts as an optimization barrier.
    """
    struct_column = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_column)))


def compute_task_count(
    spark: SparkSession, n_rows: int = 0, rows_per_task: int = 1
) -> int:
    """Return the task count needed to use every core with at most ``rows_per_task`` rows each."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores ahead of compute-intensive work.

    Adaptive query execution sizes partitions by bytes and would coalesce them into too few tasks.
    """
    spark = df.sparkSession
    n_partitions = max(
        compute_task_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(n_partitions, *keys)


def ensure_min_partitions(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than there are cores."""
    min_partitions = compute_task_count(scan.sparkSession)
    return (
        scan
        if scan.rdd.getNumPartitions() >= min_partitions
        else scan.repartition(min_partitions, *keys)
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
