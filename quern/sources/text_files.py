"""Read plain and compressed text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from quern.operators.joins import lookup_join
from quern.operators.ordering import with_running_sums
from quern.runtime import materialize


def read_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read ``file_name`` and ``line`` rows, splitting on any common line ending by default."""
    lines = spark.read.text(path, lineSep=separator)
    return lines.select(
        col("_metadata.file_name").alias("file_name"), lines.value.alias("line")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id``, ``file_name`` and ``line`` rows, for formats where line order matters.

    ``line_id`` starts at 1 and continues across files in path order. Large files are still read
    in parallel splits: only the per-split line counts are sorted, not the lines themselves.
    """
    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("read_order"),
            col("value").alias("line"),
        )
    )
    split_keys = ["file_name", "split_start"]
    split_stats = lines.groupBy(*split_keys).agg(
        count("*").alias("n"), F.max("read_order").alias("last")
    )
    offsets = with_running_sums(
        split_stats, split_keys, {"lines_so_far": col("n")}
    ).select(*split_keys, (col("lines_so_far") - col("last")).alias("shift"))
    return lookup_join(lines, materialize(offsets), split_keys, "inner").select(
        (col("read_order") + col("shift")).alias("line_id"), "file_name", "line"
    )
