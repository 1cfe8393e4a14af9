"""Read and write Parquet tables, and create small DataFrames from local data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quern.functions.numeric import named_column
from quern.runtime import make_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back.

    ``sort_by`` sorts the rows within each file, without a shuffle, to enable data skipping.
    """
    output_df = df.sortWithinPartitions(*partition_by, *sort_by) if sort_by else df
    output_df.write.partitionBy(*partition_by).parquet(path)
    reloaded_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return reloaded_df.select(*map(named_column, df.columns))


def snapshot(df: DataFrame) -> DataFrame:
    """Materialise iteration state as a Parquet table in the shared scratch directory.

    A checkpoint would retain the optimiser's size estimate, which every join multiplies until
    planning outweighs execution after about a dozen iterations. A table resets it to the real size.
    """
    return write_table(df, make_scratch_path(df.sparkSession, "snapshot"))


def from_records(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, avoiding Python tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return from_records(spark, [], schema)


def has_entries(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory exists and is non-empty, on any Hadoop-compatible file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.exists(path) and file_system.listStatusIterator(path).hasNext()
