"""Read and write RFC 4180 CSV files, with support for reading zip archives."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Escape quotes by doubling and preserve whitespace; Spark defaults to backslashes and trims on write.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
UNZIP_BLOCK_BYTES = 16 << 20


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    *,
    header: bool = True,
    columns: Sequence[str] = (),
    line_breaks: bool = False,
    infer: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV files, converting empty or unparsable values to null.

    ``schema`` is applied by position. If omitted, types are inferred with an extra scan, or left as
    strings when ``infer`` is false. ``columns`` selects a subset. Set ``line_breaks`` to support
    multiline quoted fields, which limits parallelism to one task per file. ``options`` such as
    ``encoding`` or ``dateFormat`` are passed to the Spark reader.
    """
    reader = spark.read.options(
        **CSV_DIALECT | options, header=header, multiLine=line_breaks
    )
    df = reader.csv(path, schema=schema, inferSchema=infer and schema is None)
    return df.select(*columns) if columns else df


def write_csv(df: DataFrame, path: str, *, header: bool = True, **options: str) -> None:
    """Write ``df`` to a new directory as CSV files that round-trip through ``read_csv``."""
    dialect = CSV_DIALECT | {"timestampNTZFormat": TIMESTAMP_FORMAT}
    df.write.options(**dialect | options, header=header).csv(path)


def read_zipped_csv(
    spark: SparkSession, path: str, schema: str, encoding: str = "utf-8"
) -> DataFrame:
    """Read the CSV files in every ``.zip`` archive in a directory, matching columns by header name.

    Zip is not splittable, so each archive is read by one task and must be under Spark's 2 GB limit
    for binary files. Members are decompressed in blocks rather than all at once.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def read_member(stream: io.BufferedIOBase) -> Iterator[pa.RecordBatch]:
        return arrow_csv.open_csv(
            stream,
            arrow_csv.ReadOptions(
                encoding=encoding, block_size=UNZIP_BLOCK_BYTES, use_threads=False
            ),
            arrow_csv.ParseOptions(newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=arrow_schema,
                include_columns=arrow_schema.names,
                null_values=[""],
                strings_can_be_null=True,
            ),
        )

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (
            value for batch in batches for value in batch.column("content")
        ):
            with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                for member in filter(_is_csv_member, archive.infolist()):
                    with archive.open(member) as stream:
                        yield from read_member(stream)

    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    )
    return archives.select("content").mapInArrow(read_archives, spark_schema)


def _is_csv_member(member: zipfile.ZipInfo) -> bool:
    name = member.filename.rpartition("/")[2]
    return (
        member.file_size > 0
        and name.lower().endswith(".csv")
        and not name.startswith(".")
    )
