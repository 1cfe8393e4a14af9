"""Read and write JSON Lines, and read files containing a top-level JSON array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    decode,
    explode,
    from_json,
    lit,
    ltrim,
    substring,
    when,
)
from pyspark.sql.types import StructType

from quern.functions.documents import STRICT_JSON_OPTIONS
from quern.runtime import with_computed_columns
from quern.sources.csv_files import TIMESTAMP_FORMAT

# Hex patterns that detect non-UTF-8 JSON from its leading bytes (RFC 4627), in priority order.
WIDE_ENCODING_PATTERNS = {
    "UTF-32": "^0000",
    "UTF-16BE": "^(FEFF|00)",
    "UTF-16LE": "^(FFFE|..00)",
}


def read_json_lines(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read JSON Lines files, inferring the schema with an extra scan if none is given."""
    return spark.read.options(**STRICT_JSON_OPTIONS).json(path, schema=schema)


def read_json_arrays(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read each file's top-level array as one row per element, using one task per file.

    Spark's JSON reader rescans the whole file for each element that does not match the schema.
    To avoid this when a schema is given, the array is exploded and each element parsed separately.
    """
    if schema is None:
        return spark.read.options(**STRICT_JSON_OPTIONS).json(path, multiLine=True)
    files_df = spark.read.text(path, wholetext=True)
    partition_cols = [name for name in files_df.columns if name != "value"]
    text_df = with_computed_columns(
        files_df, {"_text": _decode_json_bytes(col("value").cast("binary"))}
    )
    # Treat a file without a valid array as one element, yielding a single object or a row of nulls.
    elements = coalesce(
        from_json("_text", "array<string>", STRICT_JSON_OPTIONS), array("_text")
    )
    non_blank_df = text_df.filter(col("_text").rlike(r"\S"))
    exploded_df = non_blank_df.select(
        *partition_cols, explode(elements).alias("_element")
    )
    parsed_df = with_computed_columns(
        exploded_df, {"_row": from_json("_element", schema, STRICT_JSON_OPTIONS)}
    )
    fields = [
        name
        for name in parsed_df.schema["_row"].dataType.names
        if name not in partition_cols
    ]
    return parsed_df.select(
        *(col("_row")[name].alias(name) for name in fields), *partition_cols
    )


def write_json_lines(df: DataFrame, path: str, append: bool = False) -> DataFrame:
    """Create or append to a JSON Lines dataset, then read back the full dataset."""
    mode = "append" if append else "errorifexists"
    df.write.mode(mode).option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path)
    return read_json_lines(df.sparkSession, path, df.schema)


def _decode_json_bytes(content: Column) -> Column:
    """Decode file contents using the detected encoding and strip the byte order mark."""
    hex_prefix = F.hex(substring(content, 1, 4))
    text = content.cast("string")
    for encoding, pattern in reversed(WIDE_ENCODING_PATTERNS.items()):
        text = when(hex_prefix.rlike(pattern), decode(content, encoding)).otherwise(
            text
        )
    return ltrim(text, lit("\ufeff"))
