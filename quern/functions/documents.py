"""Strict parsing of JSON documents in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    when,
    xxhash64,
)

from quern.functions.numeric import ColumnOrName, as_column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(column: ColumnOrName) -> Column:
    """Check whether the string is exactly one complete JSON object. Never returns null.

    Spark ignores trailing content after the first JSON value. To detect it, the string is parsed
    as the first element of a two-element array, which must end with a sentinel immediately after
    it. The sentinel is the hash of the input, so the input cannot spoof it.
    """
    text = as_column(column)
    sentinel = xxhash64(text).cast("string")
    array_json = concat(lit("["), text, lit(","), sentinel, lit("]"))
    trailing_items = F.slice(
        from_json(array_json, "array<string>", STRICT_JSON_OPTIONS), 2, 2
    )
    return coalesce(
        text.rlike(r"^[ \t\r\n]*\{") & (trailing_items == array(sentinel)), lit(False)
    )


def parse_json_object(column: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object into a struct, or null if invalid. Fields of the wrong type become null."""
    return when(
        is_json_object(column),
        from_json(as_column(column), schema, STRICT_JSON_OPTIONS),
    )
