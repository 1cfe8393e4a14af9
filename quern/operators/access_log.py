"""Parsing and cleaning of web server access logs. All operators support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get, when, zeroifnull

from quern.functions import access_log as fields
from quern.runtime import with_computed_columns

REQUEST_COLUMNS = (
    "host",
    "request_time",
    "method",
    "endpoint",
    "protocol",
    "status",
    "content_size",
)
OK = 200
NOT_FOUND = 404


def parse_lines(
    lines: DataFrame, columns: Sequence[str] = REQUEST_COLUMNS
) -> DataFrame:
    """Add ``columns`` parsed from each ``line``, with null for fields that cannot be parsed.

    Supports any of ``REQUEST_COLUMNS`` and ``utc_time``.
    """
    line = col("line")
    timestamp = col("_stamp")
    request_parts = col("_words")

    def get_request_part(index: int) -> Column:
        return when(array_size(request_parts).isin(2, 3), get(request_parts, index))

    parsers = {
        "host": lambda: fields.extract_host(line),
        "request_time": lambda: fields.parse_local_time(timestamp),
        "utc_time": lambda: fields.utc_time(timestamp),
        "method": lambda: get_request_part(0),
        "endpoint": lambda: get_request_part(1),
        "protocol": lambda: get_request_part(2),
        "status": lambda: fields.extract_status(line),
        "content_size": lambda: fields.extract_content_size(line),
    }
    extracted = lines.withColumns(
        {
            "_stamp": fields.extract_timestamp(line),
            "_words": fields.extract_request_parts(line),
        }
    )
    parsed = with_computed_columns(
        extracted, {name: parsers[name]() for name in columns}
    )
    return parsed.drop("_stamp", "_words")


def is_request() -> Column:
    """Return whether a parsed line is a valid request, meaning that it has a status."""
    return col("status").isNotNull()


def cleaned_field(name: str) -> Column:
    """Return the cleaned column for a field. A null ``content_size`` becomes 0 (no bytes sent)."""
    return zeroifnull(name) if name == "content_size" else col(name)


def clean_requests(
    lines: DataFrame, columns: Sequence[str] = REQUEST_COLUMNS
) -> DataFrame:
    """Return the cleaned ``columns`` of valid requests, parsing only those and ``status``."""
    requests = parse_lines(lines, [*columns, "status"]).filter(is_request())
    return requests.select(*(cleaned_field(name).alias(name) for name in columns))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines that cleaning drops (``no_status``) or fills (``no_size``), with the reason."""
    line = col("line")
    reason = when(fields.extract_status(line).isNull(), "no_status").otherwise(
        "no_size"
    )
    return lines.filter(fields.extract_content_size(line).isNull()).withColumn(
        "reason", reason
    )
