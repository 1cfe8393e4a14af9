"""Column expressions for parsing Common Log Format lines.

``host ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "method endpoint protocol" status size``

Each field is extracted independently, so a malformed field does not affect the others and a report
only parses the fields it selects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    lit,
    nullif,
    regexp_extract,
    split,
    substring,
    substring_index,
    timestamp_add,
    try_make_timestamp_ntz,
    when,
)

from quern.functions.text import extract_or_null

# Month names and field patterns of the Common Log Format.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
TIMESTAMP_PATTERN = r"\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]"
REQUEST_PATTERN = r'(?s)"(.*)"'
# Patterns for the text after the last double quote.
STATUS_PATTERN = r"^ \d{3}( |\z)"
STATUS_AND_SIZE_PATTERN = r"^ \d{3} \d{1,18}\z"


def extract_host(line: Column) -> Column:
    """Extract the host (the text before the first space), or null if it is empty."""
    return nullif(substring_index(line, " ", 1), lit(""))


def extract_timestamp(line: Column) -> Column:
    """Extract the first bracketed timestamp as a string, including its UTC offset."""
    return extract_or_null(line, TIMESTAMP_PATTERN)


def _substring_as_int(text: Column, start: int, length: int) -> Column:
    return substring(text, start, length).try_cast("int")


def parse_local_time(timestamp_str: Column) -> Column:
    """Parse the server's local time as a timestamp without time zone, or null if invalid."""
    month = array_position(lit(list(MONTHS)), substring(timestamp_str, 4, 3)).cast(
        "int"
    )
    return try_make_timestamp_ntz(
        nullif(_substring_as_int(timestamp_str, 8, 4), lit(0)),
        month,
        _substring_as_int(timestamp_str, 1, 2),
        _substring_as_int(timestamp_str, 13, 2),
        _substring_as_int(timestamp_str, 16, 2),
        nullif(_substring_as_int(timestamp_str, 19, 2), lit(60)),
    )


def utc_time(timestamp_str: Column) -> Column:
    """Parse the timestamp and convert it to UTC using its offset."""
    offset_minutes = _substring_as_int(timestamp_str, 23, 2) * 60 + _substring_as_int(
        timestamp_str, 25, 2
    )
    minutes_to_utc = when(
        substring(timestamp_str, 22, 1) == "-", offset_minutes
    ).otherwise(-offset_minutes)
    return timestamp_add("MINUTE", minutes_to_utc, parse_local_time(timestamp_str))


def extract_request_parts(line: Column) -> Column:
    """Extract the space-separated tokens between the first and last double quotes."""
    return array_remove(split(regexp_extract(line, REQUEST_PATTERN, 1), " "), "")


def _suffix_matches(line: Column, pattern: str) -> Column:
    return line.contains('"') & substring_index(line, '"', -1).rlike(pattern)


def extract_status(line: Column) -> Column:
    """Extract the three-digit status after the last double quote, ignoring digits in the request."""
    return when(
        _suffix_matches(line, STATUS_PATTERN),
        _substring_as_int(substring_index(line, '"', -1), 2, 3),
    )


def extract_content_size(line: Column) -> Column:
    """Extract the response size, which must follow the status code and end the line."""
    digits = substring_index(line, " ", -1)
    return when(_suffix_matches(line, STATUS_AND_SIZE_PATTERN), digits).cast("bigint")
