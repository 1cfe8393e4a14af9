"""Column expressions for string matching, cleaning and strict parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    trim,
    when,
)

from quern.functions.numeric import ColumnOrName, as_column

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def contains_text(
    column: ColumnOrName, phrase: str, ignore_case: bool = False
) -> Column:
    """Check whether the string contains ``phrase``, regardless of word boundaries."""
    if ignore_case:
        return lower(column).contains(phrase.lower())
    return as_column(column).contains(phrase)


def blank_to_null(column: ColumnOrName, *placeholders: str) -> Column:
    """Replace a string with null if its trimmed value is empty or a placeholder such as ``?``."""
    return when(~trim(column).isin("", *placeholders), as_column(column))


def extract_or_null(column: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first regex match, or null if it is unmatched or empty."""
    return nullif(regexp_extract(column, pattern, group), lit(""))


def split_part(column: ColumnOrName, separator: str, index: int) -> Column:
    """Return the part at 1-based ``index`` (-1 is the last), or an empty string if out of range."""
    return F.split_part(column, lit(separator), lit(index))


def extract_terms(column: ColumnOrName) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores."""
    return regexp_extract_all(lower(column), lit(TERM_PATTERN), 0)


def parse_strict_date(column: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, or null; a cast would also accept partial dates and times."""
    text = as_column(column)
    return when(
        text.rlike(ISO_DATE_PATTERN) & ~text.startswith("0000"), text.try_cast("date")
    )


def parse_strict_number(column: ColumnOrName) -> Column:
    """Parse a decimal number, or null; a cast would also accept ``NaN``, ``inf`` and ``1d``."""
    text = as_column(column)
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
