"""Finding, dropping and filling missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    min_by,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType

from quern.functions.numeric import all_of, finite_or_null, is_finite
from quern.functions.text import blank_to_null
from quern.operators.joins import lookup_join
from quern.runtime import materialize


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, DoubleType | FloatType)


def is_complete(df: DataFrame, columns: Sequence[str] = ()) -> Column:
    """Return true where none of ``columns`` (default: all) is null, NaN or infinite, else false."""
    names = columns or df.columns
    all_non_null = all_of(col(name).isNotNull() for name in names)
    return all_non_null & is_finite(*(name for name in names if _is_floating(df, name)))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (default: all)."""
    return df.filter(is_complete(df, columns))


def find_incomplete_rows(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the rows that ``drop_incomplete_rows`` drops, with a ``missing_columns`` array."""
    names = columns or df.columns
    missing = array(*(when(~is_complete(df, [name]), name) for name in names))
    return df.filter(~is_complete(df, names)).withColumn(
        "missing_columns", array_compact(missing)
    )


def normalize_missing(df: DataFrame, placeholders: Sequence[str] = ()) -> DataFrame:
    """Trim strings and replace blanks, placeholders and non-finite values with null."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: blank_to_null(trim(name), *placeholders) for name in string_columns}
        | {name: finite_or_null(name) for name in df.columns if _is_floating(df, name)}
    )


def first_non_blank(column: str, order: Sequence[str]) -> Column:
    """Aggregate to the first value by ``order`` that is not null, empty or only spaces."""
    return min_by(column, when(blank_to_null(column).isNotNull(), struct(*order)))


def fill_from_key(
    df: DataFrame, key: str, column: str, order: Sequence[str]
) -> DataFrame:
    """Fill blank strings with the first non-blank value for the same key, and add ``was_filled``.

    A blank becomes null if its key is null or has no non-blank value.
    """
    lookup_df = df.groupBy(key).agg(first_non_blank(column, order).alias("_known"))
    current_value = blank_to_null(column)
    return (
        lookup_join(df, materialize(lookup_df), key)
        .withColumn("was_filled", current_value.isNull() & col("_known").isNotNull())
        .withColumn(column, coalesce(current_value, "_known"))
        .select(*df.columns, "was_filled")
    )
