"""Reshape DataFrames between wide, long and nested formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct

from quern.functions.numeric import ColumnOrName, as_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name, using a balanced tree to keep the plan shallow."""
    dfs = list(dfs)
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:])) if mid else dfs[0]


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Build a generator column for ``select`` that expands each input row to one row per mapping.

    Each mapping is from output column names to columns or literals. This lets several reports
    share one scan and one shuffle, whereas a union would repeat both.
    """
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def to_long(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, ColumnOrName],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric columns or named expressions to doubles, dropping null values."""
    exprs = (
        columns
        if isinstance(columns, Mapping)
        else {column: column for column in columns}
    )
    double_cols = [
        as_column(column).cast("double").alias(name) for name, column in exprs.items()
    ]
    long_df = df.select(*keep, *double_cols).unpivot(
        list(keep), list(exprs), name_col, value_col
    )
    return long_df.filter(col(value_col).isNotNull())


def flatten_records(
    df: DataFrame,
    array_col: str,
    fields: Mapping[str, str],
    parent: Mapping[str, ColumnOrName],
    position_col: str = "pos",
) -> DataFrame:
    """Explode an array of structs into one row per element, keeping selected parent columns.

    ``fields`` maps output names to struct fields. ``parent`` maps output names to top-level or
    nested columns of the parent row.
    """
    parent_cols = [as_column(column).alias(name) for name, column in parent.items()]
    exploded_df = df.select(
        *parent_cols, posexplode(array_col).alias(position_col, "_record")
    )
    field_cols = [col(f"_record.{field}").alias(name) for name, field in fields.items()]
    return exploded_df.select(*parent, position_col, *field_cols)
