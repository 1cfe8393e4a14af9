"""Strict schema inference for string columns, based on a full scan of their values.

Spark's CSV inference ignores surrounding whitespace, reads long integers as decimals and parses
timestamps in the session time zone. Here a value must match a type's format exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, coalesce, lit, when

from quern.functions.numeric import named_column

INTEGER_PATTERN = r"[+-]?\d+"
# Type name -> (Spark type, regex for accepted values), ordered from narrowest to widest.
CANDIDATE_TYPES = {
    "int": ("int", INTEGER_PATTERN),
    "bigint": ("bigint", INTEGER_PATTERN),
    "double": (
        "double",
        r"[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))|(?i:nan)",
    ),
    "timestamp": ("timestamp_ntz", r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?"),
}


def infer_types(df: DataFrame) -> dict[str, str]:
    """Map each column to the first candidate type matching all non-null values, or ``string``."""

    def infer_column_type(col: Column) -> Column:
        candidates = (
            when(
                bool_and(
                    col.rlike(rf"\A({pattern})\z") & _is_castable(col, spark_type)
                ),
                name,
            )
            for name, (spark_type, pattern) in CANDIDATE_TYPES.items()
        )
        return coalesce(*candidates, lit("string"))

    inferred_types = df.agg(
        *(infer_column_type(named_column(name)) for name in df.columns)
    ).first()
    return dict(zip(df.columns, inferred_types, strict=True))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the types returned by ``infer_types``."""
    casts = {
        name: CANDIDATE_TYPES[dtype][0]
        for name, dtype in types.items()
        if dtype in CANDIDATE_TYPES
    }
    return df.withColumns(
        {name: named_column(name).cast(dtype) for name, dtype in casts.items()}
    )


def _is_castable(col: Column, spark_type: str) -> Column:
    return col.isNull() | col.try_cast(spark_type).isNotNull()
