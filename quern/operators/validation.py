"""Data quality checks that fail a job before it publishes invalid data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, xxhash64

from quern.runtime import run_in_parallel


class ValidationError(RuntimeError):
    """Raised when a table fails a data quality check."""


def require_no_nulls(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValidationError`` if any of ``columns`` contains a null."""
    null_counts = df.agg(
        *(count_if(col(name).isNull()).alias(name) for name in columns)
    ).first()
    violations = {name: count for name, count in null_counts.asDict().items() if count}
    if violations:
        raise ValidationError(f"unexpected nulls: {violations}")


def require_same_rows(source_df: DataFrame, copies: Mapping[str, DataFrame]) -> None:
    """Validate that each named copy has the source's rows, including duplicates, in any order.

    Tables are compared by row count and the sum of their row hashes to avoid shuffling the rows.
    """
    tables = [source_df, *(copy.select(*source_df.columns) for copy in copies.values())]
    expected, *copy_fingerprints = run_in_parallel(
        source_df.sparkSession, _fingerprint, tables
    )
    for name, fingerprint in zip(copies, copy_fingerprints, strict=True):
        if fingerprint != expected:
            raise ValidationError(
                f"{name} differs from its source: {fingerprint.n_rows} rows for {expected.n_rows}"
            )


def _fingerprint(df: DataFrame) -> Row:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *(col(name).isNull() for name in df.columns))
    return df.agg(
        F.count("*").alias("n_rows"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
