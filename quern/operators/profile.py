"""Column-level data profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp
from pyspark.sql.types import NumericType

from quern.functions.numeric import any_of
from quern.operators.quantiles import exact_quantiles
from quern.operators.reshape import explode_rows
from quern.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
NUMERIC_STATISTICS = {
    "mean": avg,
    "std": stddev_samp,
    "min_value": F.min,
    "max_value": F.max,
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the data type, non-null count and null count of each column.

    Numeric columns also get a mean, standard deviation, minimum and maximum.
    """
    n_rows = count("*")
    null = lit(None).cast("double")

    def profile_column(name: str) -> dict:
        dtype = df.schema[name].dataType
        row = {
            "column_name": name,
            "data_type": dtype.simpleString(),
            "n_present": count(name),
            "n_missing": n_rows - count(name),
        }
        for label, agg_func in NUMERIC_STATISTICS.items():
            row[label] = (
                agg_func(name).cast("double")
                if isinstance(dtype, NumericType)
                else null
            )
        return row

    return df.select(explode_rows(*map(profile_column, df.columns)))


def describe(df: DataFrame) -> DataFrame:
    """Return the ``profile_columns`` output plus exact distinct counts and exact quartiles."""

    def unpivot_column(name: str) -> dict:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        return {
            "column_name": name,
            "number": (col(name) if is_numeric else lit(None)).cast("double"),
            "text": (lit(None) if is_numeric else col(name)).cast("string"),
        }

    long_df = df.select(explode_rows(*map(unpivot_column, df.columns)))
    non_null_df = long_df.filter(
        any_of(col(column).isNotNull() for column in ("number", "text"))
    )
    value_counts = materialize(non_null_df.groupBy(*long_df.columns).count())
    distinct_counts = value_counts.groupBy("column_name").agg(
        count("*").alias("n_distinct")
    )
    quartiles = (
        exact_quantiles(
            value_counts, "number", list(QUARTILES.values()), ["column_name"], "count"
        )
        .groupBy("column_name")
        .pivot("probability", list(QUARTILES.values()))
        .max("quantile")
        .toDF("column_name", *QUARTILES)
    )
    return (
        profile_columns(df)
        .join(distinct_counts, "column_name", "left")
        .join(quartiles, "column_name", "left")
        .fillna({"n_distinct": 0})
        .select(
            *("column_name", "data_type", "n_present", "n_missing", "n_distinct"),
            *("mean", "std", "min_value", *QUARTILES, "max_value"),
        )
    )
