"""CSV ingestion with schema inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit

from quern.functions.numeric import finite_or_null, named_column
from quern.operators.reshape import explode_rows, union_all
from quern.runtime import run_in_parallel
from quern.sources.csv_files import read_csv
from quern.sources.inference import infer_types, cast_columns
from quern.sources.tables import from_records, write_table

NUMBER_TYPES = ("int", "bigint", "double")
HEADER_SCHEMA = "column_name string, pos int, data_type string"


def load_with_inferred_schema(
    spark: SparkSession,
    paths: Sequence[str],
    table_dir: str,
    delimiter: str = ",",
    **options: str,
) -> DataFrame:
    """Load CSV exports into typed tables and return a profile of each loaded column.

    Each path is a CSV file or directory with a header row. Its stem becomes the table name under
    ``table_dir``. Quoted fields may span lines, so files are not split across tasks.
    """

    def load_and_profile(path: str) -> DataFrame:
        table_name = PurePosixPath(path).stem
        raw_df = read_csv(
            spark, path, line_breaks=True, infer=False, sep=delimiter, **options
        )
        dtypes = infer_types(raw_df)
        typed_df = write_table(
            cast_columns(raw_df, dtypes), f"{table_dir}/{table_name}.parquet"
        )
        return _profile_table(typed_df, dtypes).select(
            lit(table_name).alias("table_name"), "*"
        )

    return union_all(run_in_parallel(spark, load_and_profile, paths))


def _profile_table(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    def unpivot_column(name: str, dtype: str) -> dict:
        value, null_lit = named_column(name), lit(None)
        return {
            "column_name": name,
            "value": (value + 0.0 if dtype == "double" else value).cast("string"),
            "number": finite_or_null(
                (value if dtype in NUMBER_TYPES else null_lit).cast("double")
            ),
            "time": (value if dtype == "timestamp" else null_lit).cast("timestamp_ntz"),
        }

    count_aggs = {
        "n_rows": count("*"),
        "n_null": count_if(isnull("value")),
        "n_distinct": count_distinct("value"),
    }
    agg_fns = {"min": F.min, "max": F.max}
    min_max_aggs = {
        f"{stat}_{col}": agg_fns[stat](col)
        for col in ("number", "time")
        for stat in agg_fns
    }
    stats_df = (
        df.select(
            explode_rows(
                *(unpivot_column(name, dtype) for name, dtype in dtypes.items())
            )
        )
        .groupBy("column_name")
        .agg(*(expr.alias(name) for name, expr in (count_aggs | min_max_aggs).items()))
    )
    schema_rows = [
        (name, pos, dtype) for pos, (name, dtype) in enumerate(dtypes.items())
    ]
    schema_df = from_records(df.sparkSession, schema_rows, HEADER_SCHEMA)
    return schema_df.join(stats_df, "column_name", "left").fillna(0, list(count_aggs))
