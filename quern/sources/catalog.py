"""Catalog utilities for managing databases, permanent tables and views.

All tables registered here are external: dropping one removes its metadata but keeps its data files.
Drops that would delete data files are rejected.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quern.runtime import make_scratch_path
from quern.sources.csv_files import CSV_DIALECT
from quern.sources.tables import has_entries

logger = logging.getLogger(__name__)


def recreate_database(spark: SparkSession, database: str, location: str) -> None:
    """Drop the database if it exists and create an empty one at ``location``.

    Dropping a database deletes its directory, so its location is first set to a scratch path. If
    the catalog does not support that (e.g. before Hive 3), only its external tables are dropped.
    """
    params = {"name": database}
    if spark.catalog.databaseExists(database):
        table_types = {
            table.name: table.tableType for table in spark.catalog.listTables(database)
        }
        if "MANAGED" in table_types.values():
            raise ValueError(
                f"dropping database {database} would delete files; drop it by hand"
            )
        if not _relocate(spark, database, make_scratch_path(spark, "dropped")):
            for table in (
                table for table, kind in table_types.items() if kind == "EXTERNAL"
            ):
                drop_table(spark, f"{database}.{table}")
            return
        spark.sql("DROP DATABASE IDENTIFIER(:name) CASCADE", params)
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :folder",
        params | {"folder": location},
    )


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop an external table if it exists, keeping its data files."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType == "MANAGED":
            raise ValueError(
                f"dropping table {table} would delete files; drop it by hand"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table})


def save_table(
    df: DataFrame, table: str, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Save ``df`` as an external Parquet table in a new directory and refresh its metadata."""
    if has_entries(df.sparkSession, path):
        raise FileExistsError(path)
    df.write.format("parquet").partitionBy(*partition_by).option(
        "path", path
    ).saveAsTable(table)
    df.sparkSession.catalog.refreshTable(table)


def declare_csv_table(
    spark: SparkSession, table: str, schema: str, path: str, **options: str
) -> None:
    """Create or replace an external table over CSV files with a header row."""
    drop_table(spark, table)
    csv_options = CSV_DIALECT | {"header": "true"} | options
    spark.catalog.createTable(
        table, path, "csv", StructType.fromDDL(schema), **csv_options
    )


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return the names of the permanent tables in the database."""
    tables = spark.sql("SHOW TABLES IN IDENTIFIER(:name)", {"name": database})
    return tables.filter(~tables.isTemporary).select(
        tables.tableName.alias("table_name")
    )


def _relocate(spark: SparkSession, database: str, folder: str) -> bool:
    params = {"name": database, "folder": folder}
    try:
        spark.sql("ALTER DATABASE IDENTIFIER(:name) SET LOCATION :folder", params)
    except AnalysisException as error:
        logger.warning(
            "keeping database %s, which cannot be moved: %s", database, error
        )
        return False
    return True
