"""Load the club's CSV exports into a database of persistent tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quern.plans.job import JobResult
from quern.runtime import run_in_parallel, make_scratch_path
from quern.sources.catalog import list_tables, recreate_database, save_table
from quern.sources.csv_files import read_csv

EXPORT_SCHEMAS = {
    "bookings": "bookid bigint, facid bigint, memid bigint, starttime timestamp_ntz, slots int",
    "facilities": """facid bigint, facility_name string, membercost double, guestcost double,
        initialoutlay int, monthlymaintenance int""",
    "members": """memid bigint, surname string, firstname string, address string, zipcode int,
        telephone string, recommendedby bigint, joindate timestamp_ntz""",
}
# Only exports with free text need multiline parsing; the bookings files stay splittable.
EXPORTS_WITH_TEXT = ("facilities", "members")

BOOKING_DETAILS = """
SELECT b.bookid, b.facid, b.memid, b.starttime, b.slots,
       f.facility_name, f.membercost, f.guestcost,
       m.firstname, m.surname, m.address, m.joindate
FROM IDENTIFIER(:bookings) b
LEFT JOIN IDENTIFIER(:facilities) f ON b.facid = f.facid
LEFT JOIN IDENTIFIER(:members) m ON b.memid = m.memid
"""


def load_warehouse(
    spark: SparkSession,
    csv_dir: str,
    database: str,
    storage_dir: str | None = None,
    **csv_options: str,
) -> JobResult:
    """Rebuild ``database`` from ``bookings.csv``, ``facilities.csv`` and ``members.csv``.

    Each export is a file or a directory of files with a header. Tables are written as Parquet to
    a new ``storage_dir``. Returns every booking joined to its facility and member, queried by
    table name, and a report listing the tables. The joins read the saved tables directly, so
    Spark either broadcasts them based on file size or splits the guest account's skewed partition.
    """
    storage_dir = storage_dir or make_scratch_path(spark, "warehouse")
    tables = {name: f"{database}.{name}" for name in EXPORT_SCHEMAS}
    exports = {
        name: read_csv(
            spark,
            f"{csv_dir}/{name}.csv",
            schema,
            line_breaks=name in EXPORTS_WITH_TEXT,
            **csv_options,
        )
        for name, schema in EXPORT_SCHEMAS.items()
    }
    recreate_database(spark, database, f"{storage_dir}/database")
    run_in_parallel(
        spark,
        lambda name: save_table(exports[name], tables[name], f"{storage_dir}/{name}"),
        tables,
    )
    return JobResult(
        spark.sql(BOOKING_DETAILS, tables), {"tables": list_tables(spark, database)}
    )
