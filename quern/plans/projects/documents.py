"""Parse project JSON documents from a string column or from files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    from_json,
    substring,
    transform,
    zeroifnull,
)

from quern.functions.documents import is_json_object
from quern.functions.text import parse_strict_date
from quern.plans.job import JobResult
from quern.runtime import with_computed_columns
from quern.sources.json_files import read_json_arrays
from quern.sources.text_files import read_lines

PROJECT_SCHEMA = """
    _id struct<`$oid`: string>,
    id string,
    countryname string,
    approvalfy bigint,
    boardapprovaldate string,
    closingdate string,
    totalamt bigint,
    mjtheme_namecode array<string>,
    majorsector_percent array<string>,
    sector1 struct<Name: string>,
    project_abstract struct<cdata: string>
"""
# Array elements are read as strings and parsed separately, so a bad one nulls only its own fields.
LIST_ELEMENTS = {
    "mjtheme_namecode": "name string, code string",
    "majorsector_percent": "Name string, Percent bigint",
}


def decode_projects(records: DataFrame, column: str = "doc") -> DataFrame:
    """Keep records whose ``column`` is a JSON object and expand it to ``PROJECT_SCHEMA`` fields."""
    other_columns = [name for name in records.columns if name != column]
    valid = records.filter(is_json_object(column))
    decoded = with_computed_columns(
        valid, {"_project": from_json(column, PROJECT_SCHEMA)}
    )
    return _with_decoded_lists(decoded.select(*other_columns, "_project.*"))


def invalid_documents(records: DataFrame, column: str = "doc") -> DataFrame:
    """Return the records that ``decode_projects`` rejects, unchanged."""
    return records.filter(~is_json_object(column))


def project_table(projects: DataFrame) -> DataFrame:
    """Flatten each decoded project into one typed row."""
    return projects.select(
        col("_id.`$oid`").alias("oid"),
        col("id").alias("project_id"),
        "countryname",
        "approvalfy",
        parse_strict_date(substring("boardapprovaldate", 1, 10)).alias("approval_date"),
        parse_strict_date(substring("closingdate", 1, 10)).alias("closing_date"),
        "totalamt",
        col("sector1.Name").alias("main_sector"),
        col("project_abstract.cdata").alias("abstract"),
        zeroifnull(array_size("mjtheme_namecode")).alias("n_themes"),
    )


def load_project_lines(spark: SparkSession, input_dir: str) -> JobResult:
    """Load projects from JSON Lines files into a typed table and report invalid lines."""
    lines = read_lines(spark, input_dir)
    return JobResult(
        project_table(decode_projects(lines, "line")),
        {"invalid_documents": invalid_documents(lines, "line")},
    )


def load_project_arrays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load projects from files that each hold one JSON array into a typed table."""
    return project_table(
        _with_decoded_lists(read_json_arrays(spark, input_dir, PROJECT_SCHEMA))
    )


def _with_decoded_lists(projects: DataFrame) -> DataFrame:
    def decode_array(name: str) -> Column:
        return transform(name, lambda element: from_json(element, LIST_ELEMENTS[name]))

    return projects.withColumns({name: decode_array(name) for name in LIST_ELEMENTS})
