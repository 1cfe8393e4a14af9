"""Jobs over the ``funded_projects`` table of JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quern.plans.job import JobResult
from quern.plans.projects import reports
from quern.plans.projects.documents import decode_projects, invalid_documents
from quern.sources.tables import read_table


def project_theme_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten themes and fill missing names; report invalid documents and repair counts."""
    records = read_table(spark, data_dir, "funded_projects")
    themes = reports.fill_theme_names(decode_projects(records))
    quality_reports = {
        "invalid_documents": invalid_documents(records),
        "repair_summary": reports.repair_summary(themes),
    }
    return JobResult(themes, quality_reports).deliver(output_dir)


def project_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten countries by project count and the top ten themes by frequency."""
    return reports.rankings(
        decode_projects(read_table(spark, data_dir, "funded_projects"))
    )


def project_sector_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each project's sector shares into rows."""
    return reports.sector_records(
        decode_projects(read_table(spark, data_dir, "funded_projects"))
    )
