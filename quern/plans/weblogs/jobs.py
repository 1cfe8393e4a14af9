"""Jobs over the ``access_log`` table of raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quern.functions.access_log import extract_status
from quern.operators.access_log import (
    NOT_FOUND,
    clean_requests,
    parse_lines,
    rejected_lines,
)
from quern.plans.weblogs import reports
from quern.sources.tables import read_table


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _read_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return clean_requests(_read_log_lines(spark, data_dir), columns)


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log lines missing a status or size, to show what cleaning drops or fills."""
    return rejected_lines(_read_log_lines(spark, data_dir))


def access_log_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per field before and after cleaning."""
    return reports.audit_nulls(parse_lines(_read_log_lines(spark, data_dir)))


def access_log_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request counts and response sizes by status code."""
    return reports.summarize_traffic(
        _read_requests(spark, data_dir, "status", "content_size")
    )


def access_log_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top hosts and endpoints by request count and error count."""
    return reports.rank_hosts_and_endpoints(
        _read_requests(spark, data_dir, "host", "endpoint", "status")
    )


def access_log_daily_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct host count per day."""
    return reports.count_daily_hosts(
        _read_requests(spark, data_dir, "host", "request_time")
    )


def access_log_daily_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's distinct hosts and response size percentiles from sketches."""
    requests = _read_requests(spark, data_dir, "host", "request_time", "content_size")
    return reports.estimate_daily_stats(requests)


def access_log_not_found_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404 responses in total, by day and by hour of day."""
    lines = _read_log_lines(spark, data_dir)
    not_found = lines.filter(extract_status(lines.line) == NOT_FOUND)
    return reports.build_status_timeline(
        clean_requests(not_found, ["request_time", "status"])
    )
