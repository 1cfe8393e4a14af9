"""Tests for access log parsing, export and reports."""

import gzip
from datetime import datetime

import pytest
from pyspark.sql.functions import dayofmonth

from quern.operators.access_log import clean_requests, parse_lines
from quern.plans.weblogs import duckdb_sql as sql
from quern.plans.weblogs import jobs
from quern.plans.weblogs.etl import convert_logs
from quern.plans.weblogs.reports import count_daily_hosts
from quern.sources.tables import from_records
from quern.streaming.access_log import LINE_SCHEMA
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    physical_plan,
    read_feed,
    run_sql,
)

# Synthetic log lines, most of them intentionally malformed.
EDGE_CASE_LINES = [
    'a.test - - [01/Jul/2021:06:00:29 +0200] "GET /a HTTP/1.0" 200 39',
    'a.test - - [01/Jul/2021:06:00:29 +0200] "GET /a HTTP/1.0" 200 39',
    'A.TEST - - [01/Aug/2021:23:59:59 -0430] "GET /404/ü,x" 404 -',
    'nodot - - [14/Mar/2021:02:30:00 -0500] "GET /say"hi" HTTP/1.0" 404 4294967296',
    ' - - [31/Jun/2021:00:00:00 +0000] "GET /a 200 b HTTP/1.0" 500 12',
    'b.test - - [01/Jul/2021:00:00:60 +0000] "" 404',
    'b.test - - [01/jul/2021:00:00:00 +0000] "GET  /two\\spaces  HTTP/1.0 " 304 0',
    'b.test - - [01/Jul/2021:24:00:00 +0000] "GET /big HTTP/1.0" 200 1234567890123456789',
    'c.test - - [01/Jul/2021:01:00:00] "GET / HTTP/1.0" 200 7 extra',
    'lone" 200 5',
    'c.test - - [01/Jul/2021:01:00:00 +0000] "GET /cut 200 12',
    'c.test - - [01/Jul/2021:01:00:00 +0000] "GET / HTTP/1.0" 2000 1',
    " 200 5",
    "",
]
SQL_BY_JOB = {
    jobs.access_log_rejects: sql.REJECTED_LINES,
    jobs.access_log_null_audit: sql.NULL_AUDIT,
    jobs.access_log_traffic_summary: sql.TRAFFIC_SUMMARY,
    jobs.access_log_leaders: sql.TOP_HOSTS_AND_ENDPOINTS,
    jobs.access_log_daily_hosts: sql.DAILY_HOSTS,
    jobs.access_log_not_found_timeline: sql.NOT_FOUND_TIMELINE,
}


@pytest.fixture(scope="module")
def odd_dir(write_tables):
    rows = [(line_id, "odd.log", line) for line_id, line in enumerate(EDGE_CASE_LINES)]
    return write_tables(access_log=(rows, LINE_SCHEMA))


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def runs(request, run_jobs):
    input_dir = request.getfixturevalue(request.param)
    return run_jobs(input_dir, [*SQL_BY_JOB, jobs.access_log_daily_estimates])


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(runs, job):
    assert_matches_sql(runs[job], SQL_BY_JOB[job], runs.data_dir)


def test_daily_estimates_are_within_error_bounds(runs):
    _, exact_rows = run_sql(
        f"""WITH {sql.PARSED_CTES}
        SELECT request_time::DATE, count(DISTINCT host), list(content_size ORDER BY content_size)
        FROM requests WHERE request_time IS NOT NULL GROUP BY ALL ORDER BY 1""",
        runs.data_dir,
    )
    estimates = sorted(runs[jobs.access_log_daily_estimates].rows)
    for row, (log_date, host_count, sizes) in zip(estimates, exact_rows, strict=True):
        assert (row.log_date, row.requests) == (log_date, len(sizes))
        assert abs(row.hosts_estimate - host_count) <= max(2, 0.05 * host_count)
        for quantile, size in ((0.5, row.median_size), (0.99, row.p99_size)):
            rank_errors = [
                abs(rank - quantile * len(sizes))
                for rank, s in enumerate(sizes)
                if s == size
            ]
            assert min(rank_errors) <= 0.005 * len(sizes) + 1


def test_timestamp_parsing_ignores_session_timezone_and_dst_gap(spark):
    lines_df = from_records(
        spark, [(line,) for line in EDGE_CASE_LINES[1:6]], "line string"
    )
    assert_rows(
        parse_lines(lines_df, ["request_time", "utc_time"]).drop("line"),
        [
            (datetime(2021, 7, 1, 6, 0, 29), datetime(2021, 7, 1, 4, 0, 29)),
            (datetime(2021, 8, 1, 23, 59, 59), datetime(2021, 8, 2, 4, 29, 59)),
            (datetime(2021, 3, 14, 2, 30), datetime(2021, 3, 14, 7, 30)),
            (None, None),
            (None, None),
        ],
    )


def test_daily_hosts_by_day_of_month_aggregates_across_months(spark, odd_dir):
    requests_df = clean_requests(spark.read.parquet(f"{odd_dir}/access_log.parquet"))
    assert_rows(count_daily_hosts(requests_df, day=dayofmonth), [(1, 2, 3), (14, 1, 1)])


def test_filter_on_parsed_field_does_not_reparse_lines(spark, odd_dir):
    lines_df = spark.read.parquet(f"{odd_dir}/access_log.parquet")
    filtered_df = clean_requests(lines_df, ["request_time"]).filter(
        "request_time IS NOT NULL"
    )
    assert physical_plan(filtered_df).count("regexp_extract") == 1


def test_converts_gzip_logs_to_csv_and_json(spark, odd_dir, tmp_path):
    (tmp_path / "in").mkdir()
    for name, lines in (
        ("a.log.gz", EDGE_CASE_LINES[:5]),
        ("b.log.gz", EDGE_CASE_LINES[5:]),
    ):
        (tmp_path / "in" / name).write_bytes(gzip.compress("\r\n".join(lines).encode()))

    requests_df = convert_logs(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    assert_matches_sql(requests_df, sql.CLEAN_REQUESTS, odd_dir)
    assert len(read_feed(tmp_path / "out" / "json")) == 10
    assert spark.read.csv(str(tmp_path / "out" / "csv"), header=True).count() == 10
