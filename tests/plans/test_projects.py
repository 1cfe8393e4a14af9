"""Tests for parsing, flattening and ranking project documents."""

import json

import pytest

from quern.plans.projects import duckdb_sql as sql
from quern.plans.projects import jobs
from quern.plans.projects.documents import load_project_arrays, load_project_lines
from tests.helpers import assert_matches_sql

VALID_RECORDS = [
    {
        "_id": {"$oid": "1"},
        "id": "A",
        "countryname": 'Côte "x"',
        "approvalfy": "2011",
        "totalamt": 1.5,
        "boardapprovaldate": "2011-02-30T00:00:00Z",
        "closingdate": "2012-02-29T23:00:00-05:00",
        "mjtheme_namecode": [
            {"name": " ", "code": "1"},
            {"code": "01"},
            {"name": "Loose"},
            None,
        ],
        "majorsector_percent": [
            {"Name": "Care", "Percent": 60},
            {"name": "lower", "Percent": "x"},
        ],
        "sector1": {"Name": "Care"},
    },
    {
        "ID": "wrong case",
        "countryname": " ",
        "totalamt": 2**40,
        "closingdate": "2012-1-1",
        "mjtheme_namecode": [
            {"name": "Water", "code": "1"},
            {"name": "WATER", "code": "1"},
        ],
        "majorsector_percent": [],
        "project_abstract": {"cdata": "two\nlines"},
    },
    {"id": "C", "mjtheme_namecode": None, "sector1": "flat", "approvalfy": 2013},
    {},
    {
        "id": "junk in lists",
        "mjtheme_namecode": [
            {"code": "01", "name": "a"},
            "x",
            7,
            [{"code": "9"}],
            {"code": "2"},
        ],
        "majorsector_percent": [True, {"Name": "Roads", "Percent": 40}, ""],
    },
]
# Synthetic documents that are intentionally invalid.
INVALID_DOCUMENTS = [
    '{"id": "cut',
    '{"id": "D"} trailing',
    "{'id': 'E'}",
    '[{"id": "F"}]',
    "{}{}",
    "7",
    "",
]
DOCUMENTS = [*map(json.dumps, VALID_RECORDS), *INVALID_DOCUMENTS]
SQL_BY_JOB = {
    jobs.project_theme_repair: sql.REPAIRED_THEMES,
    jobs.project_rankings: sql.RANKINGS,
    jobs.project_sector_records: sql.SECTOR_RECORDS,
}


@pytest.fixture(scope="module")
def odd_dir(write_tables):
    return write_tables(
        funded_projects=(enumerate(DOCUMENTS), "record_id bigint, doc string")
    )


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def runs(request, run_jobs):
    return run_jobs(request.getfixturevalue(request.param), SQL_BY_JOB)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(runs, job):
    assert_matches_sql(runs[job], SQL_BY_JOB[job], runs.data_dir)


def test_theme_repair_reports_missing_names_and_invalid_documents(runs):
    themes = runs[jobs.project_theme_repair].frame()
    [summary] = runs.report(jobs.project_theme_repair, "repair_summary")
    assert summary["still_missing"] == themes.theme_name.isna().sum()
    assert summary["filled"] == themes.was_filled.sum()
    assert runs.report(jobs.project_theme_repair, "invalid_documents")


def test_load_project_lines_quarantines_invalid_lines(spark, odd_dir, tmp_path):
    (tmp_path / "projects.jl").write_text("\n".join(DOCUMENTS) + "\n")
    result = load_project_lines(spark, str(tmp_path))
    assert_matches_sql(result.rows, sql.PROJECT_TABLE, odd_dir)
    assert [
        row.line for row in result.reports["invalid_documents"].collect()
    ] == INVALID_DOCUMENTS


def test_load_project_arrays_matches_sql(spark, odd_dir, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps(VALID_RECORDS[:2], indent=2))
    (tmp_path / "b.json").write_text(json.dumps(VALID_RECORDS[2:]))
    assert_matches_sql(
        load_project_arrays(spark, str(tmp_path)), sql.PROJECT_TABLE, odd_dir
    )
