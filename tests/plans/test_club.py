"""Test the club reports and warehouse load."""

import csv
import math
from datetime import datetime

import pytest

from quern.plans.club import duckdb_sql as sql
from quern.plans.club import jobs
from quern.plans.club.inferred_load import load_with_inferred_schema
from quern.plans.club.warehouse import EXPORT_SCHEMAS, load_warehouse
from tests.helpers import assert_matches_sql, assert_rows

DAY = datetime(2012, 9, 14)
JOINED = datetime(2021, 3, 14, 2, 30, 0, 123456)
# All names and addresses are synthetic.
EDGE_CASE_TABLES = {
    "facilities": [
        (0, "Tennis Court", 5.0, 25.0, 1, 25),
        (1, "Tennis Court", 15.0, None, None, 101),
        (2, 'Café "tennis court"', -0.0, 500.0, 1, None),
        (3, None, math.nan, 1.0, 1, 100),
        (5, "Unused", None, 1.0, 1, 0),
    ],
    "members": [
        (0, "GUEST", "GUEST", None, None, None, None, JOINED),
        (1, "Doe ", "Sam", '1 "Elm", Road\nBack \\ door', 1, "1", None, JOINED),
        (2**40, "Doe ", "Sam", " x ", 1, "1", 1, DAY),
        (3, None, "Kim", "y", 1, "1", 1, None),
    ],
    "bookings": [
        (1, 0, 0, DAY, 2),
        (1, 0, 0, DAY, 2),
        (2, 1, 1, DAY, 2),
        (3, 1, 2**40, DAY.replace(hour=23, minute=59), 3),
        (4, 1, 3, DAY, 3),
        (5, 1, 1, DAY.replace(day=15), 9),
        (6, 2, 0, None, 2),
        (7, 3, 1, DAY, 50),
        (8, 0, 99, DAY, 50),
        (9, None, None, DAY, 50),
        (10, 0, 1, DAY, None),
        (11, 1, 0, DAY, 4),
    ],
}
SQL_BY_JOB = {
    jobs.club_facility_fees: sql.FACILITY_FEES,
    jobs.club_newest_members: sql.NEWEST_MEMBERS,
    jobs.club_tennis_players: sql.TENNIS_PLAYERS,
    jobs.club_costly_bookings: sql.COSTLY_BOOKINGS,
    jobs.club_facility_revenue: sql.FACILITY_REVENUE,
    jobs.club_low_earners: sql.LOW_REVENUE_FACILITIES,
}


@pytest.fixture(scope="module")
def odd_dir(write_tables):
    tables = {
        f"club_{name}": (rows, EXPORT_SCHEMAS[name])
        for name, rows in EDGE_CASE_TABLES.items()
    }
    return write_tables(**tables)


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def runs(request, run_jobs):
    return run_jobs(request.getfixturevalue(request.param), SQL_BY_JOB)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(runs, job):
    assert_matches_sql(runs[job], SQL_BY_JOB[job], runs.data_dir)


def test_reports_are_sorted(runs):
    assert runs[jobs.club_costly_bookings].frame().cost.is_monotonic_decreasing
    assert runs[jobs.club_facility_revenue].frame().revenue.is_monotonic_decreasing
    assert (
        runs[jobs.club_tennis_players]
        .frame()
        .member_name.dropna()
        .is_monotonic_increasing
    )


def test_warehouse_load_preserves_values_and_can_be_rerun(spark, tmp_path):
    for name, rows in EDGE_CASE_TABLES.items():
        with open(
            tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as csv_file:
            header = [column.split()[0] for column in EXPORT_SCHEMAS[name].split(",")]
            csv.writer(csv_file, lineterminator="\n").writerows([header, *rows])
    facilities = {row[0]: row[1:4] for row in EDGE_CASE_TABLES["facilities"]}
    members = {
        row[0]: (row[2], row[1], row[3], row[7]) for row in EDGE_CASE_TABLES["members"]
    }
    expected = [
        (*row, *facilities.get(row[1], [None] * 3), *members.get(row[2], [None] * 4))
        for row in EDGE_CASE_TABLES["bookings"]
    ]

    for dir_name in ("first", "second"):
        warehouse_dir = str(tmp_path / dir_name)
        result = load_warehouse(
            spark, str(tmp_path), "club_test", warehouse_dir, nanValue="nan"
        )
        assert_rows(result.rows, expected)

    assert_rows(result.reports["tables"], [(name,) for name in EDGE_CASE_TABLES])
    assert list((tmp_path / "first" / "bookings").glob("*.parquet"))


def test_schema_is_inferred_from_all_rows(spark, tmp_path):
    (tmp_path / "things.csv").mkdir()
    header = "small;big;real.x;time;padded;mixed;none\n"
    (tmp_path / "things.csv/a").write_text(
        header + '1;1;1;2021-03-14 02:30:00;1;1;""\n' * 500
    )
    (tmp_path / "things.csv/b").write_text(
        header + '"-2";4294967296;NaN;;" 2";2021-01-01;\n'
    )
    profile = load_with_inferred_schema(
        spark, [f"{tmp_path}/things.csv"], str(tmp_path), delimiter=";"
    )

    timestamp = datetime(2021, 3, 14, 2, 30)
    null_range = (None, None)
    expected_stats = [
        ("small", 0, "int", 501, 0, 2, -2.0, 1.0, *null_range),
        ("big", 1, "bigint", 501, 0, 2, 1.0, 2.0**32, *null_range),
        ("real.x", 2, "double", 501, 0, 2, 1.0, 1.0, *null_range),
        ("time", 3, "timestamp", 501, 1, 1, *null_range, timestamp, timestamp),
        ("padded", 4, "string", 501, 0, 2, *null_range, *null_range),
        ("mixed", 5, "string", 501, 0, 2, *null_range, *null_range),
        ("none", 6, "string", 501, 501, 0, *null_range, *null_range),
    ]
    assert_rows(profile, [("things", *stats) for stats in expected_stats])
    stored_types = [
        dtype for _, dtype in spark.read.parquet(f"{tmp_path}/things.parquet").dtypes
    ]
    assert stored_types[:5] == ["int", "bigint", "double", "timestamp_ntz", "string"]
