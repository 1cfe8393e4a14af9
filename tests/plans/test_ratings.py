"""Test rating ingestion and statistics against reference SQL, and recommenders on held-out data."""

import math

import numpy as np
import pandas as pd
import pytest
from quern.plans.ratings import duckdb_sql as sql
from quern.plans.ratings.ingest import ingest_rating_files
from tests.helpers import assert_rows, run_sql

# Synthetic rating files with malformed lines.
EDGE_CASE_FILES = {
    "a.txt": [
        "9,5,2020-01-01",
        "1:",
        *(f"{user_id},{user_id % 5 + 1},2020-01-02" for user_id in range(40)),
        "2:",
        f"{2**40}:",
        f"{2**41},3,2021-02-30",
        "",
        "7,6,2020-01-01",
        " 3:",
        "7,4,2020-01-01,extra",
        "7,4,",
        "7,4,",
    ],
    "b.txt": [
        "8,1,2020-01-01",
        "1:",
        "8,1,2020-1-1",
        "1234567890123456789:",
        "9,2,2022-03-04",
    ],
}


@pytest.fixture(scope="module")
def odd_dir(write_tables):
    """Write tables with widening line ID gaps so movie blocks span partitions at every level."""
    lines = [
        (name, line) for name, content in EDGE_CASE_FILES.items() for line in content
    ]
    return write_tables(
        rating_lines=(
            [(index**9 - 99, *line) for index, line in enumerate(lines)][::-1],
            "line_id bigint, file_name string, line string",
        ),
        movies=(
            [(1, "One", "red fox", 11.0), (2**40, "Wordless", "-", 11.0)],
            "movie_id bigint, title string, overview string, vote_count double",
        ),
    )


def test_ingest_preserves_movie_blocks_across_input_splits(spark, odd_dir, tmp_path):
    (tmp_path / "in").mkdir()
    for name, lines in EDGE_CASE_FILES.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 128)

    result = ingest_rating_files(
        small_split_session, str(tmp_path / "in"), str(tmp_path / "table")
    )

    assert_rows(
        result.rows.drop("line_id"),
        [r[1:] for r in run_sql(sql.FLAT_RATINGS, odd_dir)[1]],
    )
    headerless_df = result.reports["faulty_lines"].where("reason = 'headerless'")
    assert_rows(
        headerless_df.select("line_id"), [(1,), (len(EDGE_CASE_FILES["a.txt"]) + 1,)]
    )
