"""Test helpers for comparing Spark results with DuckDB queries and expected rows."""

import inspect
import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pandas as pd


def run_sql(sql, data_dir):
    """Run DuckDB SQL over a directory of Parquet tables and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def _sort_key(row):
    non_float_values = [repr(cell) for cell in row if not _is_inexact(cell)]
    return non_float_values, [
        f"{cell + 0.0:.6e}" for cell in row if isinstance(cell, float)
    ]


def _is_inexact(cell):
    return (
        isinstance(cell, float)
        or isinstance(cell, list)
        and any(map(_is_inexact, cell))
    )


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in pairs
        )
    return actual == expected


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that a DataFrame contains exactly the expected rows, ignoring order."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            row, expected_row, tolerance
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, sql, data_dir, tolerance=1e-9):
    """Assert that a DataFrame's columns and rows match the DuckDB result for ``sql``."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns, f"found {df.columns}, expected {columns}"
    assert_rows(df, rows, tolerance)


def physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_with_metrics(spark, action):
    """Return an action's result and metrics: ``tasks`` completed, bytes ``read`` and ``shuffled``."""
    context = spark.sparkContext._jsc.sc()
    group_id = uuid.uuid4().hex
    context.setJobGroup(group_id, "measured", False)
    try:
        result = action()
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        n
        for job in tracker.getJobIdsForGroup(group_id)
        for n in tracker.getJobInfo(job).stageIds
    }
    stages = [
        context.statusStore().lastStageAttempt(n)
        for n in stage_ids
        if tracker.getStageInfo(n)
    ]
    return result, SimpleNamespace(
        tasks=sum(stage.numCompleteTasks() for stage in stages),
        read=sum(stage.inputBytes() for stage in stages),
        shuffled=sum(stage.shuffleWriteBytes() for stage in stages),
    )


@dataclass(frozen=True)
class CollectedResult:
    """Collected job output, exposing the subset of the DataFrame API used by assertions."""

    columns: list
    rows: list

    def collect(self):
        return self.rows

    def frame(self):
        return pd.DataFrame(map(tuple, self.rows), columns=self.columns)


class JobRunner:
    """Run jobs concurrently on one data directory, since small jobs mostly wait on Spark.

    ``runner[job]`` returns a job's result or raises its error; ``runner.report`` reads its output.
    """

    def __init__(self, spark, data_dir, output_root, jobs):
        self.data_dir = data_dir
        self.output_root = output_root
        with ThreadPoolExecutor(6) as pool:
            self.futures = {job: pool.submit(self._run, spark, job) for job in jobs}

    def __getitem__(self, job):
        return self.futures[job].result()

    def report(self, job, name=""):
        self.futures[job].result()
        return read_feed(self.output_root / job.__name__ / name)

    def _run(self, spark, job):
        has_output = "output_dir" in inspect.signature(job).parameters
        options = (
            {"output_dir": str(self.output_root / job.__name__)} if has_output else {}
        )
        df = job(spark, self.data_dir, **options)
        assert "CartesianProduct" not in physical_plan(df)
        assert "BatchEvalPython" not in physical_plan(df)
        return CollectedResult(df.columns, df.collect())


def read_feed(directory):
    """Read all records from a directory of JSON Lines files."""
    files = Path(directory).glob("*.json")
    return [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]
