"""Tests for streaming jobs covering restarts, late data and batch replay after a crash."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from quern.sources.tables import from_records, read_table
from quern.streaming import jobs
from quern.streaming.access_log import LINE_SCHEMA, read_quarantined_lines
from tests.brute_force import build_design_matrix, fit_ridge_logistic, sigmoid
from tests.helpers import assert_rows


def line(line_id, timestamp, status):
    """Build a synthetic access log record."""
    return line_id, "a.log", f'h - - [{timestamp}] "GET / HTTP/1.0" {status} 1'


LINE_BATCHES = [
    [
        line(1, "09/Jul/2021:12:10:00 +0200", 200),
        line(2, "01/Jul/2021:00:10:00 +0000", 404),
    ],
    [
        line(3, "30/Jun/2021:19:40:00 -0430", 500),
        line(4, "09/Jul/2021:12:10:00 +0200", 200),
        line(5, "no time", 200),
        line(6, "no status", "-"),
    ],
]


@pytest.fixture
def replay(spark, tmp_path):
    """Run a job after each batch, then simulate a crash before the last commit and rerun it."""
    job_dirs = [str(tmp_path / name) for name in ("in", "state", "out")]

    def run_with_replay(job, batches, **options):
        for batch_df in batches:
            batch_df.write.mode("append").parquet(job_dirs[0])
            job(spark, *job_dirs, **options)
        last_batch_id = len(batches) - 1
        for commit_file in (str(last_batch_id), f".{last_batch_id}.crc"):
            (tmp_path / "state" / "commits" / commit_file).unlink()
        return job(spark, *job_dirs, **options)

    return run_with_replay


@pytest.fixture
def line_batches(spark):
    return [from_records(spark, batch, LINE_SCHEMA) for batch in LINE_BATCHES]


def test_lines_are_ingested_or_quarantined_exactly_once(
    spark, replay, line_batches, tmp_path
):
    requests_df = replay(jobs.access_log_stream_ingest, line_batches)
    assert_rows(
        requests_df.select("line_id", "status"),
        enumerate([200, 404, 500, 200, 200], start=1),
    )
    assert_rows(
        read_quarantined_lines(spark, str(tmp_path / "out")), LINE_BATCHES[1][-1:]
    )


def test_late_events_are_aggregated_by_utc_event_hour(replay, line_batches):
    assert_rows(
        replay(jobs.access_log_stream_hourly_errors, line_batches),
        [(datetime(2021, 7, 1, 0), 2, 2, 1), (datetime(2021, 7, 9, 10), 2, 0, 0)],
    )


def test_saved_model_scores_records_exactly_once(
    spark, replay, small_data_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    jobs.save_income_model(spark, small_data_dir, model_dir)
    census_df = read_table(spark, small_data_dir, "census")
    unseen_category_df = census_df.withColumns(
        {"person_id": -col("person_id"), "race": lit("Unheard of")}
    )

    scores = replay(
        jobs.census_stream_scoring,
        [census_df.drop("income"), unseen_category_df],
        model_dir=model_dir,
    ).toPandas()

    x, y = build_design_matrix(small_data_dir)
    expected = sigmoid(
        fit_ridge_logistic(x.values, y.values, 0.01 * len(x) * x.var().values), x.values
    )
    valid_scores = scores.set_index("person_id").loc[x.index]
    assert len(scores) == 2 * census_df.count() and scores.person_id.is_unique
    assert np.allclose(valid_scores.probability, expected, atol=1e-8)
    assert (valid_scores.prediction == (expected > y.mean())).all()
    assert scores.probability[scores.person_id < 0].isna().all()
