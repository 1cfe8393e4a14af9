"""Test movie description similarity against an all-pairs SQL reference."""

import math

import numpy as np
import pytest

from quern.operators import batches
from quern.plans.content import duckdb_sql as sql
from quern.plans.content import jobs
from quern.sources.tables import read_table
from tests.helpers import assert_matches_sql, run_sql

SQL_BY_JOB = {
    jobs.movie_content_recommender: sql.NEAREST_MOVIES,
    jobs.movie_term_weights: sql.TERM_WEIGHTS,
}


@pytest.fixture(scope="module")
def odd_dir(write_tables):
    """Write a movies table where a third share one description and the rest use a small vocabulary."""
    rng = np.random.default_rng(2)
    vocabulary = [f"w{index}" for index in range(25)]
    overviews = [
        *["The same OLD story w1"] * 30,
        *(" ".join(rng.choice(vocabulary, rng.integers(1, 9))) for _ in range(55)),
        *(
            "same old story w1 same old story w1",
            "Été ÉTÉ x_1 42 a",
            "the of",
            "",
            None,
            "unique",
        ),
        " ".join(vocabulary * 40) + " last",
    ]
    rows = [
        (2**33 - n, f"Film {n % 70}", text, 11.0) for n, text in enumerate(overviews)
    ]
    rows += [
        (1, None, "w1", 99.0),
        (2, "Few votes", "w1", 10.0),
        (3, "No votes", "w1", math.nan),
    ]
    schema = "movie_id bigint, title string, overview string, vote_count double"
    return write_tables(movies=(rows, schema))


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def runs(request, run_jobs):
    return run_jobs(request.getfixturevalue(request.param), SQL_BY_JOB)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(runs, job):
    assert_matches_sql(runs[job], SQL_BY_JOB[job], runs.data_dir)


def test_exact_pairs_match_sql(spark, runs):
    pairs_df = jobs.movie_similar_pairs(spark, runs.data_dir, exact=True)
    assert_matches_sql(pairs_df, sql.SIMILAR_PAIRS, runs.data_dir)


def test_approximate_pairs_have_high_recall_and_include_all_near_duplicates(
    spark, runs
):
    expected = {row[:2]: row[2] for row in run_sql(sql.SIMILAR_PAIRS, runs.data_dir)[1]}
    rows = jobs.movie_similar_pairs(spark, runs.data_dir).collect()
    actual = {row[:2]: row[2] for row in rows}
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(rows) == len(actual) >= 0.95 * len(expected)
    assert all(expected[pair] < 0.9 for pair in expected.keys() - actual.keys())


def test_recommendations_for_selected_titles_match_sql_with_small_tiles(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(batches, "LARGEST_BLOCK", 8)
    movie_ids_sql = "SELECT movie_id FROM movies WHERE title IN ('Film 3', 'Film 40')"
    assert_matches_sql(
        jobs.movie_content_recommender(spark, odd_dir, titles=["Film 3", "Film 40"]),
        f"SELECT * FROM ({sql.NEAREST_MOVIES}) WHERE movie_id IN ({movie_ids_sql})",
        odd_dir,
    )


def test_stop_words_are_configurable(spark, odd_dir):
    def collect_terms(*stop_words):
        return {
            row.term
            for row in jobs.movie_term_weights(spark, odd_dir, stop_words).collect()
        }

    assert collect_terms("x") - collect_terms("@english", "Story") == {
        "the",
        "of",
        "same",
        "story",
    }
