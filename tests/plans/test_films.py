"""Tests for the film and cast reports and their file loaders."""

import csv
import io
import zipfile
from datetime import date

import pytest

from quern.plans.films import duckdb_sql as sql
from quern.plans.films import jobs
from quern.plans.films.loading import CAST_SCHEMA, load_cast, load_titles
from tests.helpers import assert_matches_sql, assert_rows

MOVIE_SCHEMA = """movie_id bigint, title string, film_year int,
    releases array<struct<country: string, release_date: date>>"""
NEW_YEAR_RELEASES = [
    ("USA", date(2021, 1, 1)),
    ("USA", date(2021, 1, 1)),
    ("USA", date(2020, 1, 9)),
]
MOVIES = [
    (1, "Hamlet", 2000, NEW_YEAR_RELEASES),
    (2, "Hamlet", 2000, [("usa", date(2000, 5, 1)), ("USA", None), None]),
    (3, "The HAMLETS", None, []),
    (4, "Summer Christmas", 1999, NEW_YEAR_RELEASES),
    (5, "ÉTÉ", 2001, None),
    (2**40, None, 2002, NEW_YEAR_RELEASES),
    (7, "Ancient", -5, None),
]
CAST = [
    *[("Hamlet", 2000, "Ann", "actress", "Herself", 1)] * 2,
    *(("Hamlet", 2000, f"Extra {n}", "actor", 'Zombie, "first"', 2) for n in range(12)),
    ("Hamlet", 2000, None, None, None, 1),
    ("Summer Christmas", 1999, "Ann", "actress", " two\nlines ", 1),
    ("été", 2001, "NA", "actor", "Police", None),
    ("ete", None, "Ann", "actress", "Herself", 3),
    (None, None, None, None, None, None),
]
SQL_BY_JOB = {
    jobs.film_title_search: sql.TITLE_SEARCH,
    jobs.film_earliest_titles: sql.EARLIEST_TITLES,
    jobs.film_counts_by_period: sql.COUNTS_BY_PERIOD,
    jobs.film_release_seasons: sql.RELEASE_SEASONALITY,
    jobs.film_catalog_match: sql.TITLE_MATCHES,
    jobs.film_common_names: sql.COMMON_NAMES,
    jobs.film_role_mix: sql.ROLE_DISTRIBUTION,
    jobs.film_top_billed_cast: sql.TOP_BILLED,
    jobs.film_careers: sql.CAREER_STATS,
    jobs.film_repeat_roles: sql.REPEAT_ROLES,
    jobs.film_lead_releases: sql.LEAD_RELEASES,
}


@pytest.fixture(scope="module")
def odd_dir(write_tables):
    return write_tables(movies=(MOVIES, MOVIE_SCHEMA), cast_roles=(CAST, CAST_SCHEMA))


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def runs(request, run_jobs):
    return run_jobs(request.getfixturevalue(request.param), SQL_BY_JOB)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(runs, job):
    assert_matches_sql(runs[job], SQL_BY_JOB[job], runs.data_dir)


def test_earliest_titles_paginates_with_offset(spark, odd_dir):
    page_df = jobs.film_earliest_titles(spark, odd_dir, offset=2, count=2)
    assert_rows(page_df, [(1, "Hamlet", 2000, 3), (2, "Hamlet", 2000, 4)])


def test_load_cast_round_trips_zipped_csv(spark, tmp_path):
    header = [column.split()[0] for column in CAST_SCHEMA.split(",")]
    for name, rows in (("a", CAST[:5]), ("b", CAST[5:]), ("empty", [])):
        buffer = io.StringIO()
        csv.writer(buffer).writerows([header, *rows])
        with zipfile.ZipFile(
            tmp_path / f"{name}.zip", "w", zipfile.ZIP_DEFLATED
        ) as archive:
            archive.writestr("cast.csv", buffer.getvalue())
            archive.writestr("notes.txt", "not a table")

    result = load_cast(spark, str(tmp_path))

    assert_rows(result.rows, CAST)
    columns = {row.column_name: row for row in result.reports["columns"].collect()}
    assert (columns["billing"].data_type, columns["billing"].n_present) == (
        "int",
        len(CAST) - 2,
    )


def test_load_titles_decodes_latin1_and_joins_release_dates(spark, tmp_path):
    titles_path = tmp_path / "titles.csv"
    releases_path = tmp_path / "releases.csv"
    titles_path.write_bytes('1,1999," Été, ""chaud"" "\n2,,\n'.encode("latin-1"))
    releases_path.write_text(
        "movie_id,country,release_date\n1,USA,2000-01-02\n1,,1999-05-06\n2,USA,\n"
    )
    assert_rows(
        load_titles(spark, str(titles_path), str(releases_path)),
        [(1, 1999, ' Été, "chaud" ', 2, date(1999, 5, 6)), (2, None, None, 0, None)],
    )
