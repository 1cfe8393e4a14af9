"""Load film data from the published source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quern.operators.profile import profile_columns
from quern.plans.job import JobResult
from quern.runtime import materialize
from quern.sources.csv_files import read_csv, read_zipped_csv

CAST_SCHEMA = """title string, film_year int, person string, role_type string,
    character_name string, billing int"""
TITLE_SCHEMA = "movie_id bigint, film_year int, title string"
RELEASE_SCHEMA = "movie_id bigint, country string, release_date date"


def load_cast(spark: SparkSession, input_dir: str) -> JobResult:
    """Load credits from a directory of zipped CSV files and report column types and counts."""
    cast = materialize(read_zipped_csv(spark, input_dir, CAST_SCHEMA))
    return JobResult(cast, {"columns": profile_columns(cast)})


def load_titles(
    spark: SparkSession,
    titles_dir: str,
    releases_dir: str,
    line_breaks: bool = False,
    **csv_options: str,
) -> DataFrame:
    """Load titles from headerless Latin-1 CSV, adding release counts and first release dates.

    Set ``line_breaks`` if the release files also have multiline fields. This makes them
    non-splittable.
    """
    titles = read_csv(
        spark,
        titles_dir,
        TITLE_SCHEMA,
        header=False,
        line_breaks=True,
        encoding="ISO-8859-1",
        **csv_options,
    )
    releases = read_csv(
        spark,
        releases_dir,
        RELEASE_SCHEMA,
        columns=["movie_id", "release_date"],
        line_breaks=line_breaks,
        dateFormat="yyyy-MM-dd",
        **csv_options,
    )
    release_stats = releases.groupBy("movie_id").agg(
        count("release_date").alias("n_releases"),
        F.min("release_date").alias("first_release"),
    )
    return titles.join(release_stats, "movie_id", "left").fillna({"n_releases": 0})
