"""Jobs that process the ``movies`` and ``cast_roles`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quern.plans.films import casts, catalogue
from quern.sources.tables import read_table

SEASONAL_KEYWORDS = ("Christmas", "Summer", "Action")


def _read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def _read_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cast_roles")


def film_title_search(
    spark: SparkSession, data_dir: str, phrase: str = "Hamlet"
) -> DataFrame:
    """Find films whose title contains ``phrase``, ranked chronologically."""
    return catalogue.title_search(_read_movies(spark, data_dir), phrase)


def film_earliest_titles(
    spark: SparkSession, data_dir: str, offset: int = 0, count: int = 10
) -> DataFrame:
    """Paginate the catalogue, oldest films first."""
    return catalogue.chronological_slice(_read_movies(spark, data_dir), offset, count)


def film_counts_by_period(
    spark: SparkSession, data_dir: str, phrase: str = "Hamlet"
) -> DataFrame:
    """Count films by year and by decade, and rank the top recent years by film count."""
    return catalogue.counts_by_period(_read_movies(spark, data_dir), phrase)


def film_release_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count domestic releases by month and by week for titles with seasonal keywords."""
    return catalogue.release_seasonality(
        _read_movies(spark, data_dir), SEASONAL_KEYWORDS
    )


def film_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cast list to the catalogue on title, since they have no shared ID."""
    return catalogue.match_titles(
        _read_cast(spark, data_dir), _read_movies(spark, data_dir)
    )


def film_common_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most frequent titles, character names and people credited as themselves."""
    return casts.common_names(
        _read_movies(spark, data_dir), _read_cast(spark, data_dir)
    )


def film_role_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare role counts for actors and actresses by year."""
    return casts.role_distribution(_read_cast(spark, data_dir))


def film_top_billed_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every film's ten top-billed credits."""
    return casts.top_billed(_read_cast(spark, data_dir))


def film_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each performer's roles and billing by year."""
    return casts.career_stats(_read_cast(spark, data_dir))


def film_repeat_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find performers credited more than once in the same film or as the same character."""
    return casts.repeat_roles(_read_cast(spark, data_dir))


def film_lead_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each lead performer's domestic releases, with counts by month and by year."""
    return casts.lead_releases(
        _read_cast(spark, data_dir), _read_movies(spark, data_dir)
    )
