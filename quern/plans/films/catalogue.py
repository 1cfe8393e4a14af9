"""Queries on film titles and release dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    lower,
    month,
    row_number,
    weekofyear,
    when,
)

from quern.functions.numeric import any_of, floor_to
from quern.functions.text import contains_text
from quern.operators.joins import lookup_join
from quern.operators.ordering import with_position
from quern.operators.ranking import top_k
from quern.operators.reshape import explode_rows
from quern.runtime import materialize

DOMESTIC_MARKET = "USA"
RECENT_SINCE = 2000


def releases_in(movies: DataFrame, country: str = DOMESTIC_MARKET) -> DataFrame:
    """Return ``title``, ``film_year`` and ``release_date`` for each dated release in a country."""
    releases = movies.select("title", "film_year", inline("releases"))
    filtered = releases.filter(
        (col("country") == country) & col("release_date").isNotNull()
    )
    return filtered.drop("country")


def title_search(movies: DataFrame, phrase: str) -> DataFrame:
    """Return films whose title contains ``phrase`` (case-insensitive), ranked oldest first."""
    matches = movies.filter(contains_text("title", phrase, ignore_case=True))
    ranked = with_position(
        matches.select("movie_id", "title", "film_year"),
        [asc_nulls_last("film_year"), "movie_id"],
    )
    return ranked.select(
        "movie_id",
        "title",
        "film_year",
        (col("title") == phrase).alias("is_exact"),
        coalesce(col("film_year") >= RECENT_SINCE, lit(False)).alias("is_recent"),
        (col("position") + 1).alias("place"),
    )


def chronological_slice(movies: DataFrame, offset: int, count: int) -> DataFrame:
    """Return ``count`` films with a known year, oldest first, skipping the first ``offset``."""
    filtered = movies.filter(col("film_year").isNotNull()).select(
        "movie_id", "title", "film_year"
    )
    return top_k(filtered, ["film_year", "movie_id"], offset + count).filter(
        col("place") > offset
    )


def counts_by_period(movies: DataFrame, phrase: str, top_n_years: int = 3) -> DataFrame:
    """Count all films and those whose title contains ``phrase``, by year and by decade."""
    year = col("film_year")
    counts = (
        movies.filter(year.isNotNull())
        .withColumn("matches", contains_text("title", phrase, ignore_case=True))
        .select(
            "matches",
            explode_rows(
                {"grain": "year", "start_year": year},
                {"grain": "decade", "start_year": floor_to(year, 10)},
            ),
        )
        .groupBy("grain", "start_year")
        .agg(F.count("*").alias("films"), count_if("matches").alias("matching_films"))
    )
    is_recent_year = (col("grain") == "year") & (col("start_year") >= RECENT_SINCE)
    rank_window = Window.partitionBy(is_recent_year).orderBy(
        desc("films"), "start_year"
    )
    rank = row_number().over(rank_window)
    return counts.withColumn(
        "recent_place", when(is_recent_year & (rank <= top_n_years), rank)
    )


def release_seasonality(movies: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count domestic releases by month and by ISO week for titles containing each keyword."""
    conditions = {keyword: contains_text("title", keyword) for keyword in keywords}
    matches = array(
        *(when(condition, keyword) for keyword, condition in conditions.items())
    )
    return (
        releases_in(movies.filter(any_of(conditions.values())))
        .select(explode(matches).alias("keyword"), "release_date")
        .filter(col("keyword").isNotNull())
        .select(
            "keyword",
            explode_rows(
                {"grain": "month", "bucket": month("release_date")},
                {"grain": "week", "bucket": weekofyear("release_date")},
            ),
        )
        .groupBy("keyword", "grain", "bucket")
        .agg(F.count("*").alias("n_releases"))
    )


def match_titles(cast: DataFrame, movies: DataFrame) -> DataFrame:
    """Match cast titles to movies case-insensitively, keeping unmatched cast titles.

    A join key can have many movies but few case variants, so the variants are the lookup side of
    an inner join, and the unmatched variants are unioned in afterwards.
    """
    keyed_movies = movies.select(
        lower("title").alias("key"), "movie_id", col("title").alias("movie_title")
    )
    title_variants = materialize(
        cast.filter(col("title").isNotNull())
        .groupBy(col("title").alias("cast_title"))
        .agg(F.count("*").alias("credits"))
        .withColumn("key", lower("cast_title"))
        .join(
            keyed_movies.groupBy("key").agg(F.count("*").alias("n_matches")),
            "key",
            "left",
        )
        .fillna({"n_matches": 0})
    )
    unmatched = title_variants.filter(col("n_matches") == 0)
    return (
        lookup_join(keyed_movies, title_variants, "key", "inner")
        .unionByName(unmatched, allowMissingColumns=True)
        .select("cast_title", "movie_id", "movie_title", "credits", "n_matches")
    )
