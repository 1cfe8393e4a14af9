"""Queries on cast credits. Billing 1 is the lead role; null billing means supporting cast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, count_if, month, when

from quern.functions.numeric import floor_to
from quern.operators.joins import lookup_join
from quern.operators.ranking import RankingSpec, most_frequent, top_k
from quern.operators.reshape import explode_rows
from quern.plans.films.catalogue import releases_in
from quern.runtime import materialize

FILM_KEY = ["title", "film_year"]


def _is_lead() -> Column:
    return col("billing") == 1


def common_names(movies: DataFrame, cast: DataFrame) -> DataFrame:
    """Rank the ten most frequent titles, character names and people credited as themselves."""
    character = col("character_name")
    cast_ranking_specs = [
        RankingSpec("characters", character),
        RankingSpec("herself", "person", where=character == "Herself"),
        RankingSpec("himself", "person", where=character == "Himself"),
        RankingSpec("zombie", character, where=character.startswith("Zombie")),
        RankingSpec("police", character, where=character.startswith("Police")),
    ]
    top_titles = most_frequent(movies, [RankingSpec("titles", "title")])
    return top_titles.unionByName(most_frequent(cast, cast_ranking_specs))


def role_distribution(cast: DataFrame) -> DataFrame:
    """Count lead, other billed and supporting roles by year and role type, and leads by decade."""
    decade_window = Window.partitionBy("decade", "role_type")
    return (
        cast.filter(col("film_year").isNotNull() & col("role_type").isNotNull())
        .groupBy("film_year", "role_type")
        .agg(
            count("*").alias("roles"),
            count_if(_is_lead()).alias("leading_roles"),
            count_if(~_is_lead()).alias("other_billed_roles"),
            count_if(col("billing").isNull()).alias("supporting_roles"),
        )
        .withColumn("decade", floor_to("film_year", 10))
        .withColumn("decade_leading_roles", F.sum("leading_roles").over(decade_window))
    )


def top_billed(cast: DataFrame, k: int = 10) -> DataFrame:
    """Return each film's ``k`` top-billed credits, with its billed and supporting cast sizes."""
    credits = cast.dropna(subset=FILM_KEY)
    cast_sizes = credits.groupBy(*FILM_KEY).agg(
        count("billing").alias("main_cast"),
        count_if(col("billing").isNull()).alias("supporting_cast"),
    )
    order_by = ["billing", asc_nulls_last("person"), asc_nulls_last("character_name")]
    top_credits = top_k(
        credits.filter(col("billing").isNotNull()), order_by, k, by=FILM_KEY
    )
    return top_credits.select(
        *FILM_KEY, "place", "person", "character_name", "billing"
    ).join(cast_sizes, FILM_KEY)


def career_stats(cast: DataFrame) -> DataFrame:
    """Aggregate roles and billing by performer and year; career totals include undated credits.

    Totals use a window over yearly counts, so partitions stay small even for prolific performers.
    """
    return (
        cast.filter(col("person").isNotNull())
        .groupBy("person", "film_year")
        .agg(
            count("*").alias("roles"),
            count_if(_is_lead()).alias("leading_roles"),
            F.min("billing").alias("best_billing"),
            avg("billing").alias("mean_billing"),
        )
        .withColumn("career_roles", F.sum("roles").over(Window.partitionBy("person")))
        .filter(col("film_year").isNotNull())
    )


def repeat_roles(cast: DataFrame) -> DataFrame:
    """Find performers credited more than once in the same film or as the same character."""
    year = col("film_year")
    exploded_credits = cast.filter(col("person").isNotNull()).select(
        "person",
        year,
        explode_rows(
            {
                "kind": "film",
                "subject": when(year.isNotNull(), col("title")),
                "made": year,
            },
            {"kind": "character", "subject": col("character_name"), "made": None},
        ),
    )
    return (
        exploded_credits.filter(col("subject").isNotNull())
        .groupBy("kind", "person", "subject", "made")
        .agg(F.min(year).alias("first_year"), count("*").alias("credits"))
        .filter(col("credits") > 1)
        .drop("made")
    )


def lead_releases(cast: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each lead performer's domestic releases, with counts for the same month and year.

    Totals use windows over monthly counts, so partitions stay small even for prolific performers.
    """
    leads = (
        cast.filter(_is_lead() & col("person").isNotNull())
        .select("person", *FILM_KEY)
        .distinct()
    )
    releases = materialize(releases_in(movies).distinct())
    leads_with_dates = materialize(
        lookup_join(leads, releases, FILM_KEY, "inner")
    ).withColumns({"year": F.year("release_date"), "month": month("release_date")})
    group_keys = ["person", "year", "month"]
    totals = leads_with_dates.groupBy(*group_keys).agg(
        F.sum(count("*"))
        .over(Window.partitionBy("person", "month"))
        .alias("same_month"),
        F.sum(count("*")).over(Window.partitionBy("person", "year")).alias("same_year"),
    )
    return lookup_join(
        leads_with_dates, materialize(totals), group_keys, "inner"
    ).select("person", *FILM_KEY, "release_date", "same_month", "same_year")
