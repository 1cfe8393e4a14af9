"""Rating activity reports and movie rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, when, year

from quern.operators.distributions import bin_index, value_ranges
from quern.operators.ranking import with_top_k_rank
from quern.operators.recommend.statistics import by_side, movie_means, weighted_rating
from quern.runtime import materialize

STARS = (1, 2, 3, 4, 5)
TIE_DECIMALS = 9


def activity_histogram(
    ratings: DataFrame,
    movie_threshold: int = 10_000,
    user_threshold: int = 2_000,
    bins: int = 10,
) -> DataFrame:
    """Bin rating counts per movie and per user, with separate low- and high-activity bands."""
    n, group_keys = col("count"), ["side", "band"]
    threshold = when(col("side") == "movie", movie_threshold).otherwise(user_threshold)
    counts = materialize(
        by_side(ratings)
        .groupBy("side", "source_id")
        .count()
        .groupBy("side", when(n < threshold, "low").otherwise("high").alias("band"), n)
        .agg(count("*").alias("n_ids"))
    )
    return (
        counts.join(broadcast(value_ranges(counts, "count", group_keys)), group_keys)
        .groupBy(*group_keys, bin_index("count", bins).alias("bin"))
        .agg(
            F.sum("n_ids").alias("n_ids"),
            F.min(n).alias("min_ratings"),
            F.max(n).alias("max_ratings"),
        )
    )


def star_distribution(ratings: DataFrame) -> DataFrame:
    """Pivot rating counts by star value per ``rating_year``, which is null for undated ratings."""
    return (
        ratings.groupBy(year("rating_date"))
        .pivot("rating", list(STARS))
        .count()
        .fillna(0, list(map(str, STARS)))
        .toDF("rating_year", *(f"stars_{stars}" for stars in STARS))
    )


def filter_summary(flagged_ratings: DataFrame) -> DataFrame:
    """Count ratings before and after the activity filter."""
    return flagged_ratings.agg(
        count("*").alias("before"), count_if("is_kept").alias("after")
    )


def movie_ranking(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Return each rated movie's mean and weighted rating, ranking the top ``k`` on each metric."""
    means, global_mean = movie_means(ratings)
    ranked = means.withColumn("weighted_rating", weighted_rating(global_mean))
    for metric in ("mean", "weighted"):
        order_by = [F.round(f"{metric}_rating", TIE_DECIMALS).desc(), "movie_id"]
        ranked = with_top_k_rank(ranked, ["movie_id"], order_by, k, f"{metric}_place")
    with_titles = ranked.join(movies.select("movie_id", "title"), "movie_id", "left")
    return with_titles.select("movie_id", "title", *ranked.columns[1:])
