"""Jobs that process the descriptions in the ``movies`` table.

``stop_words`` overrides the ten default stop words; include ``@english`` to add a full English
list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from quern.operators.text.similar_pairs import find_similar_pairs
from quern.plans.content.descriptions import (
    STOP_WORDS,
    description_vectors,
    recommend_similar,
)
from quern.sources.tables import read_table


def movie_term_weights(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Compute TF-IDF weights for the terms in each film's description."""
    vectors = description_vectors(read_table(spark, data_dir, "movies"), stop_words)
    return vectors.select(col("id").alias("movie_id"), inline("terms")).drop(
        "n_documents"
    )


def movie_content_recommender(
    spark: SparkSession,
    data_dir: str,
    titles: Sequence[str] = (),
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Recommend the top ten films by description similarity, for all films or the given titles."""
    return recommend_similar(
        read_table(spark, data_dir, "movies"), titles, stop_words=stop_words
    )


def movie_similar_pairs(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    exact: bool = False,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Find pairs of films with near-duplicate descriptions, such as remakes and reissues.

    The default signature-based search is approximate and finds nearly all pairs. ``exact`` finds
    every pair but scales less well.
    """
    vectors = description_vectors(read_table(spark, data_dir, "movies"), stop_words)
    return find_similar_pairs(vectors, threshold, exact=exact).withColumnRenamed(
        "id", "movie_id"
    )
