"""DuckDB reference queries for the content jobs, using brute-force pairwise comparison."""

WEIGHTS = r"""
described AS (
    SELECT * FROM movies
    WHERE title IS NOT NULL AND overview IS NOT NULL AND vote_count > 10 AND NOT isnan(vote_count)),
raw AS (
    SELECT movie_id, term, count(*) AS term_count,
           count(*) * (1 + ln((1 + (SELECT count(*) FROM described))
                              / (1 + count(*) OVER (PARTITION BY term)))) AS score
    FROM (SELECT movie_id, unnest(regexp_extract_all(lower(overview), '[\p{L}\p{N}_]{2,}')) AS term
          FROM described)
    WHERE term NOT IN ('an', 'and', 'for', 'in', 'is', 'of', 'on', 'the', 'to', 'with')
    GROUP BY movie_id, term),
weights AS (
    SELECT movie_id, term, term_count,
           score / sqrt(sum(score * score) OVER (PARTITION BY movie_id)) AS weight
    FROM raw),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, sum(a.weight * b.weight) AS similarity
    FROM weights a JOIN weights b ON a.term = b.term AND a.movie_id <> b.movie_id GROUP BY ALL)
"""

TERM_WEIGHTS = f"WITH {WEIGHTS} SELECT * FROM weights"

NEAREST_MOVIES = f"""
WITH {WEIGHTS}
SELECT pairs.movie_id,
       row_number() OVER (PARTITION BY pairs.movie_id
                          ORDER BY round(similarity, 9) DESC, similar_id)::INT AS place,
       similar_id, title AS similar_title, similarity
FROM pairs JOIN movies ON movies.movie_id = similar_id QUALIFY place <= 10
"""

SIMILAR_PAIRS = f"""
WITH {WEIGHTS} SELECT * FROM pairs WHERE movie_id < similar_id AND round(similarity, 12) >= 0.5
"""
