"""DuckDB reference queries for the rating jobs that do not use a random split."""

from quern.plans.content.duckdb_sql import WEIGHTS

RATINGS = r"""
blocks AS (
    SELECT line_id, line,
           last_value(try_cast(regexp_extract(line, '^(\d{1,18}):$', 1) AS BIGINT) IGNORE NULLS)
               OVER (PARTITION BY file_name ORDER BY line_id) AS movie_id
    FROM rating_lines),
ratings AS MATERIALIZED (
    SELECT line_id, movie_id, split_part(line, ',', 1)::BIGINT AS user_id,
           split_part(line, ',', 2)::INT AS rating,
           try_cast(regexp_extract(line, ',(\d{4}-\d\d-\d\d)$', 1) AS DATE) AS rating_date
    FROM blocks WHERE movie_id IS NOT NULL AND regexp_full_match(line, '\d{1,18},[1-5],[^,]*')),
sides AS (
    SELECT line_id, unnest(['movie', 'user']) AS side, unnest([movie_id, user_id]) AS source_id
    FROM ratings)
"""

FLAT_RATINGS = f"WITH {RATINGS} SELECT * FROM ratings"

ACTIVITY_HISTOGRAM = f"""
WITH {RATINGS},
counts AS (
    SELECT side, count(*) AS n, if(n < if(side = 'movie', 10000, 2000), 'low', 'high') AS band
    FROM sides GROUP BY side, source_id),
ranged AS (
    SELECT *, min(n) OVER bands AS low, max(n) OVER bands AS high
    FROM counts WINDOW bands AS (PARTITION BY side, band))
SELECT side, band, least(9, 10 * (n - low) // greatest(high - low, 1))::INT AS bin,
       count(*) AS n_ids, min(n) AS min_ratings, max(n) AS max_ratings
FROM ranged GROUP BY ALL
"""

ACTIVITY_FILTER = f"""
WITH {RATINGS}
SELECT line_id, movie_id, user_id, rating, count(*) OVER (PARTITION BY movie_id) AS movie_ratings,
       count(*) OVER (PARTITION BY user_id) AS user_ratings,
       movie_ratings > 1000 AND user_ratings > 200 AS is_kept
FROM ratings
"""

DENSE_IDS = f"""
WITH {RATINGS}
SELECT side, source_id, min(line_id) AS first_line_id,
       row_number() OVER (PARTITION BY side ORDER BY min(line_id)) - 1 AS dense_id
FROM sides GROUP BY side, source_id
"""

MOVIE_RANKING = f"""
WITH {RATINGS},
means AS (
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
           (sum(rating) + 1000 * (SELECT avg(rating) FROM ratings)) / (count(*) + 1000)
               AS weighted_rating
    FROM ratings GROUP BY movie_id),
placed AS (
    SELECT *, row_number() OVER (ORDER BY round(mean_rating, 9) DESC, movie_id)::INT AS by_mean,
           row_number() OVER (ORDER BY round(weighted_rating, 9) DESC, movie_id)::INT AS by_weight
    FROM means)
SELECT movie_id, title, n_ratings, mean_rating, weighted_rating,
       CASE WHEN by_mean <= 10 THEN by_mean END AS mean_place,
       CASE WHEN by_weight <= 10 THEN by_weight END AS weighted_place
FROM placed LEFT JOIN movies USING (movie_id)
"""

STAR_DISTRIBUTION = f"""
WITH {RATINGS}
SELECT year(rating_date)::INT AS rating_year,
       {", ".join(f"count(*) FILTER (rating = {n}) AS stars_{n}" for n in range(1, 6))}
FROM ratings GROUP BY ALL
"""

SIMILAR_BY_RATINGS = f"""
WITH {RATINGS},
cells AS (SELECT user_id, movie_id, avg(rating) AS mean FROM ratings GROUP BY ALL),
units AS (SELECT *, mean / sqrt(sum(mean * mean) OVER (PARTITION BY movie_id)) AS x FROM cells),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, sum(a.x * b.x) AS similarity, count(*) AS n_common
    FROM units a JOIN units b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL)
SELECT p.movie_id, row_number() OVER best::INT AS place, similar_id, title AS similar_title,
       similarity, n_common
FROM pairs p LEFT JOIN movies m ON m.movie_id = similar_id
WINDOW best AS (PARTITION BY p.movie_id ORDER BY round(similarity, 9) DESC, similar_id)
QUALIFY place <= 10
"""

PROFILE_MATCHES = f"""
WITH {RATINGS}, {WEIGHTS},
liked AS (
    SELECT * FROM (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating >= 4)
    JOIN weights USING (movie_id)),
sizes AS (SELECT user_id, count(DISTINCT movie_id) AS n_liked FROM liked GROUP BY ALL),
sums AS (SELECT user_id, term, sum(weight) AS total FROM liked GROUP BY ALL),
profiles AS (SELECT *, total / sqrt(sum(total * total) OVER (PARTITION BY user_id)) AS x FROM sums),
scores AS (
    SELECT user_id, movie_id, sum(x * weight) AS similarity
    FROM profiles JOIN weights USING (term) GROUP BY ALL)
SELECT user_id, row_number() OVER best::INT AS place, movie_id, title, similarity, n_liked
FROM scores ANTI JOIN ratings USING (user_id, movie_id)
JOIN movies USING (movie_id) JOIN sizes USING (user_id)
WINDOW best AS (PARTITION BY user_id ORDER BY round(similarity, 9) DESC, movie_id)
QUALIFY place <= 10
"""
