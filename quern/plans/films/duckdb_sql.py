"""DuckDB reference queries for the film jobs."""

DOMESTIC_RELEASES = """
home_releases AS (
    SELECT title, film_year, opening.release_date
    FROM (SELECT title, film_year, unnest(releases) AS opening FROM movies)
    WHERE opening.country = 'USA' AND opening.release_date IS NOT NULL)
"""

TITLE_SEARCH = """
SELECT movie_id, title, film_year, title = 'Hamlet' AS is_exact,
       coalesce(film_year >= 2000, false) AS is_recent,
       row_number() OVER (ORDER BY film_year NULLS LAST, movie_id) AS place
FROM movies WHERE contains(lower(title), 'hamlet')
"""

EARLIEST_TITLES = """
SELECT movie_id, title, film_year, row_number() OVER (ORDER BY film_year, movie_id)::INT AS place
FROM movies WHERE film_year IS NOT NULL QUALIFY place <= 10
"""

COUNTS_BY_PERIOD = """
WITH counts AS (
    SELECT grain, start_year, count(*) AS films,
           count(*) FILTER (contains(lower(title), 'hamlet')) AS matching_films
    FROM (SELECT title, unnest(['year', 'decade']) AS grain,
                 unnest([film_year, floor(film_year / 10)::INT * 10]) AS start_year
          FROM movies WHERE film_year IS NOT NULL)
    GROUP BY ALL),
busiest AS (
    SELECT grain, start_year,
           row_number() OVER (ORDER BY films DESC, start_year)::INT AS recent_place
    FROM counts WHERE grain = 'year' AND start_year >= 2000 QUALIFY recent_place <= 3)
SELECT * FROM counts LEFT JOIN busiest USING (grain, start_year)
"""

RELEASE_SEASONALITY = f"""
WITH {DOMESTIC_RELEASES}
SELECT keyword, grain, bucket, count(*) AS n_releases
FROM (SELECT keyword, unnest(['month', 'week']) AS grain,
             unnest([month(release_date), week(release_date)])::INT AS bucket
      FROM home_releases
      JOIN (VALUES ('Christmas'), ('Summer'), ('Action')) words(keyword)
        ON contains(title, keyword))
GROUP BY ALL
"""

TITLE_MATCHES = """
SELECT cast_title, movie_id, title AS movie_title, credits,
       count(movie_id) OVER (PARTITION BY cast_title) AS n_matches
FROM (SELECT title AS cast_title, count(*) AS credits
      FROM cast_roles WHERE title IS NOT NULL GROUP BY ALL)
LEFT JOIN movies ON lower(title) = lower(cast_title)
"""

COMMON_NAMES = """
WITH entries AS (
    SELECT 'titles' AS board, title AS item FROM movies
    UNION ALL SELECT 'characters', character_name FROM cast_roles
    UNION ALL SELECT 'herself', person FROM cast_roles WHERE character_name = 'Herself'
    UNION ALL SELECT 'himself', person FROM cast_roles WHERE character_name = 'Himself'
    UNION ALL SELECT 'zombie', character_name FROM cast_roles WHERE character_name LIKE 'Zombie%'
    UNION ALL SELECT 'police', character_name FROM cast_roles WHERE character_name LIKE 'Police%')
SELECT board, row_number() OVER (PARTITION BY board ORDER BY count(*) DESC, item)::INT AS place,
       item, count(*) AS n
FROM entries WHERE item IS NOT NULL GROUP BY board, item QUALIFY place <= 10
"""

ROLE_DISTRIBUTION = """
SELECT *, sum(leading_roles) OVER (PARTITION BY decade, role_type)::BIGINT AS decade_leading_roles
FROM (SELECT film_year, role_type, count(*) AS roles,
             count(*) FILTER (billing = 1) AS leading_roles,
             count(*) FILTER (billing <> 1) AS other_billed_roles,
             count(*) FILTER (billing IS NULL) AS supporting_roles,
             floor(film_year / 10)::INT * 10 AS decade
      FROM cast_roles WHERE film_year IS NOT NULL AND role_type IS NOT NULL
      GROUP BY film_year, role_type)
"""

TOP_BILLED = """
SELECT title, film_year,
       row_number() OVER (
           PARTITION BY title, film_year
           ORDER BY billing NULLS LAST, person NULLS LAST, character_name NULLS LAST)::INT AS place,
       person, character_name, billing, count(billing) OVER film AS main_cast,
       count(*) FILTER (billing IS NULL) OVER film AS supporting_cast
FROM cast_roles WHERE title IS NOT NULL AND film_year IS NOT NULL
WINDOW film AS (PARTITION BY title, film_year)
QUALIFY place <= 10 AND billing IS NOT NULL
"""

CAREER_STATS = """
SELECT person, film_year, count(*) AS roles, count(*) FILTER (billing = 1) AS leading_roles,
       min(billing) AS best_billing, avg(billing) AS mean_billing, career_roles
FROM (SELECT *, count(*) OVER (PARTITION BY person) AS career_roles FROM cast_roles)
WHERE person IS NOT NULL AND film_year IS NOT NULL GROUP BY ALL
"""

REPEAT_ROLES = """
SELECT 'film' AS kind, person, title AS subject, film_year AS first_year, count(*) AS credits
FROM cast_roles WHERE person IS NOT NULL AND title IS NOT NULL AND film_year IS NOT NULL
GROUP BY person, title, film_year HAVING count(*) > 1
UNION ALL
SELECT 'character', person, character_name, min(film_year), count(*)
FROM cast_roles WHERE person IS NOT NULL AND character_name IS NOT NULL
GROUP BY person, character_name HAVING count(*) > 1
"""

LEAD_RELEASES = f"""
WITH {DOMESTIC_RELEASES}
SELECT *, count(*) OVER (PARTITION BY person, month(release_date)) AS same_month,
       count(*) OVER (PARTITION BY person, year(release_date)) AS same_year
FROM (SELECT DISTINCT person, title, film_year, release_date
      FROM cast_roles JOIN home_releases USING (title, film_year)
      WHERE billing = 1 AND person IS NOT NULL)
"""
