"""DuckDB statements stating what the ingest jobs return, used as test oracles.

They run over views named ``ratings``, ``movies`` and ``tags`` and restate
the rules independently of the Spark code: a row is valid when movie, rating
and time are present, the rating is a half-star value from 0.5 to 5.0 and the
movie is in the catalogue; clean ratings keep, per (user, movie), the valid
row with the latest time and then the highest rating.
"""

VALID_ROWS_SQL = """
SELECT user_id, movie_id, rating, rated_at
FROM ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
  AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  AND movie_id IN (SELECT movie_id FROM movies)
"""

CLEAN_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, rating DESC) AS pick
  FROM ({VALID_ROWS_SQL}) v
) WHERE pick = 1
"""

QUARANTINE_SQL = """
SELECT user_id, movie_id, rating, rated_at,
  CASE WHEN movie_id IS NULL THEN 'missing_movie'
       WHEN rating IS NULL THEN 'missing_rating'
       WHEN rated_at IS NULL THEN 'missing_time'
       WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
       WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
  END AS reason
FROM ratings
"""

RATING_QUARANTINE_SQL = f"SELECT * FROM ({QUARANTINE_SQL}) q WHERE reason IS NOT NULL"

DUPLICATE_RATINGS_SQL = f"""
WITH v AS ({VALID_ROWS_SQL}),
kept AS ({CLEAN_RATINGS_SQL}),
per_key AS (
  SELECT user_id, movie_id, count(*) AS n_rows,
         count(DISTINCT (rating, rated_at)) AS n_values
  FROM v GROUP BY user_id, movie_id HAVING count(*) >= 2
)
SELECT p.user_id, p.movie_id, p.n_rows, p.n_values,
       k.rating AS kept_rating, k.rated_at AS kept_at
FROM per_key p JOIN kept k USING (user_id, movie_id)
"""

RATINGS_QUALITY_REPORT_SQL = f"""
WITH q AS ({QUARANTINE_SQL}),
v AS ({VALID_ROWS_SQL}),
c AS ({CLEAN_RATINGS_SQL}),
keys AS (SELECT user_id, movie_id, count(DISTINCT (rating, rated_at)) AS n_values
         FROM v GROUP BY user_id, movie_id)
SELECT 'rows' AS "check", (SELECT count(*) FROM q) AS n_rows
UNION ALL SELECT 'missing_movie', (SELECT count(*) FROM q WHERE reason = 'missing_movie')
UNION ALL SELECT 'missing_rating', (SELECT count(*) FROM q WHERE reason = 'missing_rating')
UNION ALL SELECT 'missing_time', (SELECT count(*) FROM q WHERE reason = 'missing_time')
UNION ALL SELECT 'bad_rating', (SELECT count(*) FROM q WHERE reason = 'bad_rating')
UNION ALL SELECT 'unknown_movie', (SELECT count(*) FROM q WHERE reason = 'unknown_movie')
UNION ALL SELECT 'valid', (SELECT count(*) FROM v)
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM v) - (SELECT count(*) FROM (SELECT DISTINCT * FROM v))
UNION ALL SELECT 'rerated_keys', (SELECT count(*) FROM keys WHERE n_values >= 2)
UNION ALL SELECT 'clean', (SELECT count(*) FROM c)
UNION ALL SELECT 'users', (SELECT count(DISTINCT user_id) FROM c)
UNION ALL SELECT 'movies', (SELECT count(DISTINCT movie_id) FROM c)
"""

MERGE_RATINGS_INCREMENT_SQL = CLEAN_RATINGS_SQL

RAW_RATINGS_SNAPSHOT_SQL = "SELECT user_id, movie_id, rating, rated_at FROM ratings"
