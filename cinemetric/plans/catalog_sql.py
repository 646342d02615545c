"""DuckDB statements stating what the catalogue and tag jobs return (test oracles)."""

from cinemetric.plans.cleaning_sql import CLEAN_RATINGS_SQL

_TITLE = r"regexp_replace(nfc_normalize(title), '^\s+|\s+$', '', 'g')"
_YEAR_RE = r"'^(.*) \(([0-9]{4})\)$'"

INGEST_MOVIES_SQL = f"""
SELECT movie_id,
       CASE WHEN regexp_matches(t, {_YEAR_RE})
            THEN regexp_replace(regexp_extract(t, {_YEAR_RE}, 1), '^\\s+|\\s+$', '', 'g') ELSE t END AS title,
       CASE WHEN regexp_matches(t, {_YEAR_RE}) THEN CAST(regexp_extract(t, {_YEAR_RE}, 2) AS INTEGER) END AS year,
       CASE WHEN genres = '(no genres listed)' THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS genres
FROM (SELECT movie_id, {_TITLE} AS t, genres FROM movies) m
"""

INGEST_TAGS_SQL = r"""
SELECT user_id, movie_id, tag, min(tagged_at) AS tagged_at FROM (
  SELECT user_id, movie_id, lower(trim(regexp_replace(nfc_normalize(tag), '\s+', ' ', 'g'))) AS tag, tagged_at
  FROM tags WHERE tag IS NOT NULL) t
WHERE length(tag) > 0 GROUP BY user_id, movie_id, tag
"""

TAG_COUNTS_SQL = f"""
SELECT movie_id, tag, count(DISTINCT user_id) AS n_users, min(tagged_at) AS first_tagged_at
FROM ({INGEST_TAGS_SQL}) t GROUP BY movie_id, tag
"""

_SCORES = f"""
SELECT movie_id, sum(rating) / (count(*) + 90000.0) AS score FROM ({CLEAN_RATINGS_SQL}) c GROUP BY movie_id
"""

POPULAR_MOVIES_WITH_TITLES_SQL = f"""
SELECT CAST(s.rank AS INTEGER) AS rank, s.movie_id, m.title, m.year, s.score FROM (
  SELECT movie_id, score, row_number() OVER (ORDER BY score DESC, movie_id) AS rank FROM ({_SCORES}) x
) s LEFT JOIN ({INGEST_MOVIES_SQL}) m USING (movie_id) WHERE s.rank <= 100
"""

POPULAR_MOVIES_BY_GENRE_SQL = f"""
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, score FROM (
  SELECT g.genre, s.movie_id, s.score,
         row_number() OVER (PARTITION BY g.genre ORDER BY s.score DESC, s.movie_id) AS rank
  FROM ({_SCORES}) s
  JOIN (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
        WHERE genres <> '(no genres listed)') g USING (movie_id)
) WHERE rank <= 10
"""

STREAM_POPULAR_MOVIES_SQL = f"""
SELECT rank, movie_id, score FROM ({POPULAR_MOVIES_WITH_TITLES_SQL}) p
"""

USER_GENRE_PROFILE_SQL = f"""
WITH c AS ({CLEAN_RATINGS_SQL}),
g AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres <> '(no genres listed)'),
t AS (SELECT user_id, count(*) AS total FROM c GROUP BY user_id)
SELECT c.user_id, g.genre, count(*) AS n_ratings, count(*) / max(t.total) AS share, avg(c.rating) AS mean_rating
FROM c JOIN g USING (movie_id) JOIN t USING (user_id) GROUP BY c.user_id, g.genre
"""

TAG_GENOME_FEATURES_SQL = f"""
WITH counts AS ({TAG_COUNTS_SQL}),
weighted AS (
  SELECT movie_id, tag,
         n_users * (1 + ln((SELECT count(DISTINCT movie_id) FROM counts) / count(*) OVER (PARTITION BY tag))) AS weight
  FROM counts)
SELECT movie_id, tag, weight / sqrt(sum(weight * weight) OVER (PARTITION BY movie_id)) AS relevance FROM weighted
"""
