"""DuckDB statements that state the results of the taste jobs."""

from cinemetric.plans.catalog_sql import TAG_GENOME_FEATURES_SQL
from cinemetric.plans.cleaning_sql import CLEAN_RATINGS_SQL

TAG_RECOMMENDATIONS_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL}), features AS MATERIALIZED ({TAG_GENOME_FEATURES_SQL}),
similarity AS MATERIALIZED (
    SELECT a.movie_id AS liked, b.movie_id, sum(a.relevance * b.relevance) AS similarity
    FROM features a JOIN features b USING (tag) GROUP BY ALL),
likes AS (SELECT user_id, movie_id AS liked, count(*) OVER (PARTITION BY user_id) AS n_liked FROM clean WHERE rating >= 3.0),
scored AS (
    SELECT l.user_id, s.movie_id, round(sum(s.similarity) / any_value(l.n_liked), 9) AS score
    FROM likes l JOIN similarity s USING (liked) JOIN movies USING (movie_id)
    WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.user_id = l.user_id AND c.movie_id = s.movie_id)
    GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INT) AS rank, movie_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 100
"""
