"""DuckDB statements stating what the split jobs return (test oracles).

The order of a user's ratings is the MD5 of ``'<seed>:<user>:<movie>'``,
then the movie id; cut points are ``6n div 10`` and ``8n div 10``.
"""

from cinemetric.plans.cleaning_sql import CLEAN_RATINGS_SQL


def ordered_sql(seed: int = 5024) -> str:
    return f"""
    SELECT user_id, movie_id, rating,
           row_number() OVER (PARTITION BY user_id ORDER BY
               md5(concat_ws(':', '{seed}', CAST(user_id AS VARCHAR), CAST(movie_id AS VARCHAR))),
               movie_id) AS row_num,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM ({CLEAN_RATINGS_SQL}) c
    """


def split_sql(seed: int = 5024) -> str:
    return f"""
    SELECT user_id, movie_id, rating,
           CASE WHEN row_num <= (6 * n) // 10 THEN 'train'
                WHEN row_num <= (8 * n) // 10 THEN 'val' ELSE 'test' END AS split
    FROM ({ordered_sql(seed)}) o
    """


SPLIT_RATINGS_SQL = split_sql()

USER_RATING_ORDER_SQL = f"SELECT user_id, movie_id, row_num FROM ({ordered_sql()}) o"

USER_RATING_COUNTS_SQL = f"SELECT user_id, count(*) AS n_ratings FROM ({CLEAN_RATINGS_SQL}) c GROUP BY user_id"

SPLIT_COUNTS_SQL = f"""
SELECT split, CAST(count(*) AS BIGINT) AS n_rows FROM ({SPLIT_RATINGS_SQL}) s GROUP BY split
"""

RELEVANT_MOVIES_SQL = f"""
SELECT split, user_id, list_sort(list(DISTINCT movie_id)) AS relevant
FROM ({SPLIT_RATINGS_SQL}) s WHERE rating >= 3.0 GROUP BY split, user_id
"""

COLD_START_USERS_SQL = f"""
WITH s AS ({SPLIT_RATINGS_SQL})
SELECT DISTINCT split, user_id FROM s
WHERE split IN ('val', 'test') AND rating >= 3.0
  AND user_id NOT IN (SELECT user_id FROM s WHERE split = 'train')
"""
