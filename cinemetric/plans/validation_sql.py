"""DuckDB statements stating what the validation jobs return (test oracles).

Pairs with fewer than two shared movies, or a constant side, have no
correlation and are dropped; DuckDB's ``corr`` gives the Pearson value of
the rest.
"""

from cinemetric.plans.cleaning_sql import CLEAN_RATINGS_SQL
from cinemetric.plans.similarity_sql import CANDIDATE_JACCARD_SQL, SIMILAR_USERS_SQL


def _co(pairs_sql: str, keys: str = "") -> str:
    return f"""
    SELECT {keys} p.user1, p.user2, a.movie_id, a.rating AS rating1, b.rating AS rating2
    FROM ({pairs_sql}) p
    JOIN ({CLEAN_RATINGS_SQL}) a ON a.user_id = p.user1
    JOIN ({CLEAN_RATINGS_SQL}) b ON b.user_id = p.user2 AND b.movie_id = a.movie_id
    """


def _corr(co_sql: str, keys: str = "") -> str:
    return f"""
    SELECT {keys} user1, user2, count(*) AS n_common,
           greatest(-1.0, least(1.0, corr(rating2, rating1))) AS corr
    FROM ({co_sql}) c GROUP BY {keys} user1, user2
    HAVING count(*) >= 2 AND min(rating1) < max(rating1) AND min(rating2) < max(rating2)
    """


CO_RATINGS_SQL = _co(SIMILAR_USERS_SQL)

PAIR_CORRELATION_SQL = _corr(CO_RATINGS_SQL)

MEAN_PAIR_CORRELATION_SQL = f"SELECT avg(corr) AS avg_corr, count(*) AS n_pairs FROM ({PAIR_CORRELATION_SQL}) c"

SAMPLE_USERS_SQL = f"""
SELECT user_id, CAST(row_number() OVER (ORDER BY k, user_id) AS INTEGER) AS position FROM (
  SELECT user_id, md5(concat_ws(':', '5024', CAST(user_id AS VARCHAR))) AS k
  FROM (SELECT DISTINCT user_id FROM ({CLEAN_RATINGS_SQL}) c) u
  ORDER BY k, user_id LIMIT 200) s
"""

RANDOM_USER_PAIRS_SQL = f"""
SELECT min(user_id) AS user1, max(user_id) AS user2 FROM ({SAMPLE_USERS_SQL}) s
GROUP BY (position - 1) // 2 HAVING count(*) = 2
"""

VALIDATE_SIMILAR_PAIRS_SQL = f"""
SELECT 'similar' AS cohort, avg(corr) AS avg_corr, count(*) AS n_pairs FROM ({PAIR_CORRELATION_SQL}) s
UNION ALL
SELECT 'random', avg(corr), count(*) FROM ({_corr(_co(RANDOM_USER_PAIRS_SQL))}) r
"""

SIMILARITY_VS_CORRELATION_SQL = f"""
SELECT jaccard_bin, count(*) AS n_pairs, avg(corr) AS avg_corr FROM (
  {_corr(_co(f"SELECT least(floor(similarity * 10), 9) / 10.0 AS jaccard_bin, user1, user2 FROM ({CANDIDATE_JACCARD_SQL}) j", "p.jaccard_bin,"), "jaccard_bin,")}
) c GROUP BY jaccard_bin
"""
