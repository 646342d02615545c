"""DuckDB statements stating what the similar-user jobs return (test oracles).

The hash family is embedded as a table of ``(i, a, b)`` rows built from the
same seeded generator; everything else -- signatures, band keys, candidate
pairs and exact Jaccard -- is restated directly, pair by pair, without the
set-class shortcut the Spark jobs use.
"""

from cinemetric.functions.minhash import PRIME, hash_family
from cinemetric.plans.cleaning_sql import CLEAN_RATINGS_SQL

_FAMILY_ROWS = ", ".join(f"({i}, {a}, {b})" for i, (a, b) in enumerate(hash_family()))

SETS_SQL = f"""
SELECT user_id, movie_id FROM ({CLEAN_RATINGS_SQL}) c
"""


# The same search with the roles swapped: movies described by their raters.
MOVIE_SETS_SQL = f"""
SELECT movie_id AS user_id, user_id AS movie_id FROM ({CLEAN_RATINGS_SQL}) c
"""


def _active(min_items: int, sets: str = SETS_SQL) -> str:
    return f"""
    SELECT s.user_id, s.movie_id FROM ({sets}) s
    WHERE s.user_id IN (SELECT user_id FROM ({sets}) x GROUP BY user_id HAVING count(*) >= {min_items})
    """


def _signatures(min_items: int, sets: str = SETS_SQL) -> str:
    return f"""
    SELECT r.user_id, f.i,
           min(((r.movie_id % {PRIME} + {PRIME}) % {PRIME} * f.a + f.b) % {PRIME}) AS h
    FROM ({_active(min_items, sets)}) r CROSS JOIN (VALUES {_FAMILY_ROWS}) f(i, a, b)
    GROUP BY r.user_id, f.i
    """


def _band_keys(min_items: int, sets: str = SETS_SQL, rows: int = 16) -> str:
    return f"""
    SELECT user_id, CAST(i // {rows} AS INTEGER) AS band,
           sha1(string_agg(CAST(h AS VARCHAR), '_' ORDER BY i)) AS bucket
    FROM ({_signatures(min_items, sets)}) s GROUP BY user_id, i // {rows}
    """


def _candidates(min_items: int, sets: str = SETS_SQL, rows: int = 16) -> str:
    return f"""
    SELECT a.user_id AS user1, b.user_id AS user2, CAST(count(*) AS INTEGER) AS n_bands
    FROM ({_band_keys(min_items, sets, rows)}) a JOIN ({_band_keys(min_items, sets, rows)}) b
      ON a.band = b.band AND a.bucket = b.bucket AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id
    """


def _scored(min_items: int, sets: str = SETS_SQL, rows: int = 16) -> str:
    return f"""
    WITH act AS ({_active(min_items, sets)}),
    sizes AS (SELECT user_id, count(*) AS n FROM act GROUP BY user_id),
    cand AS ({_candidates(min_items, sets, rows)}),
    common AS (
      SELECT c.user1, c.user2, count(*) AS n_common
      FROM cand c JOIN act a ON a.user_id = c.user1
                  JOIN act b ON b.user_id = c.user2 AND b.movie_id = a.movie_id
      GROUP BY c.user1, c.user2)
    SELECT c.user1, c.user2, c.n_bands,
           CAST(coalesce(m.n_common, 0) AS BIGINT) AS n_common,
           CAST(s1.n + s2.n - coalesce(m.n_common, 0) AS BIGINT) AS n_union,
           coalesce(m.n_common, 0) / (s1.n + s2.n - coalesce(m.n_common, 0)) AS similarity
    FROM cand c LEFT JOIN common m USING (user1, user2)
    JOIN sizes s1 ON s1.user_id = c.user1 JOIN sizes s2 ON s2.user_id = c.user2
    """


def _top(min_items: int, k: int = 100, sets: str = SETS_SQL, rows: int = 16) -> str:
    return f"""
    SELECT user1, user2, similarity FROM ({_scored(min_items, sets, rows)}) t
    ORDER BY similarity DESC, user1, user2 LIMIT {k}
    """


USER_MOVIE_SETS_SQL = f"""
SELECT user_id, list_sort(list(movie_id)) AS movies, count(*) AS n_movies
FROM ({SETS_SQL}) s GROUP BY user_id
"""

ACTIVE_USERS_SQL = f"""
SELECT user_id, count(*) AS n_movies FROM ({SETS_SQL}) s GROUP BY user_id HAVING count(*) >= 40
"""

MINHASH_SIGNATURES_SQL = f"""
SELECT user_id, list(h ORDER BY i) AS signature FROM ({_signatures(40)}) s GROUP BY user_id
"""

LSH_BAND_KEYS_SQL = _band_keys(40)

LSH_BUCKETS_SQL = f"""
SELECT band, bucket, list_sort(list(user_id)) AS users, count(*) AS n_users
FROM ({_band_keys(40)}) k GROUP BY band, bucket
"""

LSH_CANDIDATE_PAIRS_SQL = _candidates(40)

CANDIDATE_JACCARD_SQL = f"SELECT user1, user2, n_common, n_union, similarity FROM ({_scored(40)}) s"

LSH_STATS_SQL = f"""
SELECT (SELECT count(*) FROM ({ACTIVE_USERS_SQL}) a) AS n_users,
       (SELECT CAST(coalesce(sum(n * (n - 1) / 2), 0) AS BIGINT)
          FROM (SELECT count(*) AS n FROM ({_band_keys(40)}) k GROUP BY band, bucket) b) AS n_candidates_raw,
       (SELECT count(*) FROM ({_candidates(40)}) c) AS n_candidates
"""

SIMILAR_USERS_SQL = _top(40)

SIMILAR_USERS_MIN100_SQL = _top(100)

NEAREST_USER_SQL = f"""
WITH s AS ({_scored(40)}),
both_sides AS (
  SELECT user1 AS user_id, user2 AS neighbor_id, similarity FROM s
  UNION ALL SELECT user2, user1, similarity FROM s)
SELECT user_id, neighbor_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, neighbor_id) AS pick
  FROM both_sides) WHERE pick = 1
"""


def _all_pairs_top(min_items: int, k: int = 100) -> str:
    return f"""
    WITH act AS ({_active(min_items)}),
    sizes AS (SELECT user_id, count(*) AS n FROM act GROUP BY user_id),
    common AS (SELECT a.user_id AS user1, b.user_id AS user2, count(*) AS n_common
               FROM act a JOIN act b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
               GROUP BY a.user_id, b.user_id)
    SELECT s1.user_id AS user1, s2.user_id AS user2,
           coalesce(c.n_common, 0) / (s1.n + s2.n - coalesce(c.n_common, 0)) AS similarity
    FROM sizes s1 JOIN sizes s2 ON s1.user_id < s2.user_id
    LEFT JOIN common c ON c.user1 = s1.user_id AND c.user2 = s2.user_id
    ORDER BY similarity DESC, user1, user2 LIMIT {k}
    """


EXACT_SIMILAR_USERS_SQL = _all_pairs_top(40)

LSH_RECALL_SQL = f"""
WITH e AS ({_all_pairs_top(40)}), l AS ({_top(40)})
SELECT (SELECT count(*) FROM e) AS n_exact,
       (SELECT count(*) FROM e JOIN l USING (user1, user2)) AS n_found,
       (SELECT count(*) FROM e JOIN l USING (user1, user2)) / nullif((SELECT count(*) FROM e), 0) AS recall,
       (SELECT min(similarity) FROM e) AS kth_similarity,
       (SELECT min(similarity) FROM l) AS lsh_kth_similarity
"""


SIMILAR_MOVIES_SQL = f"""
SELECT user1 AS movie1, user2 AS movie2, similarity FROM ({_top(40, 100, MOVIE_SETS_SQL, 4)}) t
"""

STREAM_USER_SIGNATURES_SQL = f"""
SELECT user_id, list(h ORDER BY i) AS signature, max(n) AS n_movies FROM (
  SELECT s.user_id, s.i, s.h, c.n FROM ({_signatures(1)}) s
  JOIN (SELECT user_id, count(*) AS n FROM ({SETS_SQL}) x GROUP BY user_id) c USING (user_id)
) GROUP BY user_id
"""
