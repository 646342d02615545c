"""DuckDB statements stating what the popularity jobs return (test oracles).

Per movie, ``score = sum of train ratings / (their number + beta)``; the top
100 (ties by movie id) go to every user. With hits at ranks p1 < p2 < ...,
``AP = sum_j j / p_j / R`` (R relevant movies, rating >= 3); MAP is the mean
over users with at least one relevant movie.
"""

from cinemetric.plans.cleaning_sql import CLEAN_RATINGS_SQL, VALID_ROWS_SQL
from cinemetric.plans.splitting_sql import SPLIT_RATINGS_SQL, split_sql


def _beta_values(betas) -> str:
    return ", ".join(f"({i}, {float(b)})" for i, b in enumerate(betas))


def _lists(betas, k: int = 100, split: str = SPLIT_RATINGS_SQL) -> str:
    return f"""
    SELECT beta_pos, beta, movie_id, score, rank FROM (
      SELECT g.beta_pos, g.beta, t.movie_id, t.rating_sum / (t.n_ratings + g.beta) AS score,
             row_number() OVER (PARTITION BY g.beta_pos
                                ORDER BY t.rating_sum / (t.n_ratings + g.beta) DESC, t.movie_id) AS rank
      FROM (SELECT movie_id, sum(rating) AS rating_sum, count(*) AS n_ratings
            FROM ({split}) s WHERE split = 'train' GROUP BY movie_id) t
      CROSS JOIN (VALUES {_beta_values(betas)}) g(beta_pos, beta)
    ) WHERE rank <= {k}
    """


def user_metrics_sql(betas, k: int = 100, split: str = SPLIT_RATINGS_SQL) -> str:
    return f"""
    WITH rel AS (SELECT DISTINCT split, user_id, movie_id FROM ({split}) s WHERE rating >= 3.0),
    truth AS (SELECT split, user_id, count(*) AS n_relevant FROM rel GROUP BY split, user_id),
    lists AS ({_lists(betas, k, split)}),
    hits AS (
      SELECT r.split, l.beta_pos, r.user_id, l.rank,
             row_number() OVER (PARTITION BY r.split, l.beta_pos, r.user_id ORDER BY l.rank) AS j
      FROM rel r JOIN lists l ON l.movie_id = r.movie_id),
    sums AS (SELECT split, beta_pos, user_id, count(*) AS n_hits, sum(j / rank) AS prec_sum,
                    sum(1 / log2(rank + 1)) AS dcg
             FROM hits GROUP BY split, beta_pos, user_id),
    ideal AS (SELECT i AS n, sum(1 / log2(i + 1)) OVER (ORDER BY i) AS idcg FROM range(1, {k} + 1) t(i))
    SELECT t.split, g.beta_pos, g.beta, t.user_id, t.n_relevant,
           coalesce(s.n_hits, 0) AS n_hits,
           coalesce(s.prec_sum, 0) / t.n_relevant AS ap,
           coalesce(s.prec_sum, 0) / least(t.n_relevant, {k}) AS map_at_k,
           coalesce(s.n_hits, 0) / {float(k)} AS precision_at_k,
           coalesce(s.n_hits, 0) / t.n_relevant AS recall_at_k,
           coalesce(s.dcg, 0) / i.idcg AS ndcg_at_k
    FROM truth t CROSS JOIN (VALUES {_beta_values(betas)}) g(beta_pos, beta)
    LEFT JOIN sums s ON s.split = t.split AND s.beta_pos = g.beta_pos AND s.user_id = t.user_id
    JOIN ideal i ON i.n = least(t.n_relevant, {k})
    """


def grid_sql(betas, k: int = 100, split: str = SPLIT_RATINGS_SQL) -> str:
    return f"""
    SELECT split, beta_pos, beta, avg(precision_at_k) AS precision_at_k, avg(recall_at_k) AS recall_at_k,
           avg(ndcg_at_k) AS ndcg_at_k, avg(map_at_k) AS map_at_k, avg(ap) AS map, count(*) AS n_users
    FROM ({user_metrics_sql(betas, k, split)}) u GROUP BY split, beta_pos, beta
    """


DEFAULT_BETAS = [0.0, 10.0, 100.0, 1000.0, 10000.0, 90000.0]

MOVIE_TRAIN_STATS_SQL = f"""
SELECT movie_id, sum(rating) AS rating_sum, count(*) AS n_ratings
FROM ({SPLIT_RATINGS_SQL}) s WHERE split = 'train' GROUP BY movie_id
"""

DAMPED_MOVIE_SCORES_SQL = f"""
SELECT movie_id, rating_sum / (n_ratings + 90000.0) AS score FROM ({MOVIE_TRAIN_STATS_SQL}) t
"""

TOP_POPULAR_MOVIES_SQL = f"SELECT movie_id, score, CAST(rank AS INTEGER) AS rank FROM ({_lists([90000.0])}) l"

POPULARITY_RECOMMENDATIONS_SQL = f"""
SELECT u.user_id, CAST(l.rank AS INTEGER) AS rank, l.movie_id
FROM (SELECT DISTINCT user_id FROM ({CLEAN_RATINGS_SQL}) c) u CROSS JOIN ({_lists([90000.0])}) l
"""

TUNE_POPULARITY_SQL = f"""
SELECT beta, map AS map_val, n_users,
       row_number() OVER (ORDER BY map DESC, beta_pos) = 1 AS is_best
FROM ({grid_sql(DEFAULT_BETAS)}) g WHERE split = 'val'
"""

EVALUATE_POPULARITY_SQL = f"SELECT split, map, n_users FROM ({grid_sql([90000.0])}) g"

POPULARITY_USER_AP_SQL = f"""
SELECT split, user_id, n_relevant, n_hits, ap FROM ({user_metrics_sql([90000.0])}) u
"""

POPULARITY_RANKING_METRICS_SQL = f"""
SELECT split, precision_at_k, recall_at_k, ndcg_at_k, map_at_k, map, n_users FROM ({grid_sql([90000.0])}) g
"""

POPULARITY_BASELINE_SQL = f"""
SELECT split, beta, map, n_users, true AS is_best FROM ({grid_sql([90000.0])}) g
"""

MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, sum(rating) AS rating_sum, avg(rating) AS mean_rating
FROM ({CLEAN_RATINGS_SQL}) c GROUP BY movie_id
"""

SPLIT_SEED_STABILITY_SQL = " UNION ALL ".join(
    f"SELECT CAST({seed} AS BIGINT) AS seed, map AS map_val, n_users "
    f"FROM ({grid_sql([90000.0], 100, split_sql(seed))}) g WHERE split = 'val'"
    for seed in (5024, 1, 2, 3, 4)
)

POPULARITY_BACKTEST_SQL = f"""
WITH v AS (SELECT *, CAST(year(rated_at) AS INTEGER) AS y FROM ({VALID_ROWS_SQL}) r),
years AS (SELECT DISTINCT y AS year FROM v),
past AS (
  SELECT year, user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating
  FROM v JOIN years ON v.y < years.year GROUP BY ALL),
present AS (
  SELECT y AS year, user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating FROM v GROUP BY ALL),
lists AS (
  SELECT * FROM (
    SELECT year, movie_id, row_number() OVER (
      PARTITION BY year ORDER BY sum(rating) / (count(*) + 90000.0) DESC, movie_id) AS rank
    FROM past GROUP BY year, movie_id) WHERE rank <= 100),
relevant AS (
  SELECT year, user_id, movie_id FROM present
  WHERE rating >= 3.0 AND year IN (SELECT year FROM past)
    AND NOT EXISTS (SELECT 1 FROM past p WHERE p.year = present.year AND p.user_id = present.user_id
                                           AND p.movie_id = present.movie_id)),
hits AS (
  SELECT year, user_id, rank, row_number() OVER (PARTITION BY year, user_id ORDER BY rank) AS j
  FROM relevant JOIN lists USING (year, movie_id)),
gained AS (SELECT year, user_id, sum(j / rank) AS total FROM hits GROUP BY ALL),
users AS (SELECT year, user_id, count(*) AS n FROM relevant GROUP BY ALL)
SELECT year, count(*) AS n_users, avg(coalesce(total, 0) / n) AS map
FROM users LEFT JOIN gained USING (year, user_id) GROUP BY year
"""
