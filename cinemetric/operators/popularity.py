"""Damped-popularity recommender.

A movie's score is ``rating_sum / (n_ratings + beta)`` over the training
ratings: the mean shrunk toward zero, so movies with few ratings rank low
(beta 0 gives the plain mean). Every user gets the same top-k list.

Scoring never builds users x k rows: the list is at most ``k`` rows per
beta, so it is broadcast and joined with the relevant (user, movie) rows on
the movie, which yields exactly the hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.operators import metrics
from cinemetric.operators.cleaning import latest_per_key
from cinemetric.session import cut_lineage

DEFAULT_BETA = 90000.0
DEFAULT_K = 100
DEFAULT_BETAS = [0.0, 10.0, 100.0, 1000.0, 10000.0, 90000.0]


def movie_stats(ratings: DataFrame) -> DataFrame:
    """``movie_id, rating_sum, n_ratings`` over all given ratings."""
    return ratings.groupBy("movie_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings")
    )


def damped_scores(stats: DataFrame, beta: float = DEFAULT_BETA) -> DataFrame:
    return stats.select(
        "movie_id", (F.col("rating_sum") / (F.col("n_ratings") + F.lit(float(beta)))).alias("score")
    )


def top_items(scores: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``movie_id, score, rank``: the ``k`` best, ties by movie id."""
    best = scores.orderBy(F.desc("score"), "movie_id").limit(k)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("score"), "movie_id")).cast("int")
    )
    return ranked.select("movie_id", "score", "rank")


def grid_top_items(stats: DataFrame, betas: list[float], k: int = DEFAULT_K) -> DataFrame:
    """``beta_pos, beta, movie_id, score, rank`` for every beta in one plan.

    The statistics are computed once; each movie row is repeated per beta by
    a generator (no join), and a per-beta ``row_number <= k`` is applied as
    a partial limit before the shuffle.
    """
    grid = F.array(*[F.lit(float(b)) for b in betas])
    expanded = stats.select("*", F.posexplode(grid).alias("beta_pos", "beta"))
    scored = expanded.withColumn("score", F.col("rating_sum") / (F.col("n_ratings") + F.col("beta")))
    order = Window.partitionBy("beta_pos").orderBy(F.desc("score"), "movie_id")
    return (
        scored.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select(F.col("beta_pos").cast("int").alias("beta_pos"), "beta", "movie_id", "score", "rank")
    )


def beta_of(betas: list[float]):
    """The beta at a 0-based ``beta_pos`` of the grid (a literal lookup)."""
    grid = F.array(*[F.lit(float(b)) for b in betas])
    return F.element_at(grid, F.col("beta_pos") + 1)


def grid_user_metrics(split_sets: DataFrame, betas: list[float], k: int = DEFAULT_K,
                      threshold: float = 3.0, splits: list[str] | None = None) -> DataFrame:
    """Per (split, beta, user): metrics of the popularity list built from train.

    Groups are keyed by the integer grid position, not the double beta, so
    the window, the per-user sums and the join with the ground truth share
    one hash partitioning.
    """
    train = split_sets.where(F.col("split") == "train")
    lists = grid_top_items(movie_stats(train), betas, k)
    scored_sets = split_sets if splits is None else split_sets.where(F.col("split").isin(*splits))
    relevant = scored_sets.where(F.col("rating") >= threshold).select("split", "user_id", "movie_id")
    # |betas| * k rows at most: a bounded broadcast.
    hits = relevant.join(F.broadcast(lists.select("beta_pos", "movie_id", "rank")), "movie_id")
    positions = F.sequence(F.lit(0), F.lit(len(betas) - 1))
    truth = metrics.truth_counts(relevant, ["split"]).select(
        "*", F.explode(positions).alias("beta_pos")
    )
    per_user = metrics.user_metrics(
        hits.select("split", "beta_pos", "user_id", "rank"), truth, ["split", "beta_pos"], k
    )
    return per_user.withColumn("beta", beta_of(betas))


def grid_metrics(split_sets: DataFrame, betas: list[float], k: int = DEFAULT_K,
                 threshold: float = 3.0, splits: list[str] | None = None) -> DataFrame:
    """Mean metrics per (split, beta_pos, beta) with ``n_users``."""
    per_user = grid_user_metrics(split_sets, betas, k, threshold, splits).drop("beta")
    groups = metrics.set_names(split_sets.sparkSession, splits).select(
        "split", F.explode(F.sequence(F.lit(0), F.lit(len(betas) - 1))).alias("beta_pos"))
    return metrics.report_all(metrics.summarize(per_user, groups.columns), groups).withColumn("beta", beta_of(betas))


def backtest(valid: DataFrame, beta: float = DEFAULT_BETA, k: int = DEFAULT_K, threshold: float = 3.0) -> DataFrame:
    """``year, n_users, map`` of lists built each year from the ratings before it.

    ``valid`` are all valid ratings, re-ratings included. A year's value of a user and
    movie changes the movie's sum for all later years, so one pass over the log gives
    the statistics of every past. Only movies that are new to a user count as relevant.
    """
    in_utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("rated_at").cast("timestamp_ntz"))
    yearly = latest_per_key(valid.withColumn("year", F.year(in_utc)), "year")
    history = Window.partitionBy("user_id", "movie_id").orderBy("year")
    values = yearly.select("user_id", "movie_id", "year", "rating", F.lag("rating").over(history).alias("before"))
    changes = cut_lineage(values.groupBy("movie_id", "year").agg(
        F.sum(F.col("rating") - F.coalesce("before", F.lit(0.0))).alias("rating_sum"),
        F.count_if(F.col("before").isNull()).alias("n_ratings")))
    years = [r.year for r in changes.select("year").distinct().collect()]
    later = F.filter(F.array(*[F.lit(y) for y in sorted(years)]).cast("array<int>"), lambda y: y > F.col("year"))
    past = changes.select("movie_id", "rating_sum", "n_ratings", F.explode(later).alias("year")).groupBy(
        "year", "movie_id").agg(F.sum("rating_sum").alias("rating_sum"), F.sum("n_ratings").alias("n_ratings"))
    score = F.col("rating_sum") / (F.col("n_ratings") + float(beta))
    order = Window.partitionBy("year").orderBy(F.desc("score"), "movie_id")
    lists = past.withColumn("score", score).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    # The first year has no past, hence no list. At most k rows a year: a bounded broadcast.
    relevant = values.where(
        F.col("before").isNull() & (F.col("rating") >= threshold) & (F.col("year") > min(years, default=0))
    ).select("year", "user_id", "movie_id")
    hits = relevant.join(F.broadcast(lists.select("year", "movie_id", "rank")), ["year", "movie_id"])
    per_user = metrics.user_metrics(hits, metrics.truth_counts(relevant, ["year"]), ["year"], k)
    return metrics.summarize(per_user, ["year"]).select("year", "n_users", "map")


def mark_best(frame: DataFrame, score: str, order_col: str) -> DataFrame:
    """Add ``is_best``: true on the single row with the highest ``score``,
    ties to the smallest ``order_col``. Used on small grid tables."""
    w = Window.orderBy(F.desc_nulls_last(score), order_col)
    return frame.withColumn("is_best", F.row_number().over(w) == 1)
