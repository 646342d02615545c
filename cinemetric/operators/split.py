"""Reproducible per-user train / validation / test split.

Each user's ratings are put in a pseudo-random order given by an MD5 hash of
(seed, user, movie) -- the same on every run, for any partitioning. With n
ratings, position p goes to ``train`` if ``p <= floor(6n/10)``, else ``val``
if ``p <= floor(8n/10)``, else ``test`` (integer arithmetic, so the cut
points are exact).

Positions are numbered user by user, so ratings that lie by user already (see
``plans.inputs.clean_by_user``) are not shuffled again, whatever the number of seeds.
A user has at most one rating per movie of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.keys import hash_fraction, hash_key

DEFAULT_SEED = 5024
DEFAULT_FANOUT = 64
TRAIN, VAL, TEST = "train", "val", "test"
SPLITS = [TRAIN, VAL, TEST]


def user_rating_order(clean: DataFrame, seed: int = DEFAULT_SEED,
                      fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """Clean ratings with ``row_num`` (1..n per user) and ``user_count`` (n).

    Rows are compared by one of ``fanout`` sub-ranges of the hash first, which is
    quicker than by its text; the order is the same for any number of them.
    """
    keyed = clean.select(
        "user_id", "movie_id", "rating",
        hash_key(seed, "user_id", "movie_id").alias("_key"),
        F.floor(hash_fraction(seed, "user_id", "movie_id") * fanout).cast("int").alias("_sub"),
    )
    user = Window.partitionBy("user_id")
    return (
        keyed.withColumn("row_num", F.row_number().over(user.orderBy("_sub", "_key", "movie_id")).cast("bigint"))
        .select("user_id", "movie_id", "rating", "row_num", F.count(F.lit(1)).over(user).alias("user_count"))
    )


def split_label(row_num: Column, n: Column) -> Column:
    """``train`` / ``val`` / ``test`` from position and count, exact integers."""
    six = (n * 6 - F.pmod(n * 6, F.lit(10))) / 10
    eight = (n * 8 - F.pmod(n * 8, F.lit(10))) / 10
    return (
        F.when(row_num <= six, F.lit(TRAIN))
        .when(row_num <= eight, F.lit(VAL))
        .otherwise(F.lit(TEST))
    )


def split_ratings(clean: DataFrame, seed: int = DEFAULT_SEED,
                  fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """``user_id, movie_id, rating, split`` -- one row per clean rating."""
    ordered = user_rating_order(clean, seed, fanout)
    label = split_label(F.col("row_num"), F.col("user_count"))
    return ordered.select("user_id", "movie_id", "rating", label.alias("split"))


def user_rating_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def split_by_seeds(clean: DataFrame, seeds: list[int]) -> DataFrame:
    """``user_id, movie_id, rating, splits``: the set of each rating for every seed, in their order."""
    rows = clean.select("user_id", "movie_id", "rating")
    user = Window.partitionBy("user_id")
    labels = []
    for i, seed in enumerate(seeds):
        order = user.orderBy(hash_key(seed, "user_id", "movie_id"), "movie_id")
        rows = rows.withColumn(f"_{i}", F.row_number().over(order))
        labels.append(split_label(F.col(f"_{i}"), F.col("_n")))
    return rows.withColumn("_n", F.count(F.lit(1)).over(user)).select(
        "user_id", "movie_id", "rating", F.array(*labels).alias("splits"))


def split_counts(clean: DataFrame) -> DataFrame:
    """Set sizes from per-user counts alone (they do not depend on the seed)."""
    per_user = user_rating_counts(clean)
    sizes = per_user.agg(
        F.sum(F.expr("n_ratings * 6 div 10")).alias("train"),
        F.sum(F.expr("n_ratings * 8 div 10 - n_ratings * 6 div 10")).alias("val"),
        F.sum(F.expr("n_ratings - n_ratings * 8 div 10")).alias("test"),
    )
    return sizes.selectExpr(
        "stack(3, 'train', CAST(coalesce(train, 0) AS BIGINT), 'val', CAST(coalesce(val, 0) AS BIGINT), "
        "'test', CAST(coalesce(test, 0) AS BIGINT)) AS (split, n_rows)"
    )


def relevant_items(split_sets: DataFrame, threshold: float = 3.0) -> DataFrame:
    """``split, user_id, relevant``: distinct movies rated at least ``threshold``."""
    return (
        split_sets.where(F.col("rating") >= threshold)
        .groupBy("split", "user_id")
        .agg(F.sort_array(F.collect_set("movie_id")).alias("relevant"))
    )


def cold_start_users(split_sets: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Users with a relevant val or test movie but no train row at all."""
    train_users = split_sets.where(F.col("split") == TRAIN).select("user_id").distinct()
    scored = (
        split_sets.where(F.col("split").isin(VAL, TEST) & (F.col("rating") >= threshold))
        .select("split", "user_id")
        .distinct()
    )
    return scored.join(train_users, "user_id", "left_anti").select("split", "user_id")
