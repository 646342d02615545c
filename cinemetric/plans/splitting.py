"""Split jobs: per-user order, counts, the three sets and their ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators import split as sp
from cinemetric.plans.inputs import clean_by_user, clean_ratings
from cinemetric.session import cut_lineage
from cinemetric.sources import read_clean_table, read_splits, write_splits


def split_sets(spark: SparkSession, data_dir: str, seed: int = sp.DEFAULT_SEED) -> DataFrame:
    """The train / val / test sets of ``data_dir``'s clean ratings.

    The split is materialised once (in the shared checkpoint folder, when the
    session names one) so that every consumer reads the same written rows
    instead of recomputing the ordering.
    """
    return cut_lineage(sp.split_ratings(clean_by_user(spark, data_dir), seed))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, movie_id, rating, split``: the 60/20/20 per-user split."""
    return split_sets(spark, data_dir)


def user_rating_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean rating's position 1..n in its user's seeded order."""
    return sp.user_rating_order(clean_by_user(spark, data_dir)).select("user_id", "movie_id", "row_num")


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings per user."""
    return sp.user_rating_counts(clean_ratings(spark, data_dir))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of train, val and test."""
    return sp.split_counts(clean_ratings(spark, data_dir))


def relevant_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per set and user, the distinct movies rated at least 3.0."""
    return sp.relevant_items(split_sets(spark, data_dir))


def cold_start_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users scored on val or test who have no train rating."""
    return sp.cold_start_users(split_sets(spark, data_dir))


def split_ratings_job(spark: SparkSession, clean_path: str, out_root: str,
                      seed: int = sp.DEFAULT_SEED) -> dict:
    """Split the clean table at ``clean_path`` and write the three sets.

    The sets are written once, partitioned by ``split``; a rerun writes the
    same rows. Returns the size of each set, read back from the written table.
    """
    clean = read_clean_table(spark, clean_path).repartition("user_id")
    write_splits(sp.split_ratings(clean, seed), out_root)
    counts = read_splits(spark, out_root).groupBy("split").count().collect()
    return {r["split"]: r["count"] for r in counts}


def split_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One written set, as ``user_id, movie_id, rating``."""
    return read_splits(spark, root).where(F.col("split") == name).select("user_id", "movie_id", "rating")
