"""Refreshing recommendations: one fit, then new lists for users who rated something since."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators import cleaning, fold_in
from cinemetric.operators import factorization as fz
from cinemetric.session import cut_lineage
from cinemetric.sources import commit_table, read_movies, read_ratings

DEFAULT_CUTOFF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _fit(spark: SparkSession, data_dir: str, cutoff: datetime, rank: int, reg: float) -> tuple[DataFrame, DataFrame]:
    """Movie factors (``movie_id, features, reg``) and the users of a fit on the ratings before ``cutoff``."""
    before = read_ratings(spark, data_dir).where(F.col("rated_at") < F.lit(cutoff))
    clean = cut_lineage(cleaning.clean_ratings(before, read_movies(spark, data_dir)))
    if clean.isEmpty():
        raise ValueError(f"no valid rating before {cutoff}: nothing to fit a model on")
    indexed = fz.IndexedRatings(clean)
    factors = fz.fit_als(indexed, rank, reg).itemFactors.withColumnRenamed("id", "i")
    return factors.join(indexed.items, "i").select("movie_id", "features", F.lit(reg).alias("reg")), indexed.users.select("user_id")


def _refresh(spark: SparkSession, data_dir: str, factors: DataFrame, fitted: DataFrame, cutoff: datetime, k: int) -> DataFrame:
    raw, movies = read_ratings(spark, data_dir), read_movies(spark, data_dir)
    active = cleaning.valid_rows(raw.where(F.col("rated_at") >= F.lit(cutoff)), movies).select("user_id").distinct()
    # Users go before cleaning, so that only the active users' rows are grouped.
    current = cut_lineage(cleaning.clean_ratings(raw.join(active, "user_id", "left_semi"), movies, raw.count()))
    lists = fold_in.refreshed_lists(current, factors, factors.first().reg, k)
    known = fitted.select("user_id", F.lit(False).alias("is_new"))
    return lists.join(known, "user_id", "left").select("user_id", "movies", "scores", F.coalesce("is_new", F.lit(True)).alias("is_new"))


def refresh_recommendations(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF, k: int = fz.DEFAULT_K) -> DataFrame:
    """Lists of all users who rated something at or after ``cutoff``, by a model fitted on the time before."""
    factors, fitted = _fit(spark, data_dir, cutoff, fz.DEFAULT_RANK, fz.DEFAULT_REG)
    return _refresh(spark, data_dir, cut_lineage(factors), fitted, cutoff, k)


def fit_model_job(spark: SparkSession, data_dir: str, model_path: str, cutoff: datetime = DEFAULT_CUTOFF,
                  rank: int = fz.DEFAULT_RANK, reg: float = fz.DEFAULT_REG) -> dict:
    """Fit on the ratings before ``cutoff`` and save the movie factors and the users the fit knows."""
    factors, fitted = _fit(spark, data_dir, cutoff, rank, reg)
    tables = {"movies": factors, "users": fitted}
    return {name: spark.read.parquet(commit_table(table, f"{model_path}/{name}")).count() for name, table in tables.items()}


def refresh_job(spark: SparkSession, data_dir: str, model_path: str, out_path: str,
                cutoff: datetime = DEFAULT_CUTOFF, k: int = fz.DEFAULT_K) -> dict:
    """Write the lists of users active since ``cutoff``, from a saved model, and count them."""
    factors, fitted = (spark.read.parquet(f"{model_path}/{name}") for name in ("movies", "users"))
    lists = spark.read.parquet(commit_table(_refresh(spark, data_dir, factors, fitted, cutoff, k), out_path))
    return lists.agg(F.count("*").alias("refreshed"), F.count_if("is_new").alias("new_users")).first().asDict()
