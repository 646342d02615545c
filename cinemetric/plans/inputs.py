"""Shared inputs of the jobs: clean ratings from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetric.operators import cleaning
from cinemetric.session import work_table
from cinemetric.sources import read_movies, read_ratings


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings of the raw log in ``data_dir``."""
    return cleaning.clean_ratings(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def clean_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings with each user's rows in one partition.

    A user has at most one row per movie of the catalogue. Ordering these rows then needs no
    further shuffle, in which every row would carry its sort key along.
    """
    return clean_ratings(spark, data_dir).repartition("user_id")


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings materialised once, for jobs that read them in several
    branches (otherwise each branch would re-aggregate the whole log)."""
    return work_table(clean_ratings(spark, data_dir), "clean-ratings")
