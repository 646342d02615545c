"""Scans of the raw tables: the rating log, the movie catalogue and tags.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Schemas are declared, so Spark never runs an inference
pass and column types never depend on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rating log, every row as stored (nothing is validated here)."""
    return spark.read.schema(schemas.RATINGS).parquet(table_path(data_dir, "ratings"))


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.MOVIES).parquet(table_path(data_dir, "movies"))


def read_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.TAGS).parquet(table_path(data_dir, "tags"))


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """A ratings CSV with a header, read with the declared rating schema.

    Column names in the header must match ``user_id, movie_id, rating,
    rated_at``; missing trailing columns read as null.
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .schema(schemas.RATINGS)
        .csv(path)
    )


def csv_to_parquet(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Convert a ratings CSV (header, declared schema) to a Parquet table at
    ``dst`` -- replacing any previous one once the new one is written -- and
    read it back."""
    from cinemetric.sources.files import commit_table

    commit_table(read_ratings_csv(spark, src), dst)
    return spark.read.schema(schemas.RATINGS).parquet(dst)


# Column layout of a MovieLens-style ratings.csv: ids, stars and a Unix time in seconds.
MOVIELENS_RATINGS = "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT"


def select_ratings(df: DataFrame, user: str, item: str, rating: str | None = None,
                   rated_at: str | None = None) -> DataFrame:
    """Project a rating table with other column names onto ``user_id,
    movie_id[, rating][, rated_at]`` with the declared types.

    ``rated_at`` may name a timestamp column or an integer column of Unix
    seconds.
    """
    cols = [F.col(user).cast("bigint").alias("user_id"), F.col(item).cast("bigint").alias("movie_id")]
    if rating is not None:
        cols.append(F.col(rating).cast("double").alias("rating"))
    if rated_at is not None:
        field = df.schema[rated_at].dataType.simpleString()
        stamp = F.col(rated_at) if field.startswith("timestamp") else F.timestamp_seconds(F.col(rated_at))
        cols.append(stamp.cast("timestamp").alias("rated_at"))
    return df.select(*cols)


def read_movielens_csv(spark: SparkSession, path: str) -> DataFrame:
    """A MovieLens ``ratings.csv`` (``userId,movieId,rating,timestamp``) as
    raw rating rows with the declared rating schema."""
    raw = spark.read.option("header", True).schema(MOVIELENS_RATINGS).csv(path)
    return select_ratings(raw, "userId", "movieId", "rating", "timestamp")


# Column layouts of MovieLens-style movies.csv and tags.csv.
MOVIELENS_MOVIES = "movieId BIGINT, title STRING, genres STRING"
MOVIELENS_TAGS = "userId BIGINT, movieId BIGINT, tag STRING, timestamp BIGINT"


def read_movielens_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """A MovieLens ``movies.csv`` as ``movie_id, title, genres``."""
    raw = spark.read.option("header", True).option("quote", '"').option("escape", '"').schema(
        MOVIELENS_MOVIES).csv(path)
    return raw.select(F.col("movieId").alias("movie_id"), "title", "genres")


def read_movielens_tags_csv(spark: SparkSession, path: str) -> DataFrame:
    """A MovieLens ``tags.csv`` as ``user_id, movie_id, tag, tagged_at``."""
    raw = spark.read.option("header", True).option("quote", '"').option("escape", '"').schema(
        MOVIELENS_TAGS).csv(path)
    return raw.select(
        F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "tag",
        F.timestamp_seconds(F.col("timestamp")).alias("tagged_at"),
    )


def import_movielens(spark: SparkSession, folder: str, data_dir: str) -> dict:
    """Convert a MovieLens folder (``ratings.csv``, ``movies.csv`` and, if
    present, ``tags.csv``) into a data folder of Parquet tables with the
    declared schemas. Returns the row count of each table written."""
    from cinemetric.sources.files import commit_table, path_exists

    counts = {}
    tables = {
        "ratings": read_movielens_csv(spark, f"{folder}/ratings.csv"),
        "movies": read_movielens_movies_csv(spark, f"{folder}/movies.csv"),
    }
    if path_exists(spark, f"{folder}/tags.csv"):
        tables["tags"] = read_movielens_tags_csv(spark, f"{folder}/tags.csv")
    for name, frame in tables.items():
        commit_table(frame, table_path(data_dir, name))
        counts[name] = spark.read.parquet(table_path(data_dir, name)).count()
    return counts
