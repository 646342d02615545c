"""Readers and writers. Every read declares its schema."""

from cinemetric.sources.tables import (
    csv_to_parquet,
    read_movielens_csv,
    read_movies,
    read_ratings,
    read_ratings_csv,
    read_tags,
    select_ratings,
    table_path,
)

__all__ = [
    "csv_to_parquet",
    "read_movielens_csv",
    "read_movies",
    "read_ratings",
    "read_ratings_csv",
    "read_tags",
    "select_ratings",
    "table_path",
]
