"""Declared schemas of the three raw tables and of the derived tables.

Every reader passes one of these to Spark, so no job ever infers a schema
(which would cost an extra pass over the data and could guess wrong types).
"""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RATINGS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("rated_at", TimestampType()),
    ]
)

MOVIES = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)

TAGS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("tag", StringType()),
        StructField("tagged_at", TimestampType()),
    ]
)

PAIRS = StructType(
    [
        StructField("user1", LongType()),
        StructField("user2", LongType()),
        StructField("similarity", DoubleType()),
    ]
)

SPLIT_RATINGS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", DoubleType()),
    ]
)
