"""Factors and lists of users from an earlier fit, without fitting again.

The movie factors of a fitted model stay as they are. A user's factors are then the
solution of a small least-squares problem over the user's own ratings, the same one
that the fit solves in its last step. Its sums are taken on Spark, in parts for users
with very many ratings, and tasks solve the problems of many users at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.blocks import best_unrated
from cinemetric.operators.factorization import DEFAULT_K, DEFAULT_REG, dot_products
from cinemetric.session import cut_lineage

#: Ratings of one user that one task adds up.
PART_RATINGS = 10_000
#: A solution is final when no factor moves by more than this share of the largest one.
TOLERANCE = 1e-7
MAX_SWEEPS = 2_000


def _products(features: Column, weight: Column) -> Column:
    """The outer product of ``features`` with itself, times ``weight``, row by row in one array."""
    return F.flatten(F.transform(features, lambda a: F.transform(features, lambda b: a * b * weight)))


def _total(terms: Column) -> Column:
    return Summarizer.sum(array_to_vector(terms))


def user_factors(ratings: DataFrame, movies: DataFrame, reg: float = DEFAULT_REG) -> DataFrame:
    """``user_id, features`` of every user with a rating of a movie in the model.

    ``ratings`` has one row per user and movie, ``movies`` has ``movie_id, features``. A
    rating ``r`` says with confidence ``1 + r`` that the user wants the movie; for all other
    movies the model assumes, with confidence 1, that they do not.
    """
    one = F.lit(1.0).cast("double")
    factors = movies.select("movie_id", F.col("features").cast("array<double>").alias("features"))
    whole = factors.agg(_total(_products(F.col("features"), one)).alias("sums")).first().sums
    known = ratings.join(factors, "movie_id").select("user_id", "movie_id", F.col("rating").cast("double").alias("weight"), "features")
    parts = ratings.groupBy("user_id").agg(F.ceil(F.count("*") / PART_RATINGS).alias("parts"))
    terms = F.concat(_products(F.col("features"), F.col("weight")),
                     F.transform("features", lambda x: x * (1 + F.col("weight"))), F.array(one))
    # A user's ratings meet before they are added up, so that one row of sums per part is moved, not one per rating.
    dealt = known.join(parts, "user_id").withColumn("part", F.pmod(F.xxhash64("movie_id"), "parts")).repartition("user_id", "part")
    sums = dealt.groupBy("user_id", "part").agg(_total(terms).alias("sums")).groupBy("user_id").agg(Summarizer.sum(F.col("sums")).alias("sums"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = np.array(whole)
        rank = int(np.sqrt(len(shared)))
        for batch in batches:
            if not batch.num_rows:
                continue
            table = batch.column("sums").flatten().to_numpy().reshape(batch.num_rows, -1)
            left = (shared + table[:, :rank * rank]).reshape(-1, rank, rank) + reg * table[:, -1, None, None] * np.eye(rank)
            found = non_negative(left, table[:, rank * rank:-1]).astype(np.float32)
            edges = np.arange(batch.num_rows + 1, dtype=np.int32) * rank
            yield pa.record_batch([batch.column("user_id"), pa.ListArray.from_arrays(pa.array(edges), pa.array(found.ravel()))],
                                  names=["user_id", "features"])

    return sums.select("user_id", vector_to_array("sums").alias("sums")).mapInArrow(solve, "user_id bigint, features array<float>")


def non_negative(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each matrix A of ``left`` and vector b of ``right``, the x >= 0 with the least x'Ax / 2 - b'x.

    All problems are solved side by side, one coordinate after the other.
    """
    found, slope = np.zeros_like(right), -right
    scale = np.maximum(np.einsum("nii->ni", left), np.finfo(float).tiny)
    for _ in range(MAX_SWEEPS):
        moved = 0.0
        for i in range(right.shape[1]):
            step = np.maximum(found[:, i] - slope[:, i] / scale[:, i], 0) - found[:, i]
            found[:, i] += step
            slope = slope + step[:, None] * left[:, i]
            moved = max(moved, np.abs(step).max())
        if moved <= TOLERANCE * found.max():
            break
    return found


def refreshed_lists(ratings: DataFrame, movies: DataFrame, reg: float = DEFAULT_REG, k: int = DEFAULT_K) -> DataFrame:
    """``user_id, movies, scores``: the ``k`` movies of the model with the highest scores, best first.

    Rated movies are listed too. Users without a rating of a movie in the model have no row.
    """
    users = cut_lineage(user_factors(ratings, movies, reg))
    best = best_unrated(users, movies.select("movie_id", "features"), ratings.select("user_id", "movie_id").where("false"), k,
                        lambda *block: dot_products(*block, k))
    return best.select("user_id", F.col("best.movie_id").alias("movies"), F.transform("best.loss", lambda x: (-x).cast("float")).alias("scores"))
