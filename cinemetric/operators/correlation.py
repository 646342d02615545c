"""Rating correlation of user pairs, and random control pairs.

A pair's correlation is the Pearson correlation of the two users' clean
ratings over the movies both rated. It is undefined -- and the pair dropped,
without an error -- when they share fewer than two movies or either side's
ratings there are all equal (a zero standard deviation).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.keys import hash_key
from cinemetric.operators.factorization import dense_index
from cinemetric.session import cut_lineage

#: Longest list of pairs that is broadcast.
BROADCAST_PAIRS = 100_000
DEFAULT_SAMPLE = 200
DEFAULT_SEED = 5024
#: Means are compared and returned with so many decimals, so that the order of sums does not matter.
DECIMALS = 12


def co_ratings(pairs: DataFrame, clean: DataFrame, bounded: bool = False,
               keys: tuple[str, ...] = ()) -> DataFrame:
    """``*keys, user1, user2, movie_id, rating1, rating2`` for every movie
    both users of a pair rated.

    ``bounded`` marks a pair list of known small size (a top-k list): it is
    then broadcast, and the ratings are first cut down to the users it
    names, so the whole rating table is never shuffled for a hundred pairs.
    """
    cols = [*keys, "user1", "user2"]
    pairs = pairs.select(*cols)
    left = clean.select(F.col("user_id").alias("user1"), "movie_id", F.col("rating").alias("rating1"))
    right = clean.select(F.col("user_id").alias("user2"), "movie_id", F.col("rating").alias("rating2"))
    if bounded:
        pairs = F.broadcast(pairs)
        left = left.join(F.broadcast(pairs.select("user1").distinct()), "user1", "left_semi")
        right = right.join(F.broadcast(pairs.select("user2").distinct()), "user2", "left_semi")
    first = pairs.join(left, "user1")
    return first.join(right, ["user2", "movie_id"]).select(*cols, "movie_id", "rating1", "rating2")


def is_short(pairs: DataFrame, others: int = 0) -> bool:
    """Whether the pairs, with so many others, are few enough to be sent to every task."""
    return pairs.limit(BROADCAST_PAIRS + 1).count() + others <= BROADCAST_PAIRS


def pair_correlation(co: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``*keys, user1, user2, n_common, corr`` for pairs with a defined value."""
    grouped = co.groupBy(*keys, "user1", "user2").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.min("rating1").alias("_lo1"), F.max("rating1").alias("_hi1"),
        F.min("rating2").alias("_lo2"), F.max("rating2").alias("_hi2"),
        F.covar_pop("rating1", "rating2").alias("_cov"),
        F.stddev_pop("rating1").alias("_sd1"), F.stddev_pop("rating2").alias("_sd2"),
    )
    defined = (F.col("n_common") >= 2) & (F.col("_lo1") < F.col("_hi1")) & (F.col("_lo2") < F.col("_hi2"))
    raw = F.try_divide(F.col("_cov"), F.col("_sd1") * F.col("_sd2"))
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))
    return (
        grouped.where(defined)
        .select(*keys, "user1", "user2", F.col("n_common").cast("bigint").alias("n_common"), corr.alias("corr"))
        .where(F.col("corr").isNotNull())
    )


def mean_correlation(correlations: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Unweighted mean of ``corr`` and the number of pairs (null and 0 if none)."""
    return correlations.groupBy(*keys).agg(
        F.avg("corr").alias("avg_corr"), F.count(F.lit(1)).alias("n_pairs")
    )


def sample_users(clean: DataFrame, n: int = DEFAULT_SAMPLE, seed: int = DEFAULT_SEED) -> DataFrame:
    """``user_id, position``: ``min(n, users)`` distinct users in seeded random order.

    Users are ranked by an MD5 of (seed, user); taking the first ``n`` is a
    top-n with partial limits per task, and positions are numbered over
    those ``n`` rows only.
    """
    users = clean.select("user_id").distinct().withColumn("_key", hash_key(seed, "user_id"))
    picked = users.orderBy("_key", "user_id").limit(n)
    return picked.select(
        "user_id", F.row_number().over(Window.orderBy("_key", "user_id")).cast("int").alias("position")
    )


def random_pairs(sample: DataFrame, n_pairs: int = DEFAULT_SAMPLE // 2) -> DataFrame:
    """Consecutive sampled users paired two by two (positions 1-2, 3-4, ...);
    an odd last user is left out; at most ``n_pairs`` pairs."""
    grouped = sample.withColumn("_pair", F.floor((F.col("position") - 1) / 2)).groupBy("_pair").agg(
        F.min("user_id").alias("user1"), F.max("user_id").alias("user2"), F.count(F.lit(1)).alias("_n")
    )
    return grouped.where((F.col("_n") == 2) & (F.col("_pair") < n_pairs)).select("user1", "user2")


def random_cohorts(clean: DataFrame, cohorts: int, seed: int = DEFAULT_SEED,
                   n_pairs: int = DEFAULT_SAMPLE // 2) -> DataFrame:
    """``cohort, user1, user2``: random pairs of users, each cohort drawn anew from all users.

    No user is in two pairs of a cohort. With fewer than ``2 * n_pairs`` users, a cohort has
    half as many pairs as there are users. A cohort's draw depends on the seed, its number
    and the number of users only, so it is the same for any partitioning.
    """
    users = cut_lineage(dense_index(clean, "user_id"))
    total = users.count()
    size = min(n_pairs, total // 2)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cohort in batch.column("id").to_pylist():
                picked = np.random.default_rng([seed, cohort]).choice(total, 2 * size, replace=False).astype(np.int32)
                yield pa.record_batch([pa.array(np.full(size, cohort)), pa.array(picked[:size]), pa.array(picked[size:])],
                                      names=["cohort", "first", "second"])

    drawn = users.sparkSession.range(cohorts if size else 0).mapInArrow(draw, "cohort bigint, first int, second int")
    named = drawn.join(users.toDF("a", "first"), "first").join(users.toDF("b", "second"), "second")
    return named.select("cohort", F.least("a", "b").alias("user1"), F.greatest("a", "b").alias("user2"))


def cohort_means(cohorts: DataFrame, clean: DataFrame) -> DataFrame:
    """``cohort, avg_corr`` of every cohort with a defined correlation; a pair drawn twice is computed once."""
    cohorts = cut_lineage(cohorts)
    pairs = cohorts.select("user1", "user2").distinct()
    correlations = pair_correlation(co_ratings(pairs, clean, bounded=is_short(pairs)))
    means = mean_correlation(cohorts.join(correlations, ["user1", "user2"]), ("cohort",))
    return means.select("cohort", F.round("avg_corr", DECIMALS).alias("avg_corr"))


def significance(similar_corr: float | None, means: DataFrame) -> DataFrame:
    """One row: how many random cohorts correlate at least as much as ``similar_corr``.

    ``p_value`` counts the similar pairs as one more cohort, so that it is never 0.
    """
    similar = F.lit(None if similar_corr is None else round(similar_corr, DECIMALS)).cast("double")
    reached = F.count_if(F.col("avg_corr") >= similar)
    return means.agg(
        similar.alias("similar_corr"), F.round(F.avg("avg_corr"), DECIMALS).alias("random_corr"), F.count("*").alias("n_cohorts"),
        F.when(similar.isNotNull(), (reached + 1) / (F.count("*") + 1)).alias("p_value"))


def jaccard_bin(similarity) -> F.Column:
    """``floor(similarity * 10) / 10``, with 1.0 in the 0.9 bin."""
    return F.least(F.floor(similarity * 10), F.lit(9)) / 10.0
