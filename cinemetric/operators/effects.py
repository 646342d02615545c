"""How good a movie is, apart from how generous its raters are.

A rating is the overall mean plus a user effect plus a movie effect. Both are fitted
together by damped least squares: in turn, all user effects are solved for given movie
effects and the other way round, each with one join and one aggregate over the ratings.

Adding a constant to all users and taking it from all movies leaves every prediction as it
is, and plain turns would correct that only slowly. The damping alone decides it, so its best
value is known at once and applied after each turn.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.session import cut_lineage, sent_whole

DAMPING = 10.0
#: The fit ends when no movie effect changes by more than this in a turn.
TOLERANCE = 1e-5


@dataclass
class Effects:
    """The fitted model: ``users`` has ``user_id, effect``, ``movies`` has ``movie_id, n_ratings, effect``."""

    mean: float
    users: DataFrame
    movies: DataFrame

    def predict(self, ratings: DataFrame) -> DataFrame:
        """``ratings`` with ``predicted``; unknown users and movies have no effect."""
        users, movies = (frame.select(key, F.col("effect").alias(name)) for frame, key, name in (
            (self.users, "user_id", "_user"), (self.movies, "movie_id", "_movie")))
        both = F.coalesce("_user", F.lit(0.0)) + F.coalesce("_movie", F.lit(0.0))
        return ratings.join(users, "user_id", "left").join(movies, "movie_id", "left").withColumn(
            "predicted", F.lit(self.mean) + both).drop("_user", "_movie")


def _solve(ratings: DataFrame, known: DataFrame, known_key: str, key: str, damping: float) -> DataFrame:
    """The best effects of ``key`` when those of ``known_key`` are given.

    Known effects are sent to the ratings, so that tasks hand on sums and not single ratings.
    """
    rest = ratings.join(sent_whole(known.select(known_key, "effect")), known_key)
    return rest.groupBy(key).agg(F.count("*").alias("n_ratings"), F.sum(F.col("rest") - F.col("effect")).alias("total")).select(
        key, "n_ratings", (F.col("total") / (F.col("n_ratings") + damping)).alias("effect"))


def fit_effects(ratings: DataFrame, damping: float = DAMPING) -> Effects:
    """Fit both effects to ``user_id, movie_id, rating``, one row per user and movie."""
    mean = ratings.agg(F.avg("rating").alias("mean")).first().mean or 0.0
    # With a user's ratings in one place, every turn moves one sum per user.
    ratings = cut_lineage(ratings.select("user_id", "movie_id", (F.col("rating") - mean).alias("rest")).repartition("user_id"))
    movies = cut_lineage(ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings"), F.lit(0.0).alias("effect")))
    while True:
        users = cut_lineage(_solve(ratings, movies, "movie_id", "user_id", damping))
        solved = _solve(ratings, users, "user_id", "movie_id", damping)
        before = movies.select("movie_id", F.col("effect").alias("before"))
        solved = cut_lineage(solved.join(before, "movie_id"))
        sums = [frame.agg(F.sum("effect").alias("total"), F.count("*").alias("n")).first() for frame in (users, solved)]
        shift = ((sums[1].total or 0.0) - (sums[0].total or 0.0)) / max(1, sums[0].n + sums[1].n)
        effect: Column = F.col("effect") - shift
        change = solved.agg(F.max(F.abs(effect - F.col("before"))).alias("most")).first().most or 0.0
        movies = solved.select("movie_id", "n_ratings", effect.alias("effect"))
        if change <= TOLERANCE:
            return Effects(mean, users.select("user_id", (F.col("effect") + shift).alias("effect")), movies)
