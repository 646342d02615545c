"""Fair movie ratings: the table, and its test on ratings held out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators import effects
from cinemetric.operators import split as sp
from cinemetric.plans.inputs import clean_table
from cinemetric.plans.splitting import split_of
from cinemetric.sources import commit_table


def fair_movie_ratings(spark: SparkSession, data_dir: str, damping: float = effects.DAMPING) -> DataFrame:
    """Per movie: its ratings, their plain mean, and a mean that allows for who rated it."""
    clean = clean_table(spark, data_dir)
    fitted = effects.fit_effects(clean, damping)
    means = clean.groupBy("movie_id").agg(F.avg("rating").alias("mean_rating"))
    return fitted.movies.join(means, "movie_id").select(
        "movie_id", "n_ratings", "mean_rating", (F.lit(fitted.mean) + F.col("effect")).alias("fair_rating"))


def fair_movie_ratings_job(spark: SparkSession, splits_root: str, out_root: str, damping: float = effects.DAMPING) -> dict:
    """Fit the train set, write both effects, and report the error on val and test beside the plain mean's."""
    fitted = effects.fit_effects(split_of(spark, splits_root, sp.TRAIN), damping)
    commit_table(fitted.users, f"{out_root}/user_effects")
    commit_table(fitted.movies, f"{out_root}/movie_effects")
    report = {"mean": fitted.mean}
    for name in (sp.VAL, sp.TEST):
        errors = fitted.predict(split_of(spark, splits_root, name)).agg(
            F.sqrt(F.avg((F.col("rating") - F.col("predicted")) ** 2)).alias("fitted"),
            F.sqrt(F.avg((F.col("rating") - fitted.mean) ** 2)).alias("plain")).first()
        report |= {f"rmse_{name}": errors.fitted, f"rmse_{name}_of_mean": errors.plain}
    return report
