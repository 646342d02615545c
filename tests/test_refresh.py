"""Lists from an earlier fit: factors as the fit itself sets them, and the laws of the lists."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cinemetric.operators import fold_in
from cinemetric.plans import refresh
from cinemetric.plans.inputs import clean_table


def test_least_squares_without_negative_values():
    rng = np.random.default_rng(3)
    roots = rng.normal(size=(50, 12, 5))
    left, right = np.einsum("nki,nkj->nij", roots, roots) + 0.1 * np.eye(5), rng.normal(size=(50, 5))
    found = fold_in.non_negative(left, right)
    slope = np.einsum("nij,nj->ni", left, found) - right
    assert (found >= 0).all() and (found == 0).any()
    assert (slope > -1e-5).all() and np.abs(slope * found).max() < 1e-5


def test_refreshed_users(spark, sf001, scratch_dir):
    model = f"{scratch_dir}/model"
    sizes = refresh.fit_model_job(spark, sf001, model)
    report = refresh.refresh_job(spark, sf001, model, f"{scratch_dir}/lists")
    rows = spark.read.parquet(f"{scratch_dir}/lists").collect()
    assert report == {"refreshed": len(rows), "new_users": sum(r.is_new for r in rows)}
    clean = clean_table(spark, sf001)
    since = {r.user_id for r in clean.where(F.col("rated_at") >= F.lit(refresh.DEFAULT_CUTOFF)).select("user_id").distinct().collect()}
    known = {r.user_id for r in spark.read.parquet(f"{model}/users").collect()}
    assert {r.user_id for r in rows} == since
    for r in rows:
        assert r.is_new == (r.user_id not in known)
        assert len(set(r.movies)) == len(r.movies) == len(r.scores) == min(100, sizes["movies"])
        assert r.scores == sorted(r.scores, reverse=True) and r.scores[-1] >= 0


def test_users_without_a_movie_of_the_model(spark):
    # Made-up factors: user 1 rated both movies, user 2 only one that the model does not know.
    movies = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "movie_id bigint, features array<float>")
    ratings = spark.createDataFrame([(1, 1, 5.0), (1, 2, 0.5), (2, 9, 5.0)], "user_id bigint, movie_id bigint, rating double")
    assert [(r.user_id, r.movies) for r in fold_in.refreshed_lists(ratings, movies, k=5).collect()] == [(1, [1, 2])]
    assert fold_in.refreshed_lists(ratings.where("false"), movies).isEmpty()
