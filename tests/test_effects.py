"""User and movie effects against a direct solution, and on ratings held out."""

import numpy as np
import pytest

from cinemetric.operators import effects
from cinemetric.plans import effects as jobs
from cinemetric.plans.inputs import clean_ratings
from cinemetric.plans.splitting import split_ratings_job


def direct(rows, damping):
    """Solve the normal equations at once."""
    users, movies = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(users) + len(movies)))
    for i, (user, movie, _) in enumerate(rows):
        design[i, users.index(user)] = design[i, len(users) + movies.index(movie)] = 1
    ratings = np.array([r[2] for r in rows])
    best = np.linalg.solve(design.T @ design + damping * np.eye(design.shape[1]), design.T @ (ratings - ratings.mean()))
    return ratings.mean(), dict(zip(users, best)), dict(zip(movies, best[len(users):]))


def test_fair_ratings_equal_a_direct_solution(spark, sf001):
    rows = [(r.user_id, r.movie_id, r.rating) for r in clean_ratings(spark, sf001).collect()]
    mean, _, movies = direct(rows, 10)
    table = {r.movie_id: r for r in jobs.fair_movie_ratings(spark, sf001).collect()}
    assert table.keys() == movies.keys()
    assert {m: r.fair_rating for m, r in table.items()} == pytest.approx({m: mean + b for m, b in movies.items()}, rel=1e-4)
    ratings = [r[2] for r in rows if r[1] == rows[0][1]]
    assert (table[rows[0][1]].n_ratings, table[rows[0][1]].mean_rating) == (len(ratings), pytest.approx(np.mean(ratings)))


def test_generous_raters_do_not_lift_a_movie(spark):
    # Made-up ratings: everyone likes movie 1 more than movie 2, but mostly harsh users rated it.
    rows = [(u, 1, 2.5) for u in range(20)] + [(u, 2, 2.0) for u in range(4)] + [(u, 2, 4.5) for u in range(20, 40)] + [(20, 1, 5.0)]
    rows += [(u, m, 1.5 if u < 20 else 4.0) for u in range(40) for m in range(3, 12)]
    frame = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    fitted = effects.fit_effects(frame, damping=1.0)
    _, users, movies = direct(rows, 1)
    found = {r.movie_id: r.effect for r in fitted.movies.collect()}
    assert found == pytest.approx(movies, abs=1e-4) and found[1] > found[2]
    assert {r.user_id: r.effect for r in fitted.users.collect()} == pytest.approx(users, abs=1e-4)
    unknown = spark.createDataFrame([(99, 99, 1.0)], frame.schema)
    assert fitted.predict(unknown).first().predicted == pytest.approx(fitted.mean)
    assert effects.fit_effects(frame.where("false")).movies.isEmpty()


def test_turns_shuffle_sums_and_not_ratings(spark):
    # Made-up ratings; without a threshold, Spark would shuffle both sides of every join.
    ratings = spark.createDataFrame([(u, m, 0.5) for u in range(5) for m in range(5)], "user_id bigint, movie_id bigint, rest double")
    movies = spark.createDataFrame([(m, 0.0) for m in range(5)], "movie_id bigint, effect double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = effects._solve(ratings, movies, "movie_id", "user_id", 10.0)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(user_id#" in plan and "hashpartitioning(movie_id#" not in plan


def test_effects_predict_held_out_ratings(spark, sf001, scratch_dir):
    clean_ratings(spark, sf001).write.parquet(f"{scratch_dir}/clean")
    split_ratings_job(spark, f"{scratch_dir}/clean", f"{scratch_dir}/splits")
    report = jobs.fair_movie_ratings_job(spark, f"{scratch_dir}/splits", f"{scratch_dir}/effects")
    assert report["rmse_val"] < report["rmse_val_of_mean"] and report["rmse_test"] < report["rmse_test_of_mean"]
