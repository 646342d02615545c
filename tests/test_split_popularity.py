import pytest
from pyspark.sql import functions as F

from cinemetric.operators import popularity as pop, split as sp
from cinemetric.plans import splitting, splitting_sql
from tests.oracle import assert_same

ORACLE_CASES = [
    (splitting.split_ratings, splitting_sql.SPLIT_RATINGS_SQL),
    (splitting.user_rating_order, splitting_sql.USER_RATING_ORDER_SQL),
    (splitting.user_rating_counts, splitting_sql.USER_RATING_COUNTS_SQL),
    (splitting.split_counts, splitting_sql.SPLIT_COUNTS_SQL),
    (splitting.relevant_movies, splitting_sql.RELEVANT_MOVIES_SQL),
    (splitting.cold_start_users, splitting_sql.COLD_START_USERS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_oracle(spark, sf01, query, sql):
    assert_same(query(spark, sf01), sf01, sql)


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


@pytest.mark.parametrize("n,sizes", [(1, (0, 0, 1)), (2, (1, 0, 1)), (3, (1, 1, 1)),
                                     (4, (2, 1, 1)), (5, (3, 1, 1)), (10, (6, 2, 2))])
def test_split_sizes(spark, n, sizes):
    clean = _ratings(spark, [(7, m, 4.0) for m in range(n)])
    got = {r.split: r["count"] for r in sp.split_ratings(clean).groupBy("split").count().collect()}
    assert tuple(got.get(s, 0) for s in sp.SPLITS) == sizes


def test_split_ignores_partitioning(spark, sf001):
    from cinemetric.plans.inputs import clean_ratings

    clean = clean_ratings(spark, sf001)
    a = sp.split_ratings(clean)
    b = sp.split_ratings(clean.repartition(5, F.rand(1)), fanout=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    positions = sp.user_rating_order(clean).groupBy("user_id").agg(
        F.min("row_num").alias("lo"), F.max("row_num").alias("hi"),
        F.count_distinct("row_num").alias("d"), F.first("user_count").alias("n"))
    assert positions.where("lo != 1 OR hi != n OR d != n").count() == 0


def test_ratings_by_user_are_ordered_without_a_shuffle(spark):
    clean = _ratings(spark, [(user, movie, 4.0) for user in range(5) for movie in range(user, 9)]).repartition("user_id")
    plans = [frame._jdf.queryExecution().executedPlan().toString() for frame in (clean, sp.split_ratings(clean))]
    assert plans[0].count("Exchange") == plans[1].count("Exchange") == 1


def test_split_by_seeds_equals_single_splits(spark):
    clean = _ratings(spark, [(user, movie, 4.0) for user in range(5) for movie in range(user, 9)])
    together = sp.split_by_seeds(clean, [3, 5024])
    for i, seed in enumerate([3, 5024]):
        got = together.select("user_id", "movie_id", F.get("splits", F.lit(i)))
        want = sp.split_ratings(clean, seed).select("user_id", "movie_id", "split")
        assert sorted(got.collect()) == sorted(want.collect())


def test_damping_example(spark):
    stats = pop.movie_stats(_ratings(spark, [(1, 1, 5.0), (2, 2, 4.0), (3, 2, 4.0), (4, 2, 4.0)]))
    at0 = {r.movie_id: r.score for r in pop.damped_scores(stats, 0).collect()}
    at2 = {r.movie_id: r.score for r in pop.damped_scores(stats, 2).collect()}
    assert at0 == {1: 5.0, 2: 4.0}
    assert at2[2] == pytest.approx(2.4) and at2[1] == pytest.approx(5 / 3)


def test_best_beta_ties_to_first(spark):
    # Made-up grid with a tie for the best score.
    grid = spark.createDataFrame([(0, 0.5), (1, 0.7), (2, 0.7)], "beta_pos int, map double")
    best = [r.beta_pos for r in pop.mark_best(grid, "map", "beta_pos").where("is_best").collect()]
    assert best == [1]


def test_sets_without_scored_users_are_reported(spark):
    rows = [(1, 10, 4.0, "train"), (1, 11, 1.0, "val")]
    sets = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, split string")
    got = {(r.split, r.beta): (r.map, r.n_users) for r in pop.grid_metrics(sets, [0.0, 5.0]).collect()}
    assert got == {(s, b): (1.0, 1) if s == "train" else (None, 0) for s in ("train", "val", "test") for b in (0.0, 5.0)}
