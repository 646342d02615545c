import numpy as np
import pytest

from cinemetric.operators import correlation as cor
from cinemetric.plans import validation, validation_sql
from cinemetric.plans.cleaning_sql import CLEAN_RATINGS_SQL
from tests.oracle import assert_same, duck

ORACLE_CASES = [
    (validation.co_ratings, validation_sql.CO_RATINGS_SQL),
    (validation.pair_correlation, validation_sql.PAIR_CORRELATION_SQL),
    (validation.mean_pair_correlation, validation_sql.MEAN_PAIR_CORRELATION_SQL),
    (validation.sample_users, validation_sql.SAMPLE_USERS_SQL),
    (validation.random_user_pairs, validation_sql.RANDOM_USER_PAIRS_SQL),
    (validation.validate_similar_pairs, validation_sql.VALIDATE_SIMILAR_PAIRS_SQL),
    (validation.similarity_vs_correlation, validation_sql.SIMILARITY_VS_CORRELATION_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_oracle(spark, sf01, query, sql):
    assert_same(query(spark, sf01), sf01, sql)


def _clean(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


def test_correlation_by_hand(spark):
    # Made-up ratings of four users over three movies.
    base = [(1, m, r) for m, r in zip((1, 2, 3), (1.0, 2.0, 3.0))]
    others = {2: (2.0, 4.0, 6.0), 3: (3.0, 2.0, 1.0), 4: (1.0, 3.0, 2.0)}
    rows = base + [(u, m, r) for u, rs in others.items() for m, r in zip((1, 2, 3), rs)]
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 4)], "user1 bigint, user2 bigint")
    got = {r.user2: r.corr for r in cor.pair_correlation(cor.co_ratings(pairs, _clean(spark, rows))).collect()}
    assert got[2] == pytest.approx(1.0) and got[3] == pytest.approx(-1.0) and got[4] == pytest.approx(0.5)


def test_undefined_correlations_are_dropped(spark):
    rows = [(1, 1, 3.0), (1, 2, 3.0), (2, 1, 1.0), (2, 2, 5.0),   # constant side
            (3, 1, 2.0), (4, 1, 4.0),                              # one shared movie
            (5, 9, 2.0), (6, 8, 4.0)]                              # nothing shared
    pairs = spark.createDataFrame([(1, 2), (3, 4), (5, 6)], "user1 bigint, user2 bigint")
    corr = cor.pair_correlation(cor.co_ratings(pairs, _clean(spark, rows)))
    assert corr.count() == 0
    mean = cor.mean_correlation(corr).first()
    assert mean.avg_corr is None and mean.n_pairs == 0


def test_small_population(spark):
    rows = [(u, 1, 3.0) for u in range(5)]
    sample = cor.sample_users(_clean(spark, rows), 200)
    pairs = cor.random_pairs(sample, 100).collect()
    assert len(pairs) == 2
    users = [u for p in pairs for u in (p.user1, p.user2)]
    assert len(set(users)) == 4 and all(p.user1 < p.user2 for p in pairs)


def test_significance_against_all_pairs(spark, sf01):
    row = validation.similar_pairs_significance(spark, sf01, cohorts=300).first()
    assert row == validation.similar_pairs_significance(spark, sf01, cohorts=300).first()
    con = duck(sf01)
    every = con.execute(f"""
        WITH clean AS MATERIALIZED ({CLEAN_RATINGS_SQL})
        SELECT corr(a.rating, b.rating) AS corr FROM clean a JOIN clean b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
        GROUP BY a.user_id, b.user_id
        HAVING count(*) > 1 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)""").fetchnumpy()["corr"]
    users = con.execute(f"SELECT count(DISTINCT user_id) FROM ({CLEAN_RATINGS_SQL})").fetchone()[0]
    assert row.n_cohorts == 300 and row.random_corr == pytest.approx(every.mean(), abs=0.02)
    # Cohorts drawn by another generator reach the similar pairs' mean about as often.
    rng = np.random.default_rng(1)
    defined = rng.binomial(100, len(every) / (users * (users - 1) / 2), 4_000)
    chance = np.mean([rng.choice(every, n).mean() >= row.similar_corr for n in defined])
    assert row.p_value == pytest.approx(chance, abs=0.06)


def test_random_cohorts(spark):
    clean = _clean(spark, [(10**10 + u, 1, 3.0) for u in range(7)])
    drawn = {c: [] for c in range(20)}
    for r in cor.random_cohorts(clean, 20).collect():
        assert r.user1 < r.user2
        drawn[r.cohort] += [r.user1, r.user2]
    assert all(len(users) == len(set(users)) == 6 for users in drawn.values())
    assert len({tuple(users) for users in drawn.values()}) > 10
    # Nobody shares two movies here, so that no cohort has a correlation.
    row = cor.significance(0.5, cor.cohort_means(cor.random_cohorts(clean, 20), clean)).first()
    assert (row.similar_corr, row.random_corr, row.n_cohorts, row.p_value) == (0.5, None, 0, 1.0)
    assert cor.significance(None, cor.cohort_means(cor.random_cohorts(clean.where("false"), 5), clean)).first().p_value is None


def test_ratings_are_not_shuffled_for_a_short_list_of_random_pairs(spark, monkeypatch):
    clean = _clean(spark, [(u, m, float(1 + (u * m) % 5)) for u in range(8) for m in range(1, 9)])
    sent = []
    monkeypatch.setattr(cor, "co_ratings", lambda pairs, clean, bounded=False, keys=(), join=cor.co_ratings: sent.append(
        bounded) or join(pairs, clean, bounded, keys))
    means = [cor.cohort_means(cor.random_cohorts(clean, 5), clean).collect()]
    monkeypatch.setattr(cor, "BROADCAST_PAIRS", 2)
    means.append(cor.cohort_means(cor.random_cohorts(clean, 5), clean).collect())
    assert sent == [True, False] and sorted(means[0]) == sorted(means[1]) != []
