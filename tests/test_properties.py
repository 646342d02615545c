"""Property tests on generated rating tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinemetric.operators import split as sp
from cinemetric.operators import similarity as sim
from cinemetric.plans.similarity import LshSearch

# Generated users: a count of ratings each, over made-up movie ids.
user_counts = st.lists(st.integers(min_value=1, max_value=40), min_size=1, max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(counts=user_counts, seed=st.integers(min_value=0, max_value=10**6))
def test_split_is_complete_disjoint_and_sized(spark, counts, seed):
    rows = [(u, 10 * u + m, 3.0) for u, n in enumerate(counts) for m in range(n)]
    clean = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    got = sp.split_ratings(clean, seed, fanout=4).collect()
    assert len(got) == len(rows)
    assert len({(r.user_id, r.movie_id) for r in got}) == len(rows)
    for u, n in enumerate(counts):
        sizes = [sum(1 for r in got if r.user_id == u and r.split == s) for s in sp.SPLITS]
        assert sizes == [6 * n // 10, 8 * n // 10 - 6 * n // 10, n - 8 * n // 10]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(copies=st.integers(min_value=2, max_value=6), extra=st.integers(min_value=40, max_value=70))
def test_identical_sets_always_collide(spark, copies, extra):
    # Made-up: `copies` accounts with one identical history and one stranger.
    rows = [(u, m, 4.0) for u in range(copies) for m in range(extra)]
    rows += [(99, 500 + m, 4.0) for m in range(extra)]
    clean = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    pairs = {(r.user1, r.user2) for r in LshSearch(clean).candidate_pairs().collect()}
    assert pairs == {(a, b) for a in range(copies) for b in range(a + 1, copies)}


def test_top_pairs_ignore_partitioning(spark, sf001):
    from cinemetric.plans.inputs import clean_ratings

    clean = clean_ratings(spark, sf001)
    a = [tuple(r) for r in LshSearch(clean).top().collect()]
    b = [tuple(r) for r in LshSearch(clean.repartition(3, F.rand(9))).top().collect()]
    assert a == b and sim.DEFAULT_K >= len(a) > 0
