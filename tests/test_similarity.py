import itertools
import random

from pyspark.sql import functions as F

from cinemetric.functions import minhash
from cinemetric.operators import exact
from cinemetric.operators import similarity as sim
from cinemetric.plans import similarity, similarity_sql
from tests.oracle import assert_same


def test_hash_family_first_pairs():
    assert minhash.hash_family()[:2] == [(267314816, 1876071746), (1892225822, 1853724250)]


def test_band_key_of_small_band(spark):
    row = spark.range(1).select(minhash.band_keys(F.array(F.lit(1), F.lit(2)), 1, 2)[0].alias("k")).first()
    assert row.k == "486cbd63f94d703d2c84a96dcfa9545100cfdd2d"


def test_similar_users_match_oracle(spark, sf01):
    assert_same(similarity.similar_users(spark, sf01), sf01, similarity_sql.SIMILAR_USERS_SQL)


def test_similar_users_min100_match_oracle(spark, sf01):
    assert_same(similarity.similar_users_min100(spark, sf01), sf01,
                similarity_sql.SIMILAR_USERS_MIN100_SQL, min_rows=0)


def test_signatures_match_oracle(spark, sf001):
    assert_same(similarity.minhash_signatures(spark, sf001), sf001, similarity_sql.MINHASH_SIGNATURES_SQL)


def test_band_keys_match_oracle(spark, sf001):
    assert_same(similarity.lsh_band_keys(spark, sf001), sf001, similarity_sql.LSH_BAND_KEYS_SQL)


def test_buckets_match_oracle(spark, sf01):
    assert_same(similarity.lsh_buckets(spark, sf01), sf01, similarity_sql.LSH_BUCKETS_SQL)


def test_candidates_match_oracle(spark, sf01):
    assert_same(similarity.lsh_candidate_pairs(spark, sf01), sf01, similarity_sql.LSH_CANDIDATE_PAIRS_SQL)
    assert_same(similarity.candidate_jaccard(spark, sf01), sf01, similarity_sql.CANDIDATE_JACCARD_SQL)


def test_stats_match_oracle(spark, sf01):
    assert_same(similarity.lsh_stats(spark, sf01), sf01, similarity_sql.LSH_STATS_SQL)


def test_nearest_user_matches_oracle(spark, sf01):
    assert_same(similarity.nearest_user(spark, sf01), sf01, similarity_sql.NEAREST_USER_SQL)


def _clean_from_sets(spark, sets):
    rows = [(u, m, 4.0) for u, movies in sets.items() for m in movies]
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


def test_copies_and_near_copies_against_brute_force(spark):
    # Made-up sets: a group of six identical accounts, a near copy and strangers.
    base = list(range(1, 41))
    sets = {u: base for u in (10, 3, 7, 12, 5, 20)}
    sets[30] = base[:-1] + [99]
    sets[31] = list(range(200, 245))
    sets[32] = list(range(300, 339))  # below the threshold of 40
    clean = _clean_from_sets(spark, sets)
    search = similarity.LshSearch(clean)
    got = [(r.user1, r.user2, round(r.similarity, 9)) for r in search.top(100).collect()]
    active = {u: set(m) for u, m in sets.items() if len(m) >= 40}
    cands = {(r.user1, r.user2) for r in search.candidate_pairs().collect()}
    brute = sorted(
        ((a, b, round(len(active[a] & active[b]) / len(active[a] | active[b]), 9))
         for a, b in itertools.combinations(sorted(active), 2) if (a, b) in cands),
        key=lambda t: (-t[2], t[0], t[1]),
    )[:100]
    assert got == brute
    # identical sets always collide
    for a, b in itertools.combinations(sorted([10, 3, 7, 12, 5, 20]), 2):
        assert (a, b) in cands


def test_top_k_smaller_than_a_class(spark):
    # Made-up: eight identical accounts; only the first three pairs are wanted.
    sets = {u: list(range(1, 41)) for u in (8, 1, 6, 4, 2, 9, 3, 5)}
    search = similarity.LshSearch(_clean_from_sets(spark, sets))
    got = [(r.user1, r.user2) for r in search.top(3).collect()]
    assert got == [(1, 2), (1, 3), (1, 4)]
    stats = sim.lsh_stats(search.classes).first()
    assert stats.n_users == 8 and stats.n_candidates == 28 and stats.n_candidates_raw == 28 * 8


def test_threshold_edge(spark):
    sets = {1: list(range(39)), 2: list(range(40))}
    active = sim.active_users(_clean_from_sets(spark, sets)).collect()
    assert [r.user_id for r in active] == [2]


def test_exact_matches_all_pairs_oracle(spark, sf01):
    assert_same(similarity.exact_similar_users(spark, sf01), sf01, similarity_sql.EXACT_SIMILAR_USERS_SQL)
    assert_same(similarity.lsh_recall(spark, sf01), sf01, similarity_sql.LSH_RECALL_SQL)


def test_exact_on_tiny_data_fills_with_zero_pairs(spark, sf001):
    assert_same(similarity.exact_similar_users(spark, sf001), sf001, similarity_sql.EXACT_SIMILAR_USERS_SQL)


def test_exact_against_brute_force(spark):
    rng = random.Random(7)
    # Made-up histories: a popular core every user shares part of, plus noise.
    sets = {}
    for u in range(1, 31):
        core = [m for m in range(1, 30) if rng.random() < 0.8]
        sets[u] = sorted(set(core + [rng.randint(100, 400) for _ in range(rng.randint(15, 40))]))
    sets[31] = list(sets[5])
    sets[32] = list(sets[5])
    from cinemetric.operators import exact

    clean = _clean_from_sets(spark, sets)
    search = similarity.LshSearch(clean)
    active = {u: set(m) for u, m in sets.items() if len(m) >= 40}
    for k in (5, 40, 100):
        got = [(r.user1, r.user2, round(r.similarity, 9))
               for r in exact.exact_top_pairs(search.members, search.classes, search.top(k), k).collect()]
        brute = sorted(
            ((a, b, round(len(active[a] & active[b]) / len(active[a] | active[b]), 9))
             for a, b in itertools.combinations(sorted(active), 2)),
            key=lambda t: (-t[2], t[0], t[1]))[:k]
        assert got == brute


def test_user_segments_are_components(spark, sf01):
    search = similarity.LshSearch(similarity.clean_ratings(spark, sf01))
    edges = [(r.user1, r.user2) for r in search.candidate_pairs().where("similarity >= 0.8").collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = sorted((u, min(g), len(g)) for g in groups.values() for u in g)
    got = sorted((r.user_id, r.segment_id, r.segment_size) for r in similarity.user_segments(spark, sf01).collect())
    assert got == want and len(got) > 0


def test_similar_movies_match_oracle(spark, sf01):
    assert_same(similarity.similar_movies(spark, sf01), sf01, similarity_sql.SIMILAR_MOVIES_SQL)


def test_bucket_search_equals_full_listing(spark):
    from cinemetric.plans.similarity import LshSearch

    rng = random.Random(11)
    base = list(range(1, 201))
    # Made-up near copies of one history: each drops a few movies and adds one,
    # so they share most band buckets without being identical.
    sets = {}
    for u in range(1, 121):
        kept = [m for m in base if rng.random() > 0.01]
        sets[u] = sorted(set(kept + [1000 + u]))
    for u in range(200, 230):
        sets[u] = sorted(set(rng.sample(range(300, 900), 60)))
    clean = _clean_from_sets(spark, sets)
    for k in (10, 100, 5000):
        search = LshSearch(clean)
        want = [(r.user1, r.user2, r.similarity) for r in sim.top_pairs(
            search.candidate_pairs(), k).collect()]
        got = [(r.user1, r.user2, r.similarity) for r in search.top(k).collect()]
        assert got == want and len(got) == k


def test_pair_exactly_at_the_bound_is_found(spark):
    from cinemetric.plans.similarity import LshSearch

    # One set inside the other: 255 / 269 has no exact double.
    sets = {1: list(range(1, 270)), 2: list(range(1, 256)), 3: list(range(1000, 1060))}
    search = LshSearch(_clean_from_sets(spark, sets))
    top = exact.exact_top_pairs(search.members, search.classes, search.top(1), 1).collect()
    assert [(r.user1, r.user2, r.similarity) for r in top] == [(1, 2, 255 / 269)]


def test_exact_search_fills_up_with_pairs_that_share_nothing(spark):
    from cinemetric.plans.similarity import LshSearch

    sets = {u: list(range(100 * u, 100 * u + 50)) for u in range(1, 30)}
    sets[30] = sets[29][:-1] + [7]
    search = LshSearch(_clean_from_sets(spark, sets))
    top = exact.exact_top_pairs(search.members, search.classes, search.top(5), 5).collect()
    assert [(r.user1, r.user2) for r in top] == [(29, 30), (1, 2), (1, 3), (1, 4), (1, 5)]


def test_pairs_are_counted_without_listing(spark):
    # Made-up accounts in families of near copies, some of them identical.
    rng = random.Random(3)
    sets = {}
    for family in range(6):
        base = rng.sample(range(2000), 60)
        for member in range(9):
            sets[family * 10 + member] = base[member % 4:]
    search = similarity.LshSearch(_clean_from_sets(spark, sets), bands=6, rows=4)
    stats = sim.lsh_stats(search.classes, search.bands, search.rows).first()
    listed = search.candidate_pairs()
    assert stats.n_candidates == listed.count() > 0
    assert stats.n_candidates_raw == listed.agg({"n_bands": "sum"}).first()[0] > stats.n_candidates


def test_layouts_agree_with_the_search(spark, sf001):
    assert minhash.hash_family(128, 1)[0] == (288545019, 1222356005)
    rows = {(r.bands, r.seed): r for r in similarity.tune_lsh(spark, sf001, ((8, 16), (32, 4))).collect()}
    default = rows[8, minhash.SEED]
    assert default.n_candidates_raw == similarity.lsh_stats(spark, sf001).first().n_candidates_raw
    assert default.n_found == similarity.lsh_recall(spark, sf001).first().n_found
    assert all(rows[32, seed].n_found >= rows[8, seed].n_found for seed in (minhash.SEED, 1))


def test_pairs_of_many_bands_are_counted(spark):
    # Made-up sets: four near copies, one of them twice, and one set apart.
    sets = {u: [*range(u, 40), *range(100, 100 + u)] for u in range(4)} | {4: range(40), 5: range(500, 540)}
    search = similarity.LshSearch(_clean_from_sets(spark, sets), bands=32, rows=2)
    stats = sim.lsh_stats(search.classes, search.bands, search.rows).first()
    assert stats.n_candidates == search.candidate_pairs().count() == 10


def test_nearest_pairs_hold_the_best_partner_of_everyone(spark):
    rng = random.Random(11)
    base = rng.sample(range(400), 60)
    sets = {u: sorted({*rng.sample(base, rng.randint(40, 60)), *rng.sample(range(400), rng.randint(0, 25))}) for u in range(90)}
    search = similarity.LshSearch(_clean_from_sets(spark, sets), bands=32, rows=2)
    entries = sim.band_entries(search.classes, "class_id", search.bands, search.rows)
    everything = {tuple(r) for r in sim.nearest_neighbours(search.members, search.scored_classes).collect()}
    found = exact.nearest_pairs(search.classes, entries)
    assert {tuple(r) for r in sim.nearest_neighbours(search.members, found).collect()} == everything and len(everything) > 80
    assert found.count() < search.class_pairs.count()


def test_no_array_of_raters_in_the_movie_search(spark, sf001, monkeypatch):
    plans = []
    monkeypatch.setattr(exact, "_top", lambda members, scored, k, top=exact._top: plans.append(
        scored._jdf.queryExecution().toString()) or top(members, scored, k))
    similarity.similar_movies(spark, sf001)
    assert len(plans) == 2 and not any("collect_set" in plan for plan in plans)


def test_only_sets_that_share_a_bucket_are_searched(spark, monkeypatch):
    # Made-up sets: two near copies, and thirty that resemble no other.
    sets = {u: range(1000 * u, 1000 * u + 60) for u in range(30)} | {40: range(100_000, 100_200), 41: range(100_000, 100_199)}
    search = similarity.LshSearch(_clean_from_sets(spark, sets))
    searched = []
    monkeypatch.setattr(exact, "neighbour_pairs", lambda classes, groups, pairs=exact.neighbour_pairs: searched.append(
        (classes.count(), groups.select("class_id").distinct().count())) or pairs(classes, groups))
    assert [(r.user1, r.user2, r.similarity) for r in search.top(5).collect()] == [(40, 41, 199 / 200)]
    assert searched == [(2, 2)]
