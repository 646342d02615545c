"""Both factors of the language model against direct computations, on counts made up for the tests."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from cinemetric.llm import language_model as lm


def made_up_counts(shape: tuple[int, ...], seed: int) -> np.ndarray:
    return (np.random.default_rng(seed).pareto(0.8, shape) * 0.7).astype(np.int64).clip(max=50_000)


def test_factor_within_a_class_reaches_its_optimum(spark):
    follows = made_up_counts((lm.SYMBOLS, lm.SYMBOLS), 1)
    classes = np.random.default_rng(2).permutation(np.arange(lm.SYMBOLS) % lm.CLASSES)
    found = lm._fit_symbols(spark, follows, classes)
    share = follows.sum(axis=0) + 0.5
    for c in range(lm.CLASSES):
        own = classes == c
        target = follows[:, own] + 20 * share[own] / share[own].sum()
        assert np.allclose(10.0 ** found[:, own], target / target.sum(axis=1, keepdims=True), rtol=1e-3)


def test_class_factor_follows_the_gradient(spark, monkeypatch):
    contexts = made_up_counts((lm.SYMBOLS, lm.CLASSES, lm.CLASSES), 3)
    monkeypatch.setattr(lm, "STEPS", 2)
    found = lm._fit_classes(spark, contexts)
    buckets, total = lm._pair_buckets(), contexts.sum(axis=(0, 1)) + 1.0
    last, skip, both = np.zeros((lm.SYMBOLS, lm.CLASSES)), np.zeros((lm.CLASSES, lm.CLASSES)), np.zeros((lm.PAIRS, lm.CLASSES))

    def chances():
        odds = total * np.exp(last[:, None] + skip[None] + both[buckets])
        return odds / odds.sum(axis=2, keepdims=True)

    def hashed(counts):
        sums = np.zeros_like(both)
        np.add.at(sums, buckets, counts)
        return sums

    for _ in range(2):
        hoped = chances() * contexts.sum(axis=2, keepdims=True)
        last, skip, both = (
            weight + (add(contexts) - add(hoped)) / (add(contexts) + add(hoped) + 10) * 2 / 3
            for weight, add in ((last, lambda x: x.sum(axis=1)), (skip, lambda x: x.sum(axis=0)), (both, hashed)))
    assert np.allclose(10.0 ** found, chances(), rtol=1e-3)


def test_pair_weights_match_direct_counts(spark):
    rng = np.random.default_rng(4)
    # Made-up words; some always follow each other.
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(w + f" after-{w}" for w in rng.choice(words, 30)) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (60, None), (61, "")], "doc_id long, text string")
    train = docs.where(~lm._held_out()).select("text")
    counts = train.mapInArrow(
        lambda batches: lm._count(batches, ("word", "ending"), lambda x: lm._tokens(x)[:2]), "word long, ending long, n long",
    ).groupBy("word").agg({"ending": "max", "n": "sum"}).toDF("word", "ending", "n")
    top = np.array([lm.END])
    model = lm.Model(np.zeros(0), np.zeros(0), 0, 0, top, np.arange(1), group_size=np.arange(1, lm.GROUPS + 1) * 1000.0)
    found = {np.uint64(r.key % 2**64): r.weight for r in lm._pair_weights(train, counts, model).collect()}

    pairs, contexts, uses = Counter(), defaultdict(Counter), Counter()
    group = {}
    for row in train.collect():
        hashes, endings, starts = lm._tokens(lm.split_words(pa.array([row.text], pa.string()), fold=True))
        pair, context = lm._pair_keys(hashes, endings, starts)
        for word, ending, p, c in zip(hashes, endings, pair, context, strict=True):
            uses[word] += 1
            if word != lm.END:
                pairs[p] += 1
                contexts[c][p] += 1
                group[p] = word, ending, c
    expected = {}
    for context, seen in contexts.items():
        total, left = sum(seen.values()), lm.PRIOR + sum(n == 1 for n in seen.values())
        if total > 1:
            expected[context] = np.log10(left / (total + lm.PRIOR))
        for pair, n in seen.items():
            if n > 1:
                word, ending, _ = group[pair]
                prior = left * (uses[word] + 1) / model.group_size[ending]
                expected[pair] = np.log10((n + prior) / prior)
    assert found.keys() == expected.keys()
    assert all(np.isclose(found[k], expected[k], atol=1e-4) for k in expected)
    assert sum(n > 1 for n in pairs.values()) > 100


def test_scores_do_not_depend_on_which_weights_tasks_hold(spark, monkeypatch):
    rng = np.random.default_rng(5)
    # Made-up words, more than have symbols of their own.
    texts = [" ".join(f"w{k} x{k}" for k in rng.integers(0, 1500, 200)) for _ in range(40)]
    docs = spark.createDataFrame([*enumerate(texts), (40, None), (None, "w1 x1")], "doc_id long, text string")
    whole = {r.doc_id: r for r in lm.score_texts(docs).collect()}
    monkeypatch.setattr(lm, "FREQUENT", 1200)
    joined = {r.doc_id: r for r in lm.score_texts(docs).collect()}
    assert whole.keys() == joined.keys()
    for key, row in whole.items():
        assert np.allclose(row[2:], joined[key][2:])
    assert sum(r.score > r.base_score for r in whole.values()) > 35
