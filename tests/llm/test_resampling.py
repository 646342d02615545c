"""Importance resampling against a direct computation, on texts made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from cinemetric.llm import resampling

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    runs = [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def expected_rows(rows, target):
    source, wanted = (collections.Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in rows], target))
    s_all, t_all = source.total() + 10000, wanted.total() + 10000
    scored = []
    for i, text in rows:
        n, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in buckets)
        share = (int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        scored.append((n < 20, -weight - math.floor(-1000 * math.log(-math.log(share))), math.inf if i is None else i, len(buckets), weight))
    scored.sort()
    drawn = sum(not short for short, *_ in scored) * 5 // 100
    return [(None if i == math.inf else i, n, weight, -score, place if place <= drawn else None)
            for place, (_, score, i, n, weight) in enumerate(scored, 1)]


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


def test_draw_equals_a_direct_computation(spark):
    rng = random.Random(2)
    names = ["".join(rng.choice("aeinorst09ÉßZ") for _ in range(rng.randint(1, 8))) for _ in range(400)]

    def prose(low, high):
        return "".join(rng.choice(names) + rng.choice([" ", " ", ", ", "\n", "-", "\x00", "_"]) for _ in range(rng.randint(low, high)))

    texts = [prose(0, 90) for _ in range(300)] + [None, "", " ,.", "é", "long" * 90_000 + " word", "a " * 700_000]
    rows = list(enumerate(texts)) + [(5, texts[5])] * 3 + [(None, prose(30, 40))]
    target = [prose(10, 30) for _ in range(20)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, rank int").repartition(5)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert ordered(found.collect()) == ordered(expected_rows(rows, target))


def test_documents_like_the_target_are_drawn(spark):
    rng = random.Random(3)
    topics = [[f"{topic}{i}" for i in range(50)] for topic in ("sea", "law", "tax", "art")]
    rows = [(i, " ".join(rng.choices(topics[i % 4], k=60))) for i in range(2000)]
    target = spark.createDataFrame([(" ".join(rng.choices(topics[2], k=300)),)], "text string")
    drawn = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string"), target).where("rank is not null")
    assert {r.doc_id % 4 for r in drawn.collect()} == {2} and drawn.count() == 100


def test_crc_of_joined_strings():
    rng = random.Random(4)
    pairs = [(rng.randbytes(rng.randint(0, 9)), rng.randbytes(n)) for n in (0, 1, 2, 7, 255, 256, 70_000)]
    left, right = (np.array([zlib.crc32(x) for x in side], dtype=np.uint32) for side in zip(*pairs))
    joined = resampling.joined_crc(left, right, np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in pairs]


@pytest.mark.parametrize("texts", [[], [None, "", "..."]])
def test_nothing_to_draw(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = resampling.resample(docs, docs).collect()
    assert sorted((r.doc_id, r.n_features, r.weight, r["rank"]) for r in found) == [(i, 0, 0, None) for i in range(len(texts))]
