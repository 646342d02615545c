"""Streaming jobs: batch sizes and restarts never change the final tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cinemetric.operators import cleaning, popularity as pop
from cinemetric.plans.similarity import LshSearch
from cinemetric.sources import read_movies, read_ratings
from cinemetric.streaming import  similar


def _chunk_source(spark, data_dir, n_files):
    """Copy the log into ``n_files`` Parquet files, in table order."""
    src = tempfile.mkdtemp(prefix="cinemetric-stream-src-")
    raw = read_ratings(spark, data_dir).withColumn("_row", F.col("_metadata.row_index"))
    total = raw.count()
    per = total // n_files + 1
    for i in range(n_files):
        part = raw.where((F.col("_row") >= i * per) & (F.col("_row") < (i + 1) * per)).drop("_row")
        folder = os.path.join(src, f"chunk-{i:03d}")
        part.coalesce(1).write.parquet(folder)
        (name,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, name), os.path.join(src, f"part-{i:03d}.parquet"))
    return src


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def batch_inputs(spark, sf001):
    raw = read_ratings(spark, sf001)
    movies = read_movies(spark, sf001)
    return raw, movies, cleaning.clean_ratings(raw, movies)


def test_only_pairs_with_a_changed_user_are_scored(spark, tmp_path):
    # Made-up accounts: 1 to 3 and 11 hold nearly the same movies, 4 and 5 are copies.
    index = similar.SimilarityIndex(spark, str(tmp_path), min_items=3, bands=16, rows=1)
    sets = {1: range(10), 2: range(1, 11), 3: range(2, 12), 4: range(50, 60), 5: range(50, 60)}

    def rate(batch_id, users):
        rows = [(u, m, 4.0) for u, movies in users.items() for m in movies]
        frame = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
        index.update(frame.withColumn("rated_at", F.lit("2020-01-01").cast("timestamp")), batch_id)
        return [(r.user1, r.user2, r.similarity) for r in index.top().collect()]

    assert rate(0, sets) == [(4, 5, 1.0), (1, 2, 9 / 11), (2, 3, 9 / 11), (1, 3, 8 / 12)]
    # A repeated rating changes nothing; then user 2 gets user 1's set and one movie more.
    assert rate(1, {1: [0, 1]})[0] == (4, 5, 1.0)
    assert rate(2, {2: [0], 5: [99]}) == [(1, 2, 10 / 11), (4, 5, 10 / 11), (2, 3, 9 / 12), (1, 3, 8 / 12)]
    report = [(r.changed_users, r.new_sets, r.scored_pairs) for r in index.report.read().orderBy("batch").collect()]
    assert report == [(5, 4, 3), (0, 0, 0), (2, 2, 3)]
    keys = {r.class_id for r in index.sets.read_batch(2).collect()}
    assert all({r.c1, r.c2} & keys for r in index.pairs.read_batch(2).collect())
