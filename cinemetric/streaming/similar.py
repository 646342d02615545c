"""The most similar user pairs, kept current while ratings stream in.

A pair's similarity follows from the two movie sets alone, so what is kept are sets and
not users: an index of every set's LSH buckets, and the similarity of every two sets that
share one. Users only point to their set. When a batch adds movies to a user's set,
the user points to another one. If nobody had that set before, its buckets are looked up
in the index, and only these new pairs are scored. Pairs of sets that nobody has any more
drop out of the list at once, and out of the tables when batches are merged. Accounts with
equal sets share one entry, so large groups of copies cost no more than one account.

All tables are batch logs: a restart neither loses nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions import minhash
from cinemetric.operators import similarity as sim
from cinemetric.streaming.batches import BatchLog
from cinemetric.streaming.jobs import commit_changes, start, valid_stream, value_log

MEMBERS = "user_id bigint, class_id string, batch bigint"
SETS = "class_id string, movies array<bigint>, buckets array<string>"
PAIRS = "c1 string, c2 string, similarity double"
REPORT = "batch bigint, changed_users bigint, new_sets bigint, scored_pairs bigint"


def _current(members: DataFrame) -> DataFrame:
    """The set that each user points to now."""
    return members.groupBy("user_id").agg(F.max_by("class_id", "batch").alias("class_id"), F.max("batch").alias("batch"))


class SimilarityIndex:
    """The tables of one stream below ``root``."""

    def __init__(self, spark: SparkSession, root: str, min_items: int = sim.DEFAULT_MIN_ITEMS,
                 bands: int = minhash.BANDS, rows: int = minhash.ROWS_PER_BAND, seed: int = minhash.SEED):
        self.min_items, self.bands, self.rows, self.seed = min_items, bands, rows, seed
        self.rated = value_log(spark, f"{root}/rated")
        self.members = BatchLog(spark, f"{root}/members", MEMBERS, _current)
        self.sets = BatchLog(spark, f"{root}/sets", SETS, lambda sets: self._in_use(sets, "class_id").dropDuplicates(["class_id"]))
        self.pairs = BatchLog(spark, f"{root}/pairs", PAIRS, lambda pairs: self._in_use(pairs, "c1", "c2").distinct())
        self.report = BatchLog(spark, f"{root}/report", REPORT, lambda rows: rows)

    def _in_use(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Rows whose sets all belong to a user now."""
        used = _current(self.members.read()).select("class_id").distinct()
        for column in columns:
            rows = rows.join(used.withColumnRenamed("class_id", column), column, "left_semi")
        return rows

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch of valid ratings. Run again after a stop, it completes what is missing."""
        added = commit_changes(self.rated, batch, batch_id).where("old_rating is null")
        changed = added.select("bucket", "user_id").distinct().persist()
        if not self.sets.has(batch_id):
            touched = [row.bucket for row in changed.select("bucket").distinct().collect()]
            history = self.rated.read().where(F.col("bucket").isin(touched)).join(changed, ["bucket", "user_id"], "left_semi")
            profiles = sim.user_profiles(history.select("user_id", "movie_id").distinct(), self.min_items,
                                         self.bands * self.rows, self.seed).persist()
            self.members.write(profiles.select("user_id", F.col("set_key").alias("class_id"),
                                               F.lit(batch_id).cast("bigint").alias("batch")), batch_id)
            before = _current(self.members.read(before=batch_id)).select(F.col("class_id").alias("set_key"))
            keys = minhash.band_keys(F.col("signature"), self.bands, self.rows)
            new = profiles.join(before, "set_key", "left_anti").dropDuplicates(["set_key"])
            self.sets.write(new.select(F.col("set_key").alias("class_id"), "movies", keys.alias("buckets")), batch_id)
            profiles.unpersist()
        if not self.pairs.has(batch_id):
            self.pairs.write(self._score(self.sets.read_batch(batch_id)), batch_id)
        if not self.report.has(batch_id):
            counts = changed.sparkSession.createDataFrame([(
                batch_id, changed.count(), self.sets.read_batch(batch_id).count(), self.pairs.read_batch(batch_id).count())], REPORT)
            self.report.write(counts, batch_id)
        changed.unpersist()

    def _score(self, new: DataFrame) -> DataFrame:
        """Exact similarities of new sets with all sets in use that share a bucket with them."""
        known = self._in_use(self.sets.read(), "class_id")
        a = new.select(F.col("class_id").alias("a"), F.posexplode("buckets").alias("band", "bucket"))
        b = known.select(F.col("class_id").alias("b"), F.posexplode("buckets").alias("band", "bucket"))
        pairs = a.join(b, ["band", "bucket"]).where("a <> b").select(
            F.least("a", "b").alias("c1"), F.greatest("a", "b").alias("c2"), F.lit(None).cast("int").alias("n_bands")).distinct()
        return sim.class_jaccard(pairs, known.dropDuplicates(["class_id"])).select("c1", "c2", "similarity")

    def top(self, k: int = sim.DEFAULT_K) -> DataFrame:
        """The ``k`` most similar pairs of users as of the last batch."""
        current = _current(self.members.read()).drop("batch")
        sizes = current.groupBy("class_id").agg(F.count("*").alias("n_members"), F.max("user_id").alias("max_member"))
        members = current.join(sizes, "class_id").persist()
        scored = self.pairs.read().distinct()
        return sim.top_pairs(
            sim.within_class_top(members, k).unionByName(sim.across_class_pairs(scored, members, k)), k)


def start_similar_users(spark: SparkSession, stream: DataFrame, movies: DataFrame, out_root: str, checkpoint: str,
                        available_now: bool = True, k: int = sim.DEFAULT_K, **settings):
    """Publish the ``k`` most similar pairs under ``out_root/similar`` after every batch."""
    index = SimilarityIndex(spark, out_root, **settings)
    published = BatchLog(spark, f"{out_root}/similar")

    def handle(batch: DataFrame, batch_id: int) -> None:
        index.update(batch, batch_id)
        if not published.has(batch_id):
            published.write(index.top(k), batch_id)

    return start(valid_stream(stream, movies), handle, checkpoint, available_now)


def read_report(spark: SparkSession, out_root: str) -> DataFrame:
    """Per batch: users whose set grew, sets that nobody had before, and pairs scored."""
    return SimilarityIndex(spark, out_root).report.read()
