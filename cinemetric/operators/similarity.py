"""Similar users by the set of movies rated: MinHash, banded LSH, exact Jaccard.

Pipeline (all DataFrame operations, no Python in the hot path):

1. ``user_profiles``: each user's movie count, 128 MinHash minima and sorted
   movie set. Each user's ratings are brought into one partition first, and the
   minima are plain ``min`` aggregates there; nobody has more rows than the catalogue.
2. ``set_classes``: users with identical movie sets are collapsed into one
   class. Identical sets have identical signatures and fall into the same
   bucket in every band, so a group of copied accounts would otherwise
   produce a quadratic number of pairs in all eight bands.
3. ``class_candidates``: classes that share a band bucket (self equi-join
   on (band, bucket)), each class pair once with the number of shared bands.
4. ``class_jaccard``: exact Jaccard of each candidate class pair from the
   sorted sets.
5. User pairs follow from classes: all pairs inside a class score 1.0 and
   share all bands; a class pair's score holds for every member pair.
   Listing all user pairs (``candidate_pairs``) expands the classes;
   the top-k search expands only the few members
   that can reach the top k, so its cost does not grow with class size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions import minhash

DEFAULT_MIN_ITEMS = 40
DEFAULT_K = 100


def user_movie_sets(clean: DataFrame) -> DataFrame:
    """``user_id, movies`` (distinct movie ids ascending), ``n_movies``."""
    return (
        clean.groupBy("user_id")
        .agg(F.sort_array(F.collect_set("movie_id")).alias("movies"))
        .withColumn("n_movies", F.size("movies").cast("bigint"))
    )


def active_users(clean: DataFrame, min_items: int = DEFAULT_MIN_ITEMS) -> DataFrame:
    """Users with at least ``min_items`` distinct movies (clean ratings hold
    one row per user and movie, so a row count is a distinct count)."""
    return (
        clean.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_movies"))
        .where(F.col("n_movies") >= min_items)
    )


def rated_movies(clean: DataFrame) -> DataFrame:
    """``user_id, movie_id`` with each user's rows in one partition.

    Two numbers a rating are shuffled. Minima gathered before a shuffle would be sixteen for
    each of a user's hash groups and each task with one of their ratings: most ratings of
    ordinary users lie alone in their task.
    """
    return clean.select("user_id", "movie_id").repartition("user_id")


def minhash_signatures(clean: DataFrame, min_items: int = DEFAULT_MIN_ITEMS,
                       num_hashes: int = minhash.NUM_HASHES,
                       seed: int = minhash.SEED) -> DataFrame:
    """``user_id, signature`` for every user with at least ``min_items`` movies.

    The count comes with the minima: no join back to an active-user list is needed.
    """
    return minhash.signatures(rated_movies(clean), num_hashes, seed).where(F.col("n_movies") >= min_items).select("user_id", "signature")


def user_profiles(clean: DataFrame, min_items: int = DEFAULT_MIN_ITEMS,
                  num_hashes: int = minhash.NUM_HASHES,
                  seed: int = minhash.SEED) -> DataFrame:
    """Active users with ``movies`` (sorted set), ``n_movies``, ``signature``
    and ``set_key`` (SHA-256 of the sorted set, equal exactly for equal sets)."""
    rated = rated_movies(clean)
    signatures = minhash.signatures(rated, num_hashes, seed).where(F.col("n_movies") >= min_items)
    sets = rated.groupBy("user_id").agg(F.sort_array(F.collect_set("movie_id")).alias("movies"))
    return signatures.join(sets, "user_id").select(
        "user_id", "movies", "n_movies", "signature",
        F.sha2(F.array_join(F.col("movies").cast("array<string>"), ","), 256).alias("set_key"))


def band_entries(signatures: DataFrame, key: str = "user_id", bands: int = minhash.BANDS,
                 rows: int = minhash.ROWS_PER_BAND) -> DataFrame:
    """``key, band, bucket``: one row per band (``bands`` rows per input row)."""
    return signatures.select(
        key, F.posexplode(minhash.band_keys(F.col("signature"), bands, rows)).alias("band", "bucket")
    ).withColumn("band", F.col("band").cast("int"))


def shared_entries(classes: DataFrame, bands: int = minhash.BANDS,
                   rows: int = minhash.ROWS_PER_BAND) -> DataFrame:
    """``class_id, band, bucket`` of the buckets that hold at least two classes; no other has a pair of them."""
    bucket = Window.partitionBy("band", "bucket")
    entries = band_entries(classes, "class_id", bands, rows).withColumn("_n", F.count(F.lit(1)).over(bucket))
    return entries.where(F.col("_n") > 1).drop("_n")


def set_classes(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse identical movie sets.

    Returns ``(classes, members)``. ``classes``: ``class_id`` (smallest member
    id), ``n_members``, ``max_member``, ``movies``, ``n_movies``,
    ``signature``. ``members``: ``user_id, class_id``. The grouping is a
    partial aggregation, and the join back is on the set key, which adaptive
    execution splits if one class is very large.
    """
    classes = profiles.groupBy("set_key").agg(
        F.min("user_id").alias("class_id"),
        F.max("user_id").alias("max_member"),
        F.count(F.lit(1)).alias("n_members"),
        F.first("movies").alias("movies"),
        F.first("n_movies").alias("n_movies"),
        F.first("signature").alias("signature"),
    )
    members = profiles.select("user_id", "set_key").join(
        classes.select("set_key", "class_id", "n_members", "max_member"), "set_key"
    ).drop("set_key")
    return classes.drop("set_key"), members


def class_candidates(classes: DataFrame, bands: int = minhash.BANDS,
                     rows: int = minhash.ROWS_PER_BAND) -> DataFrame:
    """Distinct class pairs ``c1 < c2`` sharing a bucket, with ``n_bands``."""
    entries = band_entries(classes, "class_id", bands, rows)
    left = entries.select(F.col("class_id").alias("c1"), "band", "bucket")
    right = entries.select(F.col("class_id").alias("c2"), "band", "bucket")
    return (
        left.join(right, ["band", "bucket"])
        .where(F.col("c1") < F.col("c2"))
        .groupBy("c1", "c2")
        .agg(F.count(F.lit(1)).cast("int").alias("n_bands"))
    )


def class_jaccard(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Exact Jaccard of class pairs: ``c1, c2, n_bands, n_common, n_union,
    similarity``. Sets are joined in only after the pairs are distinct."""
    sets = classes.select("class_id", "movies")
    scored = (
        pairs.join(sets.withColumnRenamed("class_id", "c1").withColumnRenamed("movies", "m1"), "c1")
        .join(sets.withColumnRenamed("class_id", "c2").withColumnRenamed("movies", "m2"), "c2")
    )
    n_common = F.size(F.array_intersect("m1", "m2")).cast("bigint")
    n_union = F.size(F.array_union("m1", "m2")).cast("bigint")
    return scored.select(
        "c1", "c2", "n_bands",
        n_common.alias("n_common"), n_union.alias("n_union"),
    ).withColumn(
        "similarity",
        F.coalesce(F.try_divide(F.col("n_common").cast("double"), F.col("n_union").cast("double")),
                   F.lit(0.0)),
    )


def _ordered(a, b):
    return F.least(a, b).alias("user1"), F.greatest(a, b).alias("user2")


def inside_class_pairs(members: DataFrame, classes: DataFrame, bands: int = minhash.BANDS) -> DataFrame:
    """All pairs of users with identical sets: ``user1 < user2, n_bands,
    n_common, n_union, similarity`` (1.0, sharing every band)."""
    m = members.select("user_id", "class_id")
    return (
        m.alias("a").join(m.alias("b"), "class_id")
        .where(F.col("a.user_id") < F.col("b.user_id"))
        .join(classes.select("class_id", "n_movies"), "class_id")
        .select(
            F.col("a.user_id").alias("user1"), F.col("b.user_id").alias("user2"),
            F.lit(bands).cast("int").alias("n_bands"),
            F.col("n_movies").alias("n_common"), F.col("n_movies").alias("n_union"),
            F.lit(1.0).alias("similarity"),
        )
    )


def across_class_user_pairs(members: DataFrame, scored_classes: DataFrame) -> DataFrame:
    """Every member pair of every scored class pair, with the pair's score."""
    m = members.select("user_id", "class_id")
    return (
        scored_classes.join(m.withColumnRenamed("class_id", "c1").withColumnRenamed("user_id", "u1"), "c1")
        .join(m.withColumnRenamed("class_id", "c2").withColumnRenamed("user_id", "u2"), "c2")
        .select(*_ordered(F.col("u1"), F.col("u2")), "n_bands", "n_common", "n_union", "similarity")
    )


def candidate_pairs(members: DataFrame, classes: DataFrame, scored_classes: DataFrame,
                    bands: int = minhash.BANDS) -> DataFrame:
    """Every distinct user pair sharing a bucket in at least one band:
    ``user1 < user2, n_bands, n_common, n_union, similarity``.

    This lists the pairs themselves, so its size is the number of candidate
    pairs; the top-k search below does not go through it.
    """
    return inside_class_pairs(members, classes, bands).unionByName(
        across_class_user_pairs(members, scored_classes)
    )


def _first_members(members: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest member ids of each class (a per-group limit that
    Spark applies partially before the shuffle)."""
    w = Window.partitionBy("class_id").orderBy("user_id")
    return (
        members.withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") <= n)
        .drop("_pos")
    )


def within_class_top(members: DataFrame, k: int) -> DataFrame:
    """The first ``k`` same-class pairs in (user1, user2) order, all at 1.0.

    Their first ids are the ``k`` smallest members that are not the largest
    of their class; each such member is among the first ``k`` of its class
    and its partners among the first ``2k``. So only ``2k`` members of at
    most ``k`` classes are paired, however large a class is.
    """
    starters = (
        members.where(F.col("user_id") < F.col("max_member"))
        .select("user_id", "class_id")
        .orderBy("user_id")
        .limit(k)
    )
    classes_needed = starters.select("class_id").distinct()
    pool = _first_members(
        members.join(F.broadcast(classes_needed), "class_id", "left_semi").select("user_id", "class_id"),
        2 * k,
    )
    return (
        F.broadcast(starters).alias("s")
        .join(pool.alias("p"), "class_id")
        .where(F.col("s.user_id") < F.col("p.user_id"))
        .select(F.col("s.user_id").alias("user1"), F.col("p.user_id").alias("user2"),
                F.lit(1.0).alias("similarity"))
    )


def across_class_pairs(scored_classes: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """User pairs of distinct classes that can reach the top ``k``.

    All member pairs of a class pair share one score; ordered by ids, the
    first ``k`` of them only use each class's ``k`` smallest members.
    """
    pool = _first_members(members.select("user_id", "class_id"), k)
    return (
        scored_classes.select("c1", "c2", "similarity")
        .join(pool.withColumnRenamed("class_id", "c1").withColumnRenamed("user_id", "u1"), "c1")
        .join(pool.withColumnRenamed("class_id", "c2").withColumnRenamed("user_id", "u2"), "c2")
        .select(*_ordered(F.col("u1"), F.col("u2")), "similarity")
    )


def top_pairs(scored: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` highest similarities, ties by ``user1`` then ``user2``."""
    return (
        scored.select("user1", "user2", "similarity")
        .orderBy(F.desc("similarity"), "user1", "user2")
        .limit(k)
    )


def lsh_buckets(members: DataFrame, classes: DataFrame, bands: int = minhash.BANDS,
                rows: int = minhash.ROWS_PER_BAND) -> DataFrame:
    """``band, bucket, users`` (ascending), ``n_users`` for every non-empty bucket."""
    entries = band_entries(classes, "class_id", bands, rows)
    per_user = entries.join(members.select("user_id", "class_id"), "class_id")
    return per_user.groupBy("band", "bucket").agg(
        F.sort_array(F.collect_list("user_id")).alias("users"),
        F.count(F.lit(1)).alias("n_users"),
    )


def _pairs_across(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    """The number of user pairs of different classes that share a bucket, by inclusion and exclusion."""
    # A bucket with one class holds no pair of classes, so most classes drop out here.
    shared = (
        entries.join(buckets.where(F.col("n_classes") > 1).select("band", "bucket"), ["band", "bucket"], "left_semi")
        .groupBy("class_id", "n_members")
        .agg(F.sort_array(F.collect_list(F.concat_ws(":", "band", "bucket"))).alias("keys"))
    )
    chosen = F.filter("keys", lambda _, i: F.getbit(F.col("combination"), i) == 1)
    agreeing = (
        shared.withColumn("combination", F.explode(F.expr("sequence(1, shiftleft(1, size(keys)) - 1)")))
        .select("n_members", chosen.alias("chosen"))
        .groupBy(F.sha1(F.array_join("chosen", ",")).alias("key"), (F.size("chosen") % 2).alias("odd"))
        .agg(F.expr("(sum(n_members) * sum(n_members) - sum(n_members * n_members)) div 2").alias("pairs"))
    )
    return agreeing.agg(
        F.coalesce(F.sum(F.when(F.col("odd") == 1, F.col("pairs")).otherwise(-F.col("pairs"))), F.lit(0))
        .cast("bigint").alias("across")
    )


def lsh_stats(classes: DataFrame, bands: int = minhash.BANDS, rows: int = minhash.ROWS_PER_BAND) -> DataFrame:
    """Active users, raw candidate count (a pair counts once per shared band) and
    distinct candidate count, without listing any pair.

    Pairs that share at least one bucket are counted by inclusion and exclusion: for
    each combination of bands, the pairs that agree on all of them are added for an odd
    number of bands and subtracted for an even one. The number of combinations
    doubles with each band, so from 17 bands on the pairs of different sets are listed
    and counted instead.
    """
    entries = band_entries(classes, "class_id", bands, rows).join(
        classes.select("class_id", "n_members"), "class_id"
    )
    buckets = entries.groupBy("band", "bucket").agg(
        F.sum("n_members").alias("n"), F.count(F.lit(1)).alias("n_classes"))
    raw = buckets.agg(
        F.coalesce(F.sum(F.expr("n * (n - 1) div 2")), F.lit(0)).cast("bigint").alias("n_candidates_raw")
    )
    users = classes.agg(
        F.coalesce(F.sum("n_members"), F.lit(0)).cast("bigint").alias("n_users"),
        F.coalesce(F.sum(F.expr("n_members * (n_members - 1) div 2")), F.lit(0)).cast("bigint").alias("inside"),
    )
    across = _pairs_across(entries, buckets) if bands <= 16 else class_candidates(classes, bands, rows).join(
        classes.select(F.col("class_id").alias("c1"), F.col("n_members").alias("n1")), "c1").join(
        classes.select(F.col("class_id").alias("c2"), F.col("n_members").alias("n2")), "c2").agg(
        F.coalesce(F.sum(F.col("n1") * F.col("n2")), F.lit(0)).cast("bigint").alias("across"))
    # Three one-row aggregates side by side: joined on a constant key.
    one = F.lit(1).alias("_one")
    return (
        users.select("*", one)
        .join(raw.select("*", one), "_one")
        .join(across.select("*", one), "_one")
        .select("n_users", "n_candidates_raw",
                (F.col("inside") + F.col("across")).cast("bigint").alias("n_candidates"))
    )


def common_raters(pairs: DataFrame, rated: DataFrame, sizes: DataFrame) -> DataFrame:
    """``c1, c2, similarity``: Jaccard of pairs of sets, counted by joining their elements.

    ``rated`` has a row per set (``user_id``) and element (``movie_id``), ``sizes`` the
    number of elements (``class_id, n_movies``). No set is ever gathered in one row.
    """
    first = pairs.select("c1", "c2").join(rated.withColumnRenamed("user_id", "c1"), "c1")
    common = first.join(rated.withColumnRenamed("user_id", "c2"), ["c2", "movie_id"]).groupBy("c1", "c2").agg(
        F.count(F.lit(1)).alias("n_common"))
    sized = common.join(sizes.select(F.col("class_id").alias("c1"), F.col("n_movies").alias("n1")), "c1").join(
        sizes.select(F.col("class_id").alias("c2"), F.col("n_movies").alias("n2")), "c2")
    return sized.select("c1", "c2", (F.col("n_common") / (F.col("n1") + F.col("n2") - F.col("n_common"))).alias("similarity"))


def nearest_neighbours(members: DataFrame, scored_classes: DataFrame) -> DataFrame:
    """For each user in at least one candidate pair, its most similar partner
    (ties to the smaller id).

    A user with a copy of its set has a 1.0 partner: the smallest other
    member of its class. Otherwise the best class pair decides, and the
    partner is that class's smallest member (its ``class_id``).
    """
    both_sides = scored_classes.select(
        F.col("c1").alias("class_id"), F.col("c2").alias("other"), "similarity"
    ).unionByName(
        scored_classes.select(F.col("c2").alias("class_id"), F.col("c1").alias("other"), "similarity")
    )
    best = both_sides.groupBy("class_id").agg(
        F.max(F.struct(F.col("similarity"), (-F.col("other")).alias("neg"))).alias("best")
    ).select("class_id", F.col("best.similarity").alias("similarity"),
             (-F.col("best.neg")).alias("neighbor_id"))
    second = (
        members.where(F.col("user_id") > F.col("class_id"))
        .groupBy("class_id")
        .agg(F.min("user_id").alias("second"))
    )
    m = members.select("user_id", "class_id", "n_members")
    with_copies = (
        m.where(F.col("n_members") >= 2)
        .join(second, "class_id")
        .select(
            "user_id",
            F.when(F.col("user_id") == F.col("class_id"), F.col("second"))
            .otherwise(F.col("class_id")).alias("neighbor_id"),
            F.lit(1.0).alias("similarity"),
        )
    )
    alone = (
        m.where(F.col("n_members") == 1)
        .join(best, "class_id")
        .select("user_id", "neighbor_id", "similarity")
    )
    return with_copies.unionByName(alone)
