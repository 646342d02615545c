"""Top-k most similar user pairs by Jaccard, without pairing out large groups.

Both searches here, over LSH buckets and over all pairs, work in the same way
for groups of any size:

1. **Lower bound.** Sets that share a group (a bucket or a movie) are lined up by
   size, and each is scored with the next one. The k-th best of these pairs bounds
   the answer from below.
2. **Prefix filtering.** Two sets that reach the bound share a movie within the
   first ``n - ceil(t * n) + 1`` movies of each, counted from the rarest. Only these
   prefixes are joined, so popular movies never drive the join.
3. Without k such pairs, at most ``2k`` sets share anything, and listing them is
   safe.

The bound is a fraction of whole numbers, and every comparison with it is exact.
Users with identical sets are one class; their pairs score 1.0, and only the few
that can reach the top k are expanded.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions import minhash
from cinemetric.operators import similarity as sim
from cinemetric.session import cut_lineage, sent_whole

#: A similarity read back as a double names its fraction uniquely up to this union size.
_MAX_UNION = 1 << 26


def prefix_rows(classes: DataFrame, bound: Fraction) -> DataFrame:
    """``class_id, movie_id`` for the movies in each class's prefix."""
    rows = classes.select("class_id", "n_movies", F.explode("movies").alias("movie_id"))
    freq = cut_lineage(rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_df")))
    ranked = rows.join(sent_whole(freq), "movie_id").withColumn(
        "_pos", F.row_number().over(Window.partitionBy("class_id").orderBy("_df", "movie_id"))
    )
    # n - ceil(t * n) is floor((1 - t) * n).
    spare = F.expr(f"n_movies * {bound.denominator - bound.numerator}L div {bound.denominator}L")
    return ranked.where(F.col("_pos") <= spare + 1).select("class_id", "movie_id")


def pairs_from(classes: DataFrame, bound: Fraction, groups: DataFrame | None = None) -> DataFrame:
    """Scored class pairs ``c1 < c2`` with Jaccard at least ``bound``, of all
    classes or of those that share a group (``class_id`` and the group's columns)."""
    rows = prefix_rows(classes, bound)
    keys = ["movie_id"]
    if groups is not None:
        rows, keys = rows.join(groups, "class_id"), [*(c for c in groups.columns if c != "class_id"), "movie_id"]
    sized = rows.join(classes.select("class_id", "n_movies"), "class_id")
    left = sized.withColumnsRenamed({"class_id": "c1", "n_movies": "n1"})
    right = sized.withColumnsRenamed({"class_id": "c2", "n_movies": "n2"})
    pairs = (
        left.join(right, keys)
        .where(F.col("c1") < F.col("c2"))
        .where(F.least("n1", "n2") * bound.denominator >= F.greatest("n1", "n2") * bound.numerator)
        .select("c1", "c2").distinct()
    )
    scored = sim.class_jaccard(pairs.withColumn("n_bands", F.lit(None).cast("int")), classes)
    return scored.where(F.col("n_common") * bound.denominator >= F.col("n_union") * bound.numerator)


def neighbour_pairs(classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Scored pairs of each class with the next larger one in every shared group."""
    keys = [c for c in groups.columns if c != "class_id"]
    following = F.lead("class_id").over(Window.partitionBy(*keys).orderBy("n_movies", "class_id"))
    pairs = (
        groups.join(classes.select("class_id", "n_movies"), "class_id")
        .select("class_id", following.alias("other")).where("other is not null")
        .select(F.least("class_id", "other").alias("c1"), F.greatest("class_id", "other").alias("c2")).distinct()
    )
    return sim.class_jaccard(pairs.withColumn("n_bands", F.lit(None).cast("int")), classes)


def kth_similarity(top: DataFrame, k: int) -> Fraction | None:
    """The lowest similarity of ``k`` top pairs, or None if there are fewer or it is 0."""
    rows = top.select("similarity").collect()
    lowest = min((r.similarity for r in rows), default=0.0)
    return Fraction(lowest).limit_denominator(_MAX_UNION) if len(rows) >= k and lowest > 0 else None


def _top(members: DataFrame, scored: DataFrame, k: int) -> DataFrame:
    return sim.top_pairs(
        sim.within_class_top(members, k).unionByName(sim.across_class_pairs(scored, members, k)), k)


def bucket_top_pairs(members: DataFrame, classes: DataFrame, entries: DataFrame, k: int = sim.DEFAULT_K) -> DataFrame:
    """The ``k`` most similar pairs among those that share a bucket.

    ``entries`` are the ``band, bucket, class_id`` of ``classes``. Classes that share no bucket
    with another one may be left out of both.
    """
    bound = kth_similarity(_top(members, neighbour_pairs(classes, entries), k), k)
    if bound is not None:
        return _top(members, pairs_from(classes, bound, entries), k)
    left = entries.withColumnRenamed("class_id", "c1")
    pairs = left.join(entries.withColumnRenamed("class_id", "c2"), ["band", "bucket"]).where(
        F.col("c1") < F.col("c2")).select("c1", "c2").distinct()
    return _top(members, sim.class_jaccard(pairs.withColumn("n_bands", F.lit(None).cast("int")), classes), k)


def counted_top_pairs(rated: DataFrame, min_items: int, bands: int, rows: int, seed: int, k: int) -> DataFrame:
    """The ``k`` most similar pairs among those that share a bucket, for sets too large to gather.

    ``rated`` is as in ``common_raters``. Pairs next to each other by size give a lower
    bound; after that, only pairs whose sizes allow it are counted. Equal sets are known by
    their size and two sums of hashes over their elements.
    """
    signatures = minhash.signatures(sim.rated_movies(rated), bands * rows, seed).where(F.col("n_movies") >= min_items)
    x = F.col("movie_id")
    keys = rated.groupBy("user_id").agg(F.bit_xor(F.xxhash64(x)).alias("xor"), F.sum(F.xxhash64(x, F.lit(1)).cast("decimal(20,0)")).alias("sum"))
    profiles = cut_lineage(signatures.join(keys, "user_id").select(
        "user_id", "n_movies", "signature", F.lit(None).cast("array<bigint>").alias("movies"),
        F.concat_ws(":", "n_movies", "xor", "sum").alias("set_key")))
    classes, members = (cut_lineage(frame) for frame in sim.set_classes(profiles))
    entries = cut_lineage(sim.band_entries(classes, "class_id", bands, rows))
    sized = entries.join(classes.select("class_id", "n_movies"), "class_id")
    following = F.lead("class_id").over(Window.partitionBy("band", "bucket").orderBy("n_movies", "class_id"))
    next_ones = sized.select("class_id", following.alias("other")).where("other is not null").select(
        F.least("class_id", "other").alias("c1"), F.greatest("class_id", "other").alias("c2")).distinct()
    bound = kth_similarity(_top(members, sim.common_raters(next_ones, rated, classes), k), k) or Fraction(0)
    left, right = (sized.withColumnsRenamed({"class_id": f"c{i}", "n_movies": f"n{i}"}) for i in (1, 2))
    pairs = left.join(right, ["band", "bucket"]).where(F.col("c1") < F.col("c2")).where(
        F.least("n1", "n2") * bound.denominator >= F.greatest("n1", "n2") * bound.numerator).select("c1", "c2").distinct()
    return _top(members, sim.common_raters(cut_lineage(pairs), rated, classes), k)


def nearest_pairs(classes: DataFrame, entries: DataFrame) -> DataFrame:
    """Scored class pairs that hold every class's most similar ones among those in its buckets.

    Each class has a lower bound of its own: its best neighbour by size in a bucket. A
    closer class shares one of its rarest movies, so that only these are looked up.
    """
    first = cut_lineage(neighbour_pairs(classes, entries))
    both = first.select(F.explode(F.array("c1", "c2")).alias("class_id"), "similarity")
    # A little below the bound, so that rounding never hides an equal partner.
    bounds = both.groupBy("class_id").agg((F.max("similarity") - 1e-9).alias("bound"))
    movies = classes.select("class_id", "n_movies", F.explode("movies").alias("movie_id"))
    freq = movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("uses"))
    order = Window.partitionBy("class_id").orderBy("uses", "movie_id")
    ranked = cut_lineage(movies.join(bounds, "class_id").join(freq, "movie_id").withColumn("place", F.row_number().over(order)).drop("uses"))

    def reach(size: str, bound: str) -> Column:
        """The number of rarest movies of which a pair at the bound shares one."""
        return F.col(size) - F.ceil(F.col(size) * F.greatest(F.col(bound), F.lit(0.0))) + 1

    loosest = entries.join(bounds, "class_id").groupBy("band", "bucket").agg(F.min("bound").alias("least"))
    searching = entries.join(ranked.where(F.col("place") <= reach("n_movies", "bound")), "class_id").withColumnsRenamed(
        {"class_id": "a", "n_movies": "a_size", "place": "a_place"})
    found = entries.join(loosest, ["band", "bucket"]).join(ranked.drop("bound"), "class_id").where(
        F.col("place") <= reach("n_movies", "least")).drop("least").withColumnsRenamed(
        {"class_id": "b", "n_movies": "b_size", "place": "b_place"})
    pairs = searching.join(found, ["band", "bucket", "movie_id"]).where(
        (F.col("a") != F.col("b")) & (F.col("b_place") <= reach("b_size", "bound"))
        & (F.least("a_size", "b_size") >= F.greatest("a_size", "b_size") * F.col("bound"))
    ).select(F.least("a", "b").alias("c1"), F.greatest("a", "b").alias("c2")).distinct()
    more = pairs.join(first.select("c1", "c2"), ["c1", "c2"], "left_anti").withColumn("n_bands", F.lit(None).cast("int"))
    return first.unionByName(sim.class_jaccard(more, classes))


def zero_pairs(members: DataFrame, positive: DataFrame, k: int) -> DataFrame:
    """The first ``k`` pairs without a common movie, in (user1, user2) order.

    At most ``2k`` users share a movie with anyone here, so the pairs lie among the
    ``3k + 1`` smallest ids.
    """
    first = members.select("user_id").orderBy("user_id").limit(3 * k + 1)
    pairs = first.select(F.col("user_id").alias("user1")).join(
        first.select(F.col("user_id").alias("user2")), F.col("user1") < F.col("user2"))
    return pairs.join(positive.select("user1", "user2"), ["user1", "user2"], "left_anti").select(
        "user1", "user2", F.lit(0.0).alias("similarity"))


def exact_top_pairs(members: DataFrame, classes: DataFrame, lsh_top: DataFrame,
                    k: int = sim.DEFAULT_K) -> DataFrame:
    """The exact ``k`` most similar pairs of active users (ties by ids)."""
    bound = kth_similarity(lsh_top, k)
    if bound is None:
        by_movie = classes.select("class_id", F.explode("movies").alias("movie_id"))
        bound = kth_similarity(_top(members, neighbour_pairs(classes, by_movie), k), k)
    if bound is not None:
        return _top(members, pairs_from(classes, bound), k)
    # Fewer than k neighbours share a movie, so few sets share anything at all.
    rows = classes.select("class_id", F.explode("movies").alias("movie_id"))
    pairs = rows.withColumnRenamed("class_id", "c1").join(rows.withColumnRenamed("class_id", "c2"), "movie_id").where(
        F.col("c1") < F.col("c2")).select("c1", "c2").distinct()
    scored = sim.class_jaccard(pairs.withColumn("n_bands", F.lit(None).cast("int")), classes)
    positive = sim.inside_class_pairs(members, classes).unionByName(
        sim.across_class_user_pairs(members, scored)).select("user1", "user2", "similarity")
    return sim.top_pairs(positive.unionByName(zero_pairs(members, positive, k)), k)
