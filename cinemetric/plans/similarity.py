"""Similar-user jobs: sets, signatures, LSH buckets and pairs, top pairs."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions import minhash
from cinemetric.operators import exact
from cinemetric.operators import similarity as sim
from cinemetric.operators.graph import connected_components
from cinemetric.plans.inputs import clean_ratings, clean_table
from cinemetric.session import cut_lineage, sent_whole, work_table
from cinemetric.sources import read_clean_table, write_pairs_csv


@dataclass
class LshSearch:
    """The shared frames of one LSH search over clean ratings."""

    clean: DataFrame
    min_items: int = sim.DEFAULT_MIN_ITEMS
    bands: int = minhash.BANDS
    rows: int = minhash.ROWS_PER_BAND
    seed: int = minhash.SEED

    def __post_init__(self):
        # Profiles and classes feed several branches that need different
        # columns; materialising them once keeps the rating aggregation from
        # running once per branch.
        self.profiles = work_table(
            sim.user_profiles(self.clean, self.min_items, self.bands * self.rows, self.seed), "profiles"
        )
        classes, members = sim.set_classes(self.profiles)
        self.classes = work_table(classes, "classes")
        self.members = cut_lineage(members)
        # Every candidate class pair, for the jobs that list or count them.
        self.class_pairs = sim.class_candidates(self.classes, self.bands, self.rows)
        self.scored_classes = sim.class_jaccard(self.class_pairs, self.classes)

    def candidate_pairs(self) -> DataFrame:
        return sim.candidate_pairs(self.members, self.classes, self.scored_classes, self.bands)

    def top(self, k: int = sim.DEFAULT_K) -> DataFrame:
        """Top ``k`` candidates, without pairing out large buckets."""
        return exact.bucket_top_pairs(self.members, *self.sharing(), k)

    def sharing(self) -> tuple[DataFrame, DataFrame]:
        """The classes that share a bucket with another one, and their entries in such buckets.

        Most users' sets resemble no other, so the steps that look for pairs read far fewer sets.
        """
        entries = cut_lineage(sim.shared_entries(self.classes, self.bands, self.rows))
        sharing = sent_whole(entries.select("class_id").distinct())
        sets = self.classes.select("class_id", "n_movies", "movies").join(sharing, "class_id", "left_semi")
        return work_table(sets, "sharing-classes"), entries


def user_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's distinct rated movies, ascending, with their number."""
    return sim.user_movie_sets(clean_ratings(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str, min_items: int = sim.DEFAULT_MIN_ITEMS) -> DataFrame:
    """Users with at least ``min_items`` distinct movies."""
    return sim.active_users(clean_ratings(spark, data_dir), min_items)


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """128-component MinHash signature of every active user."""
    return sim.minhash_signatures(clean_ratings(spark, data_dir))


def lsh_band_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight band bucket keys per active user."""
    return sim.band_entries(sim.minhash_signatures(clean_ratings(spark, data_dir)))


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and size of every non-empty band bucket."""
    search = LshSearch(clean_ratings(spark, data_dir))
    return sim.lsh_buckets(search.members, search.classes)


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user pairs sharing a bucket, with the number of shared bands."""
    return LshSearch(clean_ratings(spark, data_dir)).candidate_pairs().select("user1", "user2", "n_bands")


def candidate_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate pair scored by exact Jaccard of the movie sets."""
    return LshSearch(clean_ratings(spark, data_dir)).candidate_pairs().select(
        "user1", "user2", "n_common", "n_union", "similarity"
    )


def lsh_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users and candidate pairs before and after de-duplication."""
    search = LshSearch(clean_ratings(spark, data_dir))
    return sim.lsh_stats(search.classes, search.bands, search.rows)


def similar_users(spark: SparkSession, data_dir: str, min_items: int = sim.DEFAULT_MIN_ITEMS,
                  k: int = sim.DEFAULT_K) -> DataFrame:
    """The ``k`` most similar user pairs among LSH candidates, exact scores."""
    return LshSearch(clean_ratings(spark, data_dir), min_items).top(k)


def similar_users_min100(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same search over users with at least 100 distinct movies."""
    return similar_users(spark, data_dir, min_items=100)


def similar_movies(spark: SparkSession, data_dir: str, min_raters: int = sim.DEFAULT_MIN_ITEMS,
                   k: int = sim.DEFAULT_K, bands: int = 32, rows: int = 4) -> DataFrame:
    """The ``k`` most similar movie pairs by the set of users who rated them.

    The same MinHash / LSH / exact-Jaccard search with the roles swapped:
    a movie is described by its raters, and movies with at least
    ``min_raters`` raters take part. Audiences overlap far less than the
    histories of copied accounts, so the 128 hashes are cut into 32 bands
    of 4 (pairs from a Jaccard of about 0.4 on become likely candidates).
    A popular movie's raters are never gathered: common raters are counted by joins.
    Useful for "people who rated this also rated" lists and for spotting
    re-listed titles.
    """
    clean = clean_ratings(spark, data_dir)
    swapped = cut_lineage(clean.select(F.col("movie_id").alias("user_id"), F.col("user_id").alias("movie_id")))
    top = exact.counted_top_pairs(swapped, min_raters, bands, rows, minhash.SEED, k)
    return top.select(F.col("user1").alias("movie1"), F.col("user2").alias("movie2"), "similarity")


def nearest_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate user's most similar partner."""
    search = LshSearch(clean_ratings(spark, data_dir))
    return sim.nearest_neighbours(search.members, exact.nearest_pairs(*search.sharing()))


def exact_similar_users(spark: SparkSession, data_dir: str, min_items: int = sim.DEFAULT_MIN_ITEMS,
                        k: int = sim.DEFAULT_K) -> DataFrame:
    """The exact ``k`` most similar pairs of active users over all pairs."""
    search = LshSearch(clean_ratings(spark, data_dir), min_items)
    return exact.exact_top_pairs(search.members, search.classes, cut_lineage(search.top(k)), k)


def recall_table(exact_top: DataFrame, lsh_top: DataFrame) -> DataFrame:
    """How many exact top pairs LSH finds, and the two lists' k-th scores."""
    found = exact_top.join(lsh_top.select("user1", "user2"), ["user1", "user2"], "left_semi")
    one = F.lit(1).alias("_one")
    a = exact_top.agg(F.count(F.lit(1)).alias("n_exact"), F.min("similarity").alias("kth_similarity"))
    b = found.agg(F.count(F.lit(1)).alias("n_found"))
    c = lsh_top.agg(F.min("similarity").alias("lsh_kth_similarity"))
    return (
        a.select("*", one).join(b.select("*", one), "_one").join(c.select("*", one), "_one")
        .select("n_exact", "n_found",
                F.try_divide(F.col("n_found").cast("double"), F.col("n_exact").cast("double")).alias("recall"),
                "kth_similarity", "lsh_kth_similarity")
    )


def lsh_recall(spark: SparkSession, data_dir: str, k: int = sim.DEFAULT_K) -> DataFrame:
    """Share of the exact top pairs that the LSH search also returns."""
    search = LshSearch(clean_ratings(spark, data_dir))
    lsh_top = cut_lineage(search.top(k))
    exact_top = cut_lineage(exact.exact_top_pairs(search.members, search.classes, lsh_top, k))
    return recall_table(exact_top, lsh_top)


def tune_lsh(spark: SparkSession, data_dir: str,
             layouts: tuple[tuple[int, int], ...] = ((8, 16), (16, 8), (32, 4)),
             seeds: tuple[int, ...] = (minhash.SEED, 1), k: int = sim.DEFAULT_K) -> DataFrame:
    """Search cost and recall for ways to cut signatures into (bands, rows per band).

    More bands of fewer rows find more of the exact top pairs and raise more candidates.
    """
    clean = clean_table(spark, data_dir)
    search = LshSearch(clean)
    best = cut_lineage(exact.exact_top_pairs(search.members, search.classes, cut_lineage(search.top(k)), k))
    n_exact = best.count()
    # At most 2k users, looked up in the signatures without shuffling these.
    listed = F.broadcast(best.select(F.explode(F.array("user1", "user2")).alias("user_id")).distinct())
    signatures = {}
    results = []
    for bands, rows in layouts:
        for seed in seeds:
            key = (bands * rows, seed)
            if key not in signatures:
                signatures[key] = work_table(
                    sim.minhash_signatures(clean, num_hashes=bands * rows, seed=seed), "signatures")
            entries = sim.band_entries(signatures[key], "user_id", bands, rows)
            sizes = entries.groupBy("band", F.unhex("bucket")).agg(F.count(F.lit(1)).alias("n"))
            raw = sizes.agg(F.coalesce(F.sum(F.expr("n * (n - 1) div 2")), F.lit(0)).alias("n")).first().n
            entries = sim.band_entries(signatures[key].join(listed, "user_id", "left_semi"), "user_id", bands, rows)
            first = best.join(entries.withColumnRenamed("user_id", "user1"), "user1")
            found = first.join(entries.withColumnRenamed("user_id", "user2"), ["user2", "band", "bucket"], "left_semi")
            n_found = found.select("user1", "user2").distinct().count()
            results.append((bands, rows, seed, raw, n_exact, n_found, n_found / n_exact if n_exact else None))
    return spark.createDataFrame(results, "bands int, rows_per_band int, seed bigint, n_candidates_raw bigint, "
                                          "n_exact bigint, n_found bigint, recall double")


def user_segments(spark: SparkSession, data_dir: str, min_similarity: float = 0.8) -> DataFrame:
    """Connected groups of candidate pairs with Jaccard at least ``min_similarity``.

    Same-set classes are already connected (their pairs score 1.0), so the
    components are computed on the class graph and then expanded to users.
    Only pairs that can reach the similarity are joined, by their rarest movies.
    """
    search = LshSearch(clean_ratings(spark, data_dir))
    sets, entries = search.sharing()
    edges = exact.pairs_from(sets, Fraction(str(min_similarity)), entries).select(
        F.col("c1").alias("src"), F.col("c2").alias("dst")
    )
    labels = connected_components(edges)
    classes = search.classes.select("class_id", "n_members")
    in_segment = (
        classes.join(labels.withColumnRenamed("node", "class_id"), "class_id", "left")
        .withColumn("segment_id", F.coalesce("component", "class_id"))
    )
    sizes = in_segment.groupBy("segment_id").agg(F.sum("n_members").cast("bigint").alias("segment_size"))
    return (
        search.members.select("user_id", "class_id")
        .join(in_segment.select("class_id", "segment_id"), "class_id")
        .join(sizes.where(F.col("segment_size") >= 2), "segment_id")
        .select("user_id", "segment_id", "segment_size")
    )


def signatures_job(spark: SparkSession, clean_path: str, out_root: str,
                   min_items: int = sim.DEFAULT_MIN_ITEMS) -> dict:
    """Write the signatures of active users and, beside them, the hash family."""
    from cinemetric.sources import commit_table

    clean = read_clean_table(spark, clean_path)
    commit_table(sim.minhash_signatures(clean, min_items), f"{out_root}/signatures")
    commit_table(minhash.hash_family_frame(spark), f"{out_root}/hash_family")
    return {"users": spark.read.parquet(f"{out_root}/signatures").count()}


def similar_users_job(spark: SparkSession, clean_path: str, out_csv: str,
                      min_items: int = sim.DEFAULT_MIN_ITEMS, k: int = sim.DEFAULT_K, bands: int = minhash.BANDS,
                      rows: int = minhash.ROWS_PER_BAND, seed: int = minhash.SEED) -> dict:
    """Read clean ratings, write the top ``k`` pairs as one ranked CSV and
    report active users and raw and distinct candidate counts."""
    clean = read_clean_table(spark, clean_path)
    search = LshSearch(clean, min_items, bands, rows, seed)
    write_pairs_csv(search.top(k), out_csv)
    stats = sim.lsh_stats(search.classes, bands, rows).first()
    return stats.asDict()
