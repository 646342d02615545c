"""Validation jobs: do similar pairs rate alike, compared with random pairs?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators import correlation as cor
from cinemetric.plans.inputs import clean_ratings, clean_table
from cinemetric.plans.similarity import LshSearch
from cinemetric.session import cut_lineage
from cinemetric.sources import read_clean_table, read_pairs_csv


#: Random cohorts that the similar pairs are compared with.
DEFAULT_COHORTS = 1_000


def _similar_pairs(spark: SparkSession, data_dir: str, clean: DataFrame) -> DataFrame:
    return cut_lineage(LshSearch(clean).top())


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each similar pair, the movies both rated with both ratings."""
    clean = clean_table(spark, data_dir)
    return cor.co_ratings(_similar_pairs(spark, data_dir, clean), clean, bounded=True)


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each similar pair over shared movies."""
    clean = clean_table(spark, data_dir)
    return cor.pair_correlation(cor.co_ratings(_similar_pairs(spark, data_dir, clean), clean, bounded=True))


def mean_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average correlation over the similar pairs."""
    return cor.mean_correlation(pair_correlation(spark, data_dir))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """200 distinct users drawn reproducibly from all users."""
    return cor.sample_users(clean_ratings(spark, data_dir))


def random_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 disjoint random control pairs."""
    return cor.random_pairs(sample_users(spark, data_dir))


def compare_cohorts(similar: DataFrame, clean: DataFrame, n: int = cor.DEFAULT_SAMPLE,
                    seed: int = cor.DEFAULT_SEED) -> DataFrame:
    """``cohort, avg_corr, n_pairs`` for the similar pairs and random pairs.

    Both cohorts go through one co-rating join and one correlation
    aggregate, keyed by cohort. The control pairs are drawn from all users. Only a
    short list of pairs is sent to every task; a longer one is joined by shuffling.
    """
    short = cor.is_short(similar, n // 2)
    control = cor.random_pairs(cor.sample_users(clean, n, seed), n // 2)
    tagged = similar.select(F.lit("similar").alias("cohort"), "user1", "user2").unionByName(
        control.select(F.lit("random").alias("cohort"), "user1", "user2")
    )
    corr = cut_lineage(
        cor.pair_correlation(cor.co_ratings(tagged, clean, bounded=short, keys=("cohort",)), keys=("cohort",))
    )
    rows = [
        corr.where(F.col("cohort") == c).agg(F.avg("corr").alias("avg_corr"), F.count(F.lit(1)).alias("n_pairs"))
        .select(F.lit(c).alias("cohort"), "avg_corr", "n_pairs")
        for c in ("similar", "random")
    ]
    return rows[0].unionByName(rows[1])


def validate_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean correlation of the similar pairs beside that of random pairs."""
    clean = clean_table(spark, data_dir)
    return compare_cohorts(_similar_pairs(spark, data_dir, clean), clean)


def validate_similar_pairs_job(spark: SparkSession, clean_path: str, pairs_csv: str,
                               n: int = cor.DEFAULT_SAMPLE, seed: int = cor.DEFAULT_SEED) -> DataFrame:
    """Read clean ratings and the saved pair CSV (declared schema) and compare."""
    clean = read_clean_table(spark, clean_path)
    return compare_cohorts(read_pairs_csv(spark, pairs_csv), clean, n, seed)


def _significance(similar: DataFrame, clean: DataFrame, cohorts: int, seed: int, bounded: bool) -> DataFrame:
    correlations = cor.pair_correlation(cor.co_ratings(similar, clean, bounded=bounded))
    found = cor.mean_correlation(correlations).first().avg_corr
    return cor.significance(found, cor.cohort_means(cor.random_cohorts(clean, cohorts, seed), clean))


def similar_pairs_significance(spark: SparkSession, data_dir: str, cohorts: int = DEFAULT_COHORTS,
                               seed: int = cor.DEFAULT_SEED) -> DataFrame:
    """How likely random pairs are to correlate as much as the most similar ones."""
    clean = clean_table(spark, data_dir)
    return _significance(_similar_pairs(spark, data_dir, clean), clean, cohorts, seed, bounded=True)


def similar_pairs_significance_job(spark: SparkSession, clean_path: str, pairs_csv: str, cohorts: int = DEFAULT_COHORTS,
                                   seed: int = cor.DEFAULT_SEED) -> dict:
    """The same test for a saved list of pairs."""
    pairs = read_pairs_csv(spark, pairs_csv)
    return _significance(pairs, read_clean_table(spark, clean_path), cohorts, seed, cor.is_short(pairs)).first().asDict()


def similarity_vs_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean correlation of all candidate pairs per Jaccard band of width 0.1."""
    clean = clean_table(spark, data_dir)
    pairs = cut_lineage(LshSearch(clean).candidate_pairs().select("user1", "user2", "similarity"))
    binned = pairs.select("user1", "user2", cor.jaccard_bin(F.col("similarity")).alias("jaccard_bin"))
    corr = cor.pair_correlation(cor.co_ratings(binned, clean, cor.is_short(pairs), keys=("jaccard_bin",)), keys=("jaccard_bin",))
    return cor.mean_correlation(corr, ("jaccard_bin",)).select("jaccard_bin", "n_pairs", "avg_corr")
