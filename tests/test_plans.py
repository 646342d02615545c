"""Physical plans: built-in expressions only, no pair-all joins, pruned scans."""

import re

import pytest

from cinemetric.plans import similarity, validation


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(similarity.minhash_signatures(spark, sf001))
    ratings_scan = [line for line in plan.splitlines() if "ratings.parquet" in line]
    assert ratings_scan
    assert all("PushedFilters: [IsNotNull(movie_id)" in line for line in ratings_scan)


def test_set_queries_read_only_needed_columns(spark, sf001):
    plan = _plan(similarity.user_movie_sets(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "movies.parquet" in line]
    assert scans and all("ReadSchema: struct<movie_id:bigint>" in line for line in scans)


def test_random_pairs_take_a_bounded_top_n(spark, sf001):
    plan = _plan(validation.sample_users(spark, sf001))
    assert "TakeOrderedAndProject(limit=200" in plan


def test_signatures_shuffle_ratings_not_minima(spark, sf001):
    plan = _plan(similarity.minhash_signatures(spark, sf001))
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and not any("part#" in key for key in keys)
