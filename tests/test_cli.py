"""The command-line jobs chained end to end on the smallest tables."""

import json
import os

from cinemetric.__main__ import build_parser, run
from cinemetric.plans import ingest, similarity
from cinemetric import schemas


def _run(*argv):
    return run(build_parser().parse_args(list(argv)))


def test_merge_and_snapshot(spark, sf001, scratch_dir):
    clean = os.path.join(scratch_dir, "clean")
    quarantine = os.path.join(scratch_dir, "quarantine")
    _run("ingest", "--data-dir", sf001, "--clean", clean, "--quarantine", quarantine)
    first = _run("merge", "--clean", clean, "--increment-dir", sf001, "--quarantine", quarantine)
    assert first == {"keys_inserted": 0, "keys_updated": 0}
    snap = os.path.join(scratch_dir, "snapshot")
    assert _run("snapshot", "--data-dir", sf001, "--out", snap)["rows"] == spark.read.parquet(
        os.path.join(sf001, "ratings.parquet")).count()
    raw = spark.read.schema(schemas.RATINGS).parquet(os.path.join(sf001, "ratings.parquet"))
    back = spark.read.parquet(snap)
    assert back.schema == raw.schema
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_signatures_job_publishes_family(spark, sf001, scratch_dir):
    clean = os.path.join(scratch_dir, "clean")
    _run("ingest", "--data-dir", sf001, "--clean", clean, "--quarantine", os.path.join(scratch_dir, "bad"))
    out = os.path.join(scratch_dir, "sig")
    report = _run("signatures", "--clean", clean, "--out", out)
    family = spark.read.parquet(os.path.join(out, "hash_family")).orderBy("hash_index").collect()
    assert len(family) == 128 and (family[0].a, family[0].b) == (267314816, 1876071746)
    assert report["users"] == similarity.minhash_signatures(spark, sf001).count()


def test_quarantine_keeps_the_rows_of_every_load(spark, sf001, sf01, scratch_dir):
    clean, bad = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "bad")
    _run("ingest", "--data-dir", sf001, "--clean", clean, "--quarantine", bad)
    first = spark.read.parquet(bad).count()
    for _ in range(2):
        _run("merge", "--clean", clean, "--increment-dir", sf01, "--quarantine", bad)
    second = ingest.rating_quarantine(spark, sf01).count()
    assert first > 0 and spark.read.parquet(bad).count() == first + second
