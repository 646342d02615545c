"""Ingest jobs: clean ratings, quarantine, quality profile, upserts, snapshot."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.validity import is_row_valid
from cinemetric.operators import cleaning
from cinemetric.plans.inputs import clean_ratings
from cinemetric.sources import commit_table, read_clean_table, read_movies, read_ratings, write_clean_table
from cinemetric.sources.files import overwrite_buckets, path_exists, replace_load, user_bucket
from cinemetric import schemas
from cinemetric.session import cut_lineage, scratch_path, shared_dir

DEFAULT_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows only, one per (user, movie), the latest value winning."""
    return clean_ratings(spark, data_dir)


def rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid row of the log with the first rule it breaks."""
    return cleaning.quarantine(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per defect, repeats, re-rated keys and clean-result sizes."""
    return cleaning.quality_report(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def duplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys rated more than once among valid rows, with the value kept."""
    return cleaning.duplicate_ratings(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def _cutoff_literal(cutoff: dt.datetime):
    return F.lit(cutoff).cast("timestamp")


def merge_ratings_increment(spark: SparkSession, data_dir: str,
                            cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Upsert the rows at or after ``cutoff`` into the store built from the
    rows before it; the result equals cleaning the whole log."""
    raw = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    before = raw.where(F.col("rated_at") < _cutoff_literal(cutoff))
    after = raw.where(F.col("rated_at") >= _cutoff_literal(cutoff))
    store = cleaning.clean_ratings(before, movies)
    increment = cleaning.valid_rows(after, movies)
    return cleaning.merge_latest(store, increment)


def raw_ratings_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log as typed rows, unchanged (repeats, nulls and bad values).

    When the session names a shared folder, the rows go through a written
    Parquet snapshot there and are read back, as the command-line job does.
    """
    rows = read_ratings(spark, data_dir).select(*[f.name for f in schemas.RATINGS.fields])
    if not shared_dir(spark):
        return rows
    return snapshot_job(spark, data_dir, scratch_path(spark, "raw-snapshot"))


# --- command-line forms -----------------------------------------------------


def _load_name(data_dir: str) -> str:
    """A load is known by its source folder, so a rerun replaces its own rows."""
    return hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()


def _quarantined(spark: SparkSession, path: str, load: str) -> int:
    """Quarantined rows of one load; a load without any leaves the table as it was."""
    if not path_exists(spark, f"{path.rstrip('/')}/load={load}"):
        return 0
    return spark.read.parquet(path).where(F.col("load") == load).count()


def ingest_ratings_job(spark: SparkSession, data_dir: str, clean_path: str,
                       quarantine_path: str) -> dict:
    """Clean the log in ``data_dir``; write clean ratings and the quarantine.

    The clean table replaces its previous version only once it is fully written.
    The quarantine keeps the rows of every load, each under its own ``load``.
    Returns rows read, rows quarantined and clean rows written.
    """
    raw = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    write_clean_table(cleaning.clean_ratings(raw, movies), clean_path)
    load = _load_name(data_dir)
    replace_load(cleaning.quarantine(raw, movies), quarantine_path, load)
    written = read_clean_table(spark, clean_path).count()
    quarantined = _quarantined(spark, quarantine_path, load)
    return {"rows_read": raw.count(), "rows_quarantined": quarantined, "clean_rows_written": written}


def merge_increment_job(spark: SparkSession, clean_path: str, increment_dir: str,
                        quarantine_path: str) -> dict:
    """Upsert the log in ``increment_dir`` into the clean table at ``clean_path``.

    Only the user-bucket partitions the increment touches are read, merged
    (latest value per key) and replaced; the rest of the table is left as
    it is. Invalid increment rows are added to ``quarantine_path`` beside those of
    other loads. Running the same increment again rewrites no clean partition.
    """
    raw = read_ratings(spark, increment_dir)
    movies = read_movies(spark, increment_dir)
    increment = cut_lineage(cleaning.valid_rows(raw, movies).withColumn("bucket", user_bucket()))
    touched = [r.bucket for r in increment.select("bucket").distinct().collect()]
    store = spark.read.parquet(clean_path).where(F.col("bucket").isin(touched)).drop("bucket")
    summary = cleaning.merge_summary(store, increment.drop("bucket")).first()
    if summary["keys_inserted"] or summary["keys_updated"]:
        if not shared_dir(spark):
            raise RuntimeError("merging needs spark.checkpoint.dir to stage the merged partitions")
        overwrite_buckets(cut_lineage(cleaning.merge_latest(store, increment.drop("bucket"))), clean_path)
    replace_load(cleaning.quarantine(raw, movies), quarantine_path, _load_name(increment_dir))
    return {"keys_inserted": summary["keys_inserted"], "keys_updated": summary["keys_updated"]}


def snapshot_job(spark: SparkSession, data_dir: str, snapshot_path: str) -> DataFrame:
    """Copy the raw log to ``snapshot_path`` (replacing it) and read it back."""
    rows = read_ratings(spark, data_dir).select(*[f.name for f in schemas.RATINGS.fields])
    commit_table(rows, snapshot_path)
    return spark.read.schema(schemas.RATINGS).parquet(snapshot_path)


def valid_rows_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the log that pass the row-local rules (the catalogue is not
    consulted), repeats included."""
    return read_ratings(spark, data_dir).where(is_row_valid())
