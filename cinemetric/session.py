"""Session helpers: a configured SparkSession and the shared work folder.

Jobs never assume session-wide settings: the operators work with whatever
session they are given. ``build_session`` is only a convenience for the
command-line entry points and for local runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Longest table of a few short columns that is sent to every task.
SENT_ROWS = 5_000_000


def build_session(app_name: str = "cinemetric", master: str | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    Adaptive query execution re-plans joins from measured shuffle sizes: it
    turns a sort-merge join into a broadcast join only when the runtime size
    of one side is below ``spark.sql.autoBroadcastJoinThreshold``, coalesces
    small shuffle partitions and splits skewed ones (the rating log has one
    account with a tenth of all rows and a hundred movies with a quarter).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None.

    It is read from ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``); it must be storage every executor
    can reach, never a machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's work tables and stream checkpoints.

    It lies under the shared checkpoint folder, or else under the session's
    default streaming checkpoint root (``spark.sql.streaming.checkpointLocation``),
    which also names storage the cluster shares.
    """
    base = shared_dir(spark) or (spark.conf.get("spark.sql.streaming.checkpointLocation", None) or "").rstrip("/")
    if not base:
        raise RuntimeError(
            "this job needs a shared folder for its work tables: set spark.checkpoint.dir "
            "(or spark.sql.streaming.checkpointLocation) to storage all executors can reach"
        )
    return f"{base}/cinemetric/{name}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder when one is set.

    A reliable checkpoint survives lost executors and stops long lineages
    from being recomputed. Without a shared folder the plan stays lazy; every
    job here is deterministic, so recomputation gives the same rows.
    """
    spark = df.sparkSession
    if shared_dir(spark):
        return df.checkpoint(eager=True)
    return df


def work_table(df, name: str):
    """Like ``cut_lineage``, but as a Parquet table.

    For tables with a row per rating or per user: they take a fraction of the space, and
    later steps read only the columns they need.
    """
    spark = df.sparkSession
    if not shared_dir(spark):
        return df
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sent_whole(df, most: int = SENT_ROWS):
    """``df``, to be sent to every task of a join if it has at most ``most`` rows.

    Spark estimates sizes before it runs a plan. Where it guesses too high, the other side
    of the join is shuffled for nothing.
    """
    return F.broadcast(df) if df.count() <= most else df


def written_down(df):
    """Materialise ``df`` in the shared checkpoint folder, which must be set.

    For rows that a lost executor could compute differently, such as row numbers by
    partition: later steps must all read the same ones.
    """
    if not shared_dir(df.sparkSession):
        raise RuntimeError("this job numbers rows and must write them down: set spark.checkpoint.dir "
                           "to storage all executors can reach")
    return df.checkpoint(eager=True)
