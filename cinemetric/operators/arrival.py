"""How late rows of the log arrive, relative to event time.

Table order is the physical order of the log: file, then row position in the
file (Parquet's row index). A row's lateness is the largest ``rated_at`` of
all earlier rows minus its own, floored at zero.

The running maximum over the whole log is computed in two levels so no task
holds the log: rows are cut into chunks of ``chunk_rows`` consecutive rows;
each chunk's maximum is aggregated, a prefix maximum over the (few) chunk
rows gives every chunk its starting value, and the running maximum inside a
chunk is a window over that chunk only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = [("on_time", None), ("le_1h", 3600), ("le_1d", 86400), ("le_7d", 7 * 86400),
           ("le_30d", 30 * 86400), ("gt_30d", None)]


def with_arrival_order(raw: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: the log's physical order."""
    return raw.select("*", F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.row_index").alias("_row"))


def lateness(ordered: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    """Rows with a time, with ``lateness_s`` (seconds behind the running max)."""
    rows = ordered.select("_file", "_row", "rated_at").withColumn(
        "_chunk", F.floor(F.col("_row") / chunk_rows).cast("bigint")
    )
    chunks = rows.groupBy("_file", "_chunk").agg(F.max("rated_at").alias("_chunk_max"))
    earlier = Window.orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select("_file", "_chunk", F.max("_chunk_max").over(earlier).alias("_start"))
    inside = Window.partitionBy("_file", "_chunk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    running = rows.withColumn("_inside", F.max("rated_at").over(inside)).join(
        starts, ["_file", "_chunk"]
    )
    before = F.greatest(F.col("_start"), F.col("_inside"))
    behind = F.unix_micros(before) - F.unix_micros(F.col("rated_at"))
    micros = F.greatest(F.coalesce(behind, F.lit(0)), F.lit(0)).cast("bigint")
    return running.where(F.col("rated_at").isNotNull()).select(
        "_file", "_row", "rated_at", micros.alias("lateness_us"),
        F.floor(micros / 1_000_000).cast("bigint").alias("lateness_s"),
    )


def lateness_report(late: DataFrame) -> DataFrame:
    """``bucket, n_rows, max_lateness_s`` for all six buckets.

    Buckets are decided on exact microseconds (bounds inclusive); the
    reported maximum is in whole seconds, rounded down.
    """
    us = F.col("lateness_us")
    hour, day = 3600 * 10**6, 86400 * 10**6
    conds = {
        "on_time": us == 0,
        "le_1h": (us > 0) & (us <= hour),
        "le_1d": (us > hour) & (us <= day),
        "le_7d": (us > day) & (us <= 7 * day),
        "le_30d": (us > 7 * day) & (us <= 30 * day),
        "gt_30d": us > 30 * day,
    }
    aggs = []
    for name, cond in conds.items():
        aggs.append(F.count_if(cond).alias(f"n_{name}"))
        aggs.append(F.coalesce(F.max(F.when(cond, F.col("lateness_s"))), F.lit(0)).alias(f"m_{name}"))
    one = late.agg(*aggs)
    parts = ", ".join(f"'{b}', n_{b}, CAST(m_{b} AS BIGINT)" for b, _ in BUCKETS)
    return one.selectExpr(f"stack({len(BUCKETS)}, {parts}) AS (bucket, n_rows, max_lateness_s)")
