"""From the raw rating log to clean ratings.

The log is append-only and dirty: missing values, ratings off the half-star
scale, movies missing from the catalogue, exact repeats and re-ratings that
may arrive before the row they replace. Clean ratings hold one row per
(user, movie): the valid row with the latest ``rated_at``, ties to the higher
rating. Because the winner is chosen by a maximum over (time, rating) and not
by arrival order, the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.validity import (
    REASONS,
    UNKNOWN_MOVIE,
    is_row_valid,
    kept_rating,
    kept_time,
    latest_value,
    row_defect,
)
from cinemetric.session import sent_whole

CLEAN_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
#: Rating rows for one task when the latest of each key is sought.
TASK_ROWS = 500_000


def catalogue_ids(movies: DataFrame) -> DataFrame:
    """Distinct catalogue movie ids (the catalogue promises unique ids; the
    ``distinct`` keeps joins against it from ever multiplying rows)."""
    return movies.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()


def spread_by_key(rows: DataFrame, n_rows: int) -> DataFrame:
    """About ``n_rows`` ratings, dealt by user and movie to tasks of bounded size.

    Nearly every row of a log has a key of its own. An aggregate that starts in the tasks that
    read it keeps all their keys in memory and, in large logs, spills them again and again.
    Fewer rows than one task takes stay where they are.
    """
    if n_rows <= TASK_ROWS:
        return rows
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // TASK_ROWS))
    return rows.repartition(tasks, "user_id", "movie_id")


def latest_per_key(rows: DataFrame, *within: str) -> DataFrame:
    """One row per (user_id, movie_id): latest ``rated_at``, then highest rating.
    With further columns ``within``, one row for each of their values too.

    A hash aggregate with map-side partial maxima: a key re-sent thousands of
    times (the bulk-import account) is collapsed inside each task before the
    shuffle.
    """
    return (
        rows.groupBy("user_id", "movie_id", *within)
        .agg(F.max(latest_value()).alias("kept"))
        .select("user_id", "movie_id", *within, kept_rating(F.col("kept")).alias("rating"),
                kept_time(F.col("kept")).alias("rated_at"))
    )


def clean_ratings(raw: DataFrame, movies: DataFrame, most_rows: int | None = None) -> DataFrame:
    """Valid rows only, one row per (user, movie), the latest value winning.

    Row-local rules filter first (pushed into the scan where possible). The
    catalogue rule depends only on ``movie_id``, so it is applied after the
    per-key reduction: the join then sees distinct keys instead of every
    repeated row. The ids are sent to every task, so that no rating is shuffled by movie.
    ``raw`` is counted first, unless ``most_rows`` bounds its length.
    """
    valid = raw.where(is_row_valid()).select(*CLEAN_COLUMNS)
    latest = latest_per_key(spread_by_key(valid, raw.count() if most_rows is None else most_rows))
    return latest.join(sent_whole(catalogue_ids(movies)), "movie_id", "left_semi").select(*CLEAN_COLUMNS)


def annotate_defects(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """Every raw row with ``reason``: the first rule it breaks, null if valid.

    Rows that already fail a row-local rule skip the catalogue join; in
    particular rows with a null movie id never reach it, so they cannot
    pile up in the one partition a null join key would hash to.
    """
    checked = raw.select(*CLEAN_COLUMNS, row_defect().alias("reason"))
    failed = checked.where(F.col("reason").isNotNull())
    known = catalogue_ids(movies).withColumn("_known", F.lit(True))
    looked_up = (
        checked.where(F.col("reason").isNull())
        .drop("reason")
        .join(known, "movie_id", "left")
        .select(*CLEAN_COLUMNS, F.when(F.col("_known").isNull(), F.lit(UNKNOWN_MOVIE)).alias("reason"))
    )
    return failed.unionByName(looked_up)


def quarantine(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per invalid input row (repeats stay repeated) with its reason."""
    return annotate_defects(raw, movies).where(F.col("reason").isNotNull())


def valid_rows(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """Every valid row, repeats included."""
    valid = raw.where(is_row_valid()).select(*CLEAN_COLUMNS)
    return valid.join(catalogue_ids(movies), "movie_id", "left_semi").select(*CLEAN_COLUMNS)


def key_histories(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (user, movie) among valid rows: ``n_rows``, ``n_values`` (distinct
    (rating, rated_at) pairs) and the kept value.

    Exact repeats collapse in the first aggregation (map-side), so the
    catalogue join and the second aggregation see distinct rows only.
    """
    valid = raw.where(is_row_valid())
    distinct_rows = valid.groupBy("user_id", "movie_id", "rating", "rated_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    known = distinct_rows.join(catalogue_ids(movies), "movie_id", "left_semi")
    return known.groupBy("user_id", "movie_id").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_values"),
        F.max(latest_value()).alias("kept"),
    )


def duplicate_ratings(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """Keys with at least two valid rows, with the value cleaning keeps."""
    return key_histories(raw, movies).where(F.col("n_rows") >= 2).select(
        "user_id",
        "movie_id",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_values").cast("bigint").alias("n_values"),
        kept_rating(F.col("kept")).alias("kept_rating"),
        kept_time(F.col("kept")).alias("kept_at"),
    )


def _stack(frame: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame with columns ``names`` into (check, n_rows) rows."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return frame.selectExpr(f"stack({len(names)}, {pairs}) AS (check, n_rows)")


def quality_report(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """Twelve counts profiling one load of the log (0 where nothing matches).

    The log is read once. Equal rows are counted first, then the values of each user
    and movie, and only these keys meet the catalogue.
    """
    values = raw.groupBy(*CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("n")).withColumn("reason", row_defect())
    valid = F.col("reason").isNull()
    local = [r for r in REASONS if r != UNKNOWN_MOVIE]
    keys = values.groupBy("user_id", "movie_id").agg(
        *[F.sum(F.when(F.col("reason") == r, F.col("n")).otherwise(0)).alias(r) for r in local],
        F.sum(F.when(valid, F.col("n")).otherwise(0)).alias("n_rows"),
        F.count_if(valid).alias("n_values"),
    )
    # Keys without a movie are invalid whatever they meet; the user's hash spreads them.
    known = catalogue_ids(movies).select(F.col("movie_id").alias("_place"), F.lit(True).alias("_known"))
    keys = keys.withColumn("_place", F.coalesce("movie_id", F.xxhash64("user_id"))).join(known, "_place", "left")
    listed = F.col("_known").isNotNull()
    clean = listed & (F.col("n_values") >= 1)
    counts = keys.agg(
        *[F.sum(r).alias(r) for r in local],
        F.sum(F.when(~listed, F.col("n_rows"))).alias(UNKNOWN_MOVIE),
        F.sum(F.when(listed, F.col("n_rows"))).alias("valid"),
        F.sum(F.when(listed, F.col("n_rows") - F.col("n_values"))).alias("repeated_rows"),
        F.count_if(listed & (F.col("n_values") >= 2)).alias("rerated_keys"),
        F.count_if(clean).alias("clean"),
        F.count_distinct(F.when(clean, F.col("user_id"))).alias("users"),
        F.count_distinct(F.when(clean, F.col("movie_id"))).alias("movies"),
    ).na.fill(0)
    counts = counts.withColumn("rows", sum((F.col(r) for r in REASONS), F.col("valid")))
    return _stack(counts, ["rows", *REASONS, "valid", "repeated_rows", "rerated_keys", "clean", "users", "movies"])


def merge_latest(store: DataFrame, increment: DataFrame) -> DataFrame:
    """Upsert: per (user, movie) the latest value across store and increment.

    Both inputs have the clean-ratings columns; the increment may hold
    several rows per key. Merging the same increment twice changes nothing,
    because the winner is a maximum.
    """
    both = store.select(*CLEAN_COLUMNS).unionByName(increment.select(*CLEAN_COLUMNS))
    return latest_per_key(both)


def merge_summary(store: DataFrame, increment: DataFrame) -> DataFrame:
    """Keys the increment inserts and keys whose kept value it changes."""
    incoming = latest_per_key(increment.select(*CLEAN_COLUMNS)).select(
        "user_id", "movie_id", latest_value().alias("new")
    )
    current = store.select("user_id", "movie_id", latest_value().alias("old"))
    joined = incoming.join(current, ["user_id", "movie_id"], "left")
    return joined.agg(
        F.count_if(F.col("old").isNull()).alias("keys_inserted"),
        F.count_if(F.col("old").isNotNull() & (F.col("new") > F.col("old"))).alias("keys_updated"),
    )
