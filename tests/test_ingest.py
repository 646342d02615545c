from pyspark.sql import functions as F

from cinemetric.plans import cleaning_sql, ingest
from tests.oracle import assert_same


def test_clean_ratings_match_oracle(spark, sf01):
    assert_same(ingest.ingest_ratings(spark, sf01), sf01, cleaning_sql.CLEAN_RATINGS_SQL)


def test_quarantine_matches_oracle(spark, sf01):
    assert_same(ingest.rating_quarantine(spark, sf01), sf01, cleaning_sql.RATING_QUARANTINE_SQL)


def test_quality_report_matches_oracle(spark, sf01):
    assert_same(ingest.ratings_quality_report(spark, sf01), sf01, cleaning_sql.RATINGS_QUALITY_REPORT_SQL)


def test_duplicates_match_oracle(spark, sf01):
    assert_same(ingest.duplicate_ratings(spark, sf01), sf01, cleaning_sql.DUPLICATE_RATINGS_SQL)


def test_valid_plus_quarantine_is_input(spark, odd_dir):
    from cinemetric.operators import cleaning
    from cinemetric.sources import read_movies, read_ratings

    raw = read_ratings(spark, odd_dir)
    movies = read_movies(spark, odd_dir)
    n_valid = cleaning.valid_rows(raw, movies).count()
    n_bad = cleaning.quarantine(raw, movies).count()
    assert n_valid + n_bad == raw.count()


def test_clean_is_order_independent(spark, sf001):
    from cinemetric.operators import cleaning
    from cinemetric.sources import read_movies, read_ratings

    raw = read_ratings(spark, sf001)
    movies = read_movies(spark, sf001)
    a = cleaning.clean_ratings(raw, movies)
    b = cleaning.clean_ratings(raw.repartition(7, F.rand(3)).orderBy(F.rand(5)), movies)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_equals_full_clean(spark, sf01):
    full = ingest.ingest_ratings(spark, sf01)
    merged = ingest.merge_ratings_increment(spark, sf01)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_ratings_with_no_catalogue_row_are_dropped(spark):
    from cinemetric.operators import cleaning

    # Made-up log: repeats, a re-rating, an off-scale value, a tie and an orphan movie.
    raw = spark.createDataFrame(
        [(1, 10, 4.0, "2020-01-01 00:00:00"), (1, 10, 4.0, "2020-01-01 00:00:00"),
         (1, 10, 3.0, "2020-01-02 00:00:00"), (1, 11, 5.0, "2020-01-01 00:00:00"),
         (2, 10, 2.75, "2020-01-01 00:00:00"), (2, 10, 1.0, "2020-01-01 00:00:00"),
         (2, 10, 2.0, "2020-01-01 00:00:00"), (3, None, 2.0, "2020-01-01 00:00:00")],
        "user_id bigint, movie_id bigint, rating double, rated_at string",
    ).withColumn("rated_at", F.to_timestamp("rated_at"))
    movies = spark.createDataFrame([(10, "A (2000)", "Drama")], "movie_id bigint, title string, genres string")
    clean = {(r.user_id, r.movie_id): r.rating for r in cleaning.clean_ratings(raw, movies).collect()}
    assert clean == {(1, 10): 3.0, (2, 10): 2.0}
    reasons = sorted(r.reason for r in cleaning.quarantine(raw, movies).collect())
    assert reasons == ["bad_rating", "missing_movie", "unknown_movie"]


def test_ratings_are_not_shuffled_by_movie(spark, sf001):
    from cinemetric.plans.inputs import clean_ratings

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = clean_ratings(spark, sf001)._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_logs_are_dealt_by_key_before_grouping(spark, monkeypatch):
    from cinemetric.operators import cleaning

    rows = spark.range(1000).selectExpr(
        "id % 30 AS user_id", "id % 7 AS movie_id", "1.0D + id % 4 AS rating", "timestamp_seconds(id) AS rated_at")
    movies = spark.range(6).toDF("movie_id")
    expected = sorted(cleaning.clean_ratings(rows, movies).collect())
    monkeypatch.setattr(cleaning, "TASK_ROWS", 50)
    clean = cleaning.clean_ratings(rows, movies)
    assert clean.rdd.getNumPartitions() == 20
    assert len(expected) == 180 and sorted(clean.collect()) == expected
