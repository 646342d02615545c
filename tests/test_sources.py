"""Round trips through the file formats keep values and types."""

import os

from cinemetric import schemas
from cinemetric.sources import (
    csv_to_parquet,
    read_ratings,
)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_to_parquet_round_trip(spark, odd_dir, scratch_dir):
    raw = read_ratings(spark, odd_dir)
    csv_path = os.path.join(scratch_dir, "ratings_csv")
    raw.write.option("header", True).option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(csv_path)
    back = csv_to_parquet(spark, csv_path, os.path.join(scratch_dir, "ratings_parquet"))
    assert back.schema == schemas.RATINGS
    _same(back, raw)


def test_movielens_csv(spark, scratch_dir):
    from cinemetric.sources import read_movielens_csv

    # Made-up rows in the MovieLens ratings.csv layout.
    path = os.path.join(scratch_dir, "ml.csv")
    with open(path, "w") as fh:
        fh.write("userId,movieId,rating,timestamp\n1,31,2.5,1260759144\n1,1029,3.0,1260759179\n7,31,,1260759182\n")
    rows = read_movielens_csv(spark, path).collect()
    assert [tuple(r)[:3] for r in rows] == [(1, 31, 2.5), (1, 1029, 3.0), (7, 31, None)]
    assert str(rows[0].rated_at) == "2009-12-14 02:52:24"
    assert read_movielens_csv(spark, path).schema == schemas.RATINGS


def test_work_tables_are_read_by_column(spark):
    from cinemetric.session import work_table

    rows = [(1, [2, 3], "a"), (4, None, None)]
    table = work_table(spark.createDataFrame(rows, "user_id bigint, movies array<bigint>, name string"), "test")
    assert sorted(tuple(r) for r in table.collect()) == rows
    plan = table.select("user_id")._jdf.queryExecution().toString()
    assert "ReadSchema: struct<user_id:bigint>" in plan
