import pytest

from cinemetric.operators import arrival


def test_lateness_against_a_running_maximum(spark, sf01):
    import duckdb, os

    path = os.path.join(sf01, "ratings.parquet")
    want = duckdb.sql(f"""
        WITH r AS (SELECT rated_at, file_row_number AS n FROM read_parquet('{path}', file_row_number=true)),
        m AS (SELECT rated_at, max(rated_at) OVER (ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r)
        SELECT greatest(coalesce(epoch_us(prev) - epoch_us(rated_at), 0), 0)::BIGINT AS s FROM m WHERE rated_at IS NOT NULL
    """).fetchall()
    ordered = arrival.with_arrival_order(spark.read.parquet(path))
    got = arrival.lateness(ordered, chunk_rows=1000).select("lateness_us").collect()
    assert sorted(r.lateness_us for r in got) == sorted(int(r[0]) for r in want)
    report = {r.bucket: (r.n_rows, r.max_lateness_s) for r in arrival.lateness_report(
        arrival.lateness(ordered, chunk_rows=1000)).collect()}
    assert set(report) == {"on_time", "le_1h", "le_1d", "le_7d", "le_30d", "gt_30d"}
    assert sum(n for n, _ in report.values()) == len(want)
    assert report["on_time"][1] == 0
