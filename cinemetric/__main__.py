"""Command-line jobs: ``python -m cinemetric <job> [options]``.

Every job takes its input and output paths and parameters as arguments and
prints a one-line JSON report. Run ``python -m cinemetric --help`` for the
list; ``spark-submit`` works the same way with the package on the path.
"""

from __future__ import annotations

import argparse
import json
import sys
from datetime import datetime, timezone


def _floats(text: str) -> list[float]:
    return [float(x) for x in text.split(",") if x]


def _ints(text: str) -> list[int]:
    return [int(x) for x in text.split(",") if x]


def _utc(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cinemetric", description=__doc__)
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    p.add_argument("--checkpoint-dir", default=None,
                   help="shared folder for checkpoints, used only if spark.checkpoint.dir is unset")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("import-movielens", help="MovieLens CSV folder -> data folder of Parquet tables")
    s.add_argument("--folder", required=True, help="folder with ratings.csv, movies.csv and tags.csv")
    s.add_argument("--data-dir", required=True)

    s = sub.add_parser("ingest", help="raw log -> clean ratings + quarantine")
    s.add_argument("--data-dir", required=True, help="folder with ratings.parquet and movies.parquet")
    s.add_argument("--clean", required=True)
    s.add_argument("--quarantine", required=True)

    s = sub.add_parser("merge", help="upsert a new batch of the log into clean ratings")
    s.add_argument("--clean", required=True)
    s.add_argument("--increment-dir", required=True, help="folder with ratings.parquet and movies.parquet")
    s.add_argument("--quarantine", required=True)

    s = sub.add_parser("snapshot", help="copy the raw log into a typed Parquet table")
    s.add_argument("--data-dir", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("similar-users", help="top-k similar pairs by MinHash LSH and exact Jaccard")
    s.add_argument("--clean", required=True)
    s.add_argument("--out-csv", required=True)
    s.add_argument("--min-items", type=int, default=40)
    s.add_argument("--k", type=int, default=100)
    s.add_argument("--bands", type=int, default=8)
    s.add_argument("--rows", type=int, default=16, help="MinHash values per band")
    s.add_argument("--seed", type=int, default=2504, help="seed of the hash functions")

    s = sub.add_parser("signatures", help="MinHash signatures of active users, with the hash family")
    s.add_argument("--clean", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--min-items", type=int, default=40)

    s = sub.add_parser("validate-pairs", help="similar vs random pairs by rating correlation")
    s.add_argument("--clean", required=True)
    s.add_argument("--pairs-csv", required=True)
    s.add_argument("--sample", type=int, default=200)
    s.add_argument("--seed", type=int, default=5024)

    s = sub.add_parser("pairs-significance", help="compare a list of similar pairs with many random cohorts")
    s.add_argument("--clean", required=True)
    s.add_argument("--pairs-csv", required=True)
    s.add_argument("--cohorts", type=int, default=1000)
    s.add_argument("--seed", type=int, default=5024)

    s = sub.add_parser("split", help="per-user 60/20/20 split, written once")
    s.add_argument("--clean", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--seed", type=int, default=5024)

    s = sub.add_parser("popularity", help="tune and evaluate the damped-popularity baseline")
    s.add_argument("--splits", required=True)
    s.add_argument("--betas", type=_floats, default=[90000.0])
    s.add_argument("--k", type=int, default=100)
    s.add_argument("--min-rating", type=float, default=3.0, help="least rating of a relevant movie")

    s = sub.add_parser("als", help="tune and evaluate the implicit ALS recommender")
    s.add_argument("--splits", required=True)
    s.add_argument("--ranks", type=_ints, default=[20])
    s.add_argument("--regs", type=_floats, default=[0.2])
    s.add_argument("--k", type=int, default=100)
    s.add_argument("--iterations", type=int, default=12)
    s.add_argument("--seed", type=int, default=5024, help="seed of the first factors")
    s.add_argument("--min-rating", type=float, default=3.0, help="least rating of a relevant movie")

    s = sub.add_parser("recommend", help="each user's best movies that they have not rated, by ALS")
    s.add_argument("--splits", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--k", type=int, default=100)
    s.add_argument("--rank", type=int, default=20)
    s.add_argument("--reg", type=float, default=0.2)

    s = sub.add_parser("fit-model", help="fit ALS on the ratings before a time and save its movie factors")
    s.add_argument("--data-dir", required=True, help="folder with ratings.parquet and movies.parquet")
    s.add_argument("--model", required=True)
    s.add_argument("--cutoff", type=_utc, default="2026-01-01", help="ISO time in UTC")
    s.add_argument("--rank", type=int, default=20)
    s.add_argument("--reg", type=float, default=0.2)

    s = sub.add_parser("refresh", help="new lists for users active since a time, from a saved model")
    s.add_argument("--data-dir", required=True, help="folder with ratings.parquet and movies.parquet")
    s.add_argument("--model", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--cutoff", type=_utc, default="2026-01-01", help="ISO time in UTC")
    s.add_argument("--k", type=int, default=100)

    s = sub.add_parser("recommend-by-tags", help="unrated movies with tags like those of the movies a user liked")
    s.add_argument("--splits", required=True)
    s.add_argument("--data-dir", required=True, help="folder with movies.parquet and tags.parquet")
    s.add_argument("--out", required=True)
    s.add_argument("--k", type=int, default=100)

    s = sub.add_parser("segments", help="groups of users with similar genre taste")
    s.add_argument("--clean", required=True)
    s.add_argument("--data-dir", required=True, help="folder with movies.parquet")
    s.add_argument("--out", required=True)
    s.add_argument("--k", type=int, default=10, help="number of segments")

    s = sub.add_parser("fair-ratings", help="user and movie effects behind the ratings, tested on val and test")
    s.add_argument("--splits", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--damping", type=float, default=10.0)

    s = sub.add_parser("movies", help="parse the catalogue")
    s.add_argument("--data-dir", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("tags", help="normalise tags")
    s.add_argument("--data-dir", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("run", help="run any job function of cinemetric.plans and write its result")
    s.add_argument("job_name", help="module.function under cinemetric.plans, e.g. similarity.similar_users")
    s.add_argument("--data-dir", required=True)
    s.add_argument("--out", required=True, help="Parquet output path (replaced on success)")

    s = sub.add_parser("compact-stream", help="write the streamed clean table as a bucketed clean table")
    s.add_argument("--stream-out", required=True, help="--out folder of stream-ingest")
    s.add_argument("--clean", required=True)

    s = sub.add_parser("stream-ingest", help="ingest the log as a stream into the clean table")
    s.add_argument("--source", required=True, help="folder the log's Parquet files arrive in")
    s.add_argument("--movies-dir", required=True, help="folder with movies.parquet")
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--max-files-per-trigger", type=int, default=None)
    s.add_argument("--continuous", action="store_true", help="keep running instead of stopping at the end")
    return p


def run(args) -> dict:
    from cinemetric.session import build_session

    spark = build_session("cinemetric-" + args.job, args.master, args.checkpoint_dir)
    if args.job == "import-movielens":
        from cinemetric.sources.tables import import_movielens
        return import_movielens(spark, args.folder, args.data_dir)
    if args.job == "ingest":
        from cinemetric.plans.ingest import ingest_ratings_job
        return ingest_ratings_job(spark, args.data_dir, args.clean, args.quarantine)
    if args.job == "merge":
        from cinemetric.plans.ingest import merge_increment_job
        return merge_increment_job(spark, args.clean, args.increment_dir, args.quarantine)
    if args.job == "snapshot":
        from cinemetric.plans.ingest import snapshot_job
        return {"rows": snapshot_job(spark, args.data_dir, args.out).count()}
    if args.job == "similar-users":
        from cinemetric.plans.similarity import similar_users_job
        return similar_users_job(spark, args.clean, args.out_csv, args.min_items, args.k,
                                 args.bands, args.rows, args.seed)
    if args.job == "signatures":
        from cinemetric.plans.similarity import signatures_job
        return signatures_job(spark, args.clean, args.out, args.min_items)
    if args.job == "validate-pairs":
        from cinemetric.plans.validation import validate_similar_pairs_job
        rows = validate_similar_pairs_job(spark, args.clean, args.pairs_csv, args.sample, args.seed).collect()
        return {r["cohort"]: {"avg_corr": r["avg_corr"], "n_pairs": r["n_pairs"]} for r in rows}
    if args.job == "pairs-significance":
        from cinemetric.plans.validation import similar_pairs_significance_job
        return similar_pairs_significance_job(spark, args.clean, args.pairs_csv, args.cohorts, args.seed)
    if args.job == "split":
        from cinemetric.plans.splitting import split_ratings_job
        return split_ratings_job(spark, args.clean, args.out, args.seed)
    if args.job == "popularity":
        from cinemetric.plans.popularity import popularity_baseline_job
        rows = [r.asDict() for r in popularity_baseline_job(
            spark, args.splits, args.betas, args.k, args.min_rating).collect()]
        best = next(r for r in rows if r["split"] == "val" and r["is_best"])
        return {"best_beta": best["beta"], "val_map": best["map"], "rows": rows}
    if args.job == "als":
        from cinemetric.plans.factorization import als_recommender_job
        rows = [r.asDict() for r in als_recommender_job(
            spark, args.splits, args.ranks, args.regs, args.k, args.iterations, args.seed, args.min_rating).collect()]
        best = next(r for r in rows if r["split"] == "val" and r["is_best"])
        return {"best_rank": best["rank"], "best_reg": best["reg"], "val_map": best["map"], "rows": rows}
    if args.job == "recommend":
        from cinemetric.plans.factorization import als_exclude_seen_job
        return als_exclude_seen_job(spark, args.splits, args.out, args.k, args.rank, args.reg)
    if args.job == "fit-model":
        from cinemetric.plans.refresh import fit_model_job
        return fit_model_job(spark, args.data_dir, args.model, args.cutoff, args.rank, args.reg)
    if args.job == "refresh":
        from cinemetric.plans.refresh import refresh_job
        return refresh_job(spark, args.data_dir, args.model, args.out, args.cutoff, args.k)
    if args.job == "recommend-by-tags":
        from cinemetric.plans.taste import tag_recommendations_job
        return tag_recommendations_job(spark, args.splits, args.data_dir, args.out, args.k)
    if args.job == "segments":
        from cinemetric.plans.taste import taste_segments_job
        return taste_segments_job(spark, args.clean, args.data_dir, args.out, args.k)
    if args.job == "fair-ratings":
        from cinemetric.plans.effects import fair_movie_ratings_job
        return fair_movie_ratings_job(spark, args.splits, args.out, args.damping)
    if args.job == "movies":
        from cinemetric.plans.catalog import ingest_movies_job
        return {"path": ingest_movies_job(spark, args.data_dir, args.out)}
    if args.job == "tags":
        from cinemetric.plans.catalog import ingest_tags_job
        return {"path": ingest_tags_job(spark, args.data_dir, args.out)}
    if args.job == "run":
        import importlib

        from cinemetric.sources import commit_table

        module_name, _, function_name = args.job_name.rpartition(".")
        module = importlib.import_module(f"cinemetric.plans.{module_name}")
        result = getattr(module, function_name)(spark, args.data_dir)
        commit_table(result, args.out)
        return {"path": args.out, "rows": spark.read.parquet(args.out).count()}
    if args.job == "compact-stream":
        from cinemetric.sources import read_clean_table, write_clean_table
        from cinemetric.streaming import jobs

        write_clean_table(jobs.read_clean(spark, args.stream_out), args.clean)
        return {"clean_rows": read_clean_table(spark, args.clean).count()}
    if args.job == "stream-ingest":
        from cinemetric.sources import read_movies
        from cinemetric.streaming import jobs
        from cinemetric.streaming.source import rating_stream

        stream = rating_stream(spark, args.source, max_files_per_trigger=args.max_files_per_trigger)
        query = jobs.start_ingest(spark, stream, read_movies(spark, args.movies_dir), args.out,
                                  args.checkpoint, available_now=not args.continuous)
        query.awaitTermination()
        return {"clean_rows": jobs.read_clean(spark, args.out).count()}
    raise ValueError(args.job)


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    print(json.dumps(run(args), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
