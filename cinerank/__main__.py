"""Run one job from the command line.

    python -m cinerank JOB DATA_DIR [--set NAME=VALUE ...] [--out PATH | --json PATH] [--show N]

DATA_DIR holds the recommender's Parquet tables, or the files of a job that reads files.
``--set`` passes a value to the job, such as ``--set q=Station`` to search_titles. The
result is written as Parquet or JSON lines to PATH when given, otherwise its first N rows
are printed. The session is taken from
spark-submit (or built locally); set spark.checkpoint.dir to shared storage on a
cluster.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from cinerank.plans import answers, catalog, charts, feed, model, recommend, streams, words
from cinerank.sources.dataset import import_dataset
from cinerank.sources.json_lines import write_json_lines

JOBS = {
    "clean_ratings": feed.clean_ratings,
    "quarantine_ratings": feed.quarantine_ratings,
    "movie_rating_stats": feed.movie_rating_stats,
    "movie_rating_counts": feed.movie_rating_counts,
    "movie_rating_lists": feed.movie_rating_lists,
    "movie_rating_runs": feed.movie_rating_runs,
    "supported_movies": feed.supported_movies,
    "parse_rating_events": feed.parse_rating_events,
    "reject_rating_events": feed.reject_rating_events,
    "profile_ratings": feed.profile_ratings,
    "ratings_with_profiles": feed.ratings_with_profiles,
    "upsert_ratings": feed.upsert_ratings,
    "clean_titles": catalog.clean_titles,
    "search_titles": catalog.search_titles,
    "search_titles_batch": catalog.search_titles_batch,
    "lookup_movie": catalog.lookup_movie,
    "lookup_movies_batch": catalog.lookup_movies_batch,
    "tokenize_reviews": words.tokenize_reviews,
    "word_counts": words.word_counts,
    "top_words": words.top_words,
    "split_three_way": model.split_three_way,
    "split_holdout": model.split_holdout,
    "split_random_three_way": model.split_random_three_way,
    "als_train": model.als_train,
    "predict_pairs": model.predict_pairs,
    "tune_rank": model.tune_rank,
    "holdout_rmse": model.holdout_rmse,
    "retrain_with_profiles": model.retrain_with_profiles,
    "predict_rating_for_movie": model.predict_rating_for_movie,
    "predict_requests": model.predict_requests,
    "recommend_for_user": recommend.recommend_for_user,
    "recommend_all_users": recommend.recommend_all_users,
    "recommend_new_users": recommend.recommend_new_users,
    "unrated_candidates": recommend.unrated_candidates,
    "unrated_movie_bitmaps": recommend.unrated_movie_bitmaps,
    "rate_and_refresh": recommend.rate_and_refresh,
    "build_recommender": recommend.build_recommender,
    "search_titles_clean": catalog.search_titles_clean,
    "similar_movies": recommend.similar_movies,
    "evaluate_top25": recommend.evaluate_top25,
    "tune_small_fit_complete": model.tune_small_fit_complete,
    "top_words_in_files": words.top_words_in_files,
    "import_dataset": import_dataset,
    "answer_requests": answers.answer_requests,
    "answer_request": answers.answer_request,
    "genre_charts": charts.genre_charts,
    "merge_duplicate_movies": charts.merge_duplicate_movies,
    "explain_top25": recommend.explain_top25,
    "backtest_refits": model.backtest_refits,
    "fold_in_ratings": streams.fold_in_ratings,
    "refit_on_ratings": streams.refit_on_ratings,
}

READERS = {"int": int, "bool": {"true": True, "false": False}.__getitem__}


def job_values(job: Callable, settings: list[str]) -> dict[str, object]:
    """NAME=VALUE texts as keyword arguments of ``job``, typed by its signature."""
    parameters = inspect.signature(job).parameters
    values = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in parameters:
            raise SystemExit(f"the job has no value {name!r}; it has {', '.join(list(parameters)[2:]) or 'none'}")
        kind = str(parameters[name].annotation).split(" | ")[0]
        values[name] = READERS.get(kind, str)(text)
    return values


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cinerank", description="Run one cinerank job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--json")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"cinerank-{args.job}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    df = JOBS[args.job](spark, args.data_dir, **job_values(JOBS[args.job], args.set))
    if args.out:
        df.write.parquet(args.out)
    elif args.json:
        write_json_lines(df, args.json)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
