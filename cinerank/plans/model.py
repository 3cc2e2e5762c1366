"""Model jobs: splits, ALS training, scoring, rank tuning, holdout error and the serving model.

The tuning result and the serving model are stored under the session's checkpoint
folder, keyed by the input folder, so serving jobs reuse them instead of refitting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions.parse import id_from_text
from cinerank.operators import als as A
from cinerank.operators import ratings as R
from cinerank.operators import scoring as S
from cinerank.operators.splits import HOLDOUT, THREE_WAY, split_by_hash, split_random
from cinerank.plans.feed import load_clean, load_profile_ratings, load_valid_events
from cinerank.session import store_folder
from cinerank.sources.publish import mark_complete, newest_version, next_version, read_version, save_table_version
from cinerank.sources.tables import files_of, materialize, read_table

RANKS = (4, 8, 12)
PREDICT_ROUTE = "/predictedRatingForMovie"

TUNING_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("n_scored", T.LongType()),
    T.StructField("n_dropped", T.LongType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("is_best", T.BooleanType()),
])


def split_three_way(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Clean ratings with a deterministic 60/20/20 ``part``."""
    return split_by_hash(load_clean(spark, data_dir), THREE_WAY, seed)


def split_holdout(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Clean ratings with a deterministic 70/30 ``part``."""
    return split_by_hash(load_clean(spark, data_dir), HOLDOUT, seed)


def split_random_three_way(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Clean ratings with a seeded random 60/20/20 ``part``."""
    return split_random(load_clean(spark, data_dir), THREE_WAY, seed)


def fitted_folder(spark: SparkSession, data_dir: str, name: str, tables: tuple[str, ...] = ("movie_ratings",)) -> str:
    """The folder for what was fitted on ``tables`` as they are now.

    Its name follows from their files' paths, sizes and times, so changed tables never
    meet a model or rank fitted on older ones. A table that ``data_dir`` lacks counts as empty.
    """
    states = []
    for table in tables:
        files = files_of(spark, data_dir, table)
        states.append(0 if files is None else files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0])
    return f"{store_folder(spark, data_dir, name)}/inputs={'-'.join(map(str, states))}"


def save_version(factors: A.Factors, root: str) -> int:
    """Save a model as a new version under ``root``; readers only see it once complete."""
    spark = factors.users.sparkSession
    version = next_version(spark, root)
    A.save_factors(factors, f"{root}/version={version}")
    mark_complete(spark, root, version)
    return version


def load_version(spark: SparkSession, root: str) -> A.Factors | None:
    """The newest complete model under ``root``, or None."""
    version = newest_version(spark, root)
    return None if version is None else A.load_factors(spark, f"{root}/version={version}")


def fit_clean_model(spark: SparkSession, data_dir: str, rank: int) -> A.Factors:
    """Fit on the clean ratings and save the model as a new version."""
    root = fitted_folder(spark, data_dir, f"clean_model/rank={rank}")
    save_version(A.fit(load_clean(spark, data_dir), A.AlsParams(rank=rank)), root)
    return load_version(spark, root)


def clean_model(spark: SparkSession, data_dir: str, rank: int = 4) -> A.Factors:
    """The newest saved model of the clean ratings, fitted first if none is saved."""
    return load_version(spark, fitted_folder(spark, data_dir, f"clean_model/rank={rank}")) or fit_clean_model(spark, data_dir, rank)


def als_train(spark: SparkSession, data_dir: str, rank: int = 4) -> DataFrame:
    """Fit ALS on the clean ratings, save the model, and return its factor table.

    Serving jobs reuse the model where nothing but clean ratings goes into theirs.
    """
    return A.factors_table(fit_clean_model(spark, data_dir, rank))


def _train_validation(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    parts = split_by_hash(ratings, THREE_WAY)
    train = parts.where(F.col("part") == "train").select("user_id", "movie_id", "rating")
    validation = parts.where(F.col("part") == "validation").select("user_id", "movie_id", "rating")
    return train, validation


def predict_pairs(spark: SparkSession, data_dir: str, rank: int = 4) -> DataFrame:
    """Validation ratings scored by a model fit on the training part; unseen ids dropped."""
    train, validation = _train_validation(load_clean(spark, data_dir))
    factors = A.fit(train, A.AlsParams(rank=rank))
    return S.score_pairs(validation, factors.users, factors.movies).select(
        "user_id", "movie_id", "rating", "prediction"
    )


def choose_rank(results: list[tuple[int, int, int, float | None]]) -> int:
    """The first rank in grid order with the smallest valid (non-null, non-NaN) error."""
    valid = [(rmse, i, rank) for i, (rank, _, _, rmse) in enumerate(results)
             if rmse is not None and rmse == rmse]
    if not valid:
        raise ValueError("no rank has a valid validation RMSE")
    return min(valid)[2]


def compute_tuning(ratings: DataFrame, ranks=RANKS, parallelism: int = 1) -> DataFrame:
    """Fit each rank on the training part of ``ratings`` and measure it on the validation part.

    The training part is dealt and packed once for all ranks.
    ``parallelism`` fits that many ranks at once from separate threads (Spark runs
    their jobs side by side); the factors do not depend on it, and the errors only in
    the last bits of their distributed sums.
    """
    train, validation = _train_validation(ratings)
    kept = A.RatingBlocks(train, ranks[0], A.AlsParams().reg)

    def measure(rank: int) -> tuple[int, int, int, float | None]:
        factors = A.fit_kept(kept, A.AlsParams(rank=rank))
        m = S.evaluate(validation, factors.users, factors.movies).first()
        return rank, int(m["n_scored"]), int(m["n_dropped"]), m["rmse"]

    if parallelism > 1:
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            results = list(pool.map(measure, ranks))
    else:
        results = [measure(rank) for rank in ranks]
    kept.table.unpersist()
    best = choose_rank(results)
    rows = [(r, ns, nd, e, r == best) for r, ns, nd, e in results]
    return ratings.sparkSession.createDataFrame(rows, TUNING_SCHEMA)


def store_tuning(spark: SparkSession, data_dir: str, table: DataFrame) -> DataFrame:
    """Keep a tuning result for later jobs over the same ratings."""
    save_table_version(table, fitted_folder(spark, data_dir, "tuning"))
    return table


def tune_rank(spark: SparkSession, data_dir: str, parallelism: int = 1) -> DataFrame:
    """Validation RMSE of ranks 4, 8 and 12, with the chosen rank marked; the result is stored."""
    return store_tuning(spark, data_dir, compute_tuning(load_clean(spark, data_dir), RANKS, parallelism))


def best_rank(spark: SparkSession, data_dir: str) -> int:
    """The stored tuned rank, tuning first if no result is stored yet."""
    root = fitted_folder(spark, data_dir, "tuning")
    version = newest_version(spark, root)
    row = None if version is None else read_version(spark, root, version, TUNING_SCHEMA).where("is_best").first()
    if row is None:
        row = tune_rank(spark, data_dir).where("is_best").first()
    return int(row["rank"])


def evaluate_rank(ratings: DataFrame, rank: int) -> DataFrame:
    """Error of ``rank`` fit on 70% of ``ratings`` and measured on the other 30%."""
    parts = split_by_hash(ratings, HOLDOUT)
    train = parts.where(F.col("part") == "train").select("user_id", "movie_id", "rating")
    test = parts.where(F.col("part") == "test").select("user_id", "movie_id", "rating")
    factors = A.fit(train, A.AlsParams(rank=rank))
    m = S.evaluate(test, factors.users, factors.movies)
    return m.select(F.lit(rank).cast("int").alias("rank"), "n_scored", "n_dropped", "rmse")


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the tuned rank fit on 70% of the clean ratings and measured on the other 30%."""
    return evaluate_rank(load_clean(spark, data_dir), best_rank(spark, data_dir))


def tune_small_fit_complete(spark: SparkSession, data_dir: str, tuning_dir: str) -> DataFrame:
    """Choose the rank on the ratings in ``tuning_dir``, then fit and evaluate it on those in ``data_dir``.

    One row per fit: ``tune_<rank>`` for each rank tried, and ``final``.
    """
    tuning = compute_tuning(load_clean(spark, tuning_dir))
    rank = tuning.where("is_best").first()["rank"]
    figures = ["rank", "n_scored", "n_dropped", "rmse"]
    tried = tuning.select(F.concat(F.lit("tune_"), F.col("rank").cast("string")).alias("step"), *figures)
    final = evaluate_rank(load_clean(spark, data_dir), rank)
    return tried.unionByName(final.select(F.lit("final").alias("step"), *figures))


def serving_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings, and questionnaire ratings where there are questionnaires."""
    if files_of(spark, data_dir, "profiles") is None:
        return load_clean(spark, data_dir).select("user_id", "movie_id", "rating", F.lit("feed").alias("source"))
    return R.ratings_with_profiles(load_clean(spark, data_dir), load_profile_ratings(spark, data_dir))


def serving_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings behind the serving model with their times; questionnaire ratings have none."""
    clean = load_clean(spark, data_dir)
    if files_of(spark, data_dir, "profiles") is None:
        return clean
    profile = load_profile_ratings(spark, data_dir).withColumn("rated_at", F.lit(None).cast("timestamp"))
    return clean.unionByName(profile)


def _serving_folder(spark: SparkSession, data_dir: str) -> str:
    return fitted_folder(spark, data_dir, "serving_model", ("movie_ratings", "profiles"))


def fit_serving_model(spark: SparkSession, data_dir: str) -> A.Factors:
    """Refit on clean ratings plus questionnaire ratings with the tuned rank and save it as a new version."""
    rank = best_rank(spark, data_dir)
    if files_of(spark, data_dir, "profiles") is None:
        return fit_clean_model(spark, data_dir, rank)
    root = _serving_folder(spark, data_dir)
    save_version(A.fit(serving_input(spark, data_dir), A.AlsParams(rank=rank)), root)
    return load_version(spark, root)


def serving_model(spark: SparkSession, data_dir: str) -> A.Factors:
    """The newest saved serving model, fitted first if none is saved.

    Without questionnaires it is the model of the clean ratings.
    """
    if files_of(spark, data_dir, "profiles") is None:
        return clean_model(spark, data_dir, best_rank(spark, data_dir))
    return load_version(spark, _serving_folder(spark, data_dir)) or fit_serving_model(spark, data_dir)


def retrain_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the serving model from scratch and return its factor table."""
    return A.factors_table(fit_serving_model(spark, data_dir))


def predict_rating_for_movie(spark: SparkSession, data_dir: str, user_id: int = 0, movie_id: int = 8) -> DataFrame:
    """The serving model's prediction for one user and movie, or no row if either is unknown."""
    model = serving_model(spark, data_dir)
    pair = spark.createDataFrame([(user_id, movie_id)], "user_id bigint, movie_id bigint")
    return S.score_pairs(pair, model.users, model.movies).select(
        "user_id", "movie_id", "prediction"
    )


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged predicted-rating request answered with the serving model."""
    requests = read_table(spark, data_dir, "api_requests").where(F.col("route") == PREDICT_ROUTE)
    return answer_predictions(requests, serving_model(spark, data_dir))


def answer_predictions(requests: DataFrame, model: A.Factors) -> DataFrame:
    """Predictions for ``request_id, user_id, arg`` rows; malformed or unknown ids give no row."""
    pairs = requests.select("request_id", "user_id", id_from_text(F.col("arg")).alias("movie_id")).where(
        F.col("movie_id").isNotNull()
    )
    return S.score_pairs(pairs, model.users, model.movies).select(
        "request_id", "user_id", "movie_id", "prediction"
    )


def backtest_refits(spark: SparkSession, data_dir: str, year: int = 2026, rank: int = 4) -> DataFrame:
    """How well a model from before ``year`` predicts each quarter, and what a refit before the quarter gains.

    Ratings of the feed and submitted ones count, each at its time. Errors are compared on the
    ratings that the kept model can score; ``new_rmse`` covers those only the refitted one can.
    """
    events = load_valid_events(spark, data_dir).select("user_id", "movie_id", "rating", F.col("ts").alias("at"))
    timed = load_clean(spark, data_dir).select("user_id", "movie_id", "rating", F.col("rated_at").alias("at")).unionByName(events)
    timed = materialize(timed, "timed-ratings")
    starts = [F.lit(f"{year + q // 4}-{q % 4 * 3 + 1:02d}-01 00:00:00+00:00").cast("timestamp") for q in range(5)]
    kept, quarters = None, []
    for q in range(4):
        model = A.fit(timed.where(F.col("at").isNull() | (F.col("at") < starts[q])), A.AlsParams(rank=rank))
        kept = kept or model
        rows = timed.where((F.col("at") >= starts[q]) & (F.col("at") < starts[q + 1]))
        for name, m in (("kept", kept), ("refit", model)):
            rows = S.with_prediction(rows, m.users, m.movies, name)
        old, new = F.col("kept").isNotNull(), F.col("refit").isNotNull()
        error = lambda name, scored: F.sqrt(F.avg(F.when(scored, F.pow(F.col("rating") - F.col(name), 2))))
        quarters.append(rows.agg(
            F.count(F.lit(1)).alias("n_ratings"), F.count("kept").alias("n_kept"), F.count("refit").alias("n_refit"),
            error("kept", old).alias("kept_rmse"), error("refit", old).alias("refit_rmse"), error("refit", new & ~old).alias("new_rmse"),
        ).select(F.lit(q + 1).alias("quarter"), "*"))
    return reduce(DataFrame.unionByName, quarters)


# SQL statements of the results (DuckDB dialect) for the deterministic splits.

_CLEAN_SQL = """(SELECT * FROM movie_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5)"""

_BUCKET_SQL = "(('0x' || substr(md5(concat_ws(':', '0', user_id, movie_id)), 1, 8))::BIGINT % 10000)"

SPLIT_THREE_WAY_SQL = f"""
SELECT user_id, movie_id, rating, rated_at,
  CASE WHEN {_BUCKET_SQL} < 6000 THEN 'train' WHEN {_BUCKET_SQL} < 8000 THEN 'validation' ELSE 'test' END AS part
FROM {_CLEAN_SQL}
"""

SPLIT_HOLDOUT_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, CASE WHEN {_BUCKET_SQL} < 7000 THEN 'train' ELSE 'test' END AS part
FROM {_CLEAN_SQL}
"""
