"""Recommendation jobs: the demo user's list, lists for every user, and the start-up job.

Candidates are supported catalog movies (at least 25 clean ratings; questionnaire
and demo ratings never count toward support) that the user has not rated. Lists hold
the 25 highest predictions, ties broken by the smaller movie id, with positions
1..n without gaps. Predictions are not clipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions.parse import id_from_text, stars_from_text
from cinerank.operators import als as A
from cinerank.operators import ratings as R
from cinerank.operators import similar
from cinerank.operators.candidates import unrated_bitmaps
from cinerank.operators.common import bounded_broadcast
from cinerank.operators.explain import explained_lists
from cinerank.operators.normal_equations import solve_users
from cinerank.operators.topk import top_k_per_user, unrated_pairs
from cinerank.plans import model as M
from cinerank.plans.feed import load_clean, load_profile_ratings, load_supported
from cinerank.session import run_folder, store_folder
from cinerank.sources import buckets
from cinerank.sources.publish import newest_version, publish, read_published
from cinerank.sources.tables import materialize, read_table, write_table

TOP_K = 25
#: Titles up to this number are broadcast, so that no list entry moves by movie.
MAX_BROADCAST_MOVIES = 200_000
DEMO_USER = -1

# The demo profile: movie id -> stars on the 1 to 10 scale, as the web page starts it.
DEMO_STARS = {1: 8, 16: 7, 25: 8, 32: 9, 50: 8, 260: 9, 296: 7, 335: 4, 379: 3, 858: 10}

LIST_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("n_ratings", T.LongType()),
])


def ranked_lists(users: DataFrame, movies: DataFrame, supported: DataFrame, rated: DataFrame | None,
                 k: int = TOP_K, decimals: int | None = None, arranged: bool = False) -> DataFrame:
    """Top-k lists for ``users`` (``user_id, features``) over supported movies with vectors.

    ``rated`` pairs are excluded for their user (None keeps them). Title and count
    come from ``supported``. With ``decimals``, predictions are rounded before they are ranked.
    With ``arranged``, every partition holds a range of users in order, as ``publish`` stores them.
    """
    # The supported table is small (bounded by the catalog) and used three times, so it
    # is written once instead of being recomputed from the ratings each time.
    info = materialize(supported.select("movie_id", "title", "n_ratings"), "supported")
    info = bounded_broadcast(info, MAX_BROADCAST_MOVIES)
    candidates = movies.join(info.select("movie_id"), "movie_id", "left_semi")
    if rated is not None:
        rated = rated.select("user_id", "movie_id").join(info.select("movie_id"), "movie_id", "left_semi")
    top = top_k_per_user(users, candidates, rated, k, decimals=decimals, arranged=arranged)
    return top.join(info, "movie_id", "inner").select(*[f.name for f in LIST_SCHEMA.fields])


def short_lists(lists: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` entries of each list, the part shown on screen."""
    return lists.where(F.col("position") <= n)


def demo_profile_rows(spark: SparkSession, stars: dict[int, float] = DEMO_STARS, user_id: int = DEMO_USER,
                      scale: float = 0.5) -> DataFrame:
    rows = [(user_id, int(m), float(s) * scale) for m, s in stars.items()]
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


def recommend_with_profile(clean: DataFrame, supported: DataFrame, profile: DataFrame, rank: int, k: int = TOP_K):
    """Refit on ``clean`` ratings plus ``profile`` and rank the profile user's unrated supported movies."""
    model = A.fit(clean.select("user_id", "movie_id", "rating").unionByName(profile), A.AlsParams(rank=rank))
    user_ids = profile.select("user_id").distinct()
    users = model.users.join(user_ids, "user_id", "left_semi")
    return ranked_lists(users, model.movies, supported, profile, k), model


def recommend_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the demo profile as user -1, refit, and return its 25 best supported, unrated movies."""
    lists, _ = recommend_with_profile(load_clean(spark, data_dir), load_supported(spark, data_dir),
                                      demo_profile_rows(spark), M.best_rank(spark, data_dir))
    return lists


def _serving_parts(spark: SparkSession, data_dir: str):
    model = M.serving_model(spark, data_dir)
    rated = M.serving_input(spark, data_dir).select("user_id", "movie_id")
    return model, rated, load_supported(spark, data_dir)


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 25 supported, unrated movies for every user of the serving model; published as a new version."""
    model, rated, supported = _serving_parts(spark, data_dir)
    lists = ranked_lists(model.users, model.movies, supported, rated, arranged=True)
    root = store_folder(spark, data_dir, "recommendations")
    publish(lists, root, arranged=True)
    return read_published(spark, root, LIST_SCHEMA)


def live_lists_root(spark: SparkSession, data_dir: str) -> str:
    """Where the lists are that a stream of submitted ratings keeps up to date."""
    return store_folder(spark, data_dir, "live_lists")


def stored_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users' lists as they are stored: those that a stream keeps up to date, else the
    newest published ones, made first if none were ever published."""
    live, root = live_lists_root(spark, data_dir), store_folder(spark, data_dir, "recommendations")
    if buckets.exists(spark, live):
        return buckets.read(spark, live, LIST_SCHEMA)
    if newest_version(spark, root) is None:
        return recommend_all_users(spark, data_dir)
    return read_published(spark, root, LIST_SCHEMA)


def recommend_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """First lists for every questionnaire user, from the serving model."""
    model, rated, supported = _serving_parts(spark, data_dir)
    new_users = load_profile_ratings(spark, data_dir).select("user_id").distinct()
    users = model.users.join(new_users, "user_id", "left_semi")
    return ranked_lists(users, model.movies, supported, rated)


def _unrated_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Questionnaire users, supported movies, and what these users have rated anywhere."""
    prof = load_profile_ratings(spark, data_dir)
    users = prof.select("user_id").distinct()
    clean_pairs = load_clean(spark, data_dir).select("user_id", "movie_id").join(users, "user_id", "left_semi")
    rated = clean_pairs.unionByName(prof.select("user_id", "movie_id"))
    supported = materialize(load_supported(spark, data_dir).select("movie_id"), "supported")
    return users, supported, rated.join(supported, "movie_id", "left_semi")


def unrated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each questionnaire user, the supported catalog movies they have rated nowhere."""
    return unrated_pairs(*_unrated_inputs(spark, data_dir))


def unrated_movie_bitmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same candidates in one bounded row per questionnaire user: their number, and bitmaps
    of the supported movies that are rated and so left out."""
    return unrated_bitmaps(*_unrated_inputs(spark, data_dir))


def _stored_demo_stars(spark: SparkSession, data_dir: str) -> dict[int, float]:
    root = store_folder(spark, data_dir, "demo_profile")
    if newest_version(spark, root) is None:
        return dict(DEMO_STARS)
    return {int(r["movie_id"]): float(r["stars"]) for r in read_published(spark, root).collect()}


def rate_and_refresh(spark: SparkSession, data_dir: str, id_text: str = "1580", rating_text: str = "9") -> DataFrame:
    """Apply one more demo-profile rating (typed id and 1-10 stars), refit, and return the new top 25.

    Invalid texts raise ValueError and change nothing. The updated profile and the
    refreshed list are each published as a new version.
    """
    parsed = spark.range(1).select(
        id_from_text(F.lit(id_text), " \t").alias("movie_id"), stars_from_text(F.lit(rating_text)).alias("stars")
    ).first()
    if parsed["movie_id"] is None or parsed["stars"] is None:
        raise ValueError(f"invalid rating submission: id={id_text!r} rating={rating_text!r}")
    stars = _stored_demo_stars(spark, data_dir)
    stars[int(parsed["movie_id"])] = float(parsed["stars"])
    profile_table = spark.createDataFrame(
        [(DEMO_USER, int(m), float(s)) for m, s in stars.items()], "user_id bigint, movie_id bigint, stars double"
    )
    publish(profile_table, store_folder(spark, data_dir, "demo_profile"), ("user_id", "movie_id"), 1)
    lists, _ = recommend_with_profile(load_clean(spark, data_dir), load_supported(spark, data_dir),
                                      demo_profile_rows(spark, stars), M.best_rank(spark, data_dir))
    root = store_folder(spark, data_dir, "demo_lists")
    publish(lists, root)
    return read_published(spark, root, LIST_SCHEMA)


def build_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-up job: tune, evaluate on a holdout, count ratings per movie, publish the demo list.

    Returns one row of figures. The raw feed is read once; every later step reads the clean
    table written here. Also writes the quarantine, the movie statistics, the serving model
    and the demo user's first list.
    """
    folder = run_folder(spark, "build_recommender")
    feed = read_table(spark, data_dir, "movie_ratings")
    rejected = write_table(R.quarantine_ratings(feed), f"{folder}/quarantine")
    clean = write_table(R.clean_ratings(feed), f"{folder}/clean_ratings")
    stats = write_table(R.movie_stats(clean), f"{folder}/movie_stats")
    best = M.store_tuning(spark, data_dir, M.compute_tuning(clean)).where("is_best").first()
    holdout = M.evaluate_rank(clean, int(best["rank"])).first()
    M.fit_serving_model(spark, data_dir)
    supported = R.supported_movies(stats, read_table(spark, data_dir, "movies"))
    lists, _ = recommend_with_profile(clean, supported, demo_profile_rows(spark), int(best["rank"]))
    publish(lists, store_folder(spark, data_dir, "demo_lists"))
    row = (int(best["rank"]), best["rmse"], holdout["rmse"], clean.count(), rejected.count(), supported.count())
    return spark.createDataFrame(
        [row], "best_rank int, validation_rmse double, holdout_rmse double, n_ratings bigint, "
               "n_rejected bigint, n_supported bigint"
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each supported movie, the ten movies whose raters overlap most with its own."""
    return similar.similar_movies(load_clean(spark, data_dir), load_supported(spark, data_dir))


def explain_lists(ratings: DataFrame, movies: DataFrame, supported: DataFrame, catalog: DataFrame, rank: int) -> DataFrame:
    """Every user's top 25 with the own rating that speaks most for each movie.

    ``movies`` holds a model's movie vectors; the users' vectors follow from ``ratings``.
    """
    users = solve_users(ratings, movies, rank, 0.1)
    lists = materialize(ranked_lists(users, movies, supported, ratings, decimals=6), "lists")
    found = explained_lists(ratings, movies, lists, rank)
    titles = catalog.select(F.col("movie_id").alias("reason_id"), F.col("title").alias("reason_title"))
    return found.join(titles, "reason_id", "left").select(
        "user_id", "position", "movie_id", "prediction", "reason_id", "reason_title", "contribution"
    )


def explain_top25(spark: SparkSession, data_dir: str, rank: int = 4) -> DataFrame:
    """Lists and their reasons from the saved model of the clean ratings."""
    model = M.clean_model(spark, data_dir, rank)
    return explain_lists(load_clean(spark, data_dir), model.movies, load_supported(spark, data_dir),
                         read_table(spark, data_dir, "movies"), rank)


def popular_lists(train: DataFrame, supported: DataFrame) -> DataFrame:
    """For every user, the most-rated supported movies that the user has not rated."""
    # A movie's score is its place counted from the least-rated one, so lists come from the same
    # ranking as a model's, which begins at the highest. The window sorts one row per catalog movie.
    place = F.row_number().over(Window.orderBy("n_ratings", F.desc("movie_id")))
    movies = supported.select("movie_id", F.array(place.cast("double")).alias("features"))
    users = train.select("user_id").distinct().select("user_id", F.array(F.lit(1.0)).alias("features"))
    return ranked_lists(users, movies, supported, train)


def evaluate_top25(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well users like the movies listed for them, measured on ratings held out of training.

    One row compares the model's lists with lists of the most-rated movies: held-out
    ratings that fall on a listed movie, and their mean.
    """
    parts = materialize(M.split_holdout(spark, data_dir).select("user_id", "movie_id", "rating", "part"), "holdout")
    train = parts.where(F.col("part") == "train").drop("part")
    supported = materialize(R.supported_movies(R.movie_stats(train), read_table(spark, data_dir, "movies")), "supported")
    model = A.fit(train, A.AlsParams(rank=M.best_rank(spark, data_dir)))
    users = train.select("user_id").distinct()
    test = parts.where(F.col("part") == "test").join(users, "user_id", "left_semi")
    for name, lists in (("popular", popular_lists(train, supported)),
                        ("model", ranked_lists(model.users, model.movies, supported, train))):
        test = test.join(lists.select("user_id", "movie_id", F.lit(True).alias(name)), ["user_id", "movie_id"], "left")
    figures = [F.count(F.lit(1)).alias("n_test")]
    for name in ("popular", "model"):
        figures += [F.count(name).alias(f"{name}_hits"), F.avg(F.when(F.col(name), F.col("rating"))).alias(f"{name}_rating")]
    return test.agg(*figures).select(F.lit(users.count()).cast("bigint").alias("n_users"), "*")


# SQL statements of the results (DuckDB dialect) for the candidate pairs of questionnaire users.

def _unrated_candidates_sql() -> str:
    from cinerank.plans.feed import CLEAN_FEED_SQL, PROFILE_RATINGS_SQL, SUPPORTED_MOVIES_SQL

    return f"""
WITH p AS ({PROFILE_RATINGS_SQL}),
u AS (SELECT DISTINCT user_id FROM p),
s AS (SELECT movie_id FROM ({SUPPORTED_MOVIES_SQL})),
r AS (SELECT user_id, movie_id FROM p UNION SELECT user_id, movie_id FROM ({CLEAN_FEED_SQL}))
SELECT u.user_id, s.movie_id FROM u, s
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = u.user_id AND r.movie_id = s.movie_id)
"""


UNRATED_CANDIDATES_SQL = _unrated_candidates_sql()


def _similar_movies_sql() -> str:
    from cinerank.plans.feed import CLEAN_FEED_SQL, SUPPORTED_MOVIES_SQL

    return f"""
WITH s AS (SELECT movie_id, title FROM ({SUPPORTED_MOVIES_SQL})),
a AS (SELECT DISTINCT user_id, movie_id FROM ({CLEAN_FEED_SQL}) WHERE movie_id IN (SELECT movie_id FROM s)),
z AS (SELECT movie_id, count(*) AS n FROM a GROUP BY 1),
c AS (SELECT x.movie_id, y.movie_id AS similar_movie_id, count(*) AS n_common
      FROM a x JOIN a y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY 1, 2),
r AS (SELECT c.*, n_common / (p.n + q.n - n_common) AS similarity
      FROM c JOIN z p ON p.movie_id = c.movie_id JOIN z q ON q.movie_id = similar_movie_id)
SELECT r.movie_id, row_number() OVER (PARTITION BY r.movie_id ORDER BY similarity DESC, similar_movie_id)::INT AS position,
       similar_movie_id, title, n_common, similarity
FROM r JOIN s ON s.movie_id = similar_movie_id QUALIFY position <= 10
"""


SIMILAR_MOVIES_SQL = _similar_movies_sql()


def _popular_hits_sql() -> str:
    from cinerank.plans.model import SPLIT_HOLDOUT_SQL

    return f"""
WITH p AS ({SPLIT_HOLDOUT_SQL}),
t AS (SELECT * FROM p WHERE part = 'train'),
u AS (SELECT DISTINCT user_id FROM t),
s AS (SELECT movie_id, count(*) AS n FROM t JOIN movies USING (movie_id) GROUP BY 1 HAVING count(*) >= 25),
l AS (SELECT u.user_id, s.movie_id FROM u, s
      WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = u.user_id AND t.movie_id = s.movie_id)
      QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY n DESC, s.movie_id) <= 25)
SELECT (SELECT count(*) FROM u) AS n_users, count(*) AS n_test, count(l.movie_id) AS popular_hits,
       avg(rating) FILTER (WHERE l.movie_id IS NOT NULL) AS popular_rating
FROM p JOIN u USING (user_id) LEFT JOIN l ON l.user_id = p.user_id AND l.movie_id = p.movie_id
WHERE part = 'test'
"""


#: The columns of ``evaluate_top25`` that do not depend on a fitted model.
POPULAR_HITS_SQL = _popular_hits_sql()
