"""Physical plans: filters reach the scan, aggregates combine map-side, limits stay next to sorts."""

import contextlib
import io

from cinerank.plans import feed, words


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_feed_filters_and_columns_reach_the_scan(spark, sf01):
    plan = _plan(feed.movie_rating_stats(spark, sf01), "formatted")
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating), GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)]" in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "partial_count" in plan and "partial_sum" in plan


def test_scoring_moves_no_rating_by_movie(spark, sf01):
    from cinerank.operators.scoring import score_pairs

    vectors = "bigint, features array<float>"
    users = spark.createDataFrame([(u, [1.0]) for u in range(50)], f"user_id {vectors}")
    movies = spark.createDataFrame([(m, [1.0]) for m in range(50)], f"movie_id {vectors}")
    assert "hashpartitioning(movie_id" not in _plan(score_pairs(feed.load_clean(spark, sf01), users, movies))


def test_word_counts_pre_aggregate_before_the_shuffle(spark, sf01):
    plan = _plan(words.word_counts(spark, sf01))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan


def test_profile_answers_reuse_the_user_partitioning(spark, sf01):
    plan = _plan(feed.profile_ratings(spark, sf01))
    assert plan.count("Exchange hashpartitioning") == 1


def test_upsert_is_one_shuffle_with_partial_aggregation(spark, sf01):
    from cinerank.operators import ratings as R

    plan = _plan(R.upsert_ratings(feed.load_clean(spark, sf01), feed.load_valid_events(spark, sf01)))
    assert "partial_max_by" in plan
    assert plan.count("Exchange hashpartitioning(user_id") == 1


def test_an_iteration_moves_no_ratings(spark, sf01):
    from cinerank.operators import normal_equations as NE

    blocks = NE.RatingBlocks(feed.load_clean(spark, sf01), 2, 0.1)
    movies = spark.createDataFrame([(0, m, [1.0, 0.5], True) for m in range(1, 80)], NE.ROUTED)
    plan = _plan(blocks.next_movies(movies))
    # Vectors go to the blocks, partial sums to the movies; the kept ratings stay.
    assert "ENSURE_REQUIREMENTS" not in plan
    assert plan.split("InMemoryTableScan")[0].count("Exchange hashpartitioning(movie_id") == 1
    blocks.table.unpersist()
