"""Feed, catalog and word jobs against SQL statements of their results, on the sf0.01 and odd tables."""

import os

import pytest

from cinerank.operators.candidates import unrated_from_bitmaps
from cinerank.plans import feed, recommend, words
from sqlcheck import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bitmaps_stand_for_the_unrated_pairs(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    bitmaps = recommend.unrated_movie_bitmaps(spark, d).persist()
    pairs = unrated_from_bitmaps(bitmaps, feed.supported_movies(spark, d)).persist()
    assert_matches_sql(pairs, d, recommend.UNRATED_CANDIDATES_SQL)
    counts = {r["user_id"]: r["count"] for r in pairs.groupBy("user_id").count().collect()}
    assert all(r["n_unrated"] == counts.get(r["user_id"], 0) for r in bitmaps.collect())


def test_quarantine_and_clean_partition_the_feed(spark, sf01):
    from cinerank.sources.tables import read_table

    total = read_table(spark, sf01, "movie_ratings").count()
    assert feed.clean_ratings(spark, sf01).count() + feed.quarantine_ratings(spark, sf01).count() == total


def test_word_count_law(spark, sf01):
    n_tokens = words.tokenize_reviews(spark, sf01).count()
    total = words.word_counts(spark, sf01).groupBy().sum("n").first()[0]
    assert total == n_tokens


def test_tuning_does_not_depend_on_parallelism(spark, sf01):
    from cinerank.plans.model import compute_tuning

    ratings = feed.load_clean(spark, sf01)
    one = compute_tuning(ratings, (4, 8), 1).collect()
    two = compute_tuning(ratings, (4, 8), 2).collect()
    # The error is a distributed sum, so only its last bits may differ.
    assert [(r["rank"], r["n_scored"], r["n_dropped"], r["is_best"]) for r in one] == \
        [(r["rank"], r["n_scored"], r["n_dropped"], r["is_best"]) for r in two]
    assert all(abs(a["rmse"] - b["rmse"]) <= 1e-12 for a, b in zip(one, two))
