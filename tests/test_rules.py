"""Hand-checked cases for validation, questionnaires, upserts, words and rank choice."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinerank.functions.parse import stars_from_text
from cinerank.operators import ratings as R
from cinerank.operators import words as W
from cinerank.plans.model import choose_rank
from cinerank.sources.tables import MOVIE_RATINGS, PROFILES, RATING_EVENTS

T0 = dt.datetime(2026, 1, 1, 10, 0)


def _ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_feed_validation_reasons(spark):
    rows = [(1, 1, 4.0, T0), (1, None, 4.0, T0), (1, 2, None, T0), (1, 3, float("nan"), T0), (1, 4, 0.0, T0),
            (1, 5, 5.5, None), (1, 6, 3.25, None), (1, 7, 0.5, T0), (1, 8, 5.0, T0), (1, 9, -1.0, T0)]
    feed = spark.createDataFrame(rows, MOVIE_RATINGS)
    clean = sorted(r["movie_id"] for r in R.clean_ratings(feed).collect())
    assert clean == [1, 6, 7, 8]
    reasons = {r["movie_id"]: r["reason"] for r in R.quarantine_ratings(feed).collect()}
    assert reasons == {None: "null_movie", 2: "null_rating", 3: "nan_rating", 4: "out_of_range",
                       5: "out_of_range", 9: "out_of_range"}


def test_event_parsing_rules(spark):
    texts = [("575", "8.5", 4.25), (" 0042\t", " 8 ", 4.0), ("12", "10", 5.0), ("12", "1", 0.5),
             ("12", "0", None), ("12", "11", None), ("12", "-2", None), ("12", "+3", None), ("12", "1e1", None),
             ("12", "7/10", None), ("12", "８", None), ("12", "٧", None), ("12", "", None), ("12", None, None),
             ("12", "NaN", None), ("12", "8.", None), ("12", ".5", None), ("1.0", "8", None), ("-1", "8", None),
             ("abc", "8", None), ("", "8", None), (None, "8", None), ("12", "10.5", None), ("12", "010", 5.0)]
    rows = [(i, T0, 7, m, r) for i, (m, r, _) in enumerate(texts)]
    events = spark.createDataFrame(rows + rows[:3], RATING_EVENTS)
    valid = {r["event_id"]: r["rating"] for r in R.valid_events(events).collect()}
    assert valid == {i: v for i, (_, _, v) in enumerate(texts) if v is not None}
    rejected = {r["event_id"]: r["reason"] for r in R.rejected_events(events).collect()}
    assert set(rejected) | set(valid) == set(range(len(texts)))
    assert not set(rejected) & set(valid)
    assert rejected[17] == "bad_movie_id" and rejected[4] == "bad_rating"


def test_profile_latest_submission_and_last_valid_answer(spark):
    answers_old = [(1, 10)]
    answers_new = [(8, 6), (5, 11), (5, 4), (None, 7), (6, None), (5, 9), (7, 0), (9, 10)]
    rows = [(1, 100, _ts(0), answers_old), (2, 100, _ts(5), answers_new), (3, 200, _ts(1), None),
            (4, 300, _ts(1), []), (5, 400, _ts(2), [(3, 2)]), (6, 400, _ts(2), [(4, 2)])]
    profiles = spark.createDataFrame(rows, PROFILES)
    got = sorted((r["user_id"], r["movie_id"], r["rating"]) for r in R.profile_ratings(profiles).collect())
    # user 400 submitted twice at the same time: the greater profile_id wins.
    assert got == [(100, 5, 4.5), (100, 8, 3.0), (100, 9, 5.0), (400, 4, 1.0)]


def _upsert(spark, feed_rows, event_rows):
    feed = spark.createDataFrame(feed_rows, MOVIE_RATINGS)
    events = spark.createDataFrame(event_rows, "event_id bigint, ts timestamp, user_id bigint, movie_id bigint, "
                                               "rating double")
    return {(r["user_id"], r["movie_id"]): (r["rating"], r["event_id"]) for r in R.upsert_ratings(feed, events).collect()}


def test_upsert_last_write_wins(spark):
    events = [(1, _ts(0), 1, 1, 4.0), (3, _ts(5), 1, 1, 9.0), (2, _ts(2), 1, 1, 6.0)]
    assert _upsert(spark, [], events)[(1, 1)] == (9.0, 3)
    events.append((4, _ts(5), 1, 1, 7.0))
    assert _upsert(spark, [], events)[(1, 1)] == (7.0, 4)
    assert _upsert(spark, [], events + events)[(1, 1)] == (7.0, 4)


def test_upsert_feed_and_event_ties(spark):
    feed = [(1, 1, 2.0, _ts(5)), (1, 1, 3.0, _ts(5)), (1, 2, 4.0, None), (1, 2, 1.0, None), (1, 3, 2.0, _ts(9))]
    events = [(7, _ts(5), 1, 1, 1.5), (8, _ts(1), 1, 3, 5.0)]
    got = _upsert(spark, feed, events)
    assert got[(1, 1)] == (1.5, 7)       # an event beats a feed row at the same time
    assert got[(1, 2)] == (4.0, None)    # between untimed feed rows the larger rating wins
    assert got[(1, 3)] == (2.0, None)    # a newer feed row beats an older event


def test_tokens_and_words(spark):
    texts = ["The cat  sat", "the dog, the END", "\t", "dog\tdog Dog", "cat\nsat"]
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, body string")
    counts = W.word_counts(W.tokenize(df, "id", "body"))
    top = [(r["word"], r["n"]) for r in W.top_words(counts, 10).collect()]
    assert top == [("the", 3), ("cat", 2), ("sat", 2), ("dog", 1), ("dog\tdog", 1), ("dog,", 1), ("end", 1)]


def test_word_case_mapping_matches_unicode_full_lowercase(spark):
    tokens = ["İstanbul", "ΟΔΟΣ", "ΣΑΣ,", "Straße", "ﬁlm",
              "CAFÉ", "Café", "ÉTÉ", "\U0001f600OK"]
    df = spark.createDataFrame([(0, " ".join(tokens))], "id bigint, body string")
    got = [r["word"] for r in W.tokenize(df, "id", "body").orderBy("token_no").collect()]
    assert got == [t.lower() for t in tokens]


def test_blank_pieces_are_not_tokens(spark):
    # Pieces made only of tab, vertical tab, form feed, no-break, ideographic and other
    # separator spaces, U+2028, U+2029 or U+FEFF are dropped; others are kept as they stand.
    body = "a \t \x0b \x0c \u00a0 \u3000 \u2028 \u2029 \ufeff \u2003 b\u00a0c \ufeffd"
    df = spark.createDataFrame([(0, body)], "id bigint, body string")
    got = [r["token"] for r in W.tokenize(df, "id", "body").orderBy("token_no").collect()]
    assert got == ["a", "b\u00a0c", "\ufeffd"]


def test_rank_choice():
    assert choose_rank([(4, 1, 0, 0.95), (8, 1, 0, 0.90), (12, 1, 0, 0.90)]) == 8
    assert choose_rank([(4, 1, 0, float("nan")), (8, 1, 0, None), (12, 1, 0, 1.0)]) == 12
    with pytest.raises(ValueError):
        choose_rank([(4, 0, 1, None), (8, 0, 1, float("nan"))])


def test_typed_ratings_are_not_rounded_into_the_range(spark):
    texts = ["1", "10", "010.00", " 7.5\t", "10.00000000000000000001", "0.99999999999999999999", "0", "11", "1e1", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(stars_from_text(F.col("t"))).collect()
    assert [r[0] for r in rows] == [1.0, 10.0, 10.0, 7.5] + [None] * 7
