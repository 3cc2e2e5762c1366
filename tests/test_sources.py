"""Sources and sinks: CSV ingestion with rejects, text lines, JSON round trips and publishing."""

import os

import pytest
from pyspark.sql import functions as F

from cinerank.sources import csv_files as CSV
from cinerank.sources import json_lines as J
from cinerank.sources.publish import newest_version, publish, read_published


def _write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_movies_csv_keeps_quotes_and_commas(spark, scratch):
    src = os.path.join(scratch, "in")
    _write(src, "a.csv", 'movieId,title,genres\n1,Paper Kite (1995),Comedy\n2,"Long Road, The (1994)",Drama\n'
                         '3,"Say ""When"" (2001)",Drama\nmovieId,title,genres\n4,Paper Kite II (1999),Comedy\n'
                         'x,Broken,Drama\n5,"",\n6," Blank (2000) ",Drama\n')
    _write(src, "b.csv", "movieId,title,genres\n7,Ça va (1990),Drama\n")
    out = os.path.join(scratch, "out")
    got = {r["movie_id"]: (r["title"], r["genres"]) for r in CSV.ingest_movies_csv(spark, src, out).collect()}
    assert got == {1: ("Paper Kite (1995)", "Comedy"), 2: ("Long Road, The (1994)", "Drama"),
                   3: ('Say "When" (2001)', "Drama"), 4: ("Paper Kite II (1999)", "Comedy"), 5: ("", None),
                   6: (" Blank (2000) ", "Drama"), 7: ("Ça va (1990)", "Drama")}
    rejects = sorted(r["line"] for r in spark.read.parquet(f"{out}/rejects").collect())
    assert rejects == ["movieId,title,genres", "x,Broken,Drama"]


def test_ratings_csv_drops_headers_everywhere_and_rejects_bad_lines(spark, scratch):
    src = os.path.join(scratch, "in")
    _write(src, "a.csv", "userId,movieId,rating,timestamp\n1,10,4.0,1500000000\n1,,3.0,1\n"
                         "userId,movieId,rating,timestamp\n2,11,NaN,2\n2,12,5.5,3\n2,13,0.5,\n2,14,3.25,9,extra\n"
                         "3,12.0,4.0,1\n3,15,abc,1\n3,16,4.0,1.5\n")
    out = os.path.join(scratch, "out")
    got = sorted((r["user_id"], r["movie_id"], r["rating"], r["rated_at"] is None)
                 for r in CSV.ingest_ratings_csv(spark, src, out).collect())
    assert got == [(1, 10, 4.0, False), (2, 13, 0.5, True), (2, 14, 3.25, False)]
    rejects = CSV.read_ratings_rejects(spark, out).collect()
    assert sorted(r["reason"] for r in rejects) == ["bad_movie_id", "bad_movie_id", "bad_rating", "bad_rating",
                                                    "bad_rating", "bad_timestamp"]
    assert "3,12.0,4.0,1" in {r["line"] for r in rejects}


def test_text_lines_split_at_lf_crlf_and_cr(spark, scratch):
    _write(scratch, "t.txt", "a\nb\r\nc\rd e\t \n\n\rlast")
    got = [r["value"] for r in CSV.read_lines(spark, scratch).collect()]
    assert sorted(got) == sorted(["a", "b", "c", "d e\t ", "", "", "last"])


def test_json_lines_round_trip_is_exact(spark, scratch):
    from cinerank.plans.recommend import LIST_SCHEMA

    rows = [(1, 1, 10, 'Say "x", or ÿ   ☃', 0.1 + 0.2, 25), (2, 1, 11, "", -3.2e-300, 9), (3, 1, 12, None, 7.0, 1)]
    df = spark.createDataFrame(rows, LIST_SCHEMA)
    path = os.path.join(scratch, "j")
    J.write_json_lines(df, path)
    back = sorted(tuple(r) for r in J.read_json_lines(spark, path, LIST_SCHEMA).collect())
    assert back == sorted(rows)


def test_publish_versions_and_incomplete_versions(spark, scratch):
    root = os.path.join(scratch, "lists")
    with pytest.raises(FileNotFoundError):
        read_published(spark, root)
    first = spark.createDataFrame([(1, 1, 5)], "user_id bigint, position int, movie_id bigint")
    v1 = publish(first, root)
    second = spark.createDataFrame([(1, 1, 6), (2, 1, 7)], "user_id bigint, position int, movie_id bigint")
    v2 = publish(second, root)
    assert v2 > v1
    # A folder written without its manifest row, as after an interrupted publish, is never read.
    second.write.parquet(f"{root}/version={v2 + 10}")
    assert newest_version(spark, root) == v2
    assert sorted(tuple(r) for r in read_published(spark, root).collect()) == [(1, 1, 6), (2, 1, 7)]
    assert [tuple(r) for r in spark.read.parquet(f"{root}/version={v1}").collect()] == [(1, 1, 5)]
    assert read_published(spark, root).where(F.col("user_id") == 2).count() == 1


def test_tables_registered_as_views_answer_sql(spark, sf01):
    from cinerank.sources.tables import register_views

    names = register_views(spark, sf01)
    assert {"movies", "movie_ratings", "rating_events", "profiles", "reviews", "api_requests"} <= set(names)
    n = spark.sql("SELECT count(*) AS n FROM movies WHERE title LIKE '%,%'").first()["n"]
    assert n > 0


def test_every_csv_line_is_a_row_or_a_reject(spark, scratch):
    from cinerank.sources import csv_files as C

    header = "userId,movieId,rating,timestamp\n"
    for name, body, valid in (("good", "1,2,4.0,5\n1,3,.5,\n", 2), ("bad", "1,2,4d,5\n1,2,0x1p1,5\n", 0)):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(header + body)
        rows = C.ingest_ratings_csv(spark, f"{scratch}/{name}.csv", f"{scratch}/{name}")
        assert (rows.count(), C.read_ratings_rejects(spark, f"{scratch}/{name}").count()) == (valid, 2 - valid)
    with open(f"{scratch}/movies.csv", "w") as f:
        f.write('movieId,title,genres\n1,"A, B",Drama\n,Lost Line,Drama\n')
    assert C.ingest_movies_csv(spark, f"{scratch}/movies.csv", f"{scratch}/movies").count() == 1
    assert [r["line"] for r in spark.read.parquet(f"{scratch}/movies/rejects").collect()] == [",Lost Line,Drama"]


def test_new_ratings_are_never_met_by_an_older_model(spark, sf01, scratch):
    from cinerank.plans import model as M

    for table in ("movie_ratings", "profiles"):
        spark.read.parquet(f"{sf01}/{table}.parquet").limit(5).write.parquet(f"{scratch}/{table}.parquet")
    before = M.fitted_folder(spark, scratch, "serving_model")
    assert M.fitted_folder(spark, scratch, "serving_model") == before
    spark.read.parquet(f"{sf01}/movie_ratings.parquet").limit(7).write.mode("append").parquet(f"{scratch}/movie_ratings.parquet")
    assert M.fitted_folder(spark, scratch, "serving_model") != before
