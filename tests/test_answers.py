"""Requests of every route answered, lists evaluated, similar movies, and imported datasets."""

import os
from itertools import combinations

import numpy as np
import pytest

from sqlcheck import assert_matches_sql, duck
from cinerank.operators import similar
from cinerank.plans import  model, recommend
from cinerank.sources.dataset import import_dataset
from cinerank.sources.tables import MOVIE_RATINGS, read_table


def test_lists_are_compared_on_held_out_ratings(spark, sf01):
    row = recommend.evaluate_top25(spark, sf01).first()
    _, [(n_users, n_test, hits, rating)] = duck(sf01, recommend.POPULAR_HITS_SQL)
    assert (row["n_users"], row["n_test"], row["popular_hits"]) == (n_users, n_test, hits)
    assert row["popular_rating"] == pytest.approx(rating)
    assert row["model_rating"] >= row["popular_rating"] + 0.5


def test_similar_movies_match_their_sql(spark, sf01):
    assert assert_matches_sql(recommend.similar_movies(spark, sf01), sf01, recommend.SIMILAR_MOVIES_SQL) > 0


@pytest.mark.parametrize("cells", [similar.CELLS, 700])
def test_overlaps_of_short_and_long_sets(monkeypatch, cells):
    monkeypatch.setattr(similar, "CELLS", cells)
    rng = np.random.default_rng(3)
    sets = [np.sort(rng.choice(90, size, replace=False)) * 5 for size in (1, 2, 7, 70, 80, 90)]
    want = {}
    for movies in sets:
        for a, b in [*combinations(movies, 2), *zip(movies, movies, strict=True)]:
            want[a, b] = want.get((a, b), 0) + 1
    for count in (lambda s: [similar._short_sets(s)], similar._long_sets):
        got = {(a, b): n for frame in count(sets) for a, b, n in frame.itertuples(index=False)}
        assert got == want


def test_tuning_reads_only_the_tuning_ratings(spark, sf01, scratch):
    read_table(spark, sf01, "movie_ratings").where("user_id % 5 = 0").write.parquet(f"{scratch}/movie_ratings.parquet")
    rows = {r["step"]: r for r in model.tune_small_fit_complete(spark, sf01, scratch).collect()}
    assert set(rows) == {"tune_4", "tune_8", "tune_12", "final"}
    tried = [rows[f"tune_{rank}"] for rank in (4, 8, 12)]
    assert rows["final"]["rank"] == min(tried, key=lambda r: r["rmse"])["rank"]
    validation = model.split_three_way(spark, scratch).where("part = 'validation'").count()
    assert all(r["n_scored"] + r["n_dropped"] == validation for r in tried)


@pytest.mark.parametrize("header", [True, False])
def test_import_accounts_for_every_record(spark, scratch, header):
    """Made-up files with odd records: a quoted line break, a missing id, text for a number."""
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    first = {"ratings": "userId,movieId,rating,timestamp\n", "movies": "movieId,title,genres\n"}
    with open(f"{folder}/ratings.csv", "w") as f:
        f.write(first["ratings"] * header + "1,2,3.5,10\n1,2,3.5,10\n1,2,NaN,\n1,x,3,\n2,2,5,\n")
    with open(f"{folder}/movies.csv", "w") as f:
        f.write(first["movies"] * header + '1,"Two\nLines, ""quoted""",Drama\n,Lost Line,Drama\nx,Broken,Drama\n2," Blank ",\n')
    rows = {r["file"]: tuple(r)[2:] for r in import_dataset(spark, folder, f"{scratch}/out", header).collect()}
    assert rows == {"ratings": (int(header), 3, 2), "movies": (int(header), 2, 2)}
    movies = {r["movie_id"]: r["title"] for r in read_table(spark, f"{scratch}/out", "movies").collect()}
    assert movies == {1: 'Two\nLines, "quoted"', 2: " Blank "}
    rejects = {r["line"] for r in spark.read.parquet(f"{scratch}/out/ratings_rejects.parquet").collect()}
    assert rejects == {"1,2,NaN,", "1,x,3,"}


@pytest.mark.parametrize("header", [True, False])
def test_a_ratings_file_in_parts_has_one_header(spark, scratch, header):
    """Made-up parts of one file; only the first starts with the header record."""
    os.makedirs(f"{scratch}/ratings.csv")
    parts = ["", "userId,movieId,rating,timestamp\n" * header, "1,2,3.5,10\n", "2,2,5,\n3,2,9,\n"]
    for i, text in enumerate(parts):
        with open(f"{scratch}/ratings.csv/part-{i}.csv", "w") as f:
            f.write(text)
    with open(f"{scratch}/movies.csv", "w") as f:
        f.write("movieId,title,genres\n" * header + "2,Two,Drama\n")
    rows = {r["file"]: tuple(r)[2:] for r in import_dataset(spark, scratch, f"{scratch}/out", header, parts=True).collect()}
    assert rows == {"ratings": (int(header), 2, 1), "movies": (int(header), 1, 0)}


def test_import_without_valid_records_writes_every_table(spark, scratch):
    for name in ("ratings", "movies"):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write("x,y\n")
    rows = {r["file"]: tuple(r)[2:] for r in import_dataset(spark, scratch, f"{scratch}/out", False).collect()}
    assert rows == {"ratings": (0, 0, 1), "movies": (0, 0, 1)}
    assert spark.read.schema(MOVIE_RATINGS).parquet(f"{scratch}/out/movie_ratings.parquet").count() == 0
