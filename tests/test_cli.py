"""The command-line runner."""

import os

from cinerank.__main__ import JOBS, main


def test_cli_writes_a_job_result(spark, sf01, scratch):
    out = os.path.join(scratch, "top_words")
    main(["top_words", sf01, "--out", out])
    rows = spark.read.parquet(out).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 11))


def test_cli_lists_the_jobs():
    assert {"build_recommender", "recommend_all_users", "clean_ratings"} <= set(JOBS)
