"""Streams of submitted ratings, started on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.plans import model as M
from cinerank.plans.feed import load_clean, load_profile_ratings, load_supported
from cinerank.plans.recommend import LIST_SCHEMA, live_lists_root, stored_lists
from cinerank.session import store_folder
from cinerank.sources import buckets
from cinerank.sources.publish import read_published
from cinerank.sources.tables import materialize
from cinerank.streaming.fold_in import start_fold_in
from cinerank.streaming.merge import init_target
from cinerank.streaming.refresh import start_refresh


def fold_in_ratings(spark: SparkSession, data_dir: str, source: str, until_done: bool = False) -> DataFrame:
    """Renew the stored list of every user who submits a rating to the event files in ``source``.

    Uses the saved serving model. Runs until stopped, or with ``until_done`` until all files
    are read; started again, it goes on where it stopped. Returns the stored lists.
    """
    lists, table = live_lists_root(spark, data_dir), store_folder(spark, data_dir, "live_ratings")
    if not buckets.exists(spark, table):
        init_target(M.serving_ratings(spark, data_dir), table)
    if not buckets.exists(spark, lists):
        buckets.create(stored_lists(spark, data_dir), lists)
    supported = materialize(load_supported(spark, data_dir), "supported")
    checkpoint = store_folder(spark, data_dir, "live_checkpoint")
    movies = M.serving_model(spark, data_dir).movies
    start_fold_in(spark, source, table, lists, checkpoint, movies, supported, until_done=until_done).awaitTermination()
    return buckets.read(spark, lists, LIST_SCHEMA)


def refit_on_ratings(spark: SparkSession, data_dir: str, source: str, until_done: bool = False) -> DataFrame:
    """Refit the model and publish every user's list for each batch of event files in ``source``."""
    lists, table = store_folder(spark, data_dir, "recommendations"), store_folder(spark, data_dir, "refit_ratings")
    if not buckets.exists(spark, table):
        init_target(load_clean(spark, data_dir), table)
    supported = materialize(load_supported(spark, data_dir), "supported")
    profile = materialize(load_profile_ratings(spark, data_dir), "profile-ratings")
    checkpoint = store_folder(spark, data_dir, "refit_checkpoint")
    params = M.A.AlsParams(rank=M.best_rank(spark, data_dir))
    start_refresh(spark, source, table, lists, checkpoint, supported, profile, params, until_done=until_done).awaitTermination()
    return read_published(spark, lists, LIST_SCHEMA)
