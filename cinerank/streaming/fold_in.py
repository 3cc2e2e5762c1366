"""New lists for users as soon as their ratings arrive, from a model that is already fitted.

A batch of submitted ratings is merged into the current ratings. The vectors of its users
alone are then solved against the model's fixed movie vectors, and their lists replace the
stored ones. No other user's vector, list or bucket of ratings is read or written, apart
from the buckets shared with them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinerank.operators.normal_equations import solve_users
from cinerank.operators.ratings import rejected_events
from cinerank.sources import buckets
from cinerank.streaming.latest import event_stream
from cinerank.streaming.merge import CURRENT_SCHEMA, merge_batch


def fold_in(batch: DataFrame, table_root: str, lists_root: str, movies: DataFrame, supported: DataFrame, rank: int,
            reg: float = 0.1, decimals: int | None = None) -> None:
    """Merge one batch and renew the lists of its users.

    A user whose rated movies all lack a vector has no list.
    """
    from cinerank.plans.recommend import LIST_SCHEMA, ranked_lists

    if batch.isEmpty():
        return
    rejected_events(batch).write.parquet(f"{table_root}/rejects/attempt={uuid.uuid4().hex}")
    users = merge_batch(batch, table_root)
    rated = buckets.read_users(users, table_root, CURRENT_SCHEMA)
    vectors = solve_users(rated.select("user_id", "movie_id", "rating"), movies, rank, reg)
    lists = ranked_lists(vectors, movies, supported, rated, decimals=decimals)
    others = lambda rows: rows.join(users, "user_id", "left_anti").select(*rows.columns)
    buckets.change(users, lists_root, LIST_SCHEMA, lambda rows: others(rows).unionByName(lists))


def read_fold_in_rejects(spark: SparkSession, table_root: str) -> DataFrame:
    """The invalid events met so far, one row per event_id."""
    schema = "event_id bigint, ts timestamp, user_id bigint, movie_id string, rating string, reason string, attempt string"
    return spark.read.schema(schema).parquet(f"{table_root}/rejects").drop("attempt").dropDuplicates(["event_id"])


def start_fold_in(
    spark: SparkSession, source: str, table_root: str, lists_root: str, checkpoint_dir: str, movies: DataFrame,
    supported: DataFrame, max_files_per_trigger: int | None = 1, until_done: bool = False, decimals: int | None = None,
) -> StreamingQuery:
    """Start renewing lists from the event files in ``source``.

    ``table_root`` and ``lists_root`` must hold tables kept in buckets; ``movies`` (movie_id,
    features) and ``supported`` should be written tables, so each batch reads them from
    storage. With ``until_done`` the stream ends when it has read all files.
    """
    rank = movies.select(F.size("features")).first()[0]
    writer = event_stream(spark, source, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint_dir)
    if until_done:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(lambda df, _: fold_in(df, table_root, lists_root, movies, supported, rank, decimals=decimals)).start()
