"""The movies each user may still be recommended, as bitmaps instead of one row per pair.

Pairs grow as users times movies. A bitmap says for 32,768 neighbouring movie ids which of
them a user has rated, in 4 KB, so a user takes one row whose size is bounded by the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _in_buckets(movies: DataFrame) -> DataFrame:
    return movies.withColumn("bucket", F.bitmap_bucket_number("movie_id")).withColumn("bit", F.bitmap_bit_position("movie_id"))


def unrated_bitmaps(users: DataFrame, movies: DataFrame, rated: DataFrame) -> DataFrame:
    """One row per user: ``user_id, n_unrated, rated``.

    ``n_unrated`` counts the ``movies`` that the user has not rated, and ``rated`` lists a
    ``bitmap`` of the rated ones for each ``bucket`` of ids that holds any, in order.
    Repeated users, movies and ratings count once; rated movies outside ``movies`` do not count.
    """
    users, movies = users.select("user_id").distinct(), movies.select("movie_id").distinct()
    own = _in_buckets(rated.select("user_id", "movie_id").join(movies, "movie_id", "left_semi").join(users, "user_id", "left_semi"))
    bitmaps = own.groupBy("user_id", "bucket").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    per_user = bitmaps.groupBy("user_id").agg(
        F.sum(F.bitmap_count("bitmap")).alias("n_rated"), F.array_sort(F.collect_list(F.struct("bucket", "bitmap"))).alias("rated")
    )
    none = F.array().cast(per_user.schema["rated"].dataType)
    n_unrated = F.lit(movies.count()) - F.coalesce("n_rated", F.lit(0))
    return users.join(per_user, "user_id", "left").select("user_id", n_unrated.alias("n_unrated"), F.coalesce("rated", none).alias("rated"))


def unrated_from_bitmaps(bitmaps: DataFrame, movies: DataFrame) -> DataFrame:
    """The (``user_id, movie_id``) pairs that rows of ``unrated_bitmaps`` stand for.

    ``movies`` must be those the bitmaps were made with. Meant for the few users who are
    served at a time, as all pairs of all users are what the bitmaps avoid.
    """
    lists = _in_buckets(movies.select("movie_id").distinct()).groupBy("bucket").agg(F.collect_list(F.struct("movie_id", "bit")).alias("movies"))
    buckets = [row["bucket"] for row in lists.select("bucket").collect()]  # one for 32,768 ids of the catalog
    found = F.get(F.filter("rated", lambda x: x["bucket"] == F.col("bucket")), 0)["bitmap"]
    users = bitmaps.select("user_id", "rated", F.explode(F.array(*[F.lit(b) for b in buckets]).cast("array<bigint>")).alias("bucket"))
    pairs = users.select("user_id", "bucket", found.alias("bitmap")).join(lists, "bucket").select("user_id", "bitmap", F.inline("movies"))
    byte = F.conv(F.hex(F.expr("substring(bitmap, cast(bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    is_rated = F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1
    return pairs.where(~F.coalesce(is_rated, F.lit(False))).select("user_id", "movie_id")
