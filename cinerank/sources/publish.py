"""Versioned publishing of result tables, and readers that never recompute them.

Each publish writes a new folder ``version=<n>``; only after all its files are
committed does it append one row to the ``_versions`` manifest. Readers take the
newest version listed in the manifest, so a version interrupted before completion
is never read, and earlier versions stay unchanged.

Published lists are range-partitioned and sorted by user, so a reader's filter on
one user touches only the files and row groups whose statistics cover that user.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cinerank.session import run_folder

MANIFEST = "_versions"


def _manifest(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/{MANIFEST}")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def newest_version(spark: SparkSession, root: str) -> int | None:
    """The newest complete version under ``root``, or None if nothing was published."""
    m = _manifest(spark, root)
    if m is None:
        return None
    row = m.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def next_version(spark: SparkSession, root: str) -> int:
    """A new version number, greater than every complete version under ``root``."""
    latest = newest_version(spark, root)
    return max(time.time_ns() // 1000, (latest or 0) + 1)


def mark_complete(spark: SparkSession, root: str, version: int) -> None:
    """Record ``version`` as complete; call only after all of its files are written."""
    marker = spark.range(1).select(
        F.lit(version).cast("bigint").alias("version"), F.current_timestamp().alias("published_at")
    )
    marker.coalesce(1).write.mode("append").parquet(f"{root}/{MANIFEST}")


def publish(df: DataFrame, root: str, sort_keys: tuple[str, ...] = ("user_id", "position"),
            partitions: int | None = None, arranged: bool = False) -> int:
    """Write ``df`` as a new version under ``root`` and return its number.

    Sorting by range reads its input twice, so ``df`` is written as it comes first and
    computed only once. With ``arranged``, its partitions hold ranges of users in order
    already, and are written once as they are.
    """
    spark = df.sparkSession
    if arranged:
        return save_table_version(df, root)
    folder = run_folder(spark, "publish")
    df.write.parquet(folder)
    df = spark.read.schema(df.schema).parquet(folder)
    version = next_version(spark, root)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = df.repartitionByRange(n, *[F.col(k) for k in sort_keys[:1]]).sortWithinPartitions(*sort_keys)
    out.write.parquet(f"{root}/version={version}")
    mark_complete(spark, root, version)
    return version


def save_table_version(df: DataFrame, root: str) -> int:
    """Write ``df`` unchanged as a new complete version under ``root``; returns its number."""
    version = next_version(df.sparkSession, root)
    df.write.parquet(f"{root}/version={version}")
    mark_complete(df.sparkSession, root, version)
    return version


def read_version(spark: SparkSession, root: str, version: int, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root}/version={version}")


def read_published(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The rows of the newest complete version; an error if nothing was published."""
    v = newest_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return read_version(spark, root, v, schema)
