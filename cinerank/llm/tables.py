"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinerank.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and read it back.

    Later jobs then start from files that any executor can read, so a lost executor
    costs no earlier work, and nothing is computed twice.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
