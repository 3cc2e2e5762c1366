"""Shared helpers for operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fits_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap on large inputs.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows; otherwise leave the
    join strategy to Spark (sort-merge or a shuffled plan), so a side that outgrows
    its bound never overwhelms executor memory."""
    return F.broadcast(df) if fits_rows(df, max_rows) else df


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark ships them to Python workers.

    Pandas UDF bodies then travel with the task, so executors need no installed copy
    of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
