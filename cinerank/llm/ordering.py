"""Places and running totals within keys, without a task that holds a whole key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinerank.llm.tables import written

#: Rows of one key that a running total treats together.
BLOCK_BITS = 12


def placed(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "place") -> DataFrame:
    """``df`` with each row's place from 1 among the rows of its ``keys``, in ``order``.

    The rows are dealt by ranges of keys and order, so a large key covers several ranges;
    each range then numbers its own rows. Only a key that began in an earlier range needs
    the number of rows before it, so there is at most one such figure per range.
    """
    dealt = df.repartitionByRange(*[F.col(k) for k in keys], *order)
    dealt = written(dealt.withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = dealt.groupBy("_range", *keys).agg(F.count("*").alias("_before"))
    earlier = W.partitionBy(*keys).orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.withColumn("_before", F.sum("_before").over(earlier)).where("_before > 0")
    within = W.partitionBy("_range", *keys).orderBy(*order)
    numbered = dealt.withColumn(name, F.row_number().over(within).cast("long"))
    found = numbered.join(F.broadcast(starts), ["_range", *keys], "left")
    return found.withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0))).select(*df.columns, name)


def running_totals(df: DataFrame, key: str, place: str, values: Sequence[str], backwards: bool = False) -> DataFrame:
    """``df`` with each of ``values`` replaced by its total over the rows of ``key`` up to
    this ``place``, or from it on with ``backwards``.

    Places are cut into blocks, so that a window sorts a bounded number of rows.
    """
    df = df.withColumn("_block", F.shiftright(place, BLOCK_BITS))
    towards = F.desc if backwards else F.asc
    blocks = df.groupBy(key, "_block").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier = W.partitionBy(key).orderBy(towards("_block")).rowsBetween(W.unboundedPreceding, -1)
    carried = blocks.select(key, "_block", *[F.sum(f"_{v}").over(earlier).alias(f"_{v}") for v in values])
    carried = carried.where(F.col(f"_{values[0]}").isNotNull())
    within = W.partitionBy(key, "_block").orderBy(towards(place)).rowsBetween(W.unboundedPreceding, 0)
    sums = df.withColumns({v: F.sum(v).over(within) for v in values}).join(carried, [key, "_block"], "left")
    return sums.withColumns({v: F.col(v) + F.coalesce(f"_{v}", F.lit(0)) for v in values}).drop("_block", *[f"_{v}" for v in values])
